"""Tests for the trend jobs, using small inputs that can be verified by hand."""

from tests.compare import assert_same_rows
from tests.made_up import STAFF, TAX, split_by_ledger, make_ledger_row, month
from townledger.plans import trends


def make_tax_rows(
    city: str | None, millions_by_period: dict[str, float | None]
) -> list[dict]:
    return [
        make_ledger_row(city, period, TAX, value and value * 1e6)
        for period, value in millions_by_period.items()
    ]


def test_lag_skips_missing_years_but_not_nulls(spark, tables):
    rows = make_tax_rows(
        None, {"2020-03": 1, "2022-03": 4, "2022-04": 9, "2023-03": None, "2024-03": 6}
    )
    changes_df = trends.category_lag_changes(spark, tables(incomes=rows))
    assert_same_rows(
        changes_df.drop("city", "categ", "category"),
        [
            (month("2020-03"), 1.0, None, None, None),
            (month("2022-03"), 4.0, month("2020-03"), 1.0, 3.0),
            (month("2022-04"), 9.0, None, None, None),
            (month("2023-03"), None, month("2022-03"), 4.0, None),
            (month("2024-03"), 6.0, month("2023-03"), None, None),
        ],
    )


def test_monthly_flow_does_not_span_gaps_nulls_or_year_boundary(spark, tables):
    ytd_values = {
        "2023-12": 9,
        "2024-01": 2,
        "2024-02": 1.5,
        "2024-04": 4,
        "2024-05": None,
    }
    rows = make_tax_rows("A", ytd_values | {"2024-06": 6}) + [
        make_ledger_row("A", "2024-03", STAFF, 1e6)
    ]
    flows_df = trends.monthly_flows(spark, tables(**split_by_ledger(*rows))).orderBy(
        "rep_period"
    )
    expected = [
        (9, None),
        (2, 2),
        (1.5, -0.5),
        (-1, None),
        (4, None),
        (None, None),
        (6, None),
    ]
    assert flows_df.select("ytd_value", "month_flow").collect() == expected


def test_ttm_requires_prior_december_and_same_month_of_prior_year(spark, tables):
    rows = make_tax_rows("A", {"2023-03": 3, "2023-12": 12, "2024-03": 5, "2024-04": 6})
    rows += [
        make_ledger_row("A", "2024-03", STAFF, 2e6),
        *make_tax_rows("B", {"2023-03": 1, "2024-03": 1}),
    ]
    ttm_df = trends.trailing_twelve_months(spark, tables(**split_by_ledger(*rows)))
    assert ttm_df.count() == 6
    assert_same_rows(
        ttm_df.dropna(how="all", subset=["ttm_revenues", "ttm_surplus"]),
        [("A", month("2023-12"), 12.0, 12.0), ("A", month("2024-03"), 14.0, 12.0)],
    )


def test_seasonal_share_is_median_over_years_with_december_data(spark, tables):
    rows = make_tax_rows(
        "A", {"2022-06": 1, "2022-12": 4, "2023-06": 6, "2023-07": None, "2023-12": 8}
    )
    rows += make_tax_rows("B", {"2022-06": 5, "2022-12": 0, "2023-06": 5})
    rows += make_tax_rows(None, {"2022-06": 1, "2022-12": 1})
    assert_same_rows(
        trends.seasonal_profile(spark, tables(incomes=rows)),
        [("INC", "Tax revenues", 6, 2, 0.5), ("INC", "Tax revenues", 12, 2, 1.0)],
    )


def test_deficit_streak_spans_year_boundary_and_ends_at_gap_or_zero(spark, tables):
    rows = make_tax_rows(
        "A", {"2023-12": -1, "2024-01": -3, "2024-03": -2, "2024-04": 0, "2024-05": -1}
    )
    assert_same_rows(
        trends.deficit_streaks(
            spark, tables(incomes=rows + make_tax_rows(None, {"2024-06": -1}))
        ),
        [
            ("A", month("2023-12"), month("2024-01"), 2, -3.0, False),
            ("A", month("2024-03"), month("2024-03"), 1, -2.0, False),
            ("A", month("2024-05"), month("2024-05"), 1, -1.0, True),
        ],
    )
