"""Tests for the ranking and other indicator table jobs, using hand-computed results."""

import pytest

from tests.compare import assert_same_rows
from tests.made_up import TAX, TRANSFER, make_indicator_row, make_ledger_row, month
from townledger.errors import InputError
from townledger.plans import marts, rankings


def test_ranking_uses_latest_month_per_city(spark, tables):
    cases = [
        ("A", 1, 100, 120),
        ("A", 2, 110, 99),
        ("A", 3, 120, None),
        ("B", 3, 0, 50),
    ]
    cases += [
        (None, 3, None, 50),
        ("D", 3, 40, 50),
        ("D", 3, 40, 45),
        ("E", 3, -10, 10),
    ]
    rows = [
        make_indicator_row(city, f"2021-{month_num:02d}", base)
        for city, month_num, base, _ in cases
    ]
    rows += [
        make_indicator_row(city, f"2024-{month_num:02d}", current)
        for city, month_num, _, current in cases
    ]
    assert_same_rows(
        rankings.city_change_ranking(spark, tables(city_indicators=rows)),
        [
            ("E", 3, -10.0, 10.0, -2.0, False, 1),
            ("A", 2, 110.0, 99.0, -0.1, False, 2),
            ("D", 3, 40.0, 50.0, 0.25, True, 3),
            ("B", 3, 0.0, 50.0, None, False, 4),
            (None, 3, None, 50.0, None, False, 5),
        ],
    )


def test_ranking_accepts_csv_with_custom_indicator_and_year(spark, tmp_path):
    path = tmp_path / "figures 2022.csv"
    path.write_text(
        "note,CITY,REP_PERIOD,op_surplus\nx,007,2021-05-01,4\nx,007,2022-05-01,5\n"
    )
    ranking_df = rankings.city_change_ranking(
        spark, str(path), indicator="op_surplus", year=2022
    )
    assert ranking_df.collect() == [("007", 5, 4, 5, 0.25, True, 1)]


def test_ranking_reads_ledger_indicator_mart(spark, tables, out):
    entries = [("2021-05", TAX, 2e6), ("2024-05", TAX, 3e6), ("2024-05", TRANSFER, 9e6)]
    marts.ledger_indicator_mart(
        spark, tables(incomes=[make_ledger_row("A", *entry) for entry in entries]), out
    )
    ranking_df = rankings.city_change_ranking(spark, out, indicator="core_income")
    assert ranking_df.collect() == [("A", 5, 2, 3, 0.5, True, 1)]


@pytest.mark.parametrize(
    "job",
    [
        rankings.city_change_ranking,
        rankings.real_change_ranking,
        rankings.indicator_gap_fill,
    ],
)
def test_rejects_unknown_indicator(spark, empty_dir, job):
    with pytest.raises(InputError, match="unknown indicator 'city'"):
        job(spark, empty_dir, indicator="city")


def test_gap_fill_interpolates_only_within_year(spark, tables):
    rows = [
        make_indicator_row("A", "2023-08", 10),
        make_indicator_row("A", "2023-11", 40),
        make_indicator_row("A", "2024-02", 5),
    ]
    filled_df = rankings.indicator_gap_fill(spark, tables(city_indicators=rows)).where(
        "is_filled"
    )
    assert_same_rows(
        filled_df,
        [("A", month("2023-09"), 20.0, True), ("A", month("2023-10"), 30.0, True)],
    )


def test_unit_error_is_flagged_as_outlier(spark, tables):
    rates = [9, 10, 11, 10_000, 10.5, 9.5]
    rows = [
        make_indicator_row("A", f"2023-{n:02d}", rate * n)
        for n, rate in enumerate(rates, start=1)
    ]
    [outlier] = rankings.indicator_outliers(
        spark, tables(city_indicators=rows)
    ).collect()
    assert (outlier.rep_period, outlier.usual_rate) == (month("2023-04"), 10.25)


def test_real_change_ranking_adjusts_for_inflation(spark, tables):
    cases = [
        ("A", 2, 100, 140),
        ("B", 1, 10, 15 + 1e-11),
        ("C", 1, 10, 15),
        ("D", 3, 10, 50),
    ]
    cases += [("E", 1, 0, 6), (None, 1, -10, 6)]
    rows = [
        make_indicator_row(city, f"2021-{month_num:02d}", base)
        for city, month_num, base, _ in cases
    ]
    rows += [
        make_indicator_row(city, f"2024-{month_num:02d}", current)
        for city, month_num, _, current in cases
    ]
    levels = {
        "2021-01": 100,
        "2021-02": 100,
        "2021-03": 0,
        "2024-01": 120,
        "2024-02": 180,
    }
    price_index = [
        (month(period), level) for period, level in (levels | {"2024-03": 190}).items()
    ]
    assert_same_rows(
        rankings.real_change_ranking(
            spark, tables(city_indicators=rows, price_index=price_index)
        ),
        [
            (None, 1, -10.0, 6.0, -1.6, 1.2, 5.0, -1.5, False, 1),
            ("A", 2, 100.0, 140.0, 0.4, 1.5, 140 / 1.5, -1 / 15, False, 2),
            ("B", 1, 10.0, 15.0, 0.5, 1.2, 12.5, 0.25, True, 3),
            ("C", 1, 10.0, 15.0, 0.5, 1.2, 12.5, 0.25, True, 4),
            ("D", 3, 10.0, 50.0, 4.0, None, None, None, False, 5),
            ("E", 1, 0.0, 6.0, None, 1.2, 5.0, None, False, 6),
        ],
    )


def test_zero_change_and_missing_base_do_not_count_as_growth(spark, tables):
    rows = [make_indicator_row(city, "2021-02", 10) for city in "ABCD"]
    rows += [
        make_indicator_row(city, "2024-02", current)
        for city, current in zip("ABCD", (15, 30, 10, 5))
    ]
    rows += [
        make_indicator_row(None, "2024-11", 7),
        make_indicator_row("A", "2024-01", op_surplus=1),
    ]
    income_caption = "Change in Revenues, 11m 2024 vs 2021 YoY"
    surplus_caption = "Change in Operating surplus, 1m 2024 vs 2021 YoY"
    assert_same_rows(
        rankings.growth_split_summary(spark, tables(city_indicators=rows)),
        [
            ("income", True, 2, 0.5, 2.0, income_caption),
            ("income", False, 3, -0.5, 0.0, income_caption),
            ("op_surplus", False, 1, None, None, surplus_caption),
        ],
    )


def test_percent_labels_preserve_minus_sign_when_rounded_to_zero(spark, tables):
    values_by_city = {
        "A": (16, 17),
        "B": (1e4, 9_999),
        "C": (5, 5),
        "D": (0, 1),
        "E": (-1, -21),
    }
    rows = [
        make_indicator_row(city, f"{year}-06", op_surplus=value)
        for city, values in values_by_city.items()
        for year, value in zip((2021, 2023), values)
    ]
    assert_same_rows(
        rankings.ranking_percent_labels(spark, tables(city_indicators=rows)),
        [
            ("A", 6, 0.0625, "+6.3%", "start"),
            ("B", 6, -0.0001, "−0.0%", "end"),
            ("C", 6, 0.0, "+0.0%", "end"),
            ("D", 6, None, None, "end"),
            ("E", 6, 20.0, "+2000.0%", "start"),
        ],
    )


def test_rank_change_requires_consecutive_years(spark, tables):
    values_by_city = {
        "A": {2021: 10, 2022: 20, 2023: 5},
        "B": {2021: 10, 2022: 20, 2024: 15},
    }
    values_by_city[None] = {2022: 1, 2023: 1}
    rows = [
        make_indicator_row(city, f"{y}-04", v)
        for city, series in values_by_city.items()
        for y, v in series.items()
    ]
    assert_same_rows(
        rankings.change_ranking_all_choices(spark, tables(city_indicators=rows)),
        [
            ("income", 2022, "A", 4, 1.0, 1, None),
            ("income", 2022, "B", 4, 1.0, 2, None),
            ("income", 2022, None, 4, None, 3, None),
            ("income", 2023, "A", 4, -0.5, 1, 0),
            ("income", 2023, None, 4, None, 2, -1),
            ("income", 2024, "B", 4, 0.5, 1, None),
        ],
    )


def test_missing_year_does_not_shift_pivot_columns(spark, tables):
    rows = [
        make_indicator_row("A", "2021-03", 1),
        make_indicator_row("A", "2021-03", 2),
        make_indicator_row("A", "2020-04", 9),
    ]
    rows.append(make_indicator_row("A", "2024-03", 4, op_surplus=-1))
    assert_same_rows(
        rankings.indicator_year_pivot(spark, tables(city_indicators=rows)),
        [
            ("A", 3, "income", 2.0, None, None, 4.0),
            ("A", 3, "core_income", None, None, None, None),
            ("A", 3, "op_surplus", None, None, None, -1.0),
        ],
    )


def test_preview_keeps_duplicates_and_sorts_nulls_last(spark, tables):
    values = [(None, 0), ("a", 1), ("B", None), ("B", 2), ("B", 2)]
    data_dir = tables(
        city_indicators=[
            make_indicator_row(city, "2021-01", value) for city, value in values
        ]
    )
    preview_df = rankings.indicator_file_preview(spark, data_dir, 4).select(
        "row_pos", "city", "income"
    )
    assert preview_df.collect() == [
        (1, "B", 2),
        (2, "B", 2),
        (3, "B", None),
        (4, "a", 1),
    ]


def test_ledger_reconciliation_ignores_differences_within_tolerance(spark, tables):
    indicators = [
        make_indicator_row("A", "2024-01", 100.5, core_income=90),
        make_indicator_row("A", "2024-02", 5),
    ]
    incomes = [make_ledger_row(city, "2024-01", TAX, 100e6) for city in ("A", None)]
    data_dir = tables(incomes=incomes, city_indicators=indicators)
    assert_same_rows(
        rankings.indicator_ledger_gaps(spark, data_dir),
        [
            ("A", month("2024-01"), "core_income", 90.0, 100.0, -10.0, "different"),
            ("A", month("2024-01"), "op_surplus", None, 100.0, None, "not_prepared"),
            ("A", month("2024-02"), "income", 5.0, None, None, "not_in_ledgers"),
        ],
    )
