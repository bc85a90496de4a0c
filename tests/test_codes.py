"""Tests for the line code and lookup jobs, using inputs small enough to verify by hand."""

from tests.compare import assert_same_rows
from tests.made_up import make_ledger_row, month
from townledger.plans import codes

MARCH = "2024-03"


def test_taxonomy_intervals_report_overlaps_gaps_and_usage(spark, tables):
    rows = [
        make_ledger_row("A", MARCH, code, 1.0, fund_typ="C")
        for code in (7, 7, 8, 27, 46, 0, None)
    ]
    intervals_df = codes.taxonomy_intervals(spark, tables(incomes=rows))
    assert_same_rows(
        intervals_df.where("taxonomy = 'l2' AND categ = 'INC'").drop(
            "taxonomy", "categ"
        ),
        [
            (-3, "Never used", 1, "ok", 0),
            (7, "Levies", 1, "ok", 2),
            (26, "Fees, fines (own)", 8, "overlap", 1),
            (45, "Grants", 27, "gap", 1),
        ],
    )


def test_crosswalk_splits_coarse_category_into_detailed_categories(spark, tables):
    amounts = [(6, 1e6), (7, 2e6), (7, None), (8, 1e6), (None, 0.0)]
    data_dir = tables(
        incomes=[
            make_ledger_row("A", MARCH, *code_and_amount) for code_and_amount in amounts
        ]
    )
    assert_same_rows(
        codes.taxonomy_crosswalk(spark, data_dir).drop("rep_period", "categ"),
        [
            ("Tax revenues", "Levies", 2, 3.0, 0.75),
            ("Tax revenues", "Fees, fines (own)", 1, 1.0, 0.25),
            (None, None, 0, 0.0, None),
        ],
    )


def test_reports_reason_for_each_unclassified_code(spark, tables):
    rows = [make_ledger_row(city, MARCH, 181, 1e6) for city in ("A", "A", None)]
    rows += [make_ledger_row("A", MARCH, code, None) for code in (180, 0, None)]
    assert_same_rows(
        codes.unclassified_codes(spark, tables(expenses=rows)).drop(
            "categ", "rep_period"
        ),
        [
            (181, "above_last_break", 3, 1, 3.0),
            (0, "not_positive", 1, 1, 0.0),
            (None, "null_code", 1, 1, 0.0),
        ],
    )


def test_catalog_picks_most_frequent_name_from_latest_month_with_a_name(spark, tables):
    names = [("2024-01", "old")] * 3 + [
        ("2024-02", name) for name in (" z  z", "z z", "a")
    ]
    rows = [
        make_ledger_row("A", period, 1, 1.0, name_inc=name)
        for period, name in [*names, (MARCH, " ")]
    ]
    rows += [make_ledger_row("A", MARCH, 2, 1.0, name_inc=name) for name in "aB"] + [
        make_ledger_row("A", MARCH, 3, 1.0)
    ]
    assert_same_rows(
        codes.code_name_catalog(spark, tables(incomes=rows)).drop("categ"),
        [
            (1, "z z", 3, month("2024-01"), month(MARCH)),
            (2, "B", 2, month(MARCH), month(MARCH)),
            (3, None, 0, month(MARCH), month(MARCH)),
        ],
    )
