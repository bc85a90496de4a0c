"""Tests for the surplus bridge (waterfall chart), using inputs small enough to verify by hand."""

from datetime import timedelta
from itertools import cycle

import pytest

from tests import made_up
from tests.compare import assert_same_rows
from tests.made_up import (
    INTEREST,
    MATERIALS,
    NON_TAX,
    STAFF,
    TAX,
    TRANSFER,
    UNMAPPED_CODE,
    make_ledger_row,
)
from townledger.errors import InputError
from townledger.plans import bridges, dashboard, marts

# Amounts in millions, by code. A reports in both years, B only in 2024, and C lags by a month.
INCOMES = {
    ("A", "2021-03"): {TAX: 10, NON_TAX: 4, TRANSFER: 2},
    ("A", "2021-12"): {TAX: 50},
    ("A", "2024-03"): {TAX: 14, NON_TAX: 5, TRANSFER: 1, UNMAPPED_CODE: 0.25},
    ("B", "2024-03"): {TAX: 5},
    ("C", "2021-03"): {TAX: 7},
    ("C", "2024-02"): {TAX: 6},
}
EXPENSES = {
    ("A", "2021-03"): {STAFF: 5, MATERIALS: 1},
    ("A", "2024-03"): {STAFF: 7, MATERIALS: 1.5, INTEREST: 0.5},
    ("B", "2024-03"): {STAFF: 3},
}


def make_ledger_rows(reports: dict) -> list[dict]:
    return [
        make_ledger_row(*report, code, amount * 1e6)
        for report, amounts in reports.items()
        for code, amount in amounts.items()
    ]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    input_dir = tmp_path_factory.mktemp("bridge")
    return made_up.write_tables(
        input_dir,
        incomes=make_ledger_rows(INCOMES),
        expenses=make_ledger_rows(EXPENSES),
    )


def test_bars_accumulate_from_base_to_current_surplus(spark, data_dir):
    bars_df = bridges.surplus_bridge(spark, data_dir).where(
        "city = 'A' AND report_month = 3"
    )
    assert bars_df.drop("city", "report_month").orderBy("pos").collect() == [
        (1, "base", 10, 10, 0, "Tax revenues", "Total"),
        (2, "Tax revenues", 4, 14, 10, "Non-tax revenues", "Increase"),
        (3, "Non-tax revenues", 1, 15, 14, "Incoming transfers", "Increase"),
        (4, "Incoming transfers", -1, 14, 15, "Staff costs", "Decrease"),
        (5, "Staff costs", -2, 12, 14, "Purchases of materials", "Decrease"),
        (6, "Purchases of materials", -0.5, 11.5, 12, "Other opex", "Decrease"),
        (7, "Other opex", 0, 11.5, 11.5, "Utility payments", "Increase"),
        (8, "Utility payments", 0, 11.5, 11.5, "Outgoing transfers", "Increase"),
        (9, "Outgoing transfers", 0, 11.5, 11.5, "Interest", "Increase"),
        (10, "Interest", -0.5, 11, 11.5, "current", "Decrease"),
        (11, "current", 11.25, 11.25, 0, None, "Total"),
    ]


def test_new_city_populates_only_last_bar_and_lagging_city_is_excluded(spark, data_dir):
    bars_df = (
        bridges.surplus_bridge(spark, data_dir).where("city != 'A'").orderBy("pos")
    )
    expected = [("B", None, None)] * 10 + [("B", 2, 2)]
    assert bars_df.select("city", "value", "accu").collect() == expected


def test_allows_base_year_after_selected_year(spark, data_dir):
    bars_df = bridges.surplus_bridge(spark, data_dir, base_year=2024, year=2021)
    totals_df = bars_df.where("direction = 'Total'").select(
        "city", "report_month", "bar", "value"
    )
    assert_same_rows(totals_df, [("A", 12, "base", None), ("A", 12, "current", 50.0)])


def test_bridge_is_empty_for_year_without_reports(spark, data_dir):
    assert bridges.surplus_bridge(spark, data_dir, year=2023).isEmpty()
    assert bridges.national_surplus_bridge(spark, data_dir, year=2023).isEmpty()


@pytest.mark.parametrize("year", [2021, "2024", 0])
def test_rejects_equal_or_invalid_years(spark, data_dir, year):
    with pytest.raises(InputError):
        bridges.surplus_bridge(spark, data_dir, base_year=2021, year=year)


def test_builds_labels_for_selected_city(spark, data_dir):
    bars_by_pos = {
        row.pos: row
        for row in bridges.city_bridge_labels(spark, data_dir, "A").collect()
    }
    assert bars_by_pos[1].label == "Current surplus \n3m 2021"
    assert (
        bars_by_pos[6].tooltip
        == "Purchases of materials\nProfit: −1\nRunning Total: 12"
    )
    assert [bars_by_pos[pos].label_side for pos in (6, 7)] == ["below", "above"]
    assert bridges.city_bridge_labels(spark, data_dir, "C").isEmpty()


def test_reconciliation_residual_equals_unclassified_amount(spark, data_dir):
    result_df = bridges.bridge_reconciliation(spark, data_dir)
    assert result_df.collect() == [("A", 10, 11.25, 1, 0.25, False)]


def test_national_bridge_separates_cities_that_entered_or_left(spark, data_dir):
    totals_df = (
        bridges.national_surplus_bridge(spark, data_dir).groupBy("kind").sum("value")
    )
    assert dict(totals_df.collect()) == dict(
        base=17, left=-7, category=1.25, entered=2, current=13.25
    )


def test_preview_returns_first_bars_ordered_by_city(spark, data_dir):
    preview_df = bridges.bridge_table_preview(spark, data_dir, rows=12).select(
        "row_pos", "city", "pos"
    )
    assert preview_df.collect() == [
        *((pos, "A", pos) for pos in range(1, 12)),
        (12, "B", 1),
    ]


def test_chart_marks_include_bar_bounds_colour_and_labels(spark, data_dir):
    marks_df = bridges.bridge_chart_marks(spark, data_dir).where("pos = 5")
    tooltip = "Staff costs\nProfit: −2\nRunning Total: 12"
    assert_same_rows(
        marks_df,
        [
            ("A", 5, 14.0, 12.0, "Decrease", "Staff costs", tooltip, "−2.0", "below"),
            ("B", 5, 0.0, None, "Decrease", "Staff costs", None, None, None),
        ],
    )


def test_all_year_pairs_use_report_month_of_selected_year(spark, data_dir):
    bars_df = bridges.surplus_bridge_all_year_pairs(spark, data_dir)
    assert bars_df.count() == 3 * 2 * 11
    assert_same_rows(
        bars_df.where("city = 'A' AND pos = 2"),
        [
            (2021, 2024, "A", 3, 2, "Tax revenues", 4.0, 14.0),
            (2022, 2024, "A", 3, 2, "Tax revenues", None, None),
            (2023, 2024, "A", 3, 2, "Tax revenues", None, None),
        ],
    )


def test_detailed_bridge_ends_at_current_surplus(spark, data_dir):
    assert bridges.surplus_bridge_detailed(spark, data_dir).orderBy(
        "pos"
    ).collect() == [
        ("A", "INC", "Levies", 1, 10, 14, 4, 14),
        ("A", "INC", "Fees, fines (own)", 2, 4, 5, 1, 15),
        ("A", "INC", "Grants", 3, 2, 1, -1, 14),
        ("A", "INC", None, 4, 0, 0.25, 0.25, 14.25),
        ("A", "EXP", "Wages & goods", 5, -6, -8.5, -2.5, 11.75),
        ("A", "EXP", "Grants", 6, 0, -0.5, -0.5, 11.25),
    ]


def test_top_codes_break_ties_by_ledger_and_code(spark, data_dir):
    assert bridges.surplus_change_top_codes(spark, data_dir).orderBy(
        "rank_pos"
    ).collect() == [
        ("A", 1, "INC", TAX, "Tax revenues", 4),
        ("A", 2, "EXP", STAFF, "Staff costs", -2),
        ("A", 3, "INC", NON_TAX, "Non-tax revenues", 1),
        ("A", 4, "INC", TRANSFER, "Incoming transfers", -1),
        ("A", 5, "EXP", MATERIALS, "Purchases of materials", -0.5),
    ]


def test_charts_from_mart_match_charts_from_source_tables(spark, data_dir, out):
    marts.budget_mart_build(spark, data_dir, out)
    for job in (bridges.city_bridge_labels, dashboard.indicator_calendar_overlay):
        chart_df = job(spark, out, "A")
        assert_same_rows(chart_df, job(spark, data_dir, "A").collect())
        assert all(out in file for file in chart_df.inputFiles())


@pytest.mark.parametrize(
    "job",
    [
        bridges.surplus_bridge,
        bridges.national_surplus_bridge,
        bridges.surplus_bridge_detailed,
        dashboard.mart_selection_serve,
    ],
)
def test_ignores_day_of_month_in_report_period(spark, data_dir, tables, job):
    def make_shifted_rows(reports: dict) -> list[dict]:
        rows = make_ledger_rows(reports)
        for row, offset_days in zip(rows, cycle([1, 9, 1])):
            next_month = (row["rep_period"] + timedelta(31)).replace(day=1)
            row["rep_period"] = next_month - timedelta(offset_days)
        return rows

    shifted_dir = tables(
        incomes=make_shifted_rows(INCOMES), expenses=make_shifted_rows(EXPENSES)
    )
    assert_same_rows(job(spark, shifted_dir), job(spark, data_dir).collect())
