"""Tests for the full dashboard refresh, the line chart parameters and the CLI."""

from datetime import date
from pathlib import Path

import pytest

from tests import made_up
from tests.compare import assert_matches_sql, assert_same_rows
from tests.conftest import Stopped
from tests.made_up import TAX, make_indicator_row, make_ledger_row
from townledger import cli
from townledger.errors import InputError
from townledger.plans import dashboard
from townledger.sources.store import Store

OUTPUTS = {
    "revenues": "total_revenues_publish",
    "current_surplus": "current_surplus_publish",
    "overlay": "indicator_calendar_overlay",
    "bridge": "surplus_bridge",
    "ranking": "city_change_ranking",
}


def test_resumed_refresh_writes_only_missing_tables(
    spark, odd_dir, out, stop_at_commit
):
    stop_at_commit(3)
    with pytest.raises(Stopped):
        dashboard.dashboard_refresh(spark, odd_dir, out)
    interrupted_store = Store(spark, out)
    assert len(interrupted_store.tables) == 4

    dashboard.dashboard_refresh(spark, odd_dir, out)
    resumed_store = Store(spark, out)
    assert all(
        resumed_store.paths(table) == interrupted_store.paths(table)
        for table in interrupted_store.tables
    )
    for table, job in OUTPUTS.items():
        assert_matches_sql(resumed_store.read(table), job, odd_dir)


def test_refresh_rebuilds_when_inputs_or_years_change(spark, tables, out):
    data_dir = tables(incomes=[make_ledger_row("A", "2024-03", TAX, 1.0)])

    def refresh_and_count_bars(**years) -> int:
        dashboard.dashboard_refresh(spark, data_dir, out, **years)
        return Store(spark, out).read("bridge").count()

    assert refresh_and_count_bars() == refresh_and_count_bars() == 11
    assert Store(spark, out).commit_number == len(OUTPUTS)
    made_up.append_parquet_file(
        data_dir, "incomes", [make_ledger_row("B", "2024-03", TAX, 1.0)]
    )
    assert refresh_and_count_bars() == 22
    assert refresh_and_count_bars(year=2023) == 0


def test_changed_years_or_indicators_rebuild_only_affected_datasets(
    spark, tables, out, monkeypatch
):
    data_dir = tables(**made_up.make_edge_case_tables(seed=2))
    dashboard.dashboard_refresh(spark, data_dir, out, year=2023)
    monkeypatch.delattr(dashboard.totals, "monthly_reports")
    made_up.append_parquet_file(
        data_dir, "city_indicators", [make_indicator_row("New", "2024-01", 1)]
    )
    dashboard.dashboard_refresh(spark, data_dir, out)
    assert Store(spark, out).commit_number == len(OUTPUTS) + 2
    for table in ("bridge", "ranking"):
        assert_matches_sql(
            spark.read.parquet(f"{out}/{table}.parquet"), OUTPUTS[table], data_dir
        )


def test_selections_reuse_mart_and_use_global_latest_month(spark, tables, out):
    reports = [("A", "2022-03"), ("A", "2023-03"), ("B", "2023-02")]
    data_dir = tables(
        incomes=[make_ledger_row(*report, TAX, 2e6) for report in reports]
    )
    selection = dict(indicator="Current surplus", base_year=2022, year=2023)
    lagging_city_df = dashboard.mart_selection_serve(
        spark, data_dir, out, "B", **selection
    )
    point = (
        "B",
        "line",
        date(2023, 2, 1),
        2,
        "Current surplus",
        2.0,
        None,
        None,
        None,
        True,
    )
    assert lagging_city_df.collect() == [point]
    first_bar = (
        "A",
        "bridge",
        date(2023, 3, 1),
        1,
        "base",
        2.0,
        2.0,
        0.0,
        "Total",
        None,
    )
    for dirs in ((data_dir, out), (out, None)):
        rows = dashboard.mart_selection_serve(spark, *dirs, "A", **selection).collect()
        assert len(rows) == 2 + 11 and first_bar in rows
    assert Store(spark, out).commit_number == 1
    for invalid_selection in ({"indicator": "Profit"}, {"year": 2021}):
        with pytest.raises(InputError):
            dashboard.mart_selection_serve(spark, out, **invalid_selection)


def test_overlay_labels_each_year_at_its_last_point(spark, tables):
    reports = [("A", "2023-12"), ("A", "2024-01"), ("A", "2024-05"), (None, "2024-05")]
    data_dir = tables(
        incomes=[make_ledger_row(*report, TAX, 2e6) for report in reports]
    )
    chart_fields = ("A", "Total revenues", "Total revenues dynamics in A")
    assert_same_rows(
        dashboard.overlay_line_labels(spark, data_dir, indicator="Total revenues"),
        [
            (*chart_fields, "2023", date(2021, 12, 1), 2.0),
            (*chart_fields, "2024", date(2021, 5, 1), 2.0),
        ],
    )


def test_city_selector_and_latest_months_use_only_total_fund(spark, tables):
    reports = [("a", "2021-03"), ("a", "2024-02"), ("a", "2024-02"), (None, "2024-05")]
    data_dir = tables(
        incomes=[make_ledger_row(*report, TAX, None) for report in reports],
        expenses=[
            make_ledger_row("B", "2024-04", 1, 1.0),
            make_ledger_row("B", "2024-09", 1, 1.0, fund_typ="C"),
        ],
    )
    assert_same_rows(
        dashboard.city_selector_list(spark, data_dir),
        [
            ("B", 1, date(2024, 4, 1), date(2024, 4, 1), 1, [2024]),
            ("a", 2, date(2021, 3, 1), date(2024, 2, 1), 2, [2021, 2024]),
        ],
    )
    assert_same_rows(
        dashboard.latest_month_by_city(spark, data_dir),
        [
            ("a", 2021, 3, 3, 0, True),
            ("a", 2024, 2, 5, 3, False),
            ("B", 2024, 4, 5, 1, False),
            (None, 2024, 5, 5, 0, True),
        ],
    )


def test_refresh_validates_years_before_writing(spark, odd_dir, out):
    with pytest.raises(InputError, match="both 2022"):
        dashboard.dashboard_refresh(spark, odd_dir, out, base_year=2022, year=2022)
    assert not Path(out).exists()


def test_overlay_filters_by_city_and_indicator(spark, tables):
    reports = [("A", "2021-03"), ("A", "2024-03"), ("A", "2024-09"), ("B", "2024-10")]
    data_dir = tables(
        incomes=[make_ledger_row(*report, TAX, 2e6) for report in reports]
    )
    points_df = dashboard.indicator_calendar_overlay(
        spark, data_dir, "A", "Current surplus"
    )
    assert_same_rows(
        points_df.select("report_year", "aligned_date", "value", "is_last"),
        [
            (2021, date(2021, 3, 1), 2.0, True),
            (2024, date(2021, 3, 1), 2.0, False),
            (2024, date(2021, 9, 1), 2.0, True),
        ],
    )
    with pytest.raises(InputError, match="unknown indicator"):
        dashboard.indicator_calendar_overlay(spark, data_dir, indicator="Profit")


def test_cli_passes_directories_and_years_to_job(spark, tables, out, capsys):
    data_dir = tables(incomes=[make_ledger_row("A", "2023-03", TAX, 1.0)])
    year_args = ["--base-year", "2022", "--year", "2023"]
    assert (
        cli.main(["dashboard_refresh", data_dir, "--output-dir", out, *year_args]) == 0
    )
    assert Store(spark, out).read("bridge").count() == 11
    assert "current_surplus" in capsys.readouterr().out


def test_cli_publishes_result_of_any_job(spark, odd_dir, out):
    options = ["--output-dir", out, "--years", "2020", "2025", "--show", "0"]
    assert cli.main(["indicator_year_pivot", odd_dir, *options]) == 0
    assert Store(spark, out).read("indicator_year_pivot").columns[-2:] == [
        "y2020",
        "y2025",
    ]


def test_cli_reports_invalid_input_without_traceback(spark, odd_dir, capsys):
    assert cli.main(["city_change_ranking", odd_dir, "--indicator", "profit"]) == 1
    assert "city_change_ranking: unknown indicator 'profit'" in capsys.readouterr().err


def test_cli_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.JOBS)
