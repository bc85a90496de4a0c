"""Tests for the month close: row version precedence and what direct readers see mid-publish."""

import pytest

from tests.compare import assert_matches_sql, assert_same_rows
from tests.conftest import Stopped
from tests.made_up import (
    NON_TAX,
    TAX,
    TRANSFER,
    export,
    make_ledger_row,
    month,
    make_revision_row,
)
from townledger.plans import corrections, rankings
from townledger.sources.folders import Folder
from townledger.sources.store import Store


def test_export_supersedes_report_and_revisions_up_to_its_received_at(
    spark, tables, out
):
    # The malformed line is synthetic test data.
    lines = [
        "09.2024,T,01A,5,3000000",
        "10.2024,T,01A,35,4000000",
        "09.2024,C,01D,5,1",
        "broken",
    ]
    data_dir = tables(
        incomes=[make_ledger_row(city, "2024-09", TAX, 1e6) for city in "ABCD"],
        city_codes=[("A", "01A")],
        report_files=[export(1, "2024-11-01", *lines)],
        income_revisions=[
            make_revision_row(1, "2024-11-01", "A", "2024-09", TAX, 9e6),
            make_revision_row(2, "2024-11-02", "A", "2024-09", NON_TAX, 2e6),
            make_revision_row(3, "2024-10-01", "B", "2024-09", TAX, 1e6),
            make_revision_row(
                4, "2024-10-01", "C", "2024-09", TAX, None, withdrawn=True
            ),
        ],
    )
    assert_same_rows(
        corrections.month_close_publish(spark, data_dir, out),
        [
            ("A", month("2024-09"), 5.0, 5.0, 5.0, "restated"),
            ("A", month("2024-10"), 4.0, 0.0, 4.0, "new"),
            ("B", month("2024-09"), 1.0, 1.0, 1.0, "unchanged"),
        ],
    )
    quarantine_df = Store(spark, out).read("quarantine")
    assert quarantine_df.collect() == [(1, 5, "INCOMES", "shape", "broken")]
    assert spark.read.csv(out, header=True, recursiveFileLookup=True).count() == 3
    for path in (out, f"{out}/city_indicators.csv"):
        ranking_df = rankings.city_change_ranking(spark, path).select(
            "city", "current_value"
        )
        assert_same_rows(ranking_df, [("A", 4.0), ("B", 1.0)])


def test_export_amounts_sum_exactly_and_null_propagates_to_category(spark, tables):
    amounts = [(TAX, "0.004")] * 1_000 + [
        (NON_TAX, "1" + "0" * 27),
        (TRANSFER, "-" + "9" * 27),
    ]
    amounts += [(999, "7"), (999, "NA")]
    report_file = export(
        1, "2024-11-01", *(f"10.2024,T,77,{code},{amount}" for code, amount in amounts)
    )
    release_df = corrections.month_close_publish(
        spark, tables(report_files=[report_file])
    )
    assert release_df.collect() == [(None, month("2024-10"), 5e-6, 1e21, 5e-6, "new")]


def test_published_csv_holds_single_release_across_failures_and_retries(
    spark, tables, out, stop_at_commit, monkeypatch
):
    def read_published_rows() -> list[tuple]:
        return spark.read.csv(f"{out}/city_indicators.csv", header=True).collect()

    data_dir = tables(
        incomes=[make_ledger_row("A", "2024-09", TAX, 1e6)],
        income_revisions=[make_revision_row(1, "2024-11-01", "A", "2024-09", TAX, 2e6)],
    )
    stop_at_commit(2)
    with pytest.raises(Stopped):
        corrections.month_close_publish(spark, data_dir, out)
    assert read_published_rows() == [("A", "2024-09-01", "1.0", "1.0", "1.0")]

    def fail_on_csv_move(folder, name, target, original_move=Folder.move):
        if target.endswith(".csv"):
            raise Stopped
        original_move(folder, name, target)

    monkeypatch.setattr(Folder, "move", fail_on_csv_move)
    with pytest.raises(Stopped):
        corrections.month_close_publish(spark, data_dir, out)
    monkeypatch.undo()
    for _ in range(2):
        release_df = corrections.month_close_publish(spark, data_dir, out)
        assert release_df.collect() == [("A", month("2024-09"), 2, 2, 2, "restated")]
        assert read_published_rows() == [("A", "2024-09-01", "2.0", "2.0", "2.0")]
        assert Store(spark, out).commit_number == 2


def test_month_close_matches_reference_sql_without_broadcast_joins(
    spark, odd_dir, as_if_large
):
    release_df = corrections.month_close_publish(spark, odd_dir)
    assert_matches_sql(release_df, "month_close_publish", odd_dir)


def test_ranking_reads_edge_case_city_names_from_published_csv(spark, tables, out):
    cities = [None, "", "NA", ' a, "b"\nc']
    data_dir = tables(
        incomes=[make_ledger_row(city, "2024-09", TAX, 1.0) for city in cities]
    )
    corrections.month_close_publish(spark, data_dir, out)
    ranking_df = rankings.city_change_ranking(spark, f"{out}/city_indicators.csv")
    assert_same_rows(ranking_df.select("city"), zip(cities))
