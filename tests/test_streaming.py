"""Check that streams match batch results regardless of arrival order, batching or restarts."""

import random
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests import made_up
from tests.compare import assert_matches_sql, assert_same_rows
from tests.conftest import Stopped
from tests.made_up import (
    TAX,
    export,
    make_indicator_row,
    make_ledger_row,
    month,
    make_revision_row,
)
from townledger.cli import JOBS
from townledger.sources.store import Transaction, Store
from townledger.streaming import jobs

STREAM_INPUTS = {
    "stream_category_totals": ("incomes", "expenses"),
    "stream_latest_income_lines": ("income_revisions",),
    "stream_daily_revisions": ("income_revisions",),
    "stream_report_pairing": ("report_files",),
    "stream_report_files": ("report_files",),
    "stream_city_change": ("city_indicators",),
}


@pytest.mark.parametrize("job", STREAM_INPUTS)
def test_stream_is_exactly_once_with_failures_before_and_after_commit(
    spark, tables, out, monkeypatch, job
):
    edge_cases = made_up.make_edge_case_tables(seed=4)
    rng = random.Random(0)
    feeds = {
        name: rng.sample(edge_cases[name], len(edge_cases[name]))
        for name in STREAM_INPUTS[job]
    }
    data_dir = tables(**edge_cases | {name: rows[::3] for name, rows in feeds.items()})
    JOBS[job](spark, data_dir, out)
    for name, rows in feeds.items():
        made_up.append_parquet_file(data_dir, name, rows[1::3])
        made_up.append_parquet_file(data_dir, name, rows[2::3])

    original_commit = Transaction.commit

    def fail_before_commit(txn):
        raise Stopped

    def fail_after_commit(txn):
        original_commit(txn)
        raise Stopped

    for failing_commit in (fail_before_commit, fail_after_commit):
        monkeypatch.setattr(Transaction, "commit", failing_commit)
        with pytest.raises(StreamingQueryException, match="Stopped"):
            JOBS[job](spark, data_dir, out, files_per_batch=1)
    monkeypatch.undo()
    assert_matches_sql(
        JOBS[job](spark, data_dir, out, files_per_batch=1), job, data_dir
    )


def test_stream_tolerates_malformed_files_and_deduplicates_redeliveries(
    spark, tables, out
):
    # The malformed exports are synthetic test data.
    partial_export = export(
        1, "2024-10-01", "09.2024,T,01,5,1.25", "9.2024,T,01,5,1.00"
    )
    overflow_export = export(2, "2024-10-01", f"09.2024,T,01,5,{'9' * 400}")
    data_dir = tables(
        report_files=[partial_export, overflow_export], city_codes=[("A", "01")]
    )
    made_up.append_parquet_file(
        data_dir, "report_files", [partial_export, partial_export | {"file_id": 3}]
    )
    made_up.append_parquet_file(
        data_dir, "report_files", [partial_export, export(4, "2024-10-02", body=None)]
    )
    log_df = jobs.stream_report_files(spark, data_dir, out, files_per_batch=1)
    statuses = dict(log_df.select("file_id", "status").collect())
    assert statuses == {1: "partial", 2: "clean", 3: "partial", 4: "empty"}
    store = Store(spark, out)
    loaded_df = store.read("incomes").select("file_id", "city")
    assert sorted(loaded_df.collect()) == [(1, "A"), (2, "A"), (3, "A")]
    assert sorted(row.file_id for row in store.read("quarantine").collect()) == [1, 3]


@pytest.mark.parametrize("job", ["stream_report_files", "stream_daily_revisions"])
def test_stream_starts_with_empty_source_directory(spark, tmp_path, job):
    made_up.append_parquet_file(tmp_path, "variable_types", made_up.VARIABLE_TYPE_ROWS)
    for name in STREAM_INPUTS[job]:
        (tmp_path / f"{name}.parquet").mkdir()
    assert JOBS[job](spark, str(tmp_path)).isEmpty()


def test_directory_count_and_commit_size_stay_small_over_many_batches(
    spark, tables, out
):
    data_dir = tables()
    for revision_id in range(50):
        revision = make_revision_row(
            revision_id, "2024-10-01", "A", f"2024-0{1 + revision_id % 3}", TAX, 1.0
        )
        made_up.append_parquet_file(data_dir, "income_revisions", [revision])
    latest_df = jobs.stream_latest_income_lines(
        spark, data_dir, out, files_per_batch=1, keep_commits=2
    )
    assert_matches_sql(latest_df, "stream_latest_income_lines", data_dir)
    log_paths = Store(spark, out).paths("latest_income_lines_log")
    assert len(log_paths) == 6 + 2 and spark.read.parquet(*log_paths).count() == 50
    assert len(list(Path(out, "_data").iterdir())) <= len(log_paths) + 3 + 1
    commit_files = list(Path(out, "_commits").glob("*.json"))
    assert len(commit_files) == 2 and all(
        file.stat().st_size < 4_000 for file in commit_files
    )


def test_micro_batch_rewrites_only_affected_city_bucket(spark, tables, out):
    data_dir = tables(
        city_indicators=[
            make_indicator_row(city, "2024-02", core_income=3) for city in "ABCDEF"
        ]
    )
    jobs.stream_city_change(spark, data_dir, out)
    old_paths = set(Store(spark, out).paths("core_income_since_2021"))
    made_up.append_parquet_file(
        data_dir, "city_indicators", [make_indicator_row("A", "2021-02", core_income=2)]
    )
    changes_df = (
        jobs.stream_city_change(spark, data_dir, out)
        .where("city < 'C'")
        .drop("rep_period")
    )
    assert_same_rows(changes_df, [("A", 2.0, 3.0, 0.5), ("B", None, 3.0, None)])
    assert (
        len(old_paths - set(Store(spark, out).paths("core_income_since_2021")))
        == 1
        < len(old_paths)
    )


def test_revisions_are_deduplicated_and_counted_by_received_date(spark, tables):
    revisions = [
        *[
            make_revision_row(
                3, "2024-01-01", None, "2023-12", TAX, None, withdrawn=True
            )
        ]
        * 2,
        make_revision_row(2, "2024-01-01", None, "2023-12", TAX, 2.0),
        make_revision_row(9, "2023-12-31T23:59:59.999999", None, "2023-12", TAX, 1.0),
    ]
    data_dir = tables(income_revisions=revisions)
    december = month("2023-12")
    assert_same_rows(
        jobs.stream_daily_revisions(spark, data_dir).drop("city"),
        [
            (date(2023, 12, 31), 1, 0, 0, december),
            (date(2024, 1, 1), 2, 1, 2, december),
        ],
    )
    latest_df = jobs.stream_latest_income_lines(spark, data_dir)
    assert latest_df.collect() == [
        ("01None", december, "T", TAX, 3, None, True, None, 3)
    ]


def test_report_pairing_completes_month_with_first_file_of_each_type(spark, tables):
    files = [export(5, "2024-11-03"), export(4, "2024-11-03"), export(1, "2024-11-09")]
    for file_id, sender in [(6, "A"), (7, "B"), (8, None)]:
        files.append(
            export(file_id, "2024-11-02", budget_item="EXPENSES", sender=sender)
        )
    assert_same_rows(
        jobs.stream_report_pairing(spark, tables(report_files=files)).drop(
            "rep_period"
        ),
        [
            ("A", 4, 6, datetime(2024, 11, 3), "complete"),
            ("B", None, 7, None, "awaiting_incomes"),
        ],
    )


def test_null_amount_propagates_to_total_across_batches(spark, tables):
    data_dir = tables(
        incomes=[
            make_ledger_row("A", "2024-03", TAX, None),
            make_ledger_row("B", "2024-03", TAX, 1e6),
        ]
    )
    made_up.append_parquet_file(
        data_dir,
        "incomes",
        [make_ledger_row(city, "2024-03", TAX, 2e6) for city in "AB"],
    )
    totals_df = jobs.stream_category_totals(spark, data_dir, files_per_batch=1)
    assert_same_rows(
        totals_df.select("city", "value", "row_count"), [("A", None, 2), ("B", 3.0, 2)]
    )
