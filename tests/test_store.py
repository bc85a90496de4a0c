"""Tests for atomic table commits and for keeping intermediate results on shared storage."""

from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import assert_true, col

from tests.compare import assert_same_rows
from townledger import workspace
from townledger.errors import CommitConflict, InputError
from townledger.operators.ordering import create_local_df
from townledger.sources.store import Transaction, Store

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))


def make_monthly_df(spark, *rows):
    return create_local_df(spark, rows, "rep_period date, value int")


def test_transaction_writes_are_invisible_until_commit(spark, out):
    txn = Transaction(Store(spark, out))
    txn.replace("a", spark.range(1))
    txn.replace("b", spark.range(2))
    assert Store(spark, out).tables == []
    txn.commit(note={"year": 2024})
    assert Store(spark, out).tables == ["a", "b"]
    assert Store(spark, out).note("b") == {"year": 2024}


def test_failed_write_preserves_previous_version(spark, out):
    Store(spark, out).publish("a", spark.range(3))
    failing_df = spark.range(100, numPartitions=4).where(
        assert_true(col("id") < 90).isNull()
    )
    with pytest.raises(Exception, match="is not true"):
        Store(spark, out).publish("a", failing_df)
    assert Store(spark, out).read("a").count() == 3


def test_reader_keeps_snapshot_when_table_is_replaced(spark, out):
    store = Store(spark, out)
    old_df = store.publish("a", spark.range(3))
    old_paths = store.paths("a")
    assert store.publish("a", spark.range(5)).count() == 5
    assert old_df.count() == 3
    [old_copy_path] = set(store.superseded()) - set(old_paths)
    assert (
        len(store.superseded()) == 2 and spark.read.parquet(old_copy_path).count() == 3
    )


def test_direct_parquet_read_returns_only_latest_version(spark, out):
    for row_count in (3, 5):
        Store(spark, out).publish("a", spark.range(row_count))
    assert spark.read.parquet(f"{out}/a.parquet").count() == 5
    assert spark.read.parquet(out, recursiveFileLookup=True).count() == 5


def test_publish_does_not_overwrite_unmanaged_data(spark, out):
    spark.range(3).write.parquet(f"{out}/a.parquet")
    with pytest.raises(InputError, match="was not published here"):
        Store(spark, out).publish("a", spark.range(5))
    assert spark.read.parquet(f"{out}/a.parquet").count() == 3


def test_retention_deletes_only_files_written_and_superseded_by_same_store(spark, out):
    def write_partitions(store: Store, *periods: date) -> list[str]:
        txn = Transaction(store)
        df = make_monthly_df(spark, *((period, 1) for period in periods))
        txn.replace_parts("a", df, list(map(str, periods)))
        txn.commit()
        return store.paths("a")[-len(periods) :]

    previous_run_paths = write_partitions(Store(spark, out), JANUARY)
    store = Store(spark, out, keep_commits=2)
    written_paths = [
        *write_partitions(store, JANUARY, FEBRUARY),
        *write_partitions(store, JANUARY),
        *write_partitions(store, JANUARY),
    ]
    assert [Path(path).exists() for path in previous_run_paths + written_paths] == [
        True,
        False,
        *[True] * 3,
    ]


def test_concurrent_writer_raises_commit_conflict(spark, out):
    first_writer = Store(spark, out)
    second_writer = Store(spark, out)
    first_writer.publish("a", spark.range(1))
    with pytest.raises(CommitConflict):
        second_writer.publish("a", spark.range(2))
    assert Store(spark, out).read("a").count() == 1


def test_partition_overwrite_preserves_other_partition_files(spark, out):
    store = Store(spark, out)
    txn = Transaction(store)
    txn.replace_parts(
        "a", make_monthly_df(spark, (JANUARY, 1), (FEBRUARY, 2), (MARCH, 3))
    )
    txn.commit()
    january_path, *other_paths = store.paths("a")
    txn = Transaction(store)
    txn.replace_parts(
        "a", make_monthly_df(spark, (MARCH, 30)), ["2024-02-01", "2024-03-01"]
    )
    txn.commit()
    assert_same_rows(store.read("a"), [(JANUARY, 1), (MARCH, 30)])
    assert_same_rows(store.read("a", ["2024-03-01"]), [(MARCH, 30)])
    assert january_path in store.paths("a")
    assert store.superseded() == other_paths


def test_partition_overwrite_rejects_rows_outside_target_partitions(spark, out):
    with pytest.raises(ValueError, match="outside the months"):
        Transaction(Store(spark, out)).replace_parts(
            "a", make_monthly_df(spark, (MARCH, 3)), ["2024-01-01"]
        )


def test_reading_partitions_of_unpartitioned_table_raises(spark, out):
    Store(spark, out).publish("a", make_monthly_df(spark, (MARCH, 3)))
    with pytest.raises(ValueError, match="not stored by month"):
        Store(spark, out).read("a", ["2024-03-01"])


def test_routing_does_not_drop_rows(spark, out):
    df = create_local_df(spark, [("a", 1), ("b: c=d", 2)], "target string, value int")
    txn = Transaction(Store(spark, out))
    with pytest.raises(ValueError, match="unknown tables"):
        txn.route(df, {"a": ["value"]})
    table_names = ["a", "b: c=d", "unused"]
    txn.route(df, dict.fromkeys(table_names, ["value"]))
    assert [txn.written(name).collect() for name in table_names] == [[(1,)], [(2,)], []]


def test_compaction_merges_appends_but_keeps_partitions_separate(spark, out):
    store = Store(spark, out)
    for period in (JANUARY, FEBRUARY):
        txn = Transaction(store)
        txn.append("log", make_monthly_df(spark, (period, 1)))
        txn.replace_parts(
            "by_month", make_monthly_df(spark, (period, 1)), [str(period)]
        )
        txn.commit()
    for table, expected_dir_count in {"log": 1, "by_month": 2}.items():
        store.compact(table, fan_in=2)
        assert len(store.paths(table)) == expected_dir_count
        assert_same_rows(store.read(table), [(JANUARY, 1), (FEBRUARY, 1)])


def test_published_csv_has_header_and_round_trips(spark, out):
    rows = [
        (city, JANUARY, 0.1 + 0.2)
        for city in (None, "", "NA", " a ", 'b,"c"\nd', "e\\")
    ]
    df = create_local_df(
        spark, rows, "city string, rep_period date, income double"
    ).coalesce(1)
    store = Store(spark, out)
    assert store.publish("a", df, "csv").collect() == rows
    [csv_path] = Path(store.paths("a")[0]).glob("*.csv")
    assert csv_path.read_text().startswith("city,rep_period,income\n,2024-01-01,")


def test_store_defaults_to_shared_directory(spark):
    assert Store(spark).root.root.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_run_concurrently_raises_after_all_actions_finish(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        workspace.run_concurrently(
            spark, [lambda: 1, lambda: 1 / 0, lambda: completed.append(True)]
        )
    assert completed


def test_cluster_requires_shared_directory():
    session = Mock(**{"conf.get.return_value": None})
    session.sparkContext = Mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(session)
