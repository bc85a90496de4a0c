"""Tests that ranks and medians computed across partitions match those from a local sort."""

import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.compare import assert_same_rows
from townledger.operators import ordering

GROUP_SIZES = {"hot": 900, "even": 40, None: 3, "alone": 1}

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def groups() -> dict[str | None, list[tuple[float, int]]]:
    """Return sorted (value, id) pairs for each group, with about half of the values tied."""
    rng = random.Random(0)
    return {
        key: sorted((rng.choice([0.25, rng.random()]), n) for n in range(size))
        for key, size in GROUP_SIZES.items()
    }


@pytest.fixture
def rows(spark, groups):
    records = [(key, *pair) for key, pairs in groups.items() for pair in pairs]
    return ordering.create_local_df(
        spark, records, "key string, value double, id int"
    ).repartition(5)


def test_row_numbers_are_consecutive_across_partitions(rows, groups):
    assert_same_rows(
        ordering.with_row_number(rows, ["value", "id"], within=["key"]),
        [
            (key, *pair, row_number, len(pairs))
            for key, pairs in groups.items()
            for row_number, pair in enumerate(pairs, start=1)
        ],
    )


def test_medians_are_exact(rows, groups):
    assert_same_rows(
        ordering.exact_medians(rows, ["key"], "value", identity=["id"]),
        [
            (key, len(pairs), statistics.median(value for value, _ in pairs))
            for key, pairs in groups.items()
        ],
    )


def test_binned_quantiles_use_nearest_rank(spark):
    records = [(1, value) for value in [None, 1, 2, 2, 2, 3, 4, 5, 6, 7, 100]]
    df = ordering.create_local_df(spark, records, "key int, value int")
    quantiles_df = ordering.binned_quantiles(
        df, ["key"], "value", dict(low=0.1, mid=0.5, top=0.95)
    )
    assert quantiles_df.collect() == [(1, 1, 3, 100)]


def test_preview_numbers_all_rows_when_limit_exceeds_row_count(spark):
    df = ordering.create_local_df(
        spark, [(None,), ("b",), ("a",), ("b",)], "city string"
    )
    preview_df = ordering.preview(df, ["city"], 25)
    assert preview_df.collect() == [(1, "a"), (2, "b"), (3, "b"), (4, None)]


def test_exclusive_prefix_sum_accumulates_across_partitions(spark):
    df = spark.range(3_000).selectExpr(
        "id", "IF(id % 3 = 0, id % 7, NULL) AS key", "id % 5 AS n"
    )
    running_total = F.sum("n").over(Window.partitionBy("key").orderBy("id"))
    expected = df.withColumn("before", running_total - col("n")).collect()
    totals_df = ordering.with_exclusive_prefix_sum(
        df, "n", "before", ["id"], within=["key"]
    )
    assert_same_rows(totals_df, expected)
