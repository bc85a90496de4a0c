"""Distributed ranking and quantiles for groups that are too large for a single task."""

from collections import Counter
from collections.abc import Mapping, Sequence
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    isnotnull,
    lit,
    make_date,
    posexplode,
    row_number,
    spark_partition_id,
    struct,
    year,
)
from pyspark.sql.types import StructType

from townledger.functions import ColumnOrName, array_from_exprs
from townledger.operators.joins import join_on
from townledger.workspace import checkpoint, written


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small local DataFrame that Spark can size and broadcast without a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(columns), schema)


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[ColumnOrName],
    order: Sequence[ColumnOrName],
    n: int = 1,
) -> DataFrame:
    """Return the top ``n`` rows per key, numbered in ``rank_pos``.

    Spark applies the limit map-side before the shuffle, so hot keys stay cheap.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank_pos", rank).where(f"rank_pos <= {n:d}")


def filter_latest_month_per_year(rows: DataFrame, key: str) -> DataFrame:
    """Keep the rows from the latest month per key and year, and add ``report_year``."""
    year_window = Window.partitionBy(key, "report_year").orderBy(desc("rep_period"))
    return (
        rows.withColumn("report_year", year("rep_period"))
        .withColumn("_recency", F.rank().over(year_window))
        .where("_recency = 1")
        .drop("_recency")
    )


def monthly_maxima(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return the maximum non-null value per key and ``rep_period``, with its ``report_year``.

    Each key's year is pivoted into one row of twelve values before the shuffle and exploded after
    it, so downstream windows or aggregations by key and year need no additional shuffle.
    """
    maxima = array_from_exprs(
        f"max({value}) FILTER (WHERE _month = {month})" for month in range(1, 13)
    )
    period = make_date("report_year", col("_index") + 1, lit(1))
    return (
        rows.where(isnotnull(value))
        .withColumns(
            {"report_year": year("rep_period"), "_month": F.month("rep_period")}
        )
        .groupBy(*keys, "report_year")
        .agg(maxima.alias("_months"))
        .select(*keys, "report_year", posexplode("_months").alias("_index", value))
        .where(isnotnull(value))
        .select(*keys, "report_year", period.alias("rep_period"), value)
    )


def preview(rows: DataFrame, order: Sequence[str], n: int) -> DataFrame:
    """Return the first ``n`` rows by ``order`` (ascending, nulls last), numbered in ``row_pos``."""
    sort_cols = [asc_nulls_last(column) for column in order]
    # The limit runs first and is applied in every task, so the window sees at most ``n`` rows.
    position = row_number().over(Window.orderBy(*sort_cols))
    return rows.orderBy(*sort_cols).limit(n).select(position.alias("row_pos"), "*")


def with_row_number(
    rows: DataFrame, order: Sequence[ColumnOrName], within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number (``position``) and ``group_size`` for a few large groups.

    A window would send each group to a single task. Instead, rows are range-partitioned and
    numbered locally, and only per-partition group stats are collected: at most one row per
    partition plus one per group. The sorted rows are checkpointed so that task retries cannot
    change the partition boundaries. ``order`` must break all ties for a deterministic result.
    """
    sorted_rows = checkpoint(
        rows.orderBy(*within, *order).selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _row",
        )
    )
    partition_keys = [*within, "_slice"]
    partition_stats = sorted_rows.groupBy(*partition_keys).agg(
        F.min("_row").alias("_first"), count("*").alias("_length")
    )
    group_sizes, offset_rows = Counter(), []
    for *group, partition_id, first_row_id, row_count in sorted(
        partition_stats.collect(), key=itemgetter("_first")
    ):
        offset_rows.append(
            (tuple(group), partition_id, group_sizes[tuple(group)] + 1 - first_row_id)
        )
        group_sizes[tuple(group)] += row_count
    offsets = create_local_df(
        rows.sparkSession,
        [
            (*group, partition_id, offset, group_sizes[group])
            for group, partition_id, offset in offset_rows
        ],
        partition_stats.toDF(*partition_keys, "_offset", "group_size").schema,
    )
    return join_on(sorted_rows, broadcast(offsets), partition_keys).selectExpr(
        *rows.columns, "_row + _offset AS position", "group_size"
    )


def with_exclusive_prefix_sum(
    rows: DataFrame,
    value: str,
    output_col: str,
    order: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``, the sum of ``value`` over the preceding rows in each group.

    Rows are range-partitioned and materialized to fix the partition boundaries, then summed within
    each partition. Only a partition's first group can start in an earlier partition, so the
    broadcast offsets have at most one row per partition.
    """
    sorted_rows = written(
        rows.orderBy(*within, *order).withColumn("_slice", spark_partition_id())
    )
    partition_keys = [*within, "_slice"]
    preceding_partitions = (
        Window.partitionBy(*within)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        sorted_rows.groupBy(*partition_keys)
        .agg(F.sum(value).alias("_sum"))
        .select(
            *partition_keys, F.sum("_sum").over(preceding_partitions).alias("_carried")
        )
        .where(isnotnull("_carried"))
        .select(struct(*partition_keys).alias("_piece"), "_carried")
    )
    cumulative_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = (
        coalesce("_carried", lit(0)) + F.sum(value).over(cumulative_window) - col(value)
    )
    joined = sorted_rows.join(
        broadcast(offsets), struct(*partition_keys) == col("_piece"), "left"
    )
    return joined.select(*rows.columns, prefix_sum.alias(output_col))


def exact_medians(
    rows: DataFrame, keys: Sequence[str], value: str, identity: Sequence[str]
) -> DataFrame:
    """Compute the exact ``median`` and ``group_size`` for a few large groups of non-null values.

    The ``identity`` columns identify rows and are hashed into a salt, so the sort can split equal
    values across partitions.
    """
    salted_values = rows.select(*keys, value, F.hash(*identity).alias("_salt"))
    return (
        with_row_number(salted_values, [value, "_salt"], within=keys)
        .where("abs(2 * position - group_size - 1) <= 1")
        .groupBy(*keys, "group_size")
        .agg(avg(value).alias("median"))
    )


def binned_quantiles(
    rows: DataFrame, keys: Sequence[str], value: str, probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute quantiles of integers in a bounded range, such as logarithms scaled by 1000.

    Uses a histogram rather than a sketch, so results are deterministic across runs and clusters.
    """
    group_window = Window.partitionBy(*keys)
    cdf = F.sum("count").over(group_window.orderBy(value)) / F.sum("count").over(
        group_window
    )
    quantiles = [
        expr(f"min({value}) FILTER (WHERE reached >= {probability}) AS {name}")
        for name, probability in probabilities.items()
    ]
    histogram = rows.where(f"{value} IS NOT NULL").groupBy(*keys, value).count()
    return histogram.withColumn("reached", cdf).groupBy(*keys).agg(*quantiles)
