"""Incremental aggregations over the revision feed.

Each aggregation is a pair of functions: one maps a revision to a partial aggregate, and the other
merges partial aggregates. Merging is associative and commutative. Callers must ensure that each
revision is processed exactly once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, year

from townledger.operators.revisions import LINE_KEYS, REVISION_ORDER

_DAILY_COUNT_COLUMNS = ("revision_count", "withdrawn_count", "closed_year_count")


def as_line_states(revisions: DataFrame) -> DataFrame:
    """Map each revision to a partial line state with a revision count of 1."""
    return revisions.withColumn("revision_count", lit(1))


def combine_line_states(states: DataFrame) -> DataFrame:
    """Merge states into each line's latest revision, even if withdrawn, and its revision count."""
    latest_revision = F.max(struct(*REVISION_ORDER, "city", "withdrawn", "fakt_amt"))
    return (
        states.groupBy(*LINE_KEYS)
        .agg(
            latest_revision.alias("winner"),
            F.sum("revision_count").alias("revision_count"),
        )
        .select(*LINE_KEYS, "winner.*", "revision_count")
    )


def as_daily_counts(revisions: DataFrame) -> DataFrame:
    """Map each revision to partial counts for its city and received date."""
    return revisions.select(
        "revision_id",
        "city",
        col("received_at").cast("date").alias("received_day"),
        lit(1).alias("revision_count"),
        col("withdrawn").cast("int").alias("withdrawn_count"),
        (year("rep_period") < year("received_at"))
        .cast("int")
        .alias("closed_year_count"),
        col("rep_period").alias("oldest_period"),
    )


def combine_daily_counts(counts: DataFrame) -> DataFrame:
    """Sum the counts per city and received date, keeping the earliest revised period."""
    return counts.groupBy("city", "received_day").agg(
        *(F.sum(name).alias(name) for name in _DAILY_COUNT_COLUMNS),
        F.min("oldest_period").alias("oldest_period"),
    )
