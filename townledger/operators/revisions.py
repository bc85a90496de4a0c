"""Merge and track line-level corrections and resent reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    floor,
    lead,
    lit,
    row_number,
    struct,
    when,
    year,
    zeroifnull,
)

from townledger.categories import TOTAL_FUND
from townledger.functions.money import cents, sum_or_zero, cents_to_units
from townledger.operators.exact_sums import exact_total, sum_by_limb
from townledger.operators.exports import total_fund_amount
from townledger.operators.joins import join_on, union_by_name, semi_join, anti_join
from townledger.operators.ordering import top_n_per_key, with_row_number
from townledger.operators.totals import total_fund
from townledger.workspace import written

# Key columns of an income line, and the sort order of its revisions.
LINE_KEYS = ("cod_budget", "rep_period", "fund_typ", "cod_inco")
REVISION_ORDER = ("received_at", "revision_id")

# Key columns of a report (ledger, budget and month), and the sort order of its delivered files.
BUDGET_REPORT_KEYS = ("budget_item", "cod_budget", "rep_period")
DELIVERY_ORDER = ("received_at", "file_id")

# Lines with more revisions than this are numbered by a distributed sort, not a single-task window.
MAX_WINDOW_ROWS = 100_000


def get_latest_versions(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ordered by ``version_cols``."""
    return top_n_per_key(df, keys, [desc(column) for column in version_cols]).drop(
        "rank_pos"
    )


def get_unapplied_versions(
    df: DataFrame, applied: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, unless ``applied`` has the same or a later version."""
    applied_versions = applied.selectExpr(*keys, *version_cols, "true AS _applied")
    candidates = df.unionByName(applied_versions, allowMissingColumns=True)
    latest = get_latest_versions(candidates, keys, [*version_cols, "_applied"])
    return latest.where("_applied IS NULL").drop("_applied")


def split_by_received_time(revisions: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split revisions into batches of equal ``received_at`` intervals, in chronological order."""
    seconds = expr("timestampdiff(SECOND, TIMESTAMP_NTZ '2000-01-01', received_at)")
    start, end = revisions.agg(F.min(seconds), F.max(seconds)).first()
    if start is None:
        return []
    batch_id = floor((seconds - start) * num_batches / (end - start + 1))
    return [revisions.where(batch_id == i) for i in range(num_batches)]


def apply_revisions(incomes: DataFrame, winners: DataFrame) -> DataFrame:
    """Upsert each line's latest revision, replacing all its rows, and delete withdrawn lines."""
    unchanged = anti_join(incomes, winners.select(*LINE_KEYS))
    return (
        winners.where("NOT withdrawn").select(*incomes.columns).unionByName(unchanged)
    )


def delivered_reports(lines: DataFrame) -> DataFrame:
    """Aggregate parsed lines into a ``row_count`` and ``total_amt`` per report and file."""
    version_keys = [*BUDGET_REPORT_KEYS, *DELIVERY_ORDER]
    return (
        sum_by_limb(lines, version_keys, total_fund_amount())
        .groupBy(*version_keys)
        .agg(F.sum("row_count").alias("row_count"), exact_total().alias("total_amt"))
    )


def find_resent_reports(original: DataFrame, winners: DataFrame) -> DataFrame:
    """Return the report keys in ``winners`` that already exist in the ``original`` ledgers."""
    existing_keys = original.select(*BUDGET_REPORT_KEYS).distinct()
    return existing_keys.join(
        winners.select(*BUDGET_REPORT_KEYS).hint("merge"), list(BUDGET_REPORT_KEYS)
    )


def replace_reports(
    ledger: DataFrame,
    lines: DataFrame,
    winners: DataFrame,
    resent_keys: DataFrame | None = None,
) -> DataFrame:
    """Upsert whole reports into one ledger, using the ``lines`` of each report's latest file.

    Pass ``resent_keys`` from ``find_resent_reports`` to anti-join on those instead of ``winners``.
    """
    superseded = winners if resent_keys is None else resent_keys
    unchanged = anti_join(ledger, superseded.select("cod_budget", "rep_period"))
    upserts = semi_join(lines, winners.select("cod_budget", "rep_period", "file_id"))
    return unchanged.unionByName(upserts, allowMissingColumns=True).select(
        *ledger.columns
    )


def merge_summary(
    merged: DataFrame, winners: DataFrame, original: DataFrame
) -> DataFrame:
    """Return the source file, row count, total and merge action for each report in ``merged``.

    The output of ``find_resent_reports`` can be passed in place of the ``original`` ledgers.
    """
    amount = when(col("fund_typ") == TOTAL_FUND, col("fakt_amt"))
    unchanged = (
        merged.where("file_id IS NULL")
        .groupBy(*BUDGET_REPORT_KEYS)
        .agg(
            count("*").alias("row_count"),
            cents_to_units(sum_or_zero(cents(amount))).alias("total_amt"),
        )
        .withColumn("merge_action", lit("kept"))
    )
    existing_keys = (
        original.select(*BUDGET_REPORT_KEYS)
        .distinct()
        .withColumn("merge_action", lit("replaced"))
    )
    upserted = winners.join(existing_keys, list(BUDGET_REPORT_KEYS), "left").fillna(
        {"merge_action": "added"}
    )
    reports = union_by_name([unchanged, upserted])
    return reports.select(
        *BUDGET_REPORT_KEYS, "file_id", "merge_action", "row_count", "total_amt"
    )


def build_line_history(
    revisions: DataFrame, max_window_rows: int = MAX_WINDOW_ROWS
) -> DataFrame:
    """Build the SCD Type 2 history of each line, with ``valid_from`` and ``valid_to`` per version.

    If a line's revisions share a timestamp, only the last is kept. Revisions per line are
    unbounded, so skewed keys are detected first and handled with a distributed sort.
    """
    revision_counts = revisions.groupBy(*LINE_KEYS).count()
    skewed_keys = written(
        revision_counts.where(col("count") > max_window_rows).drop("count")
    )
    if skewed_keys.isEmpty():
        versions = _versions_by_window(revisions)
    else:
        unskewed = _versions_by_window(
            join_on(revisions, skewed_keys, LINE_KEYS, "left_anti")
        )
        skewed = _versions_by_sort(
            join_on(revisions, skewed_keys, LINE_KEYS, "left_semi")
        )
        versions = unskewed.unionByName(skewed)
    return versions.selectExpr(
        "revision_id",
        *LINE_KEYS,
        "CAST(position AS INT) AS version_no",
        "received_at AS valid_from",
        "valid_to",
        "withdrawn",
        "fakt_amt",
        "valid_to IS NULL AND NOT withdrawn AS is_current",
    )


def restatements(
    incomes: DataFrame, revisions: DataFrame, as_of_year: int
) -> DataFrame:
    """Compute the original, as-of-year-end and final income for each revised budget and month.

    Original rows and their latest revisions are combined by union and aggregation rather than a
    join, so skewed keys are reduced map-side.
    """
    within_cutoff = year("received_at") <= as_of_year
    revision = struct(*REVISION_ORDER, "cents")
    amount = zeroifnull(when(~col("withdrawn"), cents("fakt_amt")))
    revised = (
        total_fund(revisions)
        .select(*LINE_KEYS, *REVISION_ORDER, amount.alias("cents"))
        .distinct()
        .groupBy(*LINE_KEYS)
        .agg(
            F.max(when(within_cutoff, revision))["cents"].alias("asof"),
            F.max(revision)["cents"].alias("final"),
            count("*").alias("revisions"),
        )
    )
    lines = (
        total_fund(incomes)
        .select(*LINE_KEYS, cents("fakt_amt").alias("original"))
        .unionByName(revised, allowMissingColumns=True)
        .groupBy(*LINE_KEYS)
        .agg(
            sum_or_zero("original").alias("original"),
            *(F.max(column).alias(column) for column in ("asof", "final", "revisions")),
        )
    )
    return (
        lines.groupBy("cod_budget", "rep_period")
        .agg(
            cents_to_units(F.sum("original")).alias("original_amt"),
            cents_to_units(F.sum(coalesce("asof", "original"))).alias("asof_amt"),
            cents_to_units(F.sum(coalesce("final", "original"))).alias("final_amt"),
            cents_to_units(F.sum(col("final") - col("original"))).alias("amt_change"),
            F.sum("revisions").alias("revision_count"),
        )
        .where("revision_count > 0")
    )


def _versions_by_window(revisions: DataFrame) -> DataFrame:
    """Build versions with a window, dropping zero-duration ones (duplicates, timestamp ties)."""
    line_window = Window.partitionBy(*LINE_KEYS).orderBy(*REVISION_ORDER)
    return (
        revisions.withColumn("valid_to", lead("received_at").over(line_window))
        .where("valid_to IS DISTINCT FROM received_at")
        .withColumn("position", row_number().over(line_window))
    )


def _versions_by_sort(revisions: DataFrame) -> DataFrame:
    """Build the same versions as ``_versions_by_window`` using a self-join on row number."""
    deduplicated = get_latest_versions(
        revisions, [*LINE_KEYS, "received_at"], ["revision_id"]
    )
    numbered = with_row_number(deduplicated, ["received_at"], within=LINE_KEYS).drop(
        "group_size"
    )
    next_versions = numbered.selectExpr(
        *LINE_KEYS, "position - 1 AS position", "received_at AS valid_to"
    )
    return numbered.join(next_versions, [*LINE_KEYS, "position"], "left")
