"""Streaming jobs whose results are independent of arrival order and micro-batch boundaries."""

from pyspark.sql import DataFrame, SparkSession

from townledger.defaults import BASE_YEAR
from townledger.operators import deliveries, feeds, ranking, totals
from townledger.operators.revisions import LINE_KEYS, REVISION_ORDER
from townledger.sources.inputs import COARSE_TAXONOMY, StreamingInputReader, InputReader
from townledger.sources.store import Layout, Store
from townledger.streaming.runner import (
    maintain_revision_summaries,
    upsert_streaming_aggregate,
    run_micro_batches,
)
from townledger.upkeep import loading

FILES_PER_BATCH = 10_000
CITY_BUCKETS = 64


def stream_category_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
    keep_commits: int | None = None,
) -> DataFrame:
    """Maintain ``category_totals`` from the income and expense streams, using a static lookup."""
    ledger_df, taxonomy = StreamingInputReader(
        spark, data_dir, files_per_batch
    ).ledger_with(COARSE_TAXONOMY)
    keys = (*totals.REPORT_KEYS, "categ", "category")
    totals_df = totals.category_totals(ledger_df, taxonomy).select(
        *keys, "value", "row_count"
    )
    store = Store(spark, output_dir, keep_commits)
    store.pin("category lookup", taxonomy.intervals)
    return upsert_streaming_aggregate(
        totals_df, store, "category_totals", keys, Layout.by_month(), every
    )


def stream_latest_income_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
    keep_commits: int | None = None,
) -> DataFrame:
    """Maintain ``latest_income_lines`` with each line's latest revision, flagging withdrawals."""
    reader = StreamingInputReader(spark, data_dir, files_per_batch)
    revisions_df = reader.table(
        "income_revisions", *LINE_KEYS, *REVISION_ORDER, "city", "withdrawn", "fakt_amt"
    )
    return maintain_revision_summaries(
        feeds.as_line_states(revisions_df),
        Store(spark, output_dir, keep_commits),
        "latest_income_lines",
        keys=LINE_KEYS,
        combine=feeds.combine_line_states,
        layout=Layout.by_month(),
        every=every,
    ).drop("received_at")


def stream_daily_revisions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
    keep_commits: int | None = None,
) -> DataFrame:
    """Maintain ``daily_revisions`` to track spikes in corrections and changes to closed years."""
    reader = StreamingInputReader(spark, data_dir, files_per_batch)
    revisions_df = reader.table(
        "income_revisions", *REVISION_ORDER, *totals.REPORT_KEYS, "withdrawn"
    )
    return maintain_revision_summaries(
        feeds.as_daily_counts(revisions_df),
        Store(spark, output_dir, keep_commits),
        "daily_revisions",
        keys=("city", "received_day"),
        combine=feeds.combine_daily_counts,
        layout=Layout.by_month("received_day"),
        every=every,
    )


def stream_report_pairing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
    keep_commits: int | None = None,
) -> DataFrame:
    """Track in ``report_pairs`` whether both ledgers needed for a month's surplus have arrived."""
    reader = StreamingInputReader(spark, data_dir, files_per_batch)
    pairs_df = deliveries.pair_exports(
        reader.table("report_files", *deliveries.DELIVERY_COLUMNS)
    )
    store = Store(spark, output_dir, keep_commits)
    keys = ("sender", "rep_period")
    return upsert_streaming_aggregate(
        pairs_df, store, "report_pairs", keys, Layout.by_month(), every
    )


def stream_city_change(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
    keep_commits: int | None = None,
    indicator: str = "core_income",
    base_year: int = BASE_YEAR,
) -> DataFrame:
    """Upsert each city's latest change into a table named like ``core_income_since_2021``."""
    indicators_df = StreamingInputReader(spark, data_dir, files_per_batch).table(
        "city_indicators"
    )
    changes_df = ranking.streaming_latest_changes(indicators_df, indicator, base_year)
    store = Store(spark, output_dir, keep_commits)
    layout = Layout.by_hash("city", CITY_BUCKETS)
    return upsert_streaming_aggregate(
        changes_df, store, f"{indicator}_since_{base_year}", ["city"], layout, every
    )


def stream_report_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
    keep_commits: int | None = None,
) -> DataFrame:
    """Ingest incoming exports into the ``report_files_load`` tables and return ``file_log``.

    The log is committed atomically with the lines and deduplicates redelivered files, however late
    they arrive.
    """
    reader = InputReader(spark, data_dir)
    store = Store(spark, output_dir, keep_commits)
    dictionary = reader.dictionary()
    store.declare(loading.FILE_LOG_TABLE, loading.FILE_LOG_SCHEMA)

    def load_with_current_cities(batch_df: DataFrame) -> None:
        city_codes_df = reader.table("city_codes") if "city_codes" in reader else None
        loading.load_new_files(store, batch_df, dictionary, city_codes_df)

    stream_reader = StreamingInputReader(spark, data_dir, files_per_batch)
    files_df = stream_reader.table("report_files", *loading.FILE_COLUMNS)
    run_micro_batches(
        files_df, store, loading.FILE_LOG_TABLE, load_with_current_cities, every
    )
    return store.read(loading.FILE_LOG_TABLE)
