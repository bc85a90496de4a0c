"""Run streaming queries that write to a table store."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from townledger.sources.store import Layout, Store
from townledger.upkeep.upserts import upsert_summaries, upsert


def run_micro_batches(
    stream_df: DataFrame,
    store: Store,
    checkpoint_name: str,
    process_batch: Callable[[DataFrame], None],
    every: str | None = None,
) -> None:
    """Call ``process_batch`` with the new or updated rows of each micro-batch.

    Spark replays an unfinished batch on restart, so ``process_batch`` must be idempotent.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(lambda batch_df, _: process_batch(batch_df))
        .option("checkpointLocation", store.root.path(f"_progress/{checkpoint_name}"))
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_streaming_aggregate(
    stream_df: DataFrame,
    store: Store,
    table: str,
    keys: Sequence[str],
    layout: Layout,
    every: str | None = None,
) -> DataFrame:
    """Upsert a streaming aggregate into a table and return the table when the query terminates.

    Each batch contains full aggregate values rather than deltas, so replaying it is safe.
    """
    store.declare(table, stream_df.schema)
    process_batch = partial(upsert, store, table, keys=keys, layout=layout)
    run_micro_batches(stream_df, store, table, process_batch, every)
    return store.read(table)


def maintain_revision_summaries(
    stream_df: DataFrame,
    store: Store,
    table: str,
    keys: Sequence[str],
    combine: Callable[[DataFrame], DataFrame],
    layout: Layout,
    every: str | None = None,
) -> DataFrame:
    """Aggregate deduplicated revisions into a table with ``combine`` and return the final table.

    A streaming ``dropDuplicates`` would keep every ID ever seen in the state store and shuffle all
    duplicates of a revision to one task. This query is stateless and deduplicates map-side.
    """
    store.declare(table, combine(stream_df).schema)

    def process_batch(batch_df: DataFrame) -> None:
        upsert_summaries(store, table, batch_df, "revision_id", keys, combine, layout)

    run_micro_batches(stream_df, store, table, process_batch, every)
    return store.read(table)
