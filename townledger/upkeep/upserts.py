"""Upsert batches into stored tables by replacing or aggregating rows with matching keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from townledger.operators.joins import (
    join_on,
    split_by_bloom_filter,
    union_by_name,
    semi_join,
)
from townledger.sources.store import Transaction, Layout, Store
from townledger.workspace import checkpoint


def upsert(
    store: Store, table: str, rows: DataFrame, keys: Sequence[str], layout: Layout
) -> None:
    """Upsert rows into a declared table using null-safe key matching.

    The partition layout must be derived from the keys. Only affected partitions are rewritten.
    ``rows`` is evaluated only once, as required for the output of a stateful stream.
    """
    if store.has_files(table):
        rows = checkpoint(rows)
        partitions = layout.parts_of(rows)
        unchanged_df = join_on(
            store.read(table, partitions), rows.select(*keys), keys, "left_anti"
        )
    else:
        partitions, unchanged_df = None, store.read(table)
    # Union with the stored rows first so the write uses their session; the stream's has AQE off.
    txn = Transaction(store)
    txn.replace_parts(table, unchanged_df.unionByName(rows), partitions, layout)
    txn.commit()


def upsert_summaries(
    store: Store,
    table: str,
    rows: DataFrame,
    id_column: str,
    keys: Sequence[str],
    combine: Callable[[DataFrame], DataFrame],
    layout: Layout,
) -> None:
    """Aggregate rows into a declared summary table, processing each ID exactly once.

    ``combine`` reduces any mix of input rows and existing summaries to one row per key. New rows
    are appended to ``<table>_log`` in the same commit so that later batches can be deduplicated.
    """
    log_table = f"{table}_log"
    txn = Transaction(store)
    txn.append(
        log_table, filter_unprocessed_rows(rows, store, log_table, id_column).distinct()
    )
    new_rows_df = txn.written(log_table)
    partitions = layout.parts_of(new_rows_df)
    if not partitions:
        txn.discard()
        return
    candidates_df, unchanged_df = split_by_bloom_filter(
        store.read(table, partitions), new_rows_df, *keys
    )
    summaries_df = unchanged_df.unionByName(
        combine(union_by_name([candidates_df, new_rows_df]))
    )
    txn.replace_parts(table, summaries_df, partitions, layout)
    txn.commit()
    store.compact(log_table)


def filter_unprocessed_rows(
    rows: DataFrame, store: Store, log_table: str, id_column: str
) -> DataFrame:
    """Return rows whose ID is not in the log table. For processed rows, only the ID is shuffled.

    IDs mostly increase over time, so range filters prune most of the log and input at scan time.
    """
    if not store.has_files(log_table):
        return rows

    def build_id_range_filter(df: DataFrame) -> Column:
        return col(id_column).between(
            *df.agg(F.min(id_column), F.max(id_column)).first()
        )

    processed_ids_df = (
        store.read(log_table).select(id_column).where(build_id_range_filter(rows))
    )
    new_ids_df = checkpoint(
        rows.select(id_column).distinct().join(processed_ids_df, id_column, "left_anti")
    )
    return semi_join(rows.where(build_id_range_filter(new_ids_df)), new_ids_df)
