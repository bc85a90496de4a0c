"""Merge newer record versions into stored ledgers and totals, partitioned by month.

Each table has a log of its current versions, also partitioned by month. Records that are not newer
than the logged version are dropped first, so batches can be replayed or arrive out of order, an
older revision cannot restore a withdrawn line, and only changed partitions are rewritten. Unchanged
ledger rows are copied without a shuffle. Each task sorts its rows by month while writing, so
ledgers are rewritten under ``small_scans``.

Each merge takes a ``base_fingerprint``, a value that changes whenever the base ledger does. A new
fingerprint triggers a rebuild from the base ledger, with all logged versions reapplied.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from townledger.categories import INCOME
from townledger.functions.money import cents_to_millions, sum_or_zero
from townledger.functions.periods import within_periods
from townledger.lookups.taxonomy import Taxonomy
from townledger.operators.joins import union_by_name, semi_join, anti_join
from townledger.operators.revisions import (
    BUDGET_REPORT_KEYS,
    DELIVERY_ORDER,
    LINE_KEYS,
    REVISION_ORDER,
    apply_revisions,
    delivered_reports,
    get_latest_versions,
    get_unapplied_versions,
    replace_reports,
)
from townledger.operators.totals import REPORT_KEYS, classified_lines, total_fund
from townledger.sources.store import Transaction, Store, get_month_partitions
from townledger.upkeep import LEDGER_JOB
from townledger.upkeep.upserts import filter_unprocessed_rows
from townledger.workspace import run_concurrently, small_scans, written

REVISION_LOG_TABLE = "applied_revisions"
REPORT_LOG_TABLE = "merged_reports"
MERGED_FILES_TABLE = "merged_files"


def merge_revisions(
    store: Store, incomes: DataFrame, base_fingerprint: str, revisions_df: DataFrame
) -> None:
    """Apply revisions to the stored ``incomes`` table, initialized from the given ledger."""
    store.pin(LEDGER_JOB, "merge revisions")
    txn = Transaction(store)
    updates_df = _upsert_newer_records(
        txn, REVISION_LOG_TABLE, revisions_df, LINE_KEYS, REVISION_ORDER
    )
    with small_scans(store.spark):
        if store.note("incomes") != base_fingerprint:
            base_df = incomes.withColumn("revision_id", lit(None).cast("long"))
            _rebuild_ledger(
                txn, "incomes", base_df, txn.read(REVISION_LOG_TABLE), apply_revisions
            )
        elif not _update_changed_partitions(
            txn, "incomes", updates_df, apply_revisions
        ):
            return
    txn.commit(base_fingerprint)


def merge_reports(
    store: Store,
    base_ledgers: Mapping[str, DataFrame],
    base_fingerprint: str,
    files_df: DataFrame,
    parse_files: Callable[[DataFrame], DataFrame],
    find_resubmitted: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Merge exports into stored ledgers, initialized from ``base_ledgers`` (keyed by budget_item).

    ``parse_files`` receives only unprocessed files and returns their valid lines.
    ``find_resubmitted`` selects the logged reports that also exist in the base ledgers. Only these
    are removed from a new base. They are returned so that each run scans the ledgers for them once.
    """
    store.pin(LEDGER_JOB, "merge reports")
    files_df = filter_unprocessed_rows(files_df, store, MERGED_FILES_TABLE, "file_id")
    has_new_base = store.note(MERGED_FILES_TABLE) != base_fingerprint
    if not has_new_base and files_df.isEmpty():
        return find_resubmitted(store.read(REPORT_LOG_TABLE))
    txn = Transaction(store)
    lines_df = written(parse_files(files_df))
    txn.append(MERGED_FILES_TABLE, files_df.select("file_id").distinct())
    updates_df = _upsert_newer_records(
        txn,
        REPORT_LOG_TABLE,
        delivered_reports(lines_df),
        BUDGET_REPORT_KEYS,
        DELIVERY_ORDER,
    )
    latest_df = txn.read(REPORT_LOG_TABLE)
    resubmitted_df = (
        written(find_resubmitted(latest_df))
        if has_new_base
        else find_resubmitted(latest_df)
    )

    def merge_ledger(item: str) -> None:
        table = item.lower()
        matches_item = col("budget_item") == item
        received_df = lines_df.where(matches_item)
        if has_new_base and table in store:
            received_df = union_by_name(
                [received_df, store.read(table).where("file_id IS NOT NULL")]
            )

        def apply_updates(ledger_df: DataFrame, reports_df: DataFrame) -> DataFrame:
            # A stored ledger also contains reports from earlier exports, so any may be outdated.
            outdated_df = (
                resubmitted_df.where(matches_item) if has_new_base else reports_df
            )
            return replace_reports(ledger_df, received_df, reports_df, outdated_df)

        if has_new_base:
            base_df = base_ledgers[item].withColumn("file_id", lit(None).cast("long"))
            _rebuild_ledger(
                txn, table, base_df, latest_df.where(matches_item), apply_updates
            )
        else:
            _update_changed_partitions(
                txn, table, updates_df.where(matches_item), apply_updates
            )

    with small_scans(store.spark):
        run_concurrently(
            store.spark, [partial(merge_ledger, item) for item in base_ledgers]
        )
    txn.commit(base_fingerprint)
    store.compact(MERGED_FILES_TABLE)
    return resubmitted_df


class RevenueMart:
    """Stored income totals by city, month and category, updated incrementally from revisions.

    The table stores sums and counts. Each batch subtracts the old values of its revised lines and
    adds the new ones, without re-aggregating any other lines.
    """

    TABLE = "revenue_totals"
    LOG = "revenue_revisions"

    def __init__(self, store: Store, incomes: DataFrame, taxonomy: Taxonomy):
        self.store = store
        self.incomes = incomes
        self.taxonomy = taxonomy

    def start(self) -> None:
        """Initialize the totals from the base ledger if the table does not exist."""
        if self.TABLE not in self.store:
            txn = Transaction(self.store)
            txn.replace_parts(self.TABLE, self._totals([self._terms(self.incomes, 1)]))
            txn.commit()

    def apply(self, revisions_df: DataFrame) -> list[str]:
        """Apply a batch's newer total-fund revisions and return the affected months."""
        txn = Transaction(self.store)
        updates_df = _upsert_newer_records(
            txn, self.LOG, total_fund(revisions_df), LINE_KEYS, REVISION_ORDER
        )
        months = get_month_partitions(updates_df)
        if months:
            contributions = [
                self.store.read(self.TABLE, months),
                self._terms(_filter_active_revisions(updates_df), 1),
            ]
            line_keys_df = updates_df.select(*LINE_KEYS)
            if self.LOG in self.store:
                superseded_df = written(
                    semi_join(self.store.read(self.LOG, months), line_keys_df)
                )
                contributions.append(
                    self._terms(_filter_active_revisions(superseded_df), -1)
                )
                line_keys_df = written(
                    line_keys_df.join(
                        superseded_df.hint("merge"), list(LINE_KEYS), "left_anti"
                    )
                )
            base_lines_df = semi_join(
                self.incomes.where(within_periods(months)), line_keys_df
            )
            contributions.append(self._terms(base_lines_df, -1))
            txn.replace_parts(self.TABLE, self._totals(contributions), months)
            txn.commit()
        return months

    def read(self) -> DataFrame:
        """Return the latest committed totals."""
        return self.store.read(self.TABLE).select(
            *REPORT_KEYS, "category", "value", "row_count"
        )

    def _terms(self, incomes: DataFrame, sign: int) -> DataFrame:
        ledger_df = incomes.selectExpr("*", f"'{INCOME}' AS categ", "cod_inco AS code")
        return classified_lines(ledger_df, self.taxonomy).select(
            *REPORT_KEYS,
            self.taxonomy.label().alias("category"),
            (col("cents") * sign).alias("known_cents"),
            when(isnull("cents"), sign).alias("null_count"),
            lit(sign).alias("row_count"),
        )

    def _totals(self, contributions: Sequence[DataFrame]) -> DataFrame:
        sum_columns = ("known_cents", "null_count", "row_count")
        return (
            union_by_name(contributions)
            .groupBy(*REPORT_KEYS, "category")
            .agg(*(sum_or_zero(column).alias(column) for column in sum_columns))
            .where("row_count > 0")
            .withColumn(
                "value", when(col("null_count") == 0, cents_to_millions("known_cents"))
            )
        )


def _filter_active_revisions(revisions_df: DataFrame) -> DataFrame:
    return revisions_df.where("NOT withdrawn")


def _rebuild_ledger(
    txn: Transaction,
    table: str,
    base_df: DataFrame,
    latest_df: DataFrame,
    apply_updates: Callable[..., DataFrame],
) -> None:
    """Rebuild the full ledger from its base, applying updates only to months in ``latest_df``."""
    is_affected = within_periods(get_month_partitions(latest_df))
    ledger_df = base_df.where(~is_affected).unionByName(
        apply_updates(base_df.where(is_affected), latest_df)
    )
    txn.replace_parts(table, ledger_df, rebalance=False)


def _update_changed_partitions(
    txn: Transaction,
    table: str,
    updates_df: DataFrame,
    apply_updates: Callable[..., DataFrame],
) -> bool:
    """Rewrite the month partitions that have updates and return whether any were rewritten."""
    if months := get_month_partitions(updates_df):
        ledger_df = apply_updates(txn.store.read(table, months), updates_df)
        txn.replace_parts(table, ledger_df, months, rebalance=False)
    return bool(months)


def _upsert_newer_records(
    txn: Transaction,
    log_table: str,
    df: DataFrame,
    keys: Sequence[str],
    version_columns: Sequence[str],
) -> DataFrame:
    """Upsert and return the latest record per key, skipping any that are not newer than the log."""
    if log_table not in txn.store:
        txn.replace_parts(log_table, get_latest_versions(df, keys, version_columns))
        return txn.written(log_table)
    applied_df = txn.store.read(log_table, get_month_partitions(df))
    updates_df = written(
        get_unapplied_versions(df, applied_df, keys, version_columns).hint(
            "rebalance", "rep_period"
        )
    )
    if months := get_month_partitions(updates_df):
        unchanged_df = anti_join(
            txn.store.read(log_table, months), updates_df.select(*keys)
        )
        txn.replace_parts(log_table, unchanged_df.unionByName(updates_df), months)
    return updates_df
