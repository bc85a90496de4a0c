"""Jobs that update the ledgers with line revisions and newly received reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from townledger.defaults import LAST_FULL_YEAR
from townledger.errors import check_count
from townledger.functions.periods import within_periods
from townledger.operators import closing, exports, revisions, totals
from townledger.operators.joins import union_by_name, with_city
from townledger.operators.revisions import LINE_KEYS, REVISION_ORDER
from townledger.sources.inputs import COARSE_TAXONOMY, InputReader
from townledger.sources.reports import MART_INPUTS
from townledger.sources.store import Transaction, Store, get_month_partitions
from townledger.upkeep import LEDGER_JOB, merging
from townledger.upkeep.loading import QUARANTINE_TABLE, QUARANTINE_COLUMNS
from townledger.workspace import written

_AMOUNT_REVISION_COLUMNS = (*LINE_KEYS, *REVISION_ORDER, "withdrawn", "fakt_amt")
_LEDGER_ITEMS = ("INCOMES", "EXPENSES")
_CLOSING_INPUTS = ("report_files", "income_revisions", "variable_types", "city_codes")
_RELEASE = "city_indicators"
_PREVIOUS = "previous_indicators"


def income_revision_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert revisions into the ``incomes`` table and delete withdrawn lines.

    Later runs apply only new revisions, unless the input ledger has also changed.
    ``revision_id`` identifies the revision a row came from, and is null for unrevised rows.
    """
    inputs = InputReader(spark, data_dir)
    store = Store(spark, output_dir)
    fingerprint = inputs.fingerprint("incomes")
    revision_feed = inputs.table("income_revisions")
    merging.merge_revisions(store, inputs.table("incomes"), fingerprint, revision_feed)
    key_columns = ("rep_period", "fund_typ", "cod_budget", "cod_inco")
    return store.read("incomes").select(
        "city", *key_columns, "zat_amt", "fakt_amt", "revision_id"
    )


def revenue_mart_incremental_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Refresh ``revenue_totals`` to match a full rebuild, rewriting only the revised months.

    The first run stores the unrevised totals. The revision feed is then split by received time
    into ``batches`` that are committed in order. Applying a batch is idempotent, so an interrupted
    run resumes where it left off. Only the feed may change between runs.
    """
    check_count("batches", batches)
    inputs = InputReader(spark, data_dir)
    incomes = inputs.table("incomes", *LINE_KEYS, "city", "fakt_amt")
    revision_feed = inputs.table("income_revisions", *_AMOUNT_REVISION_COLUMNS, "city")
    store = Store(spark, output_dir)
    taxonomy = inputs.taxonomy()
    store.pin("category lookup", taxonomy.intervals)
    store.pin("income ledger", inputs.fingerprint("incomes"))
    mart = merging.RevenueMart(store, incomes, taxonomy)
    mart.start()
    for batch in revisions.split_by_received_time(revision_feed, batches):
        mart.apply(batch)
    return mart.read()


def monthly_report_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge received exports into ``incomes`` and ``expenses`` and return a summary per report.

    The latest file with valid lines for a budget and month replaces that entire report. Each
    line's city is looked up by budget code. Rejected lines never replace existing data. Later
    runs parse only new files, and pick up any changes to the input ledgers.
    """
    inputs = InputReader(spark, data_dir)
    store = Store(spark, output_dir)
    fingerprint = inputs.fingerprint("incomes", "expenses")
    ledgers = {item: inputs.table(item.lower()) for item in _LEDGER_ITEMS}
    files = inputs.table(
        "report_files", *revisions.DELIVERY_ORDER, "budget_item", "body"
    )

    def parse_valid_lines(new_files: DataFrame) -> DataFrame:
        valid_lines = exports.parse_exports(new_files, inputs.dictionary()).where(
            "reason IS NULL"
        )
        return with_city(valid_lines, inputs.table("city_codes"))

    def find_resent(latest_reports: DataFrame) -> DataFrame:
        is_affected = within_periods(get_month_partitions(latest_reports))
        return revisions.find_resent_reports(
            _union_ledgers(ledgers).where(is_affected), latest_reports
        )

    is_ledger = col("budget_item").isin(*ledgers)
    resent_reports = merging.merge_reports(
        store,
        ledgers,
        fingerprint,
        files.where(is_ledger),
        parse_valid_lines,
        find_resent,
    )
    merged = _union_ledgers({item: store.read(item.lower()) for item in ledgers})
    return revisions.merge_summary(
        merged, store.read(merging.REPORT_LOG_TABLE), resent_reports
    )


def month_close_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Carry new exports and corrections through to ``<output_dir>/city_indicators.csv``.

    That path first gets the indicators of the ledgers as they are, and then those after the merge,
    which are returned with what became of each row. It always holds one whole release, so the
    ranking can be pointed at it. Rejected export lines go to the stored table ``quarantine``. A
    run does only the steps that the same input files have not been through yet.
    """
    inputs = InputReader(spark, data_dir)
    store = Store(spark, output_dir)
    ledger_fingerprint = inputs.fingerprint(*MART_INPUTS)
    release_fingerprint = [ledger_fingerprint, inputs.fingerprint(*_CLOSING_INPUTS)]
    store.pin(LEDGER_JOB, "close the month")
    if store.note(_PREVIOUS) != ledger_fingerprint:
        reports = totals.monthly_reports(*inputs.ledger_with(COARSE_TAXONOMY))
        txn = Transaction(store)
        txn.replace(_PREVIOUS, totals.ranking_indicators(reports))
        txn.replace(_RELEASE, txn.written(_PREVIOUS), "csv")
        txn.commit(ledger_fingerprint)
    if store.note(_RELEASE) != release_fingerprint:
        store.export(_RELEASE)
        _close_month(inputs, Transaction(store)).commit(release_fingerprint)
    return closing.with_status(store.export(_RELEASE), store.read(_PREVIOUS))


def income_line_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish ``income_line_history`` for point-in-time lookups of revised lines."""
    revision_feed = InputReader(spark, data_dir).table(
        "income_revisions", *_AMOUNT_REVISION_COLUMNS
    )
    return Store(spark, output_dir).publish(
        "income_line_history", revisions.build_line_history(revision_feed)
    )


def restatement_impact(
    spark: SparkSession, data_dir: str, known_by_year: int = LAST_FULL_YEAR
) -> DataFrame:
    """Return each revised budget's income as first loaded, as of a given year end, and as of now."""
    inputs = InputReader(spark, data_dir)
    incomes = inputs.table("incomes", *LINE_KEYS, "fakt_amt")
    revision_feed = inputs.table("income_revisions", *_AMOUNT_REVISION_COLUMNS)
    return revisions.restatements(incomes, revision_feed, known_by_year)


def _close_month(inputs: InputReader, txn: Transaction) -> Transaction:
    """Stage the new release and the rejected lines in ``txn`` and return it uncommitted."""
    files = inputs.table(
        "report_files", *revisions.DELIVERY_ORDER, "budget_item", "body"
    )
    files = files.where(col("budget_item").isin(*_LEDGER_ITEMS))
    parsed = written(exports.parse_exports(files, inputs.dictionary()))
    txn.replace(
        QUARANTINE_TABLE, parsed.where("reason IS NOT NULL").select(*QUARANTINE_COLUMNS)
    )
    common_columns = (*totals.REPORT_KEYS, "fund_typ", "cod_budget", "fakt_amt")
    ledger = closing.build_closing_ledger(
        inputs.table("incomes", *common_columns, "cod_inco"),
        inputs.table("expenses", *common_columns, "cod_cons_ek"),
        with_city(parsed.where("reason IS NULL"), inputs.table("city_codes")),
        inputs.table("income_revisions", *_AMOUNT_REVISION_COLUMNS, "city"),
    )
    txn.replace(_RELEASE, closing.exact_indicators(ledger, inputs.taxonomy()), "csv")
    return txn


def _union_ledgers(ledgers: dict[str, DataFrame]) -> DataFrame:
    return union_by_name(
        df.withColumn("budget_item", lit(item)) for item, df in ledgers.items()
    )
