"""Jobs that ingest and monitor the raw CSV exports sent by the cities."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from townledger.operators import deliveries, exports
from townledger.sources.inputs import InputReader
from townledger.sources.store import Store
from townledger.upkeep import loading


def report_files_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the exports into one typed table per dataset, and return all loaded lines.

    Rejected lines go to ``quarantine`` and every file is recorded in ``file_log``. Files already
    in the log are skipped, so the job can be rerun whenever new files arrive.
    """
    inputs = InputReader(spark, data_dir)
    store = Store(spark, output_dir)
    dictionary = inputs.dictionary()
    files = inputs.table("report_files", *loading.FILE_COLUMNS)
    loading.load_new_files(store, files, dictionary, inputs.table("city_codes"))
    return loading.read_loaded_lines(store.read, dictionary)


def report_files_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish ``rejected_lines``: lines a load would reject, with the raw text and first error."""
    inputs = InputReader(spark, data_dir)
    files = inputs.table("report_files", *loading.FILE_COLUMNS)
    lines = exports.parse_exports(files, inputs.dictionary())
    rejected = lines.where("reason IS NOT NULL").select(*loading.QUARANTINE_COLUMNS)
    return Store(spark, output_dir).publish("rejected_lines", rejected)


def report_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files whose header differs from the data dictionary. Loads tolerate this drift."""
    inputs = InputReader(spark, data_dir)
    files = inputs.table("report_files", *loading.FILE_COLUMNS)
    return exports.detect_header_drift(files, inputs.dictionary())


def sender_timeliness(
    spark: SparkSession, data_dir: str, as_of: str | None = None
) -> DataFrame:
    """Return the days to delivery, or the days overdue, for each city and due month.

    A file with no valid lines does not count as a delivery. ``as_of`` is an ISO date.
    """
    inputs = InputReader(spark, data_dir)
    files = inputs.table("report_files", *loading.FILE_COLUMNS)
    lines = exports.parse_exports(
        files.where(deliveries.IS_LEDGER), inputs.dictionary()
    )
    return deliveries.delivery_status(
        inputs.table("report_files", *deliveries.DELIVERY_COLUMNS),
        lines.where("reason IS NULL").select("file_id"),
        inputs.ledger(),
        inputs.table("city_codes"),
        date.fromisoformat(as_of) if as_of else None,
    )
