"""Load raw exports into stored tables, processing each file exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from townledger.functions import typed_literal
from townledger.lookups.dictionary import DataDictionary
from townledger.operators.exports import build_file_log, parse_exports
from townledger.operators.joins import union_by_name, with_city
from townledger.sources.store import Transaction, Store
from townledger.upkeep import LEDGER_JOB
from townledger.upkeep.upserts import filter_unprocessed_rows

FILE_LOG_TABLE = "file_log"
QUARANTINE_TABLE = "quarantine"

FILE_COLUMNS = ("file_id", "budget_item", "body")
QUARANTINE_COLUMNS = ("file_id", "line_no", "budget_item", "reason", "line_text")
FILE_LOG_SCHEMA = (
    "file_id long, budget_item string, loaded_count long, rejected_count long, "
    "total_amt double, status string"
)

_LINEAGE_COLUMNS = ("file_id", "line_no", "budget_item", "city")
_COMMON_VARIABLES = (
    "rep_period",
    "fund_typ",
    "cod_budget",
    "code",
    "zat_amt",
    "fakt_amt",
)


def load_new_files(
    store: Store,
    files_df: DataFrame,
    dictionary: DataDictionary,
    city_codes_df: DataFrame | None,
) -> None:
    """Append the valid lines, quarantined lines and log entries of files not yet in the file log.

    Each table uses its dataset's lowercase name. Without ``city_codes_df``, ``city`` is null.
    """
    store.pin(LEDGER_JOB, "load files")
    files_df = filter_unprocessed_rows(files_df, store, FILE_LOG_TABLE, "file_id")
    if store.has_files(FILE_LOG_TABLE) and files_df.isEmpty():
        return
    table_names = {item: item.lower() for item in dictionary.budget_items}
    dataset_table = typed_literal(table_names, "map<string, string>")[
        col("budget_item")
    ]
    target_table = when(isnull("reason"), dataset_table).otherwise(QUARANTINE_TABLE)
    lines_df = parse_exports(files_df, dictionary).withColumn("target", target_table)
    if city_codes_df is None:
        lines_df = lines_df.withColumn("city", lit(None).cast("string"))
    else:
        lines_df = with_city(lines_df, city_codes_df)
    columns_by_table = {
        table: [
            *_LINEAGE_COLUMNS,
            *(variable.column for variable in dictionary.of(item)),
            "amount_text",
        ]
        for item, table in table_names.items()
    }
    txn = Transaction(store)
    txn.route(
        lines_df, columns_by_table | {QUARANTINE_TABLE: QUARANTINE_COLUMNS}, append=True
    )
    loaded_df = union_by_name(map(txn.written, columns_by_table))
    txn.append(
        FILE_LOG_TABLE,
        build_file_log(files_df, loaded_df, txn.written(QUARANTINE_TABLE)),
    )
    txn.commit()
    for table in (*columns_by_table, QUARANTINE_TABLE, FILE_LOG_TABLE):
        store.compact(table)


def read_loaded_lines(
    read_table: Callable[[str], DataFrame], dictionary: DataDictionary
) -> DataFrame:
    """Union all dataset tables, using null for columns that a dataset does not declare."""
    dataset_dfs = [
        read_table(item.lower()).withColumnRenamed(dictionary.code_column(item), "code")
        for item in dictionary.budget_items
    ]
    return union_by_name(dataset_dfs).select(*_LINEAGE_COLUMNS, *_COMMON_VARIABLES)
