"""Jobs that process loans and deficit financing."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from townledger.operators import financing
from townledger.sources.inputs import InputReader
from townledger.sources.store import Transaction, Store
from townledger.workspace import run_concurrently

PREPARED_TABLE = "financing_lines"
QUARANTINE_TABLE = "financing_quarantine"

_COLUMNS = ("cod_budget", "rep_period", "fund_typ", "fakt_amt")


def budget_city_assignment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich financing and credit lines with a date and a city, and return all lines.

    Lines with both are published to ``financing_lines``, the rest to ``financing_quarantine``.
    """
    inputs = InputReader(spark, data_dir)
    lines = financing.assign_cities(
        inputs.table("financing_debts", *_COLUMNS, "cod_fina"),
        inputs.table("credits", *_COLUMNS, "cod_cred_kk"),
        inputs.table("city_codes"),
    )
    routed = lines.selectExpr(
        "*", f"IF(status = 'ok', '{PREPARED_TABLE}', '{QUARANTINE_TABLE}') AS target"
    )
    txn = Transaction(Store(spark, output_dir))
    txn.route(routed, {PREPARED_TABLE: lines.columns, QUARANTINE_TABLE: lines.columns})
    txn.commit()
    return txn.written(PREPARED_TABLE).unionByName(txn.written(QUARANTINE_TABLE))


def overall_balance_financing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each budget's balance after lending against its financing, to the cent."""
    inputs = InputReader(spark, data_dir)
    table_names = ("incomes", "expenses", "credits", "financing_debts")
    tables = run_concurrently(
        spark, [partial(inputs.table, name, *_COLUMNS) for name in table_names]
    )
    return financing.overall_balance(*tables)


def net_lending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's year-to-date loans granted and repayments received, in millions."""
    inputs = InputReader(spark, data_dir)
    return financing.net_lending(
        inputs.table("credits", *_COLUMNS), inputs.table("city_codes")
    )


def debt_financing_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's annual financing by code and its cumulative position, in millions."""
    inputs = InputReader(spark, data_dir)
    debts = inputs.table("financing_debts", *_COLUMNS, "cod_fina", "zat_amt")
    return financing.financing_by_code(debts, inputs.table("city_codes"))
