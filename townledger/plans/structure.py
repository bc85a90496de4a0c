"""Jobs that analyze budget composition and compare actual amounts with plans."""

from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from townledger.categories import INCOME
from townledger.operators import estimates, planning, residents, structure
from townledger.operators.totals import REPORT_KEYS, monthly_reports
from townledger.sources.inputs import COARSE_TAXONOMY, InputReader


def fiscal_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute size-independent city ratios: margin, transfers, staff, capex and interest cover."""
    return structure.fiscal_ratios(
        monthly_reports(*InputReader(spark, data_dir).ledger_with(COARSE_TAXONOMY))
    )


def per_resident_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per capita revenue, spending and surplus, and rank cities within each month."""
    reader = InputReader(spark, data_dir)
    per_capita_df = residents.per_capita_measures(
        *reader.ledger_with(COARSE_TAXONOMY), reader.table("city_residents")
    )
    return residents.with_ranks(per_capita_df)


def regional_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each category at city, region and national level, ignoring null amounts."""
    ledger_df, taxonomy = InputReader(spark, data_dir).ledger_with(
        COARSE_TAXONOMY, columns=["cod_budget"]
    )
    return structure.regional_rollup(ledger_df, taxonomy)


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure revenue concentration across income codes for each city and year."""
    return structure.revenue_concentration(
        InputReader(spark, data_dir).ledger(categs=[INCOME])
    )


def special_fund_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down special-fund spending into other funds, service fees and other own sources."""
    amount_columns = chain.from_iterable(structure.SPECIAL_FUND_SOURCES.values())
    expenses_df = InputReader(spark, data_dir).table(
        "expenses", *REPORT_KEYS, "fund_typ", *amount_columns
    )
    return structure.special_fund_sources(expenses_df)


def plan_execution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of the annual plan executed to date, ignoring reported percentages."""
    ledger_df, taxonomy = InputReader(spark, data_dir).ledger_with(
        COARSE_TAXONOMY, columns=["zat_amt"]
    )
    return planning.plan_execution(ledger_df, taxonomy)


def plan_amendment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the version history of each expense line's annual plan, in currency units."""
    columns = ("cod_budget", "cod_cons_ek", "rep_period", "fund_typ", "zat_amt")
    return planning.plan_versions(
        InputReader(spark, data_dir).table("expenses", *columns)
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of line amounts per category and month, in currency units."""
    return estimates.amount_quantiles(
        *InputReader(spark, data_dir).ledger_with(COARSE_TAXONOMY)
    )
