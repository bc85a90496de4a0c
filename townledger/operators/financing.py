"""Operators for loan and deficit financing data, which has string periods and no city column."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, isnull, lit, when

from townledger.functions.money import (
    row_sum,
    cents,
    cents_to_millions,
    sum_or_zero,
    cents_to_units,
)
from townledger.functions.periods import parse_period
from townledger.operators.joins import union_by_name, with_city
from townledger.operators.ordering import filter_latest_month_per_year
from townledger.operators.totals import REPORT_KEYS, named_cities, total_fund

BUDGET_MONTH_KEYS = ("cod_budget", "rep_period")


def assign_cities(
    financing: DataFrame, credits: DataFrame, city_codes: DataFrame
) -> DataFrame:
    """Union both datasets, parse periods and look up cities, flagging failures in ``status``."""

    def normalize_schema(df: DataFrame, dataset: str, code_col: str) -> DataFrame:
        aliased_cols = (
            f"'{dataset}' AS dataset",
            "rep_period AS period_text",
            f"{code_col} AS code",
        )
        return df.selectExpr(*aliased_cols, "fund_typ", "cod_budget", "fakt_amt")

    return (
        normalize_schema(financing, "financing_debts", "cod_fina")
        .unionByName(normalize_schema(credits, "credits", "cod_cred_kk"))
        .transform(with_city, city_codes)
        .withColumn("rep_period", parse_period("period_text"))
        .selectExpr(
            "dataset",
            "city",
            "period_text",
            "rep_period",
            "fund_typ",
            "cod_budget",
            "code",
            "fakt_amt",
            """CASE WHEN rep_period IS NULL THEN 'bad_period'
                    WHEN city IS NULL THEN 'unknown_budget'
                    ELSE 'ok'
               END AS status""",
        )
    )


def overall_balance(
    incomes: DataFrame, expenses: DataFrame, credits: DataFrame, financing: DataFrame
) -> DataFrame:
    """Compute each dataset's total and the remaining financing gap per budget and month.

    The tables are unioned and aggregated once, which takes one shuffle instead of three joins.
    """
    sources = {
        "income": incomes,
        "expense": expenses,
        "lending": _parse_valid_periods(credits),
        "financing": _parse_valid_periods(financing),
    }
    unioned = union_by_name(
        total_fund(df).selectExpr(
            *BUDGET_MONTH_KEYS, "fakt_amt", f"{source_id} AS side"
        )
        for source_id, df in enumerate(sources.values())
    )
    totals = (
        F.sum(when(col("side") == source_id, col("cents"))).alias(name)
        for source_id, name in enumerate(sources)
    )
    status = (
        when(isnull("income") | isnull("expense") | isnull("financing"), "incomplete")
        .when(col("gap") == 0, "balanced")
        .otherwise("unbalanced")
    )
    return (
        unioned.withColumn("cents", cents("fakt_amt"))
        .groupBy(*BUDGET_MONTH_KEYS)
        .agg(*totals)
        .withColumn(
            "gap", row_sum("income", "financing") - row_sum("expense", "lending")
        )
        .select(
            *BUDGET_MONTH_KEYS,
            *(cents_to_units(name).alias(f"{name}_amt") for name in (*sources, "gap")),
            status.alias("status"),
        )
    )


def net_lending(credits: DataFrame, city_codes: DataFrame) -> DataFrame:
    """Sum loans granted and repaid per city and month; unmatched budgets get a null city."""
    budget_totals = (
        total_fund(credits)
        .withColumn("cents", cents("fakt_amt"))
        .groupBy(*BUDGET_MONTH_KEYS)
        .agg(
            F.sum(greatest(col("cents"), lit(0))).alias("lent"),
            F.sum(greatest(-col("cents"), lit(0))).alias("back"),
        )
    )
    return (
        with_city(_parse_valid_periods(budget_totals), city_codes)
        .groupBy(*REPORT_KEYS)
        .agg(
            cents_to_millions(F.sum("lent")).alias("granted"),
            cents_to_millions(F.sum("back")).alias("repaid"),
            cents_to_millions(F.sum("lent") - F.sum("back")).alias("net_lent"),
            count("*").alias("budget_count"),
        )
    )


def financing_by_code(financing: DataFrame, city_codes: DataFrame) -> DataFrame:
    """Sum financing per known city, year and code, with a running total across years.

    Amounts are year-to-date, so only each budget's latest month of the year is used.
    """
    budget_totals = (
        total_fund(financing)
        .where("cod_fina IS NOT NULL")
        .groupBy(*BUDGET_MONTH_KEYS, "cod_fina")
        .agg(
            F.sum(cents("zat_amt")).alias("plan"),
            F.sum(cents("fakt_amt")).alias("done"),
        )
    )
    cumulative_window = Window.partitionBy("city", "cod_fina").orderBy("report_year")
    return (
        filter_latest_month_per_year(_parse_valid_periods(budget_totals), "cod_budget")
        .transform(with_city, city_codes)
        .transform(named_cities)
        .groupBy("city", "report_year", "cod_fina")
        .agg(sum_or_zero("plan").alias("plan"), sum_or_zero("done").alias("done"))
        .select(
            "city",
            "report_year",
            "cod_fina",
            cents_to_millions("plan").alias("planned"),
            cents_to_millions("done").alias("executed"),
            cents_to_millions(F.sum("done").over(cumulative_window)).alias(
                "cumulative"
            ),
        )
    )


def _parse_valid_periods(df: DataFrame) -> DataFrame:
    """Parse ``rep_period`` as a date and drop rows where it is invalid."""
    return df.withColumn("rep_period", parse_period("rep_period")).where(
        "rep_period IS NOT NULL"
    )
