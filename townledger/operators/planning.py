"""Execution rate and version history of the amended annual plan, ``zat_amt``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lag, min_by

from townledger.functions.money import cents, cents_to_millions, cents_to_units
from townledger.lookups.taxonomy import CATEGORY_ID, Taxonomy
from townledger.operators.ordering import monthly_maxima
from townledger.operators.totals import REPORT_KEYS, classified_lines, total_fund

EXPENSE_LINE_KEYS = ("cod_budget", "cod_cons_ek")


def plan_execution(ledger: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Sum planned and executed amounts per city, month and category, for lines that have both."""
    return (
        classified_lines(ledger, taxonomy)
        .where("zat_amt IS NOT NULL AND fakt_amt IS NOT NULL")
        .groupBy(*REPORT_KEYS, CATEGORY_ID)
        .agg(
            F.sum(cents("zat_amt")).alias("plan"),
            F.sum(cents("fakt_amt")).alias("done"),
        )
        .select(
            *REPORT_KEYS,
            *taxonomy.names(),
            cents_to_millions("plan").alias("planned"),
            cents_to_millions("done").alias("executed"),
            expr("IF(plan > 0, 100D * done / plan, NULL) AS execution_pct"),
            expr("plan > 0 AND done > plan AS over_plan"),
        )
    )


def plan_versions(expenses: DataFrame) -> DataFrame:
    """Collapse an expense line's consecutive reports with the same annual plan into one version."""
    year_window = Window.partitionBy(*EXPENSE_LINE_KEYS, "report_year").orderBy(
        "rep_period"
    )
    is_new_version = ~col("change").eqNullSafe(0)
    return (
        total_fund(expenses)
        .where("cod_cons_ek IS NOT NULL")
        .transform(monthly_maxima, EXPENSE_LINE_KEYS, "zat_amt")
        .withColumn(
            "change", cents("zat_amt") - cents(lag("zat_amt").over(year_window))
        )
        .withColumn(
            "version_no", count_if(is_new_version).over(year_window).cast("int")
        )
        .groupBy(*EXPENSE_LINE_KEYS, "report_year", "version_no")
        .agg(
            F.min("rep_period").alias("first_period"),
            F.max("rep_period").alias("last_period"),
            F.max("zat_amt").alias("zat_amt"),
            cents_to_units(min_by("change", "rep_period")).alias("amt_change"),
        )
    )
