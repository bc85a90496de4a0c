"""Reporting coverage by city and month, based only on the presence of total-fund rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    lead,
    month,
    sort_array,
    when,
    year,
)

from townledger.categories import EXPENSE, INCOME
from townledger.functions.periods import month_index
from townledger.operators.ordering import with_row_number
from townledger.operators.totals import REPORT_KEYS, named_cities, total_fund


def city_list(ledger: DataFrame) -> DataFrame:
    """List named cities, numbered in code point order, with their reporting periods and years."""
    cities = (
        named_cities(total_fund(ledger))
        .select(*REPORT_KEYS)
        .distinct()
        .groupBy("city")
        .agg(
            F.min("rep_period").alias("first_period"),
            F.max("rep_period").alias("last_period"),
            count("*").alias("period_count"),
            sort_array(collect_set(year("rep_period"))).alias("report_years"),
        )
    )
    numbered = with_row_number(cities, ["city"])
    return numbered.selectExpr("city", "position AS list_pos", *cities.columns[1:])


def latest_months(ledger: DataFrame) -> DataFrame:
    """Return the latest month per city and year, and its lag behind the overall latest month.

    The overall maximum is broadcast as one row per year; a window would put each year in one task.
    """
    city_latest = (
        total_fund(ledger)
        .groupBy("city", year("rep_period").alias("report_year"))
        .agg(month(F.max("rep_period")).alias("city_month"))
    )
    overall_latest = city_latest.groupBy("report_year").agg(
        F.max("city_month").alias("overall_month")
    )
    return city_latest.join(broadcast(overall_latest), "report_year").selectExpr(
        *city_latest.columns,
        "overall_month",
        "overall_month - city_month AS months_behind",
        "overall_month = city_month AS is_current",
    )


def find_missing_months(ledger: DataFrame) -> DataFrame:
    """Find months missing either ledger, from a city's first report to the overall latest month.

    Each report is exploded into the months up to the next report, which avoids a calendar join.
    """
    reports = (
        named_cities(total_fund(ledger))
        .groupBy(*REPORT_KEYS)
        .agg(
            bool_or(col("categ") == INCOME).alias("has_incomes"),
            bool_or(col("categ") == EXPENSE).alias("has_expenses"),
        )
    )
    # This no-op filter prevents column pruning, so Spark reuses the shuffle and scans only once.
    latest_period = reports.where("has_incomes OR has_expenses").agg(
        F.max("rep_period")
    )
    end_period = add_months(latest_period.scalar(), 1)
    city_window = Window.partitionBy("city").orderBy("rep_period")
    complete_period = when(col("has_incomes") & col("has_expenses"), col("rep_period"))
    return (
        reports.withColumn("last_complete", F.max(complete_period).over(city_window))
        .withColumn("next_period", lead("rep_period").over(city_window))
        .withColumn(
            "span", month_index(coalesce("next_period", end_period)) - month_index()
        )
        .selectExpr("*", "explode(sequence(0, span - 1)) AS step")
        .where("step > 0 OR NOT (has_incomes AND has_expenses)")
        .selectExpr(
            "city",
            "add_months(rep_period, step) AS rep_period",
            "IF(step > 0, 'both', IF(has_incomes, 'expenses', 'incomes')) AS missing_side",
            "last_complete",
        )
    )
