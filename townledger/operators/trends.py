"""Time series metrics per city.

All windows run on report-level totals, so each window partition is bounded by one city's months.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    first,
    get,
    isnotnull,
    lag,
    month,
    row_number,
    when,
    year,
)

from townledger.functions.money import cents_to_millions, ratio
from townledger.functions.periods import month_index
from townledger.lookups.taxonomy import CATEGORY_ID, Taxonomy
from townledger.operators.ordering import exact_medians
from townledger.operators.totals import (
    REPORT_KEYS,
    classified_lines,
    named_cities,
    report_totals,
    reported_categories,
)


def same_month_changes(ledger: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Compare each total with the same calendar month of the latest prior year that reported it."""
    same_month_window = Window.partitionBy(
        "city", CATEGORY_ID, month("rep_period")
    ).orderBy("rep_period")
    previous_cents = lag("cents").over(same_month_window)
    # Repartition by city before exploding into categories, so fewer rows are shuffled.
    reports = report_totals(classified_lines(ledger, taxonomy), taxonomy).repartition(
        "city"
    )
    return reported_categories(reports).select(
        *REPORT_KEYS,
        *taxonomy.names(),
        cents_to_millions("cents").alias("value"),
        lag("rep_period").over(same_month_window).alias("previous_period"),
        cents_to_millions(previous_cents).alias("previous_value"),
        cents_to_millions(col("cents") - previous_cents).alias("value_change"),
    )


def monthly_flows(ledger: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Compute monthly deltas from year-to-date totals; null after a gap within the year."""
    city_window = Window.partitionBy("city").orderBy("rep_period")
    is_consecutive = lag("rep_period").over(city_window) == add_months("rep_period", -1)
    previous_ytd = when(month("rep_period") == 1, 0).otherwise(
        get("month_before", CATEGORY_ID)
    )
    return (
        report_totals(classified_lines(ledger, taxonomy), taxonomy)
        .withColumn(
            "month_before", when(is_consecutive, lag("totals").over(city_window))
        )
        .transform(reported_categories)
        .select(
            *REPORT_KEYS,
            *taxonomy.names(),
            cents_to_millions("cents").alias("ytd_value"),
            cents_to_millions(col("cents") - previous_ytd).alias("month_flow"),
        )
    )


def trailing_twelve_months(reports: DataFrame) -> DataFrame:
    """Compute trailing twelve-month (TTM) revenues and surplus for each ``monthly_reports`` row.

    TTM is the year-to-date value plus the remainder of the prior year. Except in December, it is
    null if the prior year's December or same-month report is missing.
    """
    city_window = Window.partitionBy("city").orderBy("month_index")
    is_december = month("rep_period") == 12

    def compute_ttm(column: str) -> Column:
        ytd = col(column)
        prior_year_total = F.max(when(is_december, ytd)).over(
            city_window.rangeBetween(-11, -1)
        )
        prior_year_ytd = F.max(ytd).over(city_window.rangeBetween(-12, -12))
        return cents_to_millions(
            when(is_december, ytd).otherwise(ytd + prior_year_total - prior_year_ytd)
        )

    return reports.withColumn("month_index", month_index()).select(
        *REPORT_KEYS,
        compute_ttm("total_revenues").alias("ttm_revenues"),
        compute_ttm("current_surplus").alias("ttm_surplus"),
    )


def seasonal_profile(ledger: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Compute the median year-to-date share of December's total per category and calendar month."""
    city_year_window = Window.partitionBy("city", year("rep_period"))
    december_totals = first(
        when(col("report_month") == 12, col("totals")), ignorenulls=True
    )
    shares = (
        report_totals(classified_lines(named_cities(ledger), taxonomy), taxonomy)
        .withColumn("report_month", month("rep_period"))
        .withColumn("december", december_totals.over(city_year_window))
        .transform(reported_categories)
        .withColumn("share", ratio("cents", get("december", CATEGORY_ID)))
        .where(isnotnull("share") & taxonomy.label().isNotNull())
    )
    return exact_medians(
        shares, [CATEGORY_ID, "report_month"], "share", identity=REPORT_KEYS
    ).select(
        *taxonomy.names(),
        "report_month",
        col("group_size").alias("share_count"),
        col("median").alias("median_share"),
    )


def deficit_streaks(reports: DataFrame) -> DataFrame:
    """Find runs of consecutive months with a negative current surplus for each non-null city."""
    city_window = Window.partitionBy("city")
    # Gaps and islands: month index minus row number is constant within a run of deficits.
    streak_id = month_index() - row_number().over(city_window.orderBy("rep_period"))
    return (
        named_cities(reports)
        .withColumn("latest_period", F.max("rep_period").over(city_window))
        .where("current_surplus < 0")
        .withColumn("streak", streak_id)
        .groupBy("city", "streak")
        .agg(
            F.min("rep_period").alias("first_period"),
            F.max("rep_period").alias("last_period"),
            count("*").cast("int").alias("month_count"),
            cents_to_millions(F.min("current_surplus")).alias("worst_surplus"),
            (F.max("rep_period") == F.max("latest_period")).alias("is_open"),
        )
        .drop("streak")
    )
