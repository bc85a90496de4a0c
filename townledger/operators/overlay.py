"""Data for the year-over-year line chart, which overlays a city's years on one date axis."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, inline, year

from townledger.categories import CHART_INDICATORS
from townledger.errors import check_choice
from townledger.functions import array_from_exprs
from townledger.functions.money import cents_to_millions
from townledger.functions.periods import replace_year

# Reference year that all dates are aligned to.
OVERLAY_YEAR = 2021


def calendar_overlay(
    reports: DataFrame, city: str | None = None, indicator: str | None = None
) -> DataFrame:
    """Build chart points, optionally filtered by city and indicator, and flag each year's last."""
    if indicator is not None:
        check_choice("indicator", indicator, CHART_INDICATORS)
    if city is not None:
        reports = reports.where(col("city") == city)
    points = array_from_exprs(
        f"struct('{name}' AS indicator, {column} AS cents)"
        for name, column in CHART_INDICATORS.items()
        if indicator in (None, name)
    )
    last_period = F.max("rep_period").over(
        Window.partitionBy("city", year("rep_period"))
    )
    return (
        reports.withColumn("is_last", last_period == col("rep_period"))
        .select("*", inline(points))
        .select(
            "city",
            "indicator",
            "rep_period",
            year("rep_period").alias("report_year"),
            replace_year(OVERLAY_YEAR).alias("aligned_date"),
            cents_to_millions("cents").alias("value"),
            "is_last",
        )
    )


def line_labels(points: DataFrame) -> DataFrame:
    """Return the last point of each ``calendar_overlay`` series with its label and chart title."""
    return points.where("is_last").select(
        "city",
        "indicator",
        format_string("%s dynamics in %s", "indicator", "city").alias("title"),
        col("report_year").cast("string").alias("label"),
        "aligned_date",
        "value",
    )
