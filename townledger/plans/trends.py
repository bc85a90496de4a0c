"""Time series jobs over each city's year-to-date figures. Values are in millions."""

from pyspark.sql import DataFrame, SparkSession

from townledger.operators import trends
from townledger.operators.totals import monthly_reports
from townledger.sources.inputs import COARSE_TAXONOMY, InputReader


def category_lag_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category total with the same month of the latest prior year that has data."""
    return trends.same_month_changes(
        *InputReader(spark, data_dir).ledger_with(COARSE_TAXONOMY)
    )


def monthly_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute non-cumulative monthly amounts per category; null if the prior month is missing."""
    return trends.monthly_flows(
        *InputReader(spark, data_dir).ledger_with(COARSE_TAXONOMY)
    )


def trailing_twelve_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing twelve-month revenue and surplus to remove seasonality."""
    reports_df = monthly_reports(
        *InputReader(spark, data_dir).ledger_with(COARSE_TAXONOMY)
    )
    return trends.trailing_twelve_months(reports_df)


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median city's cumulative share of the annual total per category and month."""
    return trends.seasonal_profile(
        *InputReader(spark, data_dir).ledger_with(COARSE_TAXONOMY)
    )


def deficit_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each city's streaks of consecutive deficit months, with severity and ongoing status."""
    return trends.deficit_streaks(
        monthly_reports(*InputReader(spark, data_dir).ledger_with(COARSE_TAXONOMY))
    )
