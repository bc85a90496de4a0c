"""Gap filling and data quality checks for the externally prepared indicator table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    isnotnull,
    isnull,
    lead,
    median,
    month,
    when,
)

from townledger.categories import RANKING_INDICATORS
from townledger.errors import check_choice
from townledger.functions import array_from_exprs
from townledger.functions.money import ratio
from townledger.operators.ordering import monthly_maxima
from townledger.operators.totals import REPORT_KEYS, named_cities

# Scale factor and standard outlier threshold for the modified z-score (Iglewicz and Hoaglin).
MAD_TO_Z_SCORE = 0.6745
OUTLIER_THRESHOLD = 3.5

# A spread below this is floating-point noise and would flag every value as an outlier.
MIN_SPREAD = 1e-9


def monthly_figures(df: DataFrame, indicator: str) -> DataFrame:
    """Return the maximum non-null indicator value per named city and month, as ``figure``."""
    check_choice("indicator", indicator, RANKING_INDICATORS)
    indicator_values = named_cities(df).withColumnRenamed(indicator, "figure")
    return monthly_maxima(indicator_values, ["city"], "figure")


def interpolate_missing_months(df: DataFrame, indicator: str) -> DataFrame:
    """Return monthly values, linearly interpolating gaps between known months of the same year."""
    year_window = Window.partitionBy("city", "report_year").orderBy("rep_period")
    months_to_next = month(lead("rep_period").over(year_window)) - month("rep_period")
    return (
        monthly_figures(df, indicator)
        .withColumns(
            {"span": months_to_next, "next_figure": lead("figure").over(year_window)}
        )
        .selectExpr("*", "explode(sequence(0, coalesce(span, 1) - 1)) AS step")
        .selectExpr(
            "city",
            "add_months(rep_period, step) AS rep_period",
            f"IF(step = 0, figure, figure + (next_figure - figure) * step / span) AS {indicator}",
            "step > 0 AS is_filled",
        )
    )


def find_outliers(
    df: DataFrame, indicator: str, threshold: float = OUTLIER_THRESHOLD
) -> DataFrame:
    """Return months whose value per elapsed month is an outlier relative to the city's median.

    Scores are scaled by the median absolute deviation (MAD), which is robust to outliers.
    """
    city_window = Window.partitionBy("city")
    deviation = col("monthly_rate") - col("usual_rate")
    return (
        monthly_figures(df, indicator)
        .selectExpr(*REPORT_KEYS, "figure / month(rep_period) AS monthly_rate")
        .withColumn("usual_rate", median("monthly_rate").over(city_window))
        .withColumn("spread", median(F.abs(deviation)).over(city_window))
        .withColumn("score", ratio(MAD_TO_Z_SCORE * deviation, "spread"))
        .where((col("spread") >= MIN_SPREAD) & (F.abs("score") > threshold))
        .drop("spread")
    )


def find_discrepancies(
    prepared: DataFrame, derived: DataFrame, tolerance: float
) -> DataFrame:
    """Reconcile prepared indicators against ledger-derived ones and return the mismatches.

    Two values match if they differ by at most ``tolerance`` times the larger absolute value.
    """
    pairs = array_from_exprs(
        f"struct('{name}' AS indicator, "
        f"max({name}) FILTER (WHERE is_prepared) AS prepared_value, "
        f"max({name}) FILTER (WHERE NOT is_prepared) AS ledger_value)"
        for name in RANKING_INDICATORS
    )
    max_difference = (
        greatest(F.abs("prepared_value"), F.abs("ledger_value")) * tolerance
    )
    discrepancy_kind = (
        when(isnull("prepared_value") & isnotnull("ledger_value"), "not_prepared")
        .when(isnotnull("prepared_value") & isnull("ledger_value"), "not_in_ledgers")
        .when(F.abs("difference") > max_difference, "different")
    )
    return (
        prepared.selectExpr("*", "true AS is_prepared")
        .unionByName(derived.selectExpr("*", "false AS is_prepared"))
        .transform(named_cities)
        .groupBy(*REPORT_KEYS)
        .agg(pairs.alias("pairs"))
        .selectExpr(*REPORT_KEYS, "inline(pairs)")
        .selectExpr("*", "prepared_value - ledger_value AS difference")
        .withColumn("kind", discrepancy_kind)
        .where("kind IS NOT NULL")
    )
