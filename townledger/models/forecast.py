"""Forecasts of each city's full-year revenue from its September report.

Revenue is seasonal, so scaling September by 12/9 is inaccurate. The forecast uses the median
September-to-December growth of prior years, adjusted towards the city's own past growth according
to how strongly that growth correlates across years. Growth is a log ratio quantized to an integer,
so that every sum over it is exact.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    ln,
    percentile_approx,
    rint,
    when,
)

from townledger.categories import REVENUE_CATEGORIES
from townledger.functions import typed_literal
from townledger.functions.money import cents_to_millions, ratio
from townledger.functions.periods import within_periods
from townledger.lookups.taxonomy import Taxonomy
from townledger.operators.ordering import binned_quantiles
from townledger.operators.totals import classified_lines, named_cities

PRO_RATA_GROWTH = 12 / 9
QUANTIZATION_SCALE = 2_000

# Growth is winsorized at the outer quantiles, as outliers are assumed to be faulty reports.
_FORECAST_QUANTILES = {"low": 0.05, "typical": 0.5, "high": 0.95}


def autumn_revenues(incomes: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Return known revenue as of ``september`` and ``december`` per named city and year, in millions."""

    def revenue_as_of(month: int) -> Column:
        return cents_to_millions(
            F.sum(when(F.month("rep_period") == month, col("cents")))
        )

    # Only date predicates are pushed down to the scan, so collect the years from that column first.
    years = incomes.select(F.year("rep_period")).dropna().distinct().collect()
    period_filter = within_periods(
        date(year, month, 1) for (year,) in years for month in (9, 12)
    )
    return (
        classified_lines(named_cities(incomes).where(period_filter), taxonomy)
        .where(taxonomy.is_any_of(REVENUE_CATEGORIES))
        .groupBy("city", F.year("rep_period").alias("report_year"))
        .agg(revenue_as_of(9).alias("september"), revenue_as_of(12).alias("december"))
    )


def forecast_year_end(revenues: DataFrame, years: Sequence[int]) -> DataFrame:
    """Return the given years' ``autumn_revenues`` with a positive September, adding ``forecast``.

    Each year is forecast from prior years only, falling back to pro rata growth if there are none.
    Parameters learned across all cities are broadcast as one row per forecast year.
    """
    history = (
        revenues.where("september > 0 AND december > 0")
        .select(
            "city",
            col("report_year").alias("past_year"),
            rint(ln(ratio("december", "september")) * QUANTIZATION_SCALE)
            .cast("long")
            .alias("growth"),
            explode(typed_literal(sorted(set(years)), "array<int>")).alias(
                "report_year"
            ),
        )
        .where("past_year < report_year")
    )
    quantiles = broadcast(
        binned_quantiles(history, ["report_year"], "growth", _FORECAST_QUANTILES)
    )
    city_stats = (
        history.join(quantiles, "report_year")
        .selectExpr("*", "least(greatest(growth, low), high) - typical AS excess")
        .groupBy("report_year", "city")
        .agg(
            count("*").alias("seen"),
            F.sum("excess").alias("total"),
            F.sum(col("excess") * col("excess")).alias("squares"),
        )
    )
    # Shrink a city's mean excess growth towards 0, more so with fewer years or lower persistence.
    excess_sql = "coalesce(persistence * total / (1 + (seen - 1) * persistence), 0)"
    growth_sql = f"coalesce(exp((typical + {excess_sql}) / {QUANTIZATION_SCALE}), {PRO_RATA_GROWTH}D)"
    return (
        revenues.where(col("report_year").isin(*years) & (col("september") > 0))
        .join(city_stats, ["report_year", "city"], "left")
        .join(quantiles, "report_year", "left")
        .join(broadcast(_growth_autocorrelation(city_stats)), "report_year", "left")
        .selectExpr(*revenues.columns, f"september * {growth_sql} AS forecast")
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return the median relative error of the model and the 12/9 rule per year with December actuals."""

    def median_error(estimate: Column) -> Column:
        return percentile_approx(F.abs(estimate / col("december") - 1), 0.5)

    return (
        forecasts.where("december > 0")
        .groupBy("report_year")
        .agg(
            count("*").alias("city_count"),
            median_error(col("forecast")).alias("model_error"),
            median_error(col("september") * PRO_RATA_GROWTH).alias("simple_rule_error"),
        )
    )


def _growth_autocorrelation(city_stats: DataFrame) -> DataFrame:
    """Estimate the correlation of a city's excess growth between any two years; 0 with one year."""
    covariance_sql = "try_divide(sum(total * total - squares), sum(seen * (seen - 1)))"
    correlation_sql = f"try_divide({covariance_sql}, sum(squares) / sum(seen))"
    return city_stats.groupBy("report_year").agg(
        expr(f"least(greatest({correlation_sql}, 0), 1) AS persistence")
    )
