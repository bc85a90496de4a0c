"""Rank cities by the change in an indicator relative to a base year.

The input has ``city``, ``rep_period`` and indicator columns. Its expected grain is one row per city
and month, but duplicates occur, so the maximum non-null value is used for each month.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    element_at,
    format_string,
    inline,
    isnotnull,
    max_by,
    struct,
    when,
)

from townledger.categories import RANKING_INDICATORS
from townledger.errors import check_choice, check_years
from townledger.functions import ColumnOrName, array_from_exprs, typed_literal
from townledger.functions.labels import signed_percent, format_year_to_date
from townledger.functions.money import relative_change
from townledger.functions.periods import within_years
from townledger.lookups.prices import PriceIndex
from townledger.operators.ordering import with_row_number

RANKING_KEYS = ("indicator", "selected_year")


def pivot_by_year(
    df: DataFrame, indicators: Sequence[str], years: Sequence[int]
) -> DataFrame:
    """Pivot years into columns such as ``y2021``, per city, calendar month and indicator."""
    indicator_structs = []
    for indicator in indicators:
        check_choice("indicator", indicator, RANKING_INDICATORS)
        year_aggs = (
            f"max({indicator}) FILTER (WHERE report_year = {y:d}) AS y{y}"
            for y in years
        )
        indicator_structs.append(
            f"struct('{indicator}' AS indicator, {', '.join(year_aggs)})"
        )
    return (
        df.where(within_years(years))
        .selectExpr(
            "*", "year(rep_period) AS report_year", "month(rep_period) AS report_month"
        )
        .groupBy("city", "report_month")
        .agg(array_from_exprs(indicator_structs).alias("figures"))
        .selectExpr("city", "report_month", "inline(figures)")
    )


def monthly_changes(
    df: DataFrame, indicators: Sequence[str], base_year: int, years: Sequence[int]
) -> DataFrame:
    """Compare each monthly value in the selected years with the same month of the base year."""
    for year in years:
        check_years(base_year, year)
    year_structs = array_from_exprs(
        f"struct({y} AS selected_year, y{y} AS current_value)" for y in set(years)
    )
    base_value = col(f"y{base_year}").alias("base_value")
    return (
        pivot_by_year(df, indicators, sorted({base_year, *years}))
        .select("city", "report_month", "indicator", base_value, inline(year_structs))
        .where("current_value IS NOT NULL")
        .withColumn("pct_change", relative_change("base_value", "current_value"))
    )


def latest_changes(
    df: DataFrame, indicators: Sequence[str], base_year: int, years: Sequence[int]
) -> DataFrame:
    """Return each city's change for its latest non-null month per year, with a ``growth`` flag."""
    value_cols = ("report_month", "base_value", "current_value", "pct_change")
    return (
        monthly_changes(df, indicators, base_year, years)
        .groupBy(*RANKING_KEYS, "city")
        .agg(*(max_by(column, "report_month").alias(column) for column in value_cols))
        .selectExpr("*", "coalesce(pct_change > 0, false) AS growth")
    )


def adjust_for_inflation(
    changes: DataFrame, price_index: PriceIndex, base_year: int, year: int
) -> DataFrame:
    """Add ``real_value``, in base-year prices, to a single year of ``latest_changes``.

    Renames ``pct_change`` to ``nominal_change`` and recomputes ``growth`` from ``real_change``.
    """
    ratios = typed_literal(
        [price_index.ratio(base_year, year, month) for month in range(1, 13)],
        "array<double>",
    )
    return (
        changes.withColumnRenamed("pct_change", "nominal_change")
        .drop("growth")
        .withColumn("price_ratio", element_at(ratios, col("report_month")))
        .withColumn("real_value", col("current_value") / col("price_ratio"))
        .withColumn("real_change", relative_change("base_value", "real_value"))
        .selectExpr("*", "coalesce(real_change > 0, false) AS growth")
    )


def rank_cities(changes: DataFrame, by: ColumnOrName = "pct_change") -> DataFrame:
    """Add a 1-based ``rank_pos`` by ascending change, nulls last, breaking ties by city name."""
    sort_cols = [asc_nulls_last(by), asc_nulls_last("city")]
    ranked = with_row_number(changes, sort_cols, within=RANKING_KEYS)
    return ranked.withColumnRenamed("position", "rank_pos").drop("group_size")


def with_rank_change(ranking: DataFrame) -> DataFrame:
    """Add the year-over-year ``rank_change``, null if the city was unranked the previous year."""
    city_window = Window.partitionBy("indicator", "city").orderBy("selected_year")
    previous_rank = F.max("rank_pos").over(city_window.rangeBetween(-1, -1))
    return ranking.withColumn("rank_change", col("rank_pos") - previous_rank)


def growth_split(changes: DataFrame, base_year: int) -> DataFrame:
    """Count the growing and non-growing cities in each ranking and add the chart caption."""
    group_stats = changes.groupBy(*RANKING_KEYS, "growth").agg(
        count("*").alias("city_count"),
        F.min("pct_change").alias("min_change"),
        F.max("pct_change").alias("max_change"),
        F.max("report_month").alias("latest_month"),
    )
    caption = format_string(
        f"Change in %s, %s vs {base_year} YoY",
        typed_literal(RANKING_INDICATORS, "map<string, string>")[col("indicator")],
        format_year_to_date(
            F.max("latest_month").over(Window.partitionBy(*RANKING_KEYS)),
            "selected_year",
        ),
    )
    return group_stats.withColumn("caption", caption).drop("latest_month")


def with_percent_labels(changes: DataFrame) -> DataFrame:
    """Add the percentage ``label`` and its ``text_anchor`` for each city's bar."""
    anchor = when(col("growth"), "start").otherwise("end")
    return changes.withColumns(
        {"label": signed_percent("pct_change"), "text_anchor": anchor}
    )


def streaming_latest_changes(
    df: DataFrame, indicator: str, base_year: int
) -> DataFrame:
    """Compare each city's latest value after the base year with the same month of the base year.

    Supports out-of-order streams: the state per city is the latest value and twelve base values.
    """
    check_choice("indicator", indicator, RANKING_INDICATORS)
    period_value = when(
        F.year("rep_period") > base_year, struct("rep_period", "current_value")
    )
    base_values = array_from_exprs(
        f"max(current_value) FILTER (WHERE rep_period = make_date({base_year:d}, {month}, 1))"
        for month in range(1, 13)
    )
    return (
        df.withColumnRenamed(indicator, "current_value")
        .where(
            isnotnull("current_value") & (col("rep_period") >= date(base_year, 1, 1))
        )
        .groupBy("city")
        .agg(F.max(period_value).alias("newest"), base_values.alias("base_figures"))
        .where("newest IS NOT NULL")
        .select(
            "city",
            "newest.rep_period",
            element_at("base_figures", F.month("newest.rep_period")).alias(
                "base_value"
            ),
            "newest.current_value",
        )
        .withColumn("pct_change", relative_change("base_value", "current_value"))
    )
