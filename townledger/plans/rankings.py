"""Jobs that rank cities by indicator change and validate the indicator table.

Each city's own latest month in the selected year is compared with the same month of the base
year. ``pct_change`` is a fraction; it is null when the base value is missing or 0, and its sign is
inverted when the base value is negative.
"""

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from townledger.categories import RANKING_INDICATORS
from townledger.defaults import (
    BASE_YEAR,
    LAST_FULL_YEAR,
    PREVIEW_ROWS,
    SELECTABLE_YEARS,
    SELECTED_YEAR,
)
from townledger.errors import check_choice, check_count
from townledger.lookups.prices import PriceIndex
from townledger.operators import estimates, indicators, ranking, totals
from townledger.operators.ordering import preview
from townledger.sources.inputs import COARSE_TAXONOMY, InputReader, read_csv_table
from townledger.sources.store import Store

TABLE = "city_indicators"
ALL_INDICATORS = tuple(RANKING_INDICATORS)


def city_change_ranking(
    spark: SparkSession,
    data_dir: str,
    indicator: str = "income",
    base_year: int = BASE_YEAR,
    year: int = SELECTED_YEAR,
) -> DataFrame:
    """Rank cities by the relative change in an indicator, largest decrease first.

    As with the other jobs that read only the indicator table, ``data_dir`` may be a CSV file.
    """
    indicator_df = _read_indicators(spark, data_dir, indicator)
    changes = ranking.latest_changes(indicator_df, [indicator], base_year, [year])
    return ranking.rank_cities(changes).drop(*ranking.RANKING_KEYS)


def real_change_ranking(
    spark: SparkSession,
    data_dir: str,
    indicator: str = "income",
    base_year: int = BASE_YEAR,
    year: int = SELECTED_YEAR,
) -> DataFrame:
    """Rank cities by the inflation-adjusted change in an indicator.

    Values are year to date, so each is deflated by the mean price index of the months it covers.
    Changes that are equal when rounded to nine decimal places are treated as ties.
    """
    indicator_df = _read_indicators(spark, data_dir, indicator)
    nominal = ranking.latest_changes(indicator_df, [indicator], base_year, [year])
    price_index = PriceIndex.from_table(
        InputReader(spark, data_dir).table("price_index")
    )
    changes = ranking.adjust_for_inflation(nominal, price_index, base_year, year)
    return ranking.rank_cities(changes, by=F.round("real_change", 9)).drop(
        *ranking.RANKING_KEYS
    )


def change_ranking_all_choices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    base_year: int = BASE_YEAR,
    years: Sequence[int] = SELECTABLE_YEARS,
) -> DataFrame:
    """Publish ``rankings``: one ranking per indicator and year, with each city's rank change."""
    changes = ranking.latest_changes(
        _read_indicators(spark, data_dir), ALL_INDICATORS, base_year, years
    )
    changes = changes.select(
        *ranking.RANKING_KEYS, "city", "report_month", "pct_change"
    )
    ranked = ranking.with_rank_change(ranking.rank_cities(changes))
    return Store(spark, output_dir).publish("rankings", ranked)


def growth_split_summary(
    spark: SparkSession,
    data_dir: str,
    base_year: int = BASE_YEAR,
    year: int = SELECTED_YEAR,
) -> DataFrame:
    """Count cities with and without growth for each indicator, and add the chart caption."""
    changes = ranking.latest_changes(
        _read_indicators(spark, data_dir), ALL_INDICATORS, base_year, [year]
    )
    return ranking.growth_split(changes, base_year).drop("selected_year")


def ranking_percent_labels(
    spark: SparkSession,
    data_dir: str,
    indicator: str = "op_surplus",
    base_year: int = BASE_YEAR,
    year: int = LAST_FULL_YEAR,
) -> DataFrame:
    """Format each city's change as a signed percentage label for its bar."""
    indicator_df = _read_indicators(spark, data_dir, indicator)
    changes = ranking.latest_changes(indicator_df, [indicator], base_year, [year])
    labels = ranking.with_percent_labels(changes)
    return labels.select("city", "report_month", "pct_change", "label", "text_anchor")


def approx_change_percentiles(
    spark: SparkSession,
    data_dir: str,
    indicator: str = "income",
    base_year: int = BASE_YEAR,
    years: Sequence[int] = SELECTABLE_YEARS,
) -> DataFrame:
    """Estimate the percentile rank (0 to 1) of each city's change per month, to within 0.01."""
    indicator_df = _read_indicators(spark, data_dir, indicator)
    return estimates.change_percentile_ranks(
        ranking.monthly_changes(indicator_df, [indicator], base_year, years)
    )


def indicator_year_pivot(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int] = (BASE_YEAR, *SELECTABLE_YEARS),
) -> DataFrame:
    """Pivot years into columns, with one row per city, calendar month and indicator."""
    return ranking.pivot_by_year(
        _read_indicators(spark, data_dir), ALL_INDICATORS, years
    )


def indicator_file_preview(
    spark: SparkSession, data_dir: str, rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first rows, ordered by city and month, for the ranking chart's data tab."""
    check_count("rows", rows)
    indicator_df = _read_indicators(spark, data_dir)
    return preview(indicator_df, indicator_df.columns, rows)


def indicator_gap_fill(
    spark: SparkSession, data_dir: str, indicator: str = "income"
) -> DataFrame:
    """Interpolate missing months within each year of each city's year-to-date series."""
    return indicators.interpolate_missing_months(
        _read_indicators(spark, data_dir, indicator), indicator
    )


def indicator_outliers(
    spark: SparkSession,
    data_dir: str,
    indicator: str = "income",
    limit: float = indicators.OUTLIER_THRESHOLD,
) -> DataFrame:
    """Find outliers that deviate enough from a city's typical level to distort the ranking."""
    return indicators.find_outliers(
        _read_indicators(spark, data_dir, indicator), indicator, limit
    )


def indicator_ledger_gaps(
    spark: SparkSession, data_dir: str, tolerance: float = 0.01
) -> DataFrame:
    """Find indicator values that differ from the ledgers and make the two dashboards disagree."""
    reports = totals.monthly_reports(
        *InputReader(spark, data_dir).ledger_with(COARSE_TAXONOMY)
    )
    derived = totals.ranking_indicators(reports)
    return indicators.find_discrepancies(
        _read_indicators(spark, data_dir), derived, tolerance
    )


def _read_indicators(
    spark: SparkSession, path: str, indicator: str | None = None
) -> DataFrame:
    """Read the indicator table from a directory or CSV file, selecting one or all indicators."""
    if indicator is not None:
        check_choice("indicator", indicator, ALL_INDICATORS)
    columns = (
        *totals.REPORT_KEYS,
        *(ALL_INDICATORS if indicator is None else [indicator]),
    )
    parent_dir, basename = posixpath.split(str(path).rstrip("/"))
    if basename == f"{TABLE}.csv":
        # This may be a published release, which is read losslessly through its parent directory.
        return InputReader(spark, parent_dir or ".").table(TABLE, *columns)
    if basename.endswith(".csv"):
        return read_csv_table(spark, path, TABLE, *columns)
    return InputReader(spark, path).table(TABLE, *columns)
