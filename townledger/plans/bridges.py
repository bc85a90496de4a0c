"""Jobs that explain the change in current surplus from a base year to a selected year.

Amounts are year to date, so both years are compared at the same month: the latest month reported
by any city in the selected year. Values are in millions. The per-city bridges by coarse category
also accept a directory that contains only the mart written by ``budget_mart_build``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from townledger.defaults import (
    BASE_YEAR,
    BASE_YEARS,
    DEFAULT_CITY,
    PREVIEW_ROWS,
    SELECTABLE_YEARS,
    SELECTED_YEAR,
)
from townledger.errors import check_count
from townledger.operators import bridge
from townledger.operators.ordering import preview
from townledger.operators.totals import total_fund
from townledger.sources.inputs import COARSE_TAXONOMY, DETAILED_TAXONOMY, InputReader
from townledger.sources.reports import read_surplus_changes
from townledger.sources.store import Store


def surplus_bridge(
    spark: SparkSession,
    data_dir: str,
    base_year: int = BASE_YEAR,
    year: int = SELECTED_YEAR,
) -> DataFrame:
    """Build each city's waterfall: base surplus, nine category changes and current surplus."""
    changes = _load_surplus_changes(spark, data_dir, [(base_year, year)])
    return bridge.build_waterfall(changes).drop(*bridge.YEAR_COLUMNS)


def city_bridge_labels(
    spark: SparkSession,
    data_dir: str,
    city: str = DEFAULT_CITY,
    base_year: int = BASE_YEAR,
    year: int = SELECTED_YEAR,
) -> DataFrame:
    """Return one city's waterfall with the chart's axis labels and tooltips."""
    changes = _load_surplus_changes(spark, data_dir, [(base_year, year)]).where(
        col("city") == city
    )
    bars = bridge.with_bar_labels(bridge.build_waterfall(changes))
    return bars.select("pos", "label", "value", "accu", "tooltip", "label_side")


def bridge_chart_marks(
    spark: SparkSession,
    data_dir: str,
    base_year: int = BASE_YEAR,
    year: int = SELECTED_YEAR,
) -> DataFrame:
    """Return each city's waterfall marks: bar bounds, directions, labels and abbreviated values."""
    changes = _load_surplus_changes(spark, data_dir, [(base_year, year)])
    bars = bridge.with_bar_labels(bridge.build_waterfall(changes))
    label_columns = ("label", "tooltip", "figure", "label_side")
    return bars.select("city", "pos", "prior", "accu", "direction", *label_columns)


def bridge_table_preview(
    spark: SparkSession,
    data_dir: str,
    base_year: int = BASE_YEAR,
    year: int = SELECTED_YEAR,
    rows: int = PREVIEW_ROWS,
) -> DataFrame:
    """Return the first bars, ordered by city and position, for the waterfall chart's data tab."""
    check_count("rows", rows)
    return preview(
        surplus_bridge(spark, data_dir, base_year, year), ["city", "pos"], rows
    )


def surplus_bridge_all_year_pairs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    base_years: Sequence[int] = BASE_YEARS,
    years: Sequence[int] = SELECTABLE_YEARS,
) -> DataFrame:
    """Publish ``bridges``: every city's waterfall for each selectable pair of distinct years."""
    year_pairs = sorted(
        {(base, year) for base in base_years for year in years if base != year}
    )
    bars = bridge.build_waterfall(_load_surplus_changes(spark, data_dir, year_pairs))
    return Store(spark, output_dir).publish(
        "bridges", bars.drop("prior", "next_bar", "direction")
    )


def bridge_reconciliation(
    spark: SparkSession,
    data_dir: str,
    base_year: int = BASE_YEAR,
    year: int = SELECTED_YEAR,
) -> DataFrame:
    """Check that each city's bars reconcile; any residual is the change in unclassified amounts."""
    return bridge.reconcile(_load_surplus_changes(spark, data_dir, [(base_year, year)]))


def national_surplus_bridge(
    spark: SparkSession,
    data_dir: str,
    base_year: int = BASE_YEAR,
    year: int = SELECTED_YEAR,
) -> DataFrame:
    """Build one bridge for all cities; category bars exclude cities present in only one period."""
    ledger, taxonomy = InputReader(spark, data_dir).ledger_with(COARSE_TAXONOMY)
    return bridge.national_bridge(
        ledger, taxonomy, _get_latest_comparison(ledger, base_year, year)
    )


def surplus_bridge_detailed(
    spark: SparkSession,
    data_dir: str,
    base_year: int = BASE_YEAR,
    year: int = SELECTED_YEAR,
) -> DataFrame:
    """Return each city's change by detailed category. Null amounts are skipped, not propagated."""
    ledger, coarse, detailed = InputReader(spark, data_dir).ledger_with(
        COARSE_TAXONOMY, DETAILED_TAXONOMY
    )
    return bridge.detailed_bridge(
        ledger, coarse, detailed, _get_latest_comparison(ledger, base_year, year)
    )


def surplus_change_top_codes(
    spark: SparkSession,
    data_dir: str,
    base_year: int = BASE_YEAR,
    year: int = SELECTED_YEAR,
    codes: int = 5,
) -> DataFrame:
    """Return the line codes that contributed most to each city's surplus change, for drill-down."""
    check_count("codes", codes)
    ledger, taxonomy = InputReader(spark, data_dir).ledger_with(COARSE_TAXONOMY)
    comparison = _get_latest_comparison(ledger, base_year, year)
    return bridge.largest_code_changes(ledger, taxonomy, comparison, codes)


def _get_latest_comparison(
    ledger: DataFrame, base_year: int, year: int
) -> bridge.Comparison:
    return bridge.latest_comparisons(total_fund(ledger), [(base_year, year)])[0]


def _load_surplus_changes(
    spark: SparkSession, data_dir: str, year_pairs: Sequence[tuple[int, int]]
) -> DataFrame:
    return read_surplus_changes(InputReader(spark, data_dir), year_pairs)
