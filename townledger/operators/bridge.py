"""Bridge (waterfall) analysis of the current surplus between the same month of two years."""

from collections.abc import Iterable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    get,
    inline,
    lit,
    month,
    posexplode,
    row_number,
    when,
    zeroifnull,
)

from townledger.categories import (
    CAPITAL_CATEGORIES,
    CATEGORY_COLUMNS,
    CURRENT_CATEGORIES,
)
from townledger.errors import check_years
from townledger.functions import array_from_exprs, typed_literal
from townledger.functions.labels import short_number, whole_number, format_year_to_date
from townledger.functions.money import (
    row_sum,
    sum_as_decimal,
    cents_to_millions,
    sum_or_zero,
)
from townledger.functions.periods import within_periods, within_years
from townledger.lookups.taxonomy import CATEGORY_ID, Taxonomy
from townledger.operators.ordering import top_n_per_key
from townledger.operators.totals import category_totals, classified_lines, named_cities

BARS = ("base", *CURRENT_CATEGORIES, "current")
YEAR_COLUMNS = ("base_year", "selected_year")
BRIDGE_KEYS = (*YEAR_COLUMNS, "city", "report_month")

_CHANGE_COLUMNS = [CATEGORY_COLUMNS[category] for category in CURRENT_CATEGORIES]


class Comparison(NamedTuple):
    """Two years and the month to compare. ``report_month`` is None if there is no data."""

    base_year: int
    selected_year: int
    report_month: int | None

    @property
    def periods(self) -> list[date]:
        """The base and selected periods, or an empty list if there is no report month."""
        years = (self.base_year, self.selected_year) if self.report_month else ()
        return [date(year, self.report_month, 1) for year in years]


def latest_comparisons(
    df: DataFrame, year_pairs: Sequence[tuple[int, int]]
) -> list[Comparison]:
    """Build a comparison per (base, selected) pair at the selected year's latest month in ``df``.

    Collects one row per selected year to the driver. Resolving the months up front lets downstream
    queries prune all other months at scan time.
    """
    for pair in year_pairs:
        check_years(*pair)
    by_year = df.where(within_years(year for _, year in year_pairs)).groupBy(
        F.year("rep_period")
    )
    latest_months = dict(by_year.agg(month(F.max("rep_period"))).collect())
    return [
        Comparison(base, year, latest_months.get(year)) for base, year in year_pairs
    ]


def filter_compared_periods(
    df: DataFrame, comparisons: Iterable[Comparison]
) -> DataFrame:
    """Filter rows to the periods used by the given comparisons."""
    return df.where(
        within_periods(period for comp in comparisons for period in comp.periods)
    )


def surplus_changes(reports: DataFrame, comparisons: Sequence[Comparison]) -> DataFrame:
    """Compute bridge components per comparison for each city that reported in the selected month.

    ``base_surplus`` is null if there is no base report. Each current category's column holds its
    change, with missing or null totals treated as 0. All amounts are in cents.
    """
    comparison_array = typed_literal(
        [comparison._asdict() for comparison in comparisons],
        "array<struct<base_year: int, selected_year: int, report_month: int>>",
    )
    return (
        filter_compared_periods(reports, comparisons)
        .select(
            "*", F.year("rep_period").alias("report_year"), inline(comparison_array)
        )
        .where(
            "month(rep_period) = report_month AND report_year IN (base_year, selected_year)"
        )
        .selectExpr("*", "report_year = base_year AS is_base")
        .groupBy(*BRIDGE_KEYS)
        .agg(
            expr("max(IF(is_base, current_surplus, NULL)) AS base_surplus"),
            expr("max(IF(is_base, NULL, current_surplus)) AS current_surplus"),
            *(
                expr(f"sum(IF(is_base, -1, 1) * coalesce({c}, 0)) AS {c}")
                for c in _CHANGE_COLUMNS
            ),
        )
        .where("current_surplus IS NOT NULL")
    )


def latest_changes(
    reports: DataFrame, year_pairs: Sequence[tuple[int, int]]
) -> DataFrame:
    """Compute ``surplus_changes`` from stored reports at each selected year's latest month."""
    return surplus_changes(reports, latest_comparisons(reports, year_pairs))


def build_waterfall(changes: DataFrame) -> DataFrame:
    """Explode ``surplus_changes`` into eleven waterfall bars per bridge, in millions.

    Each bar spans ``prior`` to ``accu``. The last bar starts at zero, so unclassified amounts
    appear as a step before it. If there is no base report, only the last bar has a value.
    """
    delta_exprs = [
        f"IF(base_surplus IS NULL, NULL, {column})" for column in _CHANGE_COLUMNS
    ]
    running_totals = [
        " + ".join(["base_surplus", *_CHANGE_COLUMNS[:n]])
        for n in range(len(_CHANGE_COLUMNS) + 1)
    ]
    bars = changes.select(
        *BRIDGE_KEYS,
        array_from_exprs([*running_totals, "current_surplus"]).alias("levels"),
        posexplode(
            array_from_exprs(["base_surplus", *delta_exprs, "current_surplus"])
        ).alias("index", "cents"),
    )
    index = col("index")
    last_index = len(BARS) - 1
    bar_names = typed_literal(BARS, "array<string>")
    prior = zeroifnull(when(index < last_index, get("levels", index - 1)))
    direction = (
        when(index.isin(0, last_index), "Total")
        .when(col("cents") >= 0, "Increase")
        .otherwise("Decrease")
    )
    return bars.select(
        *BRIDGE_KEYS,
        (index + 1).alias("pos"),
        get(bar_names, index).alias("bar"),
        cents_to_millions("cents").alias("value"),
        cents_to_millions(get("levels", index)).alias("accu"),
        cents_to_millions(prior).alias("prior"),
        get(bar_names, index + 1).alias("next_bar"),
        direction.alias("direction"),
    )


def with_bar_labels(bars: DataFrame) -> DataFrame:
    """Add each bar's axis ``label``, ``tooltip``, abbreviated ``figure`` and its ``label_side``."""
    year = expr(
        "CASE bar WHEN 'base' THEN base_year WHEN 'current' THEN selected_year END"
    )
    total_label = concat(
        lit("Current surplus \n"), format_year_to_date("report_month", year)
    )
    label = coalesce(total_label, "bar")
    tooltip = concat(
        label,
        lit("\nProfit: "),
        whole_number("value"),
        lit("\nRunning Total: "),
        whole_number("accu"),
    )
    side = when(col("value") >= 0, "above").when(col("value") < 0, "below")
    return bars.withColumns(
        {
            "label": label,
            "tooltip": tooltip,
            "figure": short_number("value"),
            "label_side": side,
        }
    )


def reconcile(changes: DataFrame) -> DataFrame:
    """Split the surplus change into explained and residual amounts for cities with both reports."""
    explained = row_sum(*_CHANGE_COLUMNS)
    residual = col("current_surplus") - col("base_surplus") - explained
    return changes.where("base_surplus IS NOT NULL").select(
        "city",
        cents_to_millions("base_surplus").alias("base_surplus"),
        cents_to_millions("current_surplus").alias("current_surplus"),
        cents_to_millions(explained).alias("explained"),
        cents_to_millions(residual).alias("residual"),
        (residual == 0).alias("closes"),
    )


def national_bridge(
    ledger: DataFrame, taxonomy: Taxonomy, comparison: Comparison
) -> DataFrame:
    """Build an all-city bridge: category changes for cities in both years, plus entries and exits."""
    totals = (
        category_totals(filter_compared_periods(ledger, [comparison]), taxonomy)
        .withColumn("is_base", F.year("rep_period") == comparison.base_year)
        .withColumn("is_capital", taxonomy.is_any_of(CAPITAL_CATEGORIES))
        .transform(_with_both_periods_flag, "rep_period", "rep_period")
        .groupBy("stayed", "is_base", "is_capital", "category")
        .agg(when(~col("is_capital"), sum_as_decimal("cents")).alias("cents"))
    )
    contributions = """
        explode(map(
            'base',     IF(is_base, cents, 0),
            'left',     IF(is_base AND NOT stayed, -cents, 0),
            'category', IF(is_base, -cents, cents),
            'entered',  IF(is_base OR stayed, 0, cents),
            'current',  IF(is_base, 0, cents)
        )) AS (kind, part)"""
    return (
        totals.selectExpr("*", contributions)
        .where("kind != 'category' OR (stayed AND NOT is_capital)")
        .groupBy(
            "kind", when(col("kind") == "category", col("category")).alias("category")
        )
        .agg(cents_to_millions(sum_or_zero("part")).alias("value"))
    )


def detailed_bridge(
    ledger: DataFrame, coarse: Taxonomy, detailed: Taxonomy, comparison: Comparison
) -> DataFrame:
    """Compute each city's surplus change by detailed category, with a running total.

    Capital lines are still identified by the coarse lookup, since the two lookups do not nest.
    """
    lines = classified_lines(filter_compared_periods(ledger, [comparison]), detailed)
    lines = lines.withColumn(
        "is_capital", coarse.is_any_of(CAPITAL_CATEGORIES, coarse.classify())
    )
    totals = _compare_matched_cities(
        lines, comparison, CATEGORY_ID, "is_capital"
    ).where("NOT is_capital")
    city_window = Window.partitionBy("city")
    running_window = city_window.orderBy(CATEGORY_ID)
    return totals.select(
        "city",
        *detailed.names(),
        row_number().over(running_window).alias("pos"),
        cents_to_millions("base").alias("base_value"),
        cents_to_millions("current").alias("current_value"),
        cents_to_millions("change").alias("value_change"),
        cents_to_millions(
            F.sum("base").over(city_window) + F.sum("change").over(running_window)
        ).alias("accu"),
    )


def largest_code_changes(
    ledger: DataFrame, taxonomy: Taxonomy, comparison: Comparison, top_n: int
) -> DataFrame:
    """Return each city's ``top_n`` line codes by absolute impact on its current surplus."""
    lines = classified_lines(filter_compared_periods(ledger, [comparison]), taxonomy)
    changes = (
        _compare_matched_cities(lines, comparison, CATEGORY_ID, "code")
        .where("code IS NOT NULL AND change != 0")
        .where(~taxonomy.is_any_of(CAPITAL_CATEGORIES))
        .select(
            "*", *taxonomy.names(), cents_to_millions("change").alias("value_change")
        )
    )
    top_changes = top_n_per_key(
        changes, ["city"], [F.abs("change").desc(), "categ", "code"], top_n
    )
    return top_changes.select(
        "city", "rank_pos", "categ", "code", "category", "value_change"
    )


def _compare_matched_cities(
    lines: DataFrame, comparison: Comparison, *keys: str
) -> DataFrame:
    """Aggregate ``base``, ``current`` and ``change`` by keys for named cities in both years."""
    is_base = F.year("rep_period") == comparison.base_year
    return (
        named_cities(lines)
        .groupBy("city", *keys)
        .agg(
            sum_or_zero(when(is_base, col("cents"))).alias("base"),
            sum_or_zero(when(~is_base, col("cents"))).alias("current"),
            F.min("rep_period").alias("earliest"),
            F.max("rep_period").alias("latest"),
        )
        .transform(_with_both_periods_flag, "earliest", "latest")
        .where("stayed")
        .selectExpr("*", "current - base AS change")
    )


def _with_both_periods_flag(totals: DataFrame, earliest: str, latest: str) -> DataFrame:
    """Add a ``stayed`` flag that is true if the city has totals in both compared periods."""
    city_window = Window.partitionBy("city")
    return totals.withColumn(
        "stayed", F.min(earliest).over(city_window) < F.max(latest).over(city_window)
    )
