"""Anomaly scores for monthly reports, based on each city's own history and on its peers.

A category's *pace* is its log run rate: the logarithm of its year-to-date total per elapsed month.
From prior years the model learns a baseline for how far a pace deviates from the median of the
city's last three reports, per category and calendar month. This accounts for seasonality and for
the high variance early in each year. Baselines are learned from a city's *peers*, the cities in
the same size tercile.

A new report is then compared with the closest of those three reports, so that neither a single
outlier nor a level shift triggers a second alert. A category with no recent history is compared
with the median category of the same report, adjusted by its typical offset among peers.

A small budget that is missing or loaded twice barely affects its city's totals, so the budgets of
each report are checked as well.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    bit_xor,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exp,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    trunc,
    when,
    xxhash64,
)

from townledger.categories import CATEGORY_COLUMNS
from townledger.functions import typed_literal
from townledger.functions.money import cents_to_millions
from townledger.operators.ordering import binned_quantiles
from townledger.operators.totals import REPORT_KEYS, named_cities, total_fund

# Reports that deviate by at least this many standard deviations are flagged for review.
REVIEW_THRESHOLD = 6.0

RECENT_REPORTS = 3

# Paces are quantized to integer thousandths. The spread has a floor of five percent.
QUANTIZATION_SCALE = 1_000
MIN_SPREAD = 50

# The median, and one standard deviation to either side if differences are normally distributed.
_BASELINE_QUANTILES = {"low": 0.16, "typical": 0.5, "high": 0.84}

# The baselines have at most 792 rows: 2 bases x 3 size classes x 11 categories x 12 months.
_BASELINE_KEYS = ["basis", "size_class", "index", "report_month"]


def check_budget_ledgers(ledger: DataFrame) -> DataFrame:
    """Count the duplicated and missing budget ledgers in each report.

    A ledger counts as ``doubled`` if each of its lines occurs an even number of times. ``lost`` is
    the shortfall from the median ledger count of the last three reports.
    """
    lookback = (
        Window.partitionBy("city")
        .orderBy("rep_period")
        .rowsBetween(-RECENT_REPORTS, -1)
    )
    shortfall = greatest(
        _array_median(collect_list("parts").over(lookback)) - col("parts"), lit(0)
    )
    return (
        named_cities(total_fund(ledger))
        .groupBy(
            "city",
            trunc("rep_period", "month").alias("rep_period"),
            "cod_budget",
            "categ",
        )
        .agg((bit_xor(xxhash64("code", "fakt_amt")) == 0).alias("is_doubled"))
        .groupBy(*REPORT_KEYS)
        .agg(count("*").alias("parts"), count_if("is_doubled").alias("doubled"))
        .select(*REPORT_KEYS, "doubled", shortfall.alias("lost"))
    )


def score_reports(
    reports: DataFrame,
    checks: DataFrame,
    year: int,
    threshold: float = REVIEW_THRESHOLD,
) -> DataFrame:
    """Score each named city's ``monthly_reports`` for a year against baselines from prior years.

    ``score`` is the largest deviation of any category, in standard deviations; it is null if
    nothing could be compared. It is explained by ``category``, its ``value`` and ``expected_value``
    in millions, and the ``basis`` of that expectation. ``missing_categories`` are present in each
    of the last three reports but absent from this one. A high score, a missing category or a
    finding from ``check_budget_ledgers`` sets ``needs_review``, and ``reason`` gives the
    highest-priority cause.
    """
    paces = _category_paces(named_cities(reports), year)
    baselines = _compute_baselines(paces.where(F.year("rep_period") < year))
    spread = greatest((col("high") - col("low")) / 2, lit(MIN_SPREAD))
    score_details = struct(
        (F.abs("surprise") / spread).alias("score"),
        "category",
        cents_to_millions("cents").alias("value"),
        (cents_to_millions("cents") / exp(col("surprise") / QUANTIZATION_SCALE)).alias(
            "expected_value"
        ),
        "basis",
    )
    is_missing = isnull("pace") & (size("recent") == RECENT_REPORTS)
    reason = (
        when(col("doubled") > 0, "loaded_twice")
        .when(col("lost") > 0, "lost_budget")
        .when(size("missing_categories") > 0, "missing_category")
        .when(col("score") >= threshold, "unusual_amount")
    )
    return (
        paces.where(F.year("rep_period") == year)
        .withColumn(
            "basis", when(size("recent") > 0, "own_history").otherwise("peer_mix")
        )
        .join(broadcast(baselines), _BASELINE_KEYS, "left")
        .withColumn(
            "category",
            get(typed_literal(list(CATEGORY_COLUMNS), "array<string>"), "index"),
        )
        .withColumn("surprise", _min_deviation())
        .groupBy(*REPORT_KEYS)
        .agg(
            F.max(when(isnotnull("surprise"), score_details)).alias("worst"),
            collect_list(when(is_missing, col("category"))).alias("missing"),
        )
        .select(
            *REPORT_KEYS, "worst.*", sort_array("missing").alias("missing_categories")
        )
        .join(checks, list(REPORT_KEYS))
        .withColumns({"needs_review": reason.isNotNull(), "reason": reason})
        .drop("doubled", "lost")
    )


def _category_paces(reports: DataFrame, year: int) -> DataFrame:
    """Return ``pace``, ``recent`` paces and the report median (``middle``) per report and category."""
    pace_sql = f"CAST(ln(nullif(abs(total), 0) / month(rep_period)) * {QUANTIZATION_SCALE} AS INT)"
    lookback = (
        Window.partitionBy("city")
        .orderBy("rep_period")
        .rowsBetween(-RECENT_REPORTS, -1)
    )
    with_paces = (
        reports.select(*REPORT_KEYS, array(*CATEGORY_COLUMNS.values()).alias("totals"))
        .selectExpr("*", f"transform(totals, total -> {pace_sql}) AS paces")
        .withColumn("middle", _array_median(array_compact("paces")))
    )
    history = with_paces.where(F.year("rep_period") < year)
    terciles = binned_quantiles(
        history, [], "middle", {"small": 1 / 3, "large": 2 / 3}
    ).first()
    city_size = coalesce(_array_median(collect_list("middle").over(lookback)), "middle")
    size_class = sum(
        when(city_size > lit(cutoff), 1).otherwise(0) for cutoff in terciles
    )
    return (
        with_paces.withColumn("earlier", collect_list("paces").over(lookback))
        .withColumn("size_class", size_class)
        .select("*", posexplode("paces").alias("index", "pace"))
        .selectExpr(
            *REPORT_KEYS,
            "size_class",
            "index",
            "pace",
            "middle",
            "month(rep_period) AS report_month",
            "totals[index] AS cents",
            "array_compact(transform(earlier, report -> report[index])) AS recent",
        )
    )


def _compute_baselines(history: DataFrame) -> DataFrame:
    """Compute the ``_BASELINE_QUANTILES`` of a pace minus its basis, grouped by ``_BASELINE_KEYS``."""
    differences = history.select(
        *_BASELINE_KEYS[1:],
        (col("pace") - _array_median(col("recent"))).alias("own_history"),
        (col("pace") - col("middle")).alias("peer_mix"),
    ).unpivot(_BASELINE_KEYS[1:], None, "basis", "difference")
    return binned_quantiles(
        differences, _BASELINE_KEYS, "difference", _BASELINE_QUANTILES
    )


def _min_deviation() -> Column:
    """Return the signed deviation of a pace from the closest of its expected values."""

    def compute_deviation(basis: Column) -> Column:
        difference = col("pace") - basis - col("typical")
        return struct(F.abs(difference).alias("size"), difference.alias("signed"))

    bases = when(size("recent") > 0, col("recent")).otherwise(array("middle"))
    return array_min(transform(bases, compute_deviation))["signed"]


def _array_median(values: Column) -> Column:
    """Return the lower median of an array without nulls, or null if it is empty."""
    return get(sort_array(values), ((size(values) - 1) / 2).cast("int"))
