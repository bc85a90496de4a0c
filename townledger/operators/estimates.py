"""Approximate aggregations using mergeable sketches whose size is independent of group size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    count,
    explode,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    percentile_approx,
    xxhash64,
    year,
)

from townledger.functions import array_from_exprs
from townledger.lookups.taxonomy import CATEGORY_ID, Taxonomy
from townledger.operators.totals import classified_lines, named_cities, total_fund

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8 percent.
REGISTER_BITS = 14

# 2**8 - 1 evenly spaced quantiles resolve a percentile rank to within 0.2 percent.
BINARY_SEARCH_DEPTH = 8


def amount_quantiles(ledger: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Compute exact line counts and approximate amount ``QUANTILES`` per month and category."""
    estimates = percentile_approx(
        "fakt_amt", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        classified_lines(ledger, taxonomy)
        .where("fakt_amt IS NOT NULL")
        .groupBy("rep_period", CATEGORY_ID)
        .agg(count("*").alias("row_count"), estimates.alias("estimates"))
        .select(
            *taxonomy.names(),
            "rep_period",
            "row_count",
            *(
                get("estimates", index).alias(name)
                for index, name in enumerate(QUANTILES)
            ),
        )
    )


def budgets_per_code(ledger: DataFrame) -> DataFrame:
    """Estimate distinct budgets with a non-zero amount per code, by year and overall (null year).

    Requires ``cod_budget``. The overall count merges the yearly sketches, so one scan is enough.
    """
    # Merge the sketch with itself to make its estimate independent of row order.
    merged_sketch = hll_union_agg("budgets")
    estimate = hll_sketch_estimate(hll_union(merged_sketch, merged_sketch))
    return (
        total_fund(ledger)
        .where("code IS NOT NULL AND fakt_amt != 0")
        .groupBy("code", "categ", year("rep_period").alias("year"))
        .agg(
            count("*").alias("row_count"),
            # Hash first because the sketch ignores empty strings.
            hll_sketch_agg(xxhash64("cod_budget"), REGISTER_BITS).alias("budgets"),
        )
        .withColumn("report_year", explode(array("year", lit(None))))
        .groupBy("categ", "code", "report_year")
        .agg(F.sum("row_count").alias("row_count"), estimate.alias("budget_count"))
    )


def change_percentile_ranks(changes: DataFrame) -> DataFrame:
    """Estimate the percentile rank (0 to 1) of each named city's ``pct_change`` within its month.

    To avoid ranking a whole month in one task, one row of quantiles per month is broadcast, and a
    binary search counts the quantiles at or below each change.
    """
    num_quantiles = 2**BINARY_SEARCH_DEPTH - 1
    probabilities = array_from_exprs(
        f"{(index + 0.5) / num_quantiles}D" for index in range(num_quantiles)
    )
    valid_changes = named_cities(changes).where("pct_change IS NOT NULL")
    valid_changes = valid_changes.selectExpr(
        "city", "make_date(selected_year, report_month, 1) AS rep_period", "pct_change"
    )
    quantiles = valid_changes.groupBy("rep_period").agg(
        percentile_approx("pct_change", probabilities, QUANTILE_ACCURACY).alias("cuts")
    )
    ranked = valid_changes.join(broadcast(quantiles), "rep_period").withColumn(
        "reached", lit(0)
    )
    for step in (2**level for level in reversed(range(BINARY_SEARCH_DEPTH))):
        next_rank_expr = (
            f"reached + IF(cuts[reached + {step - 1}] <= pct_change, {step}, 0)"
        )
        ranked = ranked.withColumn("reached", expr(next_rank_expr))
    return ranked.selectExpr(
        *valid_changes.columns, f"reached / {num_quantiles} AS standing"
    )
