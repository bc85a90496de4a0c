"""Data quality checks for ledger consistency, budget codes and data dictionary coverage."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    expr,
    get,
    isnotnull,
    isnull,
    lag,
    try_multiply,
    when,
    year,
)

from townledger.categories import (
    CAPITAL_CATEGORIES,
    GENERAL_FUND,
    SPECIAL_FUND,
    TOTAL_FUND,
)
from townledger.functions import typed_literal
from townledger.functions.money import (
    row_sum,
    cents,
    cents_to_millions,
    ratio,
    sum_or_zero,
    cents_to_units,
)
from townledger.lookups.dictionary import COLUMN_TYPES
from townledger.lookups.taxonomy import CATEGORY_ID, Taxonomy
from townledger.operators.joins import union_by_name, with_city
from townledger.operators.ordering import monthly_maxima
from townledger.operators.totals import REPORT_KEYS, classified_lines, total_fund

# Percentages are reported to two decimal places, so only larger differences count as errors.
PERCENT_TOLERANCE = 0.01

_FUNDS = {"general": GENERAL_FUND, "special": SPECIAL_FUND, "total": TOTAL_FUND}


def find_nullified_totals(ledger: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Find category totals nullified by a null amount, with the sum of their non-null amounts.

    Requires ``cod_budget``. The offending budget is a grouping key in the first aggregation because
    ``min`` on a string would force a sort aggregate over the whole ledger instead of a hash one.
    """
    null_amount_budget = when(isnull("cents"), col("cod_budget")).alias("at_fault")
    return (
        classified_lines(ledger, taxonomy)
        .groupBy(*REPORT_KEYS, CATEGORY_ID, null_amount_budget)
        .agg(count("*").alias("lines"), F.sum("cents").alias("cents"))
        .repartition(*REPORT_KEYS, CATEGORY_ID)
        .groupBy(*REPORT_KEYS, CATEGORY_ID)
        .agg(
            *taxonomy.names(),
            F.sum("lines").alias("row_count"),
            F.sum(when(isnotnull("at_fault"), col("lines"))).alias("null_count"),
            cents_to_millions(sum_or_zero("cents")).alias("hidden_value"),
            F.min("at_fault").alias("first_budget"),
        )
        .where("null_count > 0")
        .withColumn("affects_surplus", ~taxonomy.is_any_of(CAPITAL_CATEGORIES))
        .drop(CATEGORY_ID)
    )


def find_duplicate_lines(ledger: DataFrame) -> DataFrame:
    """Find duplicate line keys, classify them as repeats or conflicts and report the excess amount.

    Most keys are unique, so nearly every row is shuffled. To keep rows small, no minimum is stored:
    amounts are all equal if and only if their sum is count * max. Grouping by fund first keeps the
    rarely changing strings together at the end of each shuffled row, which improves compression.
    """
    line_keys = ("categ", "cod_budget", "rep_period", "fund_typ", "code")
    all_equal = (col("nulls") == 0) & (
        col("total") == try_multiply("row_count", "largest")
    )
    kind = when(isnull("largest") | all_equal, "repeat").otherwise("conflict")
    excess = cents_to_units(col("total") - col("largest"))
    return (
        ledger.where("code IS NOT NULL")
        .withColumn("cents", cents("fakt_amt"))
        .groupBy("fund_typ", "categ", "cod_budget", "rep_period", "code")
        .agg(
            count("*").alias("row_count"),
            count_if(isnull("cents")).alias("nulls"),
            F.max("cents").alias("largest"),
            F.sum("cents").alias("total"),
        )
        .where("row_count > 1")
        .select(*line_keys, "row_count", kind.alias("kind"), excess.alias("excess_amt"))
    )


def find_decreasing_amounts(ledger: DataFrame) -> DataFrame:
    """Find total-fund lines whose positive amount decreased since their previous report that year.

    Uses the maximum amount per line and month, so duplicate loads do not cause false positives.
    """
    line_keys = ("categ", "cod_budget", "code")
    line_window = Window.partitionBy(*line_keys, "report_year").orderBy("rep_period")
    return (
        monthly_maxima(
            total_fund(ledger).where("code IS NOT NULL"), line_keys, "fakt_amt"
        )
        .select(
            *line_keys,
            "rep_period",
            lag("rep_period").over(line_window).alias("previous_period"),
            "fakt_amt",
            lag("fakt_amt").over(line_window).alias("previous_amt"),
        )
        .where("previous_amt > 0 AND fakt_amt < previous_amt")
        .withColumn(
            "fall_amt", cents_to_units(cents("previous_amt") - cents("fakt_amt"))
        )
    )


def find_fund_mismatches(ledger: DataFrame) -> DataFrame:
    """Find lines where the total fund does not equal general plus special fund, to the cent."""
    line_keys = ("categ", "cod_budget", "rep_period", "code")
    fund_sums = (
        F.sum(when(col("fund_typ") == fund, col("cents"))).alias(name)
        for name, fund in _FUNDS.items()
    )
    kind = (
        when(isnull("total"), "no_total")
        .when(isnull("general") & isnull("special"), "only_total")
        .otherwise("mismatch")
    )
    amounts = (cents_to_units(name).alias(f"{name}_amt") for name in (*_FUNDS, "gap"))
    return (
        ledger.where(col("fund_typ").isin(*_FUNDS.values()) & isnotnull("code"))
        .withColumn("cents", cents("fakt_amt"))
        .groupBy(*line_keys)
        .agg(*fund_sums)
        .withColumn("gap", row_sum("total") - row_sum("general", "special"))
        .where("gap != 0")
        .select(*line_keys, *amounts, kind.alias("kind"))
    )


def count_percent_errors(ledger: DataFrame) -> DataFrame:
    """Count missing and incorrect reported percentages per ledger, city and year.

    Requires ``zat_amt`` and ``done_corr_year_pct``.
    """
    exceeds_tolerance = col("gap") > PERCENT_TOLERANCE
    return (
        ledger.withColumn("true_pct", ratio(100 * col("fakt_amt"), "zat_amt"))
        .withColumn("gap", F.abs(col("done_corr_year_pct") - col("true_pct")))
        .groupBy("categ", "city", year("rep_period").alias("report_year"))
        .agg(
            count("*").alias("row_count"),
            count("true_pct").alias("checkable_count"),
            (count("true_pct") - count("gap")).alias("missing_count"),
            count_if(exceeds_tolerance).alias("wrong_count"),
            F.max(when(exceeds_tolerance, col("gap"))).alias("worst_gap"),
        )
    )


def find_mislabelled_budgets(ledger: DataFrame, city_codes: DataFrame) -> DataFrame:
    """Find (budget, city) pairs in the ledger that do not match the budget code lookup."""
    pairs = ledger.groupBy("cod_budget", "city").agg(
        count("*").alias("row_count"),
        F.min("rep_period").alias("first_period"),
        F.max("rep_period").alias("last_period"),
    )
    kind = (
        when(isnull("listed_city"), "unlisted")
        .when(isnull("city"), "no_city")
        .when(col("city") != col("listed_city"), "different")
    )
    usage_columns = ("row_count", "first_period", "last_period")
    return (
        with_city(pairs, city_codes, "listed_city")
        .select("cod_budget", "city", "listed_city", kind.alias("kind"), *usage_columns)
        .where("kind IS NOT NULL")
    )


def dictionary_coverage(
    variable_types: DataFrame, datasets: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the declared type, row count and null count of each data dictionary variable.

    ``datasets`` maps lower-case names to tables and must not be empty. Counts are null if the
    dataset or column does not exist. The broadcast side has only one row per column.
    """
    counts = union_by_name(_null_counts(name, df) for name, df in datasets.items())
    types = {code: data_type.simpleString() for code, data_type in COLUMN_TYPES.items()}
    join_condition = expr(
        "lower(budget_item) = dataset AND lower(variable) = column_name"
    )
    return variable_types.join(broadcast(counts), join_condition, "left").select(
        "budget_item",
        "variable",
        expr("nullif(classification_type, 'NA') AS classification_type"),
        typed_literal(types, "map<string, string>")[col("col_type")].alias(
            "declared_type"
        ),
        "row_count",
        expr("row_count - filled AS null_count"),
    )


def _null_counts(dataset: str, df: DataFrame) -> DataFrame:
    """Return one row per column with its total and non-null counts, computed in a single pass."""
    column_names = typed_literal(
        [column.lower() for column in df.columns], "array<string>"
    )
    count_exprs = ", ".join(f"count(`{column}`)" for column in df.columns)
    return (
        df.selectExpr("count(*) AS row_count", f"array({count_exprs}) AS counts")
        .selectExpr(
            f"'{dataset}' AS dataset",
            "row_count",
            "posexplode(counts) AS (index, filled)",
        )
        .withColumn("column_name", get(column_names, "index"))
    )
