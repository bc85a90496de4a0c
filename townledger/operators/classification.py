"""Classify ledger line codes and profile their coverage by the two category lookups."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    greatest,
    isnotnull,
    isnull,
    lit,
    nullif,
    regexp_replace,
    struct,
    trim,
    unix_date,
    when,
    zeroifnull,
)

from townledger.categories import CATEGS
from townledger.functions.money import cents, sum_as_decimal, cents_to_millions, ratio
from townledger.lookups.taxonomy import Taxonomy
from townledger.operators.ordering import create_local_df
from townledger.operators.totals import total_fund


def with_categories(
    ledger: DataFrame, coarse: Taxonomy, detailed: Taxonomy
) -> DataFrame:
    """Add ``category`` and ``detailed_category`` columns, null where the lookup has no match."""
    return ledger.withColumns(
        {
            "category": coarse.label(coarse.classify()),
            "detailed_category": detailed.label(detailed.classify()),
        }
    )


def interval_usage(ledger: DataFrame, taxonomies: Mapping[str, Taxonomy]) -> DataFrame:
    """Return each lookup interval's effective code range, gap/overlap status and ledger row count.

    The ledger is scanned once for all lookups and aggregated to one row per interval.
    """
    intervals = create_local_df(
        ledger.sparkSession,
        [
            (name, index, *interval)
            for name, taxonomy in taxonomies.items()
            for index, interval in enumerate(taxonomy.intervals)
        ],
        "taxonomy string, index int, categ string, name_type string, "
        "break_start long, break_end long, first_code long",
    )
    usage = (
        ledger.groupBy(
            *(
                taxonomy.interval_index().alias(name)
                for name, taxonomy in taxonomies.items()
            )
        )
        .count()
        .unpivot("count", list(taxonomies), "taxonomy", "index")
        .groupBy("taxonomy", "index")
        .agg(F.sum("count").alias("ledger_rows"))
    )
    declared_start = greatest("break_start", lit(1))
    status = (
        when(declared_start < col("first_code"), "overlap")
        .when(declared_start > col("first_code"), "gap")
        .otherwise("ok")
    )
    return intervals.join(broadcast(usage), ["taxonomy", "index"], "left").select(
        "taxonomy",
        "categ",
        "break_end",
        "name_type",
        "first_code",
        status.alias("start_status"),
        zeroifnull("ledger_rows").alias("ledger_rows"),
    )


def crosswalk(ledger: DataFrame, coarse: Taxonomy, detailed: Taxonomy) -> DataFrame:
    """Break down each coarse category's monthly code count and amount by detailed category."""
    code_totals = (
        total_fund(ledger)
        .withColumn("cents", cents("fakt_amt"))
        .groupBy("rep_period", "categ", "code")
        .agg(sum_as_decimal("cents").alias("cents"))
    )
    category_total = F.sum("cents").over(
        Window.partitionBy("rep_period", "categ", "category")
    )
    return (
        with_categories(code_totals, coarse, detailed)
        .groupBy("rep_period", "categ", "category", "detailed_category")
        .agg(count("code").alias("code_count"), F.sum("cents").alias("cents"))
        .withColumns(
            {
                "amount": cents_to_millions("cents"),
                "share": ratio("cents", category_total),
            }
        )
        .drop("cents")
    )


def uncovered_codes(ledger: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Return unmatched total-fund codes per month, with the reason, city count and amount.

    The filter uses simple comparisons so it can be pushed down to Parquet column statistics.
    """
    out_of_range = (
        f"(categ = '{categ}' AND code > {taxonomy.last_code(categ)})"
        for categ in CATEGS
    )
    reason = (
        when(isnull("code"), "null_code")
        .when(col("code") <= 0, "not_positive")
        .otherwise("above_last_break")
    )
    keys = ("categ", "code", "rep_period")
    return (
        total_fund(ledger)
        .where(" OR ".join(["code IS NULL", "code <= 0", *out_of_range]))
        .groupBy(*keys, "city")
        .agg(count("*").alias("row_count"), F.sum(cents("fakt_amt")).alias("cents"))
        .groupBy(*keys)
        .agg(
            reason.alias("reason"),
            F.sum("row_count").alias("row_count"),
            count("city").alias("city_count"),
            cents_to_millions(sum_as_decimal("cents")).alias("amount"),
        )
    )


def code_catalog(ledger: DataFrame) -> DataFrame:
    """Return each code's period range, distinct name count and latest month's most frequent name.

    Requires ``line_name``. Whitespace is normalized after counting, once per spelling and month.
    """
    normalized_name = nullif(
        regexp_replace(trim("line_name"), "  +", " "), lit("")
    ).alias("name")
    sort_key = struct(-unix_date("rep_period"), -col("uses"), "name")
    return (
        ledger.where("code IS NOT NULL")
        .groupBy("categ", "code", "rep_period", "line_name")
        .count()
        .groupBy("categ", "code", "rep_period", normalized_name)
        .agg(F.sum("count").alias("uses"))
        .groupBy("categ", "code")
        .agg(
            F.min(when(isnotnull("name"), sort_key))["name"].alias("latest_name"),
            count_distinct("name").alias("name_count"),
            F.min("rep_period").alias("first_period"),
            F.max("rep_period").alias("last_period"),
        )
    )
