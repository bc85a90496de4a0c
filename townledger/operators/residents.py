"""Per capita measures for ranking cities of different sizes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    lit,
    posexplode,
    struct,
)

from townledger.categories import CAPITAL_CATEGORIES, EXPENSE, REVENUE_CATEGORIES
from townledger.functions.money import CENTS_PER_UNIT, row_sum
from townledger.lookups.taxonomy import Taxonomy
from townledger.operators.joins import salted_join, union_by_name
from townledger.operators.ordering import with_exclusive_prefix_sum
from townledger.operators.totals import (
    REPORT_KEYS,
    classified_lines,
    named_cities,
    report_totals,
)
from townledger.workspace import written

MEASURES = ("revenues", "spending", "surplus")


def per_capita_measures(
    ledger: DataFrame, taxonomy: Taxonomy, population: DataFrame
) -> DataFrame:
    """Compute each report's per capita revenues, total spending and current surplus.

    Amounts are in currency units. ``residents`` is the maximum positive count in the city's latest
    ``count_year`` up to and including the report year. Unmatched reports are retained with nulls.
    """
    capital_ids = taxonomy.ids_of(CAPITAL_CATEGORIES)
    totals = [col("totals")[n] for n in taxonomy.ids]
    measure_cents = [
        row_sum(lit(0), *(totals[n] for n in taxonomy.ids_of(REVENUE_CATEGORIES))),
        -row_sum(
            *(
                totals[n]
                for n in taxonomy.ids
                if taxonomy.categories[n].categ == EXPENSE
            )
        ),
        row_sum(*(totals[n] for n in taxonomy.ids if n not in capital_ids)),
    ]
    population_by_city = (
        named_cities(population)
        .where("residents > 0")
        .groupBy("city", "count_year")
        .agg(F.max("residents").alias("residents"))
        .groupBy("city")
        .agg(collect_list(struct("count_year", "residents")).alias("counts"))
    )
    latest_count_sql = (
        "array_max(filter(counts, each -> each.count_year <= year(rep_period)))"
    )
    per_capita_cols = (
        (total / (col("latest.residents") * CENTS_PER_UNIT)).alias(
            f"{measure}_per_resident"
        )
        for measure, total in zip(MEASURES, measure_cents)
    )
    return (
        report_totals(classified_lines(ledger, taxonomy), taxonomy)
        .join(population_by_city, "city", "left")
        .withColumn("latest", expr(latest_count_sql))
        .select(*REPORT_KEYS, "latest.*", *per_capita_cols)
    )


def with_ranks(df: DataFrame) -> DataFrame:
    """Add a descending rank per month for each of the ``per_capita_measures``; ties share a rank.

    Ranks use a cumulative count over distinct values to avoid sorting a month in a single task.
    """
    df = written(df)
    measure_values = array(*(f"{measure}_per_resident" for measure in MEASURES))
    unpivoted = (
        df.where("residents IS NOT NULL")
        .select(*REPORT_KEYS, posexplode(measure_values).alias("measure", "value"))
        .withColumn("value", -col("value"))
    )
    partition_keys = ["rep_period", "measure"]
    value_counts = unpivoted.groupBy(*partition_keys, "value").count()
    rank_offsets = with_exclusive_prefix_sum(
        value_counts, "count", "ahead", order=["value"], within=partition_keys
    )
    ranked = salted_join(unpivoted, rank_offsets, [*partition_keys, "value"], ["city"])
    passthrough_aggs = [
        F.max(name).alias(name) for name in df.columns if name not in REPORT_KEYS
    ]
    rank_aggs = [
        expr(f"max(ahead + 1) FILTER (WHERE measure = {n}) AS {measure}_rank")
        for n, measure in enumerate(MEASURES)
    ]
    return (
        union_by_name([df, ranked])
        .groupBy(*REPORT_KEYS)
        .agg(*passthrough_aggs, *rank_aggs)
    )
