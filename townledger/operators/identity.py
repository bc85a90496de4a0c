"""Entity resolution for city names, based on shared budget codes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    sort_array,
    when,
)

from townledger.operators.joins import join_on, salted_join
from townledger.operators.ordering import top_n_per_key
from townledger.operators.totals import named_cities, total_fund
from townledger.workspace import written

# Maximum number of merged names displayed per city.
MAX_DISPLAYED_NAMES = 10


def reporting_names(ledger: DataFrame) -> DataFrame:
    """Return each budget's city names that have a majority of its total-fund rows in any month."""
    report_window = Window.partitionBy("cod_budget", "rep_period")
    return (
        named_cities(total_fund(ledger))
        .groupBy("cod_budget", "rep_period", "city")
        .count()
        .withColumn("all_rows", F.sum("count").over(report_window))
        .where("2 * count > all_rows")
        .select("city", "cod_budget")
    )


def name_groups(ledger: DataFrame, city_codes: DataFrame) -> DataFrame:
    """Map each city name to its group's canonical (lexicographically first) name, ``group_city``.

    Each budget code is represented by its first name in sort order; ``codes`` counts the codes a
    name represents. A code's other names link only to its representative, so a code with n names
    produces n - 1 edges, and the many names that share no code produce none.
    """
    lookup = city_codes.selectExpr("city", "value AS cod_budget")
    pairs = written(
        named_cities(ledger.select(*lookup.columns).unionByName(lookup)).distinct()
    )
    representatives = pairs.groupBy("cod_budget").agg(F.min("city").alias("leader"))
    links = written(
        join_on(pairs, representatives, ["cod_budget"])
        .groupBy("city", "leader")
        .count()
    )
    represented_codes = when(col("city") == col("leader"), col("count")).otherwise(0)
    nodes = links.groupBy("city").agg(F.sum(represented_codes).alias("codes"))
    edges = links.where("city != leader").selectExpr("city AS high", "leader AS low")
    components = connected_components(edges).selectExpr("high AS city", "low")
    return join_on(nodes, components, ["city"], "left").selectExpr(
        "city", "coalesce(low, city) AS group_city", "codes"
    )


def with_group_sizes(groups: DataFrame) -> DataFrame:
    """Add each group's name count and code count to the output of ``name_groups``."""
    sizes = groups.groupBy("group_city").agg(
        count("*").alias("name_count"), F.sum("codes").alias("code_count")
    )
    return join_on(groups.drop("codes"), sizes, ["group_city"])


def under_group_names(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Replace each city name with the canonical name of its group."""
    aliases = groups.where("city != group_city").select("city", "group_city")
    joined = join_on(rows, aliases, ["city"], "left")
    return joined.withColumn("city", coalesce("group_city", "city")).drop("group_city")


def with_merged_names(rows: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add each city's ``name_count`` and ``merged_names``, a sorted, capped list of its aliases."""
    top_aliases = top_n_per_key(aliases, ["group_city"], ["city"], MAX_DISPLAYED_NAMES)
    names = top_aliases.groupBy("group_city").agg(
        sort_array(collect_list("city")).alias("names")
    )
    groups = names.join(aliases.groupBy("group_city").count(), "group_city")
    joined = join_on(
        rows, groups.withColumnRenamed("group_city", "city"), ["city"], "left"
    )
    return joined.selectExpr(
        *rows.columns,
        "1 + coalesce(count, 0) AS name_count",
        "coalesce(names, array()) AS merged_names",
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce distinct (high, low) edges to one per non-root node, to its component's minimum.

    Uses the alternating large-star/small-star algorithm from Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014). Each iteration roughly halves path lengths and
    never increases the edge count.
    """
    while not _has_converged(edges):
        # The join is skewed: a large component's minimum node is ``low`` in most of its edges.
        joined = salted_join(
            edges, _min_neighbours(edges, "low"), ["low"], ["high"], "left"
        )
        large_star = joined.selectExpr("high", "coalesce(lowest, low) AS low")
        min_neighbours = _min_neighbours(large_star, "high").hint("merge")
        small_star = large_star.join(min_neighbours, "high").selectExpr(
            "IF(low = lowest, high, low) AS high", "lowest AS low"
        )
        edges = written(small_star.distinct())
    return edges


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    """Return the minimum neighbour (``lowest``) of each node that has a smaller neighbour."""
    return edges.groupBy(col("high").alias(node_col)).agg(F.min("low").alias("lowest"))


def _has_converged(edges: DataFrame) -> bool:
    """Check that every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    degrees = endpoints.groupBy("node").agg(
        bool_or("is_high").alias("is_high"), count("*").alias("n")
    )
    return degrees.where("is_high AND n > 1").isEmpty()
