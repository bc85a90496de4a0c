"""Join and union helpers that tolerate data skew.

Lookup tables grow with the data, so they are broadcast only when their measured size is within the
session's broadcast threshold. Otherwise they are shuffled, and hot keys are salted.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from townledger.functions import ColumnOrName
from townledger.workspace import checkpoint

# Maximum Bloom filter size in 64-bit words (one per row), regardless of the number of keys.
FILTER_WORDS = 1 << 20


def union_by_name(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def join_on(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup table with one row per key, using null-safe equality.

    Spark splits a skewed partition only if both sides of the join come directly from a shuffle,
    which a lookup just grouped by the same keys does not. Null-safe keys force that shuffle.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return rows.join(lookup.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def with_city(rows: DataFrame, city_codes: DataFrame, name: str = "city") -> DataFrame:
    """Add the city for each row's ``cod_budget``, or null if ``city_codes`` has no match."""
    lookup = city_codes.selectExpr("value AS cod_budget", f"city AS {name}")
    if _fits_broadcast(lookup):
        return rows.join(broadcast(lookup), "cod_budget", "left")
    return salted_join(
        checkpoint(rows), lookup, ["cod_budget"], [spark_partition_id()], "left"
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[ColumnOrName],
) -> DataFrame:
    """Inner join to ``lookup``, broadcasting it if it fits and using ``salted_join`` otherwise."""
    if _fits_broadcast(lookup):
        return rows.join(broadcast(lookup), list(keys))
    return salted_join(rows, lookup, keys, salt_cols)


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return rows that match ``keys`` on all its columns, shuffling only candidate matches."""
    if _fits_broadcast(keys):
        return rows.join(broadcast(keys), keys.columns, "left_semi").select(
            *rows.columns
        )
    candidates, _ = split_by_bloom_filter(rows, keys, *keys.columns)
    return _join_candidates(candidates, keys, "left_semi").select(*rows.columns)


def anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that ``semi_join`` excludes. Nearly all of them avoid a shuffle."""
    if _fits_broadcast(keys):
        return rows.join(broadcast(keys), keys.columns, "left_anti").select(
            *rows.columns
        )
    candidates, unmatched = split_by_bloom_filter(rows, keys, *keys.columns)
    return unmatched.unionByName(_join_candidates(candidates, keys, "left_anti"))


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, *columns: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into candidate matches and definite non-matches against ``keys`` on ``columns``.

    A bounded-size Bloom filter is applied map-side, so only the candidates need an exact join.
    Too many keys saturate the filter, which hurts performance but never causes false negatives.
    """
    key_hash = xxhash64(
        *(col(name).cast(keys.schema[name].dataType) for name in columns)
    )
    word_index = pmod(shiftright(key_hash, 6), lit(FILTER_WORDS))
    mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(key_hash, lit(64)).cast("int")
    )
    bitmap = broadcast(
        keys.groupBy(word_index.alias("word")).agg(bit_or(mask).alias("bits"))
    )
    is_set = (word_index == bitmap["word"]) & (bitmap["bits"].bitwiseAND(mask) != 0)
    return rows.join(bitmap, is_set, "left_semi"), rows.join(
        bitmap, is_set, "left_anti"
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[ColumnOrName],
    how: str = "inner",
    census: DataFrame | None = None,
    one_per_key: bool = False,
) -> DataFrame:
    """Join skewed ``rows`` to a lookup table with few rows per key, salting the hot keys.

    A key with more than one shuffle partition's share of the rows is salted with a hash of
    ``salt_cols``, and its lookup rows are replicated for every salt. There are fewer hot keys than
    partitions, which bounds their broadcast. Key frequencies come from ``rows``, or from
    ``census``, a cheaper DataFrame with the same key distribution. ``how`` is inner or any left
    join; null keys never match. ``one_per_key`` deduplicates the lookup by key, reusing the join's
    shuffle.

    Neither side is ever broadcast. Spark estimates the size of exploded rows from their source
    files, so it could otherwise try to broadcast gigabytes of data.
    """
    keys = list(keys)
    census = rows if census is None else census
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_partition = census.count() // num_partitions + 1
    salt_counts = census.groupBy(*keys).agg(
        ceil(count("*") / rows_per_partition).alias("_parts")
    )
    hot_keys = broadcast(checkpoint(salt_counts.where("_parts > 1")))
    num_salts = coalesce("_parts", lit(1))
    salt = pmod(xxhash64(*salt_cols), num_salts)
    salted_rows = join_on(rows, hot_keys, keys, "left").withColumn("_part", salt)
    all_salts = explode(sequence(lit(0), num_salts - 1))
    replicated = lookup.join(hot_keys, keys, "left").withColumn("_part", all_salts)
    if one_per_key:
        replicated = replicated.dropDuplicates([*keys, "_part"])
    salted_lookup = replicated.drop("_parts").hint("merge")
    return (
        salted_rows.drop("_parts")
        .join(salted_lookup, [*keys, "_part"], how)
        .drop("_part")
    )


def _join_candidates(suspects: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Run the exact join on Bloom filter candidates.

    The candidate keys are checkpointed because each pass would otherwise rebroadcast the filter.
    """
    candidate_keys = checkpoint(suspects.select(*keys.columns))
    return salted_join(
        suspects, keys, keys.columns, [spark_partition_id()], how, candidate_keys
    )


def _fits_broadcast(df: DataFrame) -> bool:
    """Check whether ``df``, measured as text, is within the session's broadcast threshold."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    values = [col(name).cast("string") for name in df.columns]
    row_bytes = octet_length(concat_ws("", *values)) + 16 * len(values)
    return (
        threshold > 0 and df.agg(zeroifnull(F.sum(row_bytes))).first()[0] <= threshold
    )
