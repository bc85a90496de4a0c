"""Document selection helpers that use only DataFrame functions and minimise shuffling of text."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    isnotnull,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)

from townledger.operators.joins import split_by_bloom_filter
from townledger.workspace import written

WHITE_SPACE = r"\x20\x09-\x0D"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def sanitised_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, sanitised ``text`` and any extra columns from rows with a non-null id."""
    valid_docs = docs.where(isnotnull("doc_id"))
    return valid_docs.select(
        col("doc_id").cast("long"), sanitised_text().alias("text"), *extra_cols
    )


def assign_fold(n_folds: int) -> Column:
    """Return each document's fold: the CRC-32 of its id as a string, modulo ``n_folds``."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows deterministically, using a hash of ``doc_id``."""
    hash_range = 1 << 62
    sample_key = pmod(xxhash64("doc_id"), lit(hash_range))
    # Downsample first to keep the final sort small when there are many tasks.
    fraction = min(1.0, (2 * max_rows + 100) / max(df.count(), 1))
    return (
        df.where(sample_key <= int(fraction * hash_range))
        .orderBy(sample_key, "doc_id")
        .limit(max_rows)
    )


def prefilter_by_keys(
    df: DataFrame, keys: DataFrame, key_col: str = "doc_id"
) -> DataFrame:
    """Bloom-filter ``df`` by ``keys`` without a shuffle. A few false positives may remain."""
    return split_by_bloom_filter(df, keys, key_col)[0]


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop documents whose ``doc_id`` is null or in ``excluded``, preserving all columns."""
    excluded_ids = excluded.select("doc_id")
    candidates, unmatched = split_by_bloom_filter(
        docs.where(isnotnull("doc_id")), excluded_ids, "doc_id"
    )
    return unmatched.unionByName(candidates.join(excluded_ids, "doc_id", "left_anti"))


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Keep one row per ``doc_id``, with all columns. Only likely duplicates are shuffled in full."""
    valid_docs = docs.where(isnotnull("doc_id"))
    duplicate_ids = written(valid_docs.groupBy("doc_id").count().where("count > 1"))
    if duplicate_ids.isEmpty():
        return valid_docs
    candidates, unique_docs = split_by_bloom_filter(valid_docs, duplicate_ids, "doc_id")
    return unique_docs.unionByName(candidates.dropDuplicates(["doc_id"]))
