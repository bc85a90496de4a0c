"""Exact deduplication by progressive refinement, using only DataFrame functions.

Documents are compared on the cheapest key first: length, then a prefix hash, and only if both
match, the SHA-256 of their content. No text is shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    min_by,
    octet_length,
    regexp_replace,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from townledger.errors import check_count
from townledger.llm.corpus import WHITE_SPACE, prefilter_by_keys, select_texts
from townledger.operators.joins import salted_join
from townledger.workspace import written


def strip_whitespace(text: Column | str) -> Column:
    """Remove all ASCII whitespace from the text."""
    return regexp_replace(text, f"[{WHITE_SPACE}]+", "")


def content_digest(text: Column | str) -> Column:
    """Return the lowercase hex SHA-256 of the UTF-8 text after ``strip_whitespace``."""
    return sha2(strip_whitespace(text), 256)


def exact_duplicates(docs: DataFrame, prefix_chars: int = 64) -> DataFrame:
    """Return one row per document: ``doc_id``, ``keep_id``, ``group_size`` and ``kept``.

    Texts are duplicates if they are identical ignoring whitespace. Each group keeps the text with
    the most code points, breaking ties by smallest ``doc_id``. Null, empty and blank texts form
    one group. Duplicate rows count once, null ids are dropped, and empty input gives empty output.
    """
    check_count("the length of the prefix", prefix_chars)
    texts = select_texts(docs)
    normalised = texts.select(
        "doc_id", "text", strip_whitespace("text").alias("content")
    )
    fingerprints = written(
        normalised.select(
            "doc_id",
            length("text").alias("code_points"),
            octet_length("content").alias("length"),
            xxhash64(substring("content", 1, prefix_chars)).alias("prefix"),
        ).distinct()
    )
    same_length = _filter_duplicate_keys(fingerprints, ["length"])
    same_prefix = _filter_duplicate_keys(same_length, ["length", "prefix"])
    digests = prefilter_by_keys(texts, same_prefix).select(
        "doc_id", unhex(content_digest("text")).alias("digest")
    )
    candidates = written(same_prefix.join(digests.distinct(), "doc_id"))
    groups = candidates.groupBy("digest").agg(
        min_by("doc_id", struct(-col("code_points"), "doc_id")).alias("keep_id"),
        count("*").alias("group_size"),
    )
    members = salted_join(
        candidates.select("doc_id", "digest"), groups, ["digest"], ["doc_id"]
    )
    keep_id = coalesce("keep_id", "doc_id")
    return fingerprints.join(members, "doc_id", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (keep_id == col("doc_id")).alias("kept"),
    )


def _filter_duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep the rows whose combination of ``keys`` occurs more than once."""
    duplicate_keys = df.groupBy(*keys).count().where("count > 1").select(*keys)
    return written(salted_join(df, duplicate_keys, keys, ["doc_id"], "left_semi"))
