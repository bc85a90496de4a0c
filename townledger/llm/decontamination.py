"""Benchmark decontamination by MinHash containment search, using only DataFrame functions.

A short item inside a long document has a tiny Jaccard similarity, so standard MinHash banding
misses it. Instead, items are partitioned by shingle count, and each partition has its own bottom-k
MinHash signature length: more hashes than its largest item can be missing while still counting as
contained. A document's sketch consists of its hashes up to the maximum in those signatures. Pairs
that share enough of a signature become candidates and are verified against the actual shingles.
The signature lengths guarantee that no item meeting the threshold is missed.
"""

from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_remove,
    array_sort,
    ceil,
    col,
    concat_ws,
    count,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    lower,
    min_by,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from townledger.errors import InputError, check_count
from townledger.llm.corpus import prefilter_by_keys, select_texts, exclude_documents
from townledger.operators.joins import salted_join, union_by_name
from townledger.workspace import written

# Signature hashes beyond those allowed to be missing. A common phrase rarely matches this many.
EXTRA_SIGNATURE_HASHES = 4


def find_contained_items(
    docs: DataFrame, items: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Return every ``doc_id`` and ``item_id`` pair whose ``containment`` meets the threshold.

    Containment is the fraction of an item's distinct word shingles found in the document. Words
    are lowercased runs of letters and digits, so punctuation is ignored. An item shorter than a
    shingle must occur in full. Documents and items with no words or a null id never match,
    duplicate rows count once, and the result is empty if either input is empty.
    """
    check_count("the words in a shingle", shingle_words)
    if not 0 < threshold <= 1:
        raise InputError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    texts = select_texts(docs)
    index = written(_build_item_signatures(items, threshold, shingle_words))
    max_hashes = index.groupBy("width").agg(F.max(array_max("signature")))
    max_hash_by_width = dict(max_hashes.collect()) or {shingle_words: 0}
    candidates = written(_find_candidate_pairs(texts, index, max_hash_by_width))
    verified = _compute_containment(
        prefilter_by_keys(texts, candidates), index, candidates, max_hash_by_width
    )
    return verified.where(col("containment") >= threshold)


def build_contamination_report(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Aggregate the matches from ``find_contained_items`` into one row per document.

    The columns are ``doc_id``, ``contaminated``, ``n_items``, and the ``item_id`` and
    ``containment`` of the best match (null and 0 if there is none; ties go to the smallest id).
    """
    match_stats = matches.groupBy("doc_id").agg(
        count("*").alias("n_items"),
        min_by("item_id", struct(-col("containment"), "item_id")).alias("item_id"),
        F.max("containment").alias("containment"),
    )
    report = (
        select_texts(docs)
        .select("doc_id")
        .distinct()
        .join(match_stats, "doc_id", "left")
    )
    return report.fillna(0, ["n_items", "containment"]).selectExpr(
        "doc_id", "n_items > 0 AS contaminated", "n_items", "item_id", "containment"
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """Drop documents that contain a benchmark item or have a null id, preserving all columns."""
    return exclude_documents(
        docs, written(find_contained_items(docs, items, **options))
    )


def _tokenize(text_col: str) -> Column:
    return array_remove(split(lower(text_col), r"[^\p{L}\p{M}\p{N}]+"), "")


def _shingles(words: Column, width: Column) -> Column:
    starts = sequence(lit(1), greatest(F.size(words) - width + 1, lit(1)))
    return transform(
        starts, lambda start: array_join(F.slice(words, start, width), " ")
    )


def _build_item_signatures(
    items: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Compute each item's ``shingles``, ``signature`` and required hash matches (``needed``)."""

    def max_missing(size: Column) -> Column:
        return floor(size * (1 - threshold) + 1e-9).cast("int")

    n_shingles = F.size("shingles")
    partition_limit = F.pow(lit(2), ceil(log2(n_shingles)))
    # Spark gives an array the same hash as its elements passed as separate arguments.
    hashes = transform("shingles", lambda shingle: xxhash64(split(shingle, " ")))
    signature = F.slice(
        array_sort(array_distinct(hashes)),
        1,
        max_missing(partition_limit) + EXTRA_SIGNATURE_HASHES,
    )
    return (
        items.select("item_id", _tokenize("text").alias("words"))
        .where("item_id IS NOT NULL AND size(words) > 0")
        .distinct()
        .withColumn("item", xxhash64("item_id", "words"))
        .withColumn("width", least(F.size("words"), lit(shingle_words)))
        .withColumn("shingles", array_distinct(_shingles(col("words"), col("width"))))
        .withColumn("signature", signature)
        .withColumn("needed", F.size("signature") - max_missing(n_shingles))
        .drop("words")
    )


def _find_candidate_pairs(
    texts: DataFrame, index: DataFrame, max_hash_by_width: Mapping[int, int]
) -> DataFrame:
    """Return the ``doc_id`` and ``item`` pairs that share enough of the item's signature.

    ``max_hash_by_width`` maps each shingle width to the largest hash in any of its signatures.
    """
    postings = index.select("item", "needed", explode("signature").alias("hash"))
    sketches = union_by_name(
        _explode_shingles(texts, width, xxhash64, "hash").where(col("hash") <= max_hash)
        for width, max_hash in max_hash_by_width.items()
    )
    hits = written(prefilter_by_keys(sketches, postings, "hash").distinct())
    return (
        salted_join(hits, postings, ["hash"], ["doc_id"])
        .groupBy("doc_id", "item", "needed")
        .count()
        .where("count >= needed")
        .select("doc_id", "item")
    )


def _compute_containment(
    texts: DataFrame, index: DataFrame, candidates: DataFrame, widths: Iterable[int]
) -> DataFrame:
    """Compute each candidate's exact ``containment`` by joining on document and shingle.

    Each text is shingled once regardless of how many items it contains, and nearly all non-item
    shingles are filtered out before the shuffle. Neither a frequently quoted item nor a document
    containing the whole benchmark creates a hot key.
    """
    shingle = explode("shingles").alias("shingle")
    join_words = partial(concat_ws, " ")
    doc_shingles = union_by_name(
        _explode_shingles(texts, width, join_words, "shingle") for width in widths
    )
    filtered_shingles = prefilter_by_keys(
        doc_shingles, index.select(shingle), "shingle"
    ).distinct()
    return (
        salted_join(candidates, index, ["item"], ["doc_id"])
        .select("doc_id", "item_id", "item", F.size("shingles").alias("size"), shingle)
        .join(filtered_shingles, ["doc_id", "shingle"], "left_semi")
        .groupBy("doc_id", "item_id", "item", "size")
        .count()
        .groupBy("doc_id", "item_id")
        .agg(F.max(col("count") / col("size")).alias("containment"))
    )


def _explode_shingles(
    texts: DataFrame, width: int, combine: Callable[..., Column], output_col: str
) -> DataFrame:
    """Emit one row per ``width``-word shingle: ``doc_id`` and the combined words in ``output_col``."""
    words = col("words")
    starts = when(F.size(words) >= width, sequence(lit(0), F.size(words) - width))
    combined = combine(*(get(words, col("start") + offset) for offset in range(width)))
    return (
        texts.select("doc_id", _tokenize("text").alias("words"))
        .select("doc_id", "words", explode(starts).alias("start"))
        .select("doc_id", combined.alias(output_col))
    )
