"""A unigram language model with an unbounded vocabulary, used as a baseline for other scores.

The most frequent words are broadcast and scored map-side. The long tail of rare words is looked
up exactly with a join.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, lit, log10, octet_length

from townledger.llm.batches import (
    TokenizedTexts,
    chunks,
    lengths_to_offsets,
    offsets_to_segment_ids,
    split_words,
)
from townledger.llm.corpus import select_texts
from townledger.llm.tasks import Batches, map_batches
from townledger.operators.joins import salted_join
from townledger.workspace import written

SMOOTHING = 0.1

# End-of-text token. It cannot collide with a word because words are never empty.
END_TOKEN = ""

# Maximum byte length of a broadcast word.
_COMMON_WORD_BYTES = 32
# Approximate limit on the word counts buffered per task.
_MAX_BUFFERED_COUNTS = 1 << 18
_SAMPLE_FRACTION = 0.01
_CHUNKS_PER_LOOKUP = 8


def word_counts(docs: DataFrame) -> DataFrame:
    """Return each ASCII-lowercased ``word`` and its ``count``, with one ``END_TOKEN`` per text."""
    counts = map_batches(select_texts(docs), _count_words, "word string, count long")
    # Tasks already pre-aggregate their counts, so skip partial aggregation before the shuffle.
    return counts.repartition("word").groupBy("word").agg(F.sum("count").alias("count"))


def unigram_scores(
    docs: DataFrame, training: DataFrame, common_words: int = 300_000
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens`` and ``score`` per document.

    A text's tokens are its words plus ``END_TOKEN``, so a null or empty text has one token. The
    score sums log10((c + 0.1) / (N + 0.1 (V + 1))) over them, where c is the token's count, N the
    total token count and V the vocabulary size of ``training``. Duplicate rows all count in
    training but produce a single output row. Rows with a null id are dropped. ``common_words``
    limits the broadcast size and does not affect results.
    """
    counts = written(word_counts(training))
    # Safe to collect: N tokens produce at most sqrt(2 N) distinct counts.
    histogram = sorted(
        counts.groupBy("count").agg(F.count("*")).collect(), reverse=True
    )
    total_tokens, vocab_size, max_rare_count = 0, 0, 0
    for count, n_words in histogram:
        total_tokens = total_tokens + count * n_words
        vocab_size = vocab_size + n_words
        if vocab_size > common_words:
            max_rare_count = max(max_rare_count, count)
    is_common = (col("count") > max_rare_count) & (
        octet_length("word") <= _COMMON_WORD_BYTES
    )
    common = (
        counts.where(is_common | (col("word") == END_TOKEN)).toArrow().combine_chunks()
    )
    partial_scores = written(
        map_batches(
            select_texts(docs),
            partial(
                _score_common_words, docs.sparkSession.sparkContext.broadcast(common)
            ),
            "doc_id long, n_tokens long, n_known long, logs double, rare array<string>",
        )
    )
    rare_words = partial_scores.select("doc_id", explode("rare").alias("word"))
    # A word can only be a hot key here if it occurs in many texts, so sampling texts detects it.
    sample = partial_scores.sample(_SAMPLE_FRACTION, seed=0).select(
        explode("rare").alias("word")
    )
    rare_scores = (
        salted_join(rare_words, counts, ["word"], ["doc_id"], "left", sample)
        .groupBy("doc_id")
        .agg(
            F.count("count").alias("rare_known"),
            F.sum(log10(coalesce("count", lit(0)) + SMOOTHING)).alias("rare_logs"),
        )
    )
    common_scores = partial_scores.groupBy("doc_id").agg(
        F.count("*").alias("n_rows"),
        *(F.max(name).alias(name) for name in ("n_tokens", "n_known", "logs")),
    )
    log_sum = expr("logs + coalesce(rare_logs / n_rows, 0)")
    return common_scores.join(rare_scores, "doc_id", "left").select(
        "doc_id",
        "n_tokens",
        expr("n_known + coalesce(rare_known DIV n_rows, 0) AS n_known"),
        lit(total_tokens).cast("long").alias("train_tokens"),
        (
            log_sum
            - col("n_tokens") * np.log10(total_tokens + SMOOTHING * (vocab_size + 1))
        ).alias("score"),
    )


def _count_words(batches: Batches) -> Batches:
    buffer: list[pa.RecordBatch] = []
    for chunk in chunks(batches):
        words = split_words(pc.ascii_lower(chunk["text"]))
        tokens = pa.concat_arrays(
            [words.distinct, pa.array([END_TOKEN], words.distinct.type)]
        )
        counts = np.append(np.bincount(words.codes), len(chunk))
        buffer.append(pa.record_batch({"word": tokens, "count": counts}))
        if sum(map(len, buffer)) >= _MAX_BUFFERED_COUNTS:
            buffer = _merge_counts(buffer)
            if sum(map(len, buffer)) >= _MAX_BUFFERED_COUNTS / 2:
                yield from buffer
                buffer = []
    if buffer:
        yield from _merge_counts(buffer)


def _merge_counts(counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    by_word = pa.Table.from_batches(counts).group_by("word", use_threads=False)
    return (
        by_word.aggregate([("count", "sum")])
        .rename_columns({"count_sum": "count"})
        .to_batches()
    )


def _score_common_words(common: Broadcast, batches: Batches) -> Batches:
    """Sum the log smoothed counts of each text's common tokens, and list its remaining words."""
    vocab = common.value["word"]
    counts = common.value["count"].to_numpy()
    end_count = counts[pc.equal(vocab, END_TOKEN).to_numpy()].sum()
    # Words outside the broadcast vocabulary have index -1, which selects the appended zero.
    log_counts = np.append(np.log10(counts + SMOOTHING), 0)
    for doc_ids, words, indices in _lookup_words(batches, vocab):
        rare_positions = np.flatnonzero(indices < 0)
        rare_offsets = np.searchsorted(rare_positions, words.offsets)
        lengths = np.diff(words.offsets)
        rare_words = words.distinct.take(words.codes[rare_positions])
        log_sums = np.bincount(
            offsets_to_segment_ids(words.offsets), log_counts[indices], len(doc_ids)
        )
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "n_tokens": lengths + 1,
                "n_known": lengths - np.diff(rare_offsets) + (end_count > 0),
                "logs": log_sums + np.log10(end_count + SMOOTHING),
                "rare": pa.ListArray.from_arrays(
                    rare_offsets.astype(np.int32), rare_words
                ),
            }
        )


def _lookup_words(
    batches: Batches, vocab: pa.ChunkedArray
) -> Iterator[tuple[pa.Array, TokenizedTexts, np.ndarray]]:
    """Yield each chunk's document ids, words, and word indices in ``vocab`` (-1 if missing).

    Arrow rehashes the whole vocabulary on every lookup, so several chunks share one call.
    """
    tokenized = (
        (
            pa.concat_arrays([chunk["doc_id"]]),
            split_words(pc.ascii_lower(chunk["text"])),
        )
        for chunk in chunks(batches)
    )
    while group := list(islice(tokenized, _CHUNKS_PER_LOOKUP)):
        distinct = [words.distinct for _, words in group]
        indices = (
            pc.index_in(pa.chunked_array(distinct), vocab).fill_null(-1).to_numpy()
        )
        for (doc_ids, words), offset in zip(
            group, lengths_to_offsets([*map(len, distinct)])
        ):
            yield doc_ids, words, indices[offset:].take(words.codes)
