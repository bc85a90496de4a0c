"""Distributed training and full-text scoring for the self-attention language model.

Texts are encoded once and materialised. Token counts over the training set determine the output
tree and its biases. Training then runs in rounds of local SGD: Spark partitions all training
windows into shards of bounded size, each shard trains a copy of the model, and Spark averages the
updates. Only the model is collected to the driver, and its size depends only on the vocabulary.
"""

import gc
import math
from dataclasses import dataclass, replace
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, pmod

from townledger.errors import InputError, check_count
from townledger.llm.attention import (
    Architecture,
    AttentionModel,
    ContextWindows,
    build_context_windows,
)
from townledger.llm.batches import (
    chunks,
    lengths_to_offsets,
    pack_arrays,
    permute_hashes,
    expand_ranges,
    split_words,
    unpack_arrays,
)
from townledger.llm.buckets import map_buckets
from townledger.llm.corpus import select_texts
from townledger.llm.subwords import encoder_for, resolve_tokenizer_path
from townledger.llm.tasks import Batches, map_batches
from townledger.workspace import release_shuffles, written

# Additive smoothing, so that tokens unseen in training keep a non-zero probability.
_PSEUDO_COUNT = 0.1
_WINDOW_BATCH_SIZE = 1 << 14
_CHUNKS_PER_ENCODING = 8
_TRAINING_WINDOWS_SCHEMA = "draw long, real long, ids binary"
_WEIGHT_UPDATES_SCHEMA = pa.schema(
    {"row": pa.int64(), "change": pa.list_(pa.float32())}
)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    Each training window is used in exactly ``epochs`` of the ``rounds``, regardless of corpus
    size. A shard holds about ``shard_windows`` windows, which Adagrad processes in mini-batches of
    ``step_windows``.
    """

    epochs: int = 1
    rounds: int = 4
    shard_windows: int = 1 << 16
    step_windows: int = 128
    learning_rate: float = 0.2
    seed: int = 0

    def __post_init__(self):
        for name in ("epochs", "rounds", "shard_windows", "step_windows"):
            check_count(name, getattr(self, name))
        if self.epochs > self.rounds:
            raise InputError("the epochs must be no more than the rounds")


@dataclass(frozen=True)
class EncodedTexts:
    """Materialised ``rows`` of ``doc_id`` and packed subword ``ids``, all below ``vocabulary``."""

    rows: DataFrame
    vocabulary: int

    def where(self, condition: Column) -> "EncodedTexts":
        """Filter the texts by a condition on ``doc_id``."""
        return replace(self, rows=self.rows.where(condition))


def encode_texts(docs: DataFrame, tokenizer: str | None = None) -> EncodedTexts:
    """Encode texts as subword ids, lowercasing A-Z and prefixing each word with a space."""
    path = resolve_tokenizer_path(tokenizer)
    encoded = map_batches(
        select_texts(docs), partial(_encode, path), "doc_id long, ids binary"
    )
    return EncodedTexts(written(encoded), encoder_for(path).size)


def train_model(
    texts: EncodedTexts,
    shape: Architecture = Architecture(),
    plan: TrainingConfig = TrainingConfig(),
) -> AttentionModel:
    """Train a model on the texts. Rows are not deduplicated; empty input gives a uniform model."""
    counts = _count_token_ids(texts)
    model = AttentionModel.untrained(counts + _PSEUDO_COUNT, shape, plan.seed)
    estimated_windows = counts.sum() / shape.stride + counts[-1]
    if not estimated_windows:
        return model
    n_shards = max(
        1, round(estimated_windows * plan.epochs / plan.rounds / plan.shard_windows)
    )
    for round_idx in range(plan.rounds):
        # Windows overlap, so storing them all would take twice the space of the encoded texts.
        select_windows = partial(
            _select_round_windows, texts.vocabulary, shape, plan, round_idx
        )
        model = _train_round(
            model,
            map_batches(texts.rows, select_windows, _TRAINING_WINDOWS_SCHEMA),
            n_shards,
            plan,
        )
        gc.collect()  # The JVM retains a shuffle while Python references a DataFrame that used it.
        release_shuffles(texts.rows.sparkSession)
    return model


def score_texts(texts: EncodedTexts, model: AttentionModel) -> DataFrame:
    """Return one row per document: ``doc_id``, ``n_subwords`` and ``score`` (log10 probability).

    Both values include the end-of-text token, the only token in a null or empty text. Texts are
    never truncated. Rows are deduplicated, null ids are dropped, and empty input gives empty output.
    """
    broadcast_model = texts.rows.sparkSession.sparkContext.broadcast(model)
    scores = map_batches(
        texts.rows,
        partial(_score, broadcast_model),
        "doc_id long, n_subwords long, score double",
    )
    return scores.dropDuplicates(["doc_id"])


def _encode(tokenizer: str, batches: Batches) -> Batches:
    """Encode several chunks at a time, so that words they share are encoded only once."""
    word_chunks = (
        (
            pa.concat_arrays([chunk["doc_id"]]),
            split_words(pc.ascii_lower(chunk["text"])),
        )
        for chunk in chunks(batches)
    )
    while group := list(islice(word_chunks, _CHUNKS_PER_ENCODING)):
        encoder = encoder_for(tokenizer)
        distinct_words = [words.distinct for _, words in group]
        word_dict = pa.concat_arrays(distinct_words).dictionary_encode()
        ids, offsets = encoder.encode(
            pc.binary_replace_slice(word_dict.dictionary, 0, 0, " ")
        )
        ids = ids.astype(np.min_scalar_type(encoder.size))
        tokens_per_word = np.diff(offsets)
        for (doc_ids, words), start in zip(
            group, lengths_to_offsets([*map(len, distinct_words)])
        ):
            codes = word_dict.indices.to_numpy()[start:].take(words.codes)
            lengths = tokens_per_word.take(codes)
            token_ids = ids.take(expand_ranges(offsets.take(codes), lengths))
            packed = pack_arrays(token_ids, lengths_to_offsets(lengths)[words.offsets])
            yield pa.record_batch({"doc_id": doc_ids, "ids": packed})


def _count_token_ids(texts: EncodedTexts) -> np.ndarray:
    """Count the occurrences of each token id. The last entry counts end-of-text tokens."""
    vocab_size = texts.vocabulary

    def count_tokens(batches: Batches) -> Batches:
        counts = np.zeros(vocab_size + 1, np.int64)
        for chunk in chunks(batches, "ids"):
            ids, _ = unpack_arrays(chunk["ids"], np.min_scalar_type(vocab_size))
            counts += np.bincount(ids, minlength=vocab_size + 1)
            counts[vocab_size] += len(chunk)
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts = map_batches(texts.rows, count_tokens, "id long, n long")
    totals = partial_counts.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(totals["id"].to_numpy(), totals["n"].to_numpy(), vocab_size + 1)


def _chunk_to_windows(
    chunk: pa.RecordBatch, mark: int, shape: Architecture
) -> ContextWindows:
    return build_context_windows(
        *unpack_arrays(chunk["ids"], np.min_scalar_type(mark)), mark, shape
    )


def _select_round_windows(
    mark: int, shape: Architecture, plan: TrainingConfig, number: int, batches: Batches
) -> Batches:
    """Yield the windows assigned to round ``number``.

    Assignment is a seeded hash of document id and position, so a retry selects the same windows.
    """
    for chunk in chunks(batches, "ids"):
        ids, n_targets, doc_idx = _chunk_to_windows(chunk, mark, shape)
        positions = np.arange(len(doc_idx)) - np.searchsorted(doc_idx, doc_idx)
        doc_hashes = permute_hashes(
            chunk["doc_id"].to_numpy().view(np.uint64), plan.seed
        )
        window_hashes = permute_hashes(
            doc_hashes[doc_idx] + positions.view(np.uint64), 0
        )
        round_offsets = (window_hashes >> 32).view(np.int64)
        selected = np.flatnonzero((round_offsets + number) % plan.rounds < plan.epochs)
        shuffle_keys = (permute_hashes(window_hashes[selected], number) >> 2).view(
            np.int64
        )
        packed = pack_arrays(
            ids[selected].ravel(), np.arange(len(selected) + 1) * ids.shape[1]
        )
        yield pa.record_batch(
            {"draw": shuffle_keys, "real": n_targets[selected], "ids": packed}
        )


def _train_round(
    model: AttentionModel, windows: DataFrame, n_shards: int, plan: TrainingConfig
) -> AttentionModel:
    broadcast_model = windows.sparkSession.sparkContext.broadcast(model)
    width = model.shape.width
    mean_update = array(*(avg(col("change")[i]) for i in range(width)))
    bucketed = windows.withColumn("bucket", pmod(F.hash("draw"), lit(n_shards)))

    def train(shard: pa.Table) -> Batches:
        yield from _train_shard(broadcast_model.value, shard, plan).to_batches()

    updates = (
        map_buckets(bucketed, n_shards, train, _WEIGHT_UPDATES_SCHEMA)
        .groupBy("row")
        .agg(mean_update.alias("change"))
        .toArrow()
    )
    broadcast_model.unpersist()
    weights = model.weights.copy()
    deltas = pc.list_flatten(updates["change"]).to_numpy()
    weights[updates["row"].to_numpy()] += deltas.reshape(-1, width)
    return replace(model, weights=weights)


def _train_shard(
    start: AttentionModel, shard: pa.Table, plan: TrainingConfig
) -> pa.Table:
    """Run one Adagrad pass over a shard and return each changed weight row's index and delta."""
    shard = shard.sort_by("draw")
    ids, _ = unpack_arrays(
        shard["ids"].combine_chunks(), np.min_scalar_type(start.mark)
    )
    ids = ids.reshape(len(shard), -1)
    n_targets = shard["real"].to_numpy()
    model = replace(start, weights=start.weights.copy())
    grad_sq_sums = np.ones_like(start.weights)
    for rows, grads in model.gradients(ids, n_targets, plan.step_windows):
        row_sq_sums = _add_to_rows(grad_sq_sums, rows, grads * grads)
        _add_to_rows(
            model.weights, rows, plan.learning_rate * grads / np.sqrt(row_sq_sums)
        )
    deltas = model.weights - start.weights
    rows = np.flatnonzero(deltas.any(axis=1))
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * start.shape.width
    row_deltas = pa.ListArray.from_arrays(offsets, deltas[rows].ravel())
    return pa.table({"row": rows, "change": row_deltas})


def _add_to_rows(
    matrix: np.ndarray, rows: np.ndarray, deltas: np.ndarray
) -> np.ndarray:
    """Add ``deltas`` in place to ``rows``, which must be distinct, and return the updated rows.

    Each row is written back as a single element for speed.
    """
    updated = matrix.take(rows, axis=0)
    row_dtype = f"V{matrix.strides[0]}"
    updated += deltas
    matrix.view(row_dtype).put(rows, updated.view(row_dtype))
    return updated


def _score(shared: Broadcast, batches: Batches) -> Batches:
    for chunk in chunks(batches, "ids"):
        model = shared.value
        ids, n_targets, doc_idx = _chunk_to_windows(chunk, model.mark, model.shape)
        log_probs = np.empty(len(ids))
        for offset in range(0, len(ids), _WINDOW_BATCH_SIZE):
            batch = slice(offset, offset + _WINDOW_BATCH_SIZE)
            log_probs[batch] = model.log_probabilities(
                ids[batch], n_targets[batch]
            ).sum(axis=1)
        lengths = np.bincount(doc_idx, n_targets).astype(np.int64)
        scores = np.bincount(doc_idx, log_probs) / math.log(10)
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], "n_subwords": lengths, "score": scores}
        )
