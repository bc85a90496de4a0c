"""Test the attention model against naive calculations and unigram scores against a Counter."""

import math
import tracemalloc
from collections import Counter
from dataclasses import replace
from types import SimpleNamespace
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tests.llm.corpora import (
    get_texts_by_id,
    documents,
    make_edge_case_rows,
    generate_words,
    text,
    tokenize_words,
)
from townledger.errors import InputError
from townledger.llm import language_model, unigram
from townledger.llm.attention import Architecture, AttentionModel, build_context_windows
from townledger.llm.language_model import TrainingConfig
from townledger.llm.subwords import encoder_for, resolve_tokenizer_path
from townledger.llm.unigram import unigram_scores

ARCHITECTURE = Architecture(width=4, context=6, stride=3)
BOUNDARY_TOKEN_ID = 9


@pytest.fixture
def model() -> AttentionModel:
    untrained = AttentionModel.untrained(
        np.arange(1.0, BOUNDARY_TOKEN_ID + 2), ARCHITECTURE, seed=0
    )
    return replace(
        untrained,
        weights=np.random.default_rng(1).normal(0, 0.6, untrained.weights.shape),
    )


def make_windows(
    *sequences: list[int],
    mark: int = BOUNDARY_TOKEN_ID,
    shape: Architecture = ARCHITECTURE,
):
    ids = np.array([token for sequence in sequences for token in sequence], np.int64)
    return build_context_windows(ids, np.cumsum([0, *map(len, sequences)]), mark, shape)


def test_overlapping_windows_predict_each_token_and_end_marker_once():
    ids, target_counts, doc_indices = make_windows([1, 2, 3, 4], [], [5, 6, 7])
    assert ids.tolist() == [
        [9, 9, 9, 9, 1, 2, 3],
        [9, 1, 2, 3, 4, 9, 9],
        [9, 9, 9, 9, 9, 9, 9],
        [9, 9, 9, 9, 5, 6, 7],
        [9, 5, 6, 7, 9, 9, 9],
    ]
    assert (target_counts.tolist(), doc_indices.tolist()) == (
        [3, 2, 1, 3, 1],
        [0, 0, 1, 2, 2],
    )


def test_probabilities_sum_to_one_and_depend_only_on_previous_tokens(model):
    ids = np.array(
        [[3, 1, 4, 1, 5, target, 2] for target in range(BOUNDARY_TOKEN_ID + 1)]
    )
    log_probs = model.log_probabilities(ids, np.full(len(ids), 3))
    assert np.exp(log_probs[:, 1]).sum() == pytest.approx(1)
    assert np.ptp(log_probs[:, 0]) < 1e-9 and np.ptp(log_probs[:, 2]) > 0.1
    ids[:, 0] = 8
    assert (
        abs(model.log_probabilities(ids, np.full(len(ids), 3)) - log_probs).min() > 1e-9
    )


def test_untrained_model_predicts_unigram_distribution():
    untrained = AttentionModel.untrained(
        np.arange(1.0, BOUNDARY_TOKEN_ID + 2), ARCHITECTURE, seed=0
    )
    log_probs = untrained.log_probabilities(*make_windows([4])[:2])
    assert np.exp(log_probs[0]) == pytest.approx([5 / 55, 10 / 55, 1], rel=1e-5)


def test_batched_and_unbatched_window_scores_match():
    rng = np.random.default_rng(0)
    architecture = Architecture()
    model = AttentionModel.untrained(np.arange(1.0, 501), architecture, seed=0)
    model.weights[:] = rng.normal(0, 0.3, model.weights.shape)
    ids = rng.zipf(1.2, (600, architecture.context + 1)) % 500
    target_counts = rng.integers(1, architecture.stride + 1, len(ids))
    unbatched = [
        model.log_probabilities(ids[[n]], target_counts[[n]])[0]
        for n in range(len(ids))
    ]
    assert np.allclose(
        model.log_probabilities(ids, target_counts), unbatched, atol=1e-5
    )


def test_gradient_matches_finite_differences(model):
    ids, target_counts, _ = make_windows([1, 2, 3, 1, 2, 0, 0], [5])
    gradient = np.zeros_like(model.weights)
    rows, values = model.gradient(ids, target_counts)
    gradient[rows] = values
    base_score = model.log_probabilities(ids, target_counts).sum()
    for index in np.ndindex(gradient.shape):
        perturbed_weights = model.weights.copy()
        perturbed_weights[index] += 1e-6
        perturbed_score = (
            replace(model, weights=perturbed_weights)
            .log_probabilities(ids, target_counts)
            .sum()
        )
        assert gradient[index] == pytest.approx(
            (perturbed_score - base_score) / 1e-6, abs=1e-4
        )


@pytest.mark.parametrize(
    "counts, width",
    [
        (np.ones(2), 4),
        (np.ones(200), 3),
        (2.0 ** np.arange(20), 4),
        (1 / np.arange(1, 300), 16),
    ],
    ids=["one node", "ties", "chain", "long tail"],
)
def test_gradient_is_correct_for_short_and_long_tree_paths(counts, width):
    rng = np.random.default_rng(0)
    architecture = replace(ARCHITECTURE, width=width)
    untrained = AttentionModel.untrained(counts, architecture, seed=0)
    model = replace(untrained, weights=rng.normal(0, 0.4, untrained.weights.shape))
    ids = rng.integers(0, len(counts), (40, architecture.context + 1))
    target_counts = rng.integers(1, architecture.stride + 1, len(ids))
    rows, gradient = model.gradient(ids, target_counts)
    assert len(set(rows)) == len(rows)
    for perturbation in rng.normal(0, 1e-6, (5, *model.weights.shape)):
        score_plus, score_minus = (
            replace(model, weights=model.weights + delta)
            .log_probabilities(ids, target_counts)
            .sum()
            for delta in (perturbation, -perturbation)
        )
        assert (gradient * perturbation[rows]).sum() == pytest.approx(
            (score_plus - score_minus) / 2, rel=1e-5
        )


def test_each_training_step_uses_updated_weights(model):
    ids, target_counts, _ = make_windows(
        list(np.random.default_rng(0).integers(0, BOUNDARY_TOKEN_ID, 200))
    )
    steps = zip(
        range(0, len(ids), 2), model.gradients(ids, target_counts, 2), strict=True
    )
    for start, (rows, gradient) in steps:
        expected = model.gradient(
            ids[start : start + 2], target_counts[start : start + 2]
        )
        assert np.array_equal(rows, expected[0]) and np.array_equal(
            gradient, expected[1]
        )
        model.weights[rows] += 0.01 * gradient


def test_gradient_does_not_allocate_per_token_vectors_for_top_tree_levels():
    def measure_peak_bytes(depth: int) -> int:
        model = AttentionModel.untrained(np.ones(2**depth), Architecture(), seed=0)
        ids = np.random.default_rng(0).integers(0, 2**depth, (128, 33))
        tracemalloc.start()
        try:
            model.gradient(ids, np.full(len(ids), 16))
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    bytes_per_level = 128 * 16 * 16 * 4
    assert measure_peak_bytes(6) - measure_peak_bytes(1) < bytes_per_level


def test_word_encodings_are_reused_across_batches(monkeypatch):
    path = resolve_tokenizer_path()
    encode_spy = Mock(wraps=encoder_for(path).encode)
    monkeypatch.setattr(encoder_for(path), "encode", encode_spy)
    texts = [f"Shared w\u00f6rd{n}, " * n for n in range(10)]
    batches = [
        pa.record_batch({"doc_id": [n], "text": [content]})
        for n, content in enumerate(texts)
    ]
    encoded = pa.Table.from_batches(language_model._encode(path, batches)).to_pylist()
    encode_counts = Counter(
        word for call in encode_spy.call_args_list for word in call.args[0].to_pylist()
    )
    assert encode_counts[" shared"] == 2
    tokenizer = Tokenizer.from_file(path)
    assert [
        (row["doc_id"], np.frombuffer(row["ids"], np.uint16).tolist())
        for row in encoded
    ] == [
        (
            n,
            tokenizer.encode(
                "".join(f" {word}" for word in tokenize_words(content))
            ).ids,
        )
        for n, content in enumerate(texts)
    ]


@pytest.mark.parametrize("width", [1, 3, 16])
def test_add_to_rows_matches_numpy_indexing(width):
    matrix = np.random.default_rng(0).random((9, width), np.float32)
    rows = np.array([0, 4, 8])
    expected, updates = matrix.copy(), matrix[:3] * 2
    expected[rows] += updates
    assert np.array_equal(
        language_model._add_to_rows(matrix, rows, updates), expected[rows]
    )
    assert np.array_equal(matrix, expected)


def test_common_word_lookup_is_shared_across_batches(monkeypatch):
    lookup_spy = Mock(wraps=unigram.pc.index_in)
    monkeypatch.setattr(unigram.pc, "index_in", lookup_spy)
    broadcast_counts = SimpleNamespace(
        value=pa.table({"word": ["a", unigram.END_TOKEN], "count": [5, 2]})
    )
    batches = [
        pa.record_batch({"doc_id": [n], "text": [f"b{n} A " * n]}) for n in range(10)
    ]
    scored = pa.Table.from_batches(
        unigram._score_common_words(broadcast_counts, batches)
    ).to_pylist()
    assert lookup_spy.call_count == 2
    assert [(row["doc_id"], row["n_known"], row["rare"]) for row in scored] == [
        (n, n + 1, [f"b{n}"] * n) for n in range(10)
    ]


def test_sharded_training_learns_word_order_and_scores_edge_cases_without_truncation(
    spark,
):
    cycle = "one two three four five six seven".split()
    rows = [(n, text((cycle * 40)[n % 7 :])) for n in range(200)]
    rows += [
        (200, text(cycle * 40)),
        (201, text(reversed(cycle * 40))),
        *make_edge_case_rows(),
    ]
    encoded = language_model.encode_texts(documents(spark, rows))
    config = TrainingConfig(epochs=2, rounds=2, shard_windows=1_200, step_windows=16)
    trained = language_model.train_model(
        encoded.where(col("doc_id").between(0, 199)), plan=config
    )
    scores = language_model.score_texts(encoded, trained).collect()
    perplexity = {doc_id: 10 ** (-score / count) for doc_id, count, score in scores}
    assert perplexity[200] < 1.5 and perplexity[201] > 7

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    texts = get_texts_by_id(rows)
    assert sorted(row.doc_id for row in scores) == sorted(texts)
    for doc_id, count, score in scores:
        ids = tokenizer.encode(
            "".join(f" {word}" for word in tokenize_words(texts[doc_id]))
        ).ids
        windows = make_windows(ids, mark=trained.mark, shape=trained.shape)
        expected = trained.log_probabilities(
            windows.ids, windows.real
        ).sum() / math.log(10)
        assert (count, score) == (len(ids) + 1, pytest.approx(expected, rel=1e-4))


@pytest.mark.parametrize(
    "plan",
    [TrainingConfig(), TrainingConfig(shard_windows=50), TrainingConfig(epochs=3)],
)
def test_training_uses_each_window_once_per_epoch_for_any_shard_size(
    spark, monkeypatch, plan
):
    rows = [(n, text(generate_words(n, 10 + n))) for n in range(60)]
    encoded = language_model.encode_texts(documents(spark, rows))
    window_counts = Counter()

    def record_windows(model, windows_df, *_):
        window_counts.update(bytes(row.ids) for row in windows_df.collect())
        return model

    monkeypatch.setattr(language_model, "_train_round", record_windows)
    trained = language_model.train_model(encoded, plan=plan)
    dtype = np.min_scalar_type(trained.mark)
    sequences = [np.frombuffer(row.ids, dtype) for row in encoded.rows.collect()]
    all_windows = make_windows(*sequences, mark=trained.mark, shape=trained.shape).ids
    assert window_counts == {
        ids: n * plan.epochs for ids, n in Counter(map(bytes, all_windows)).items()
    }


def test_rejects_fractional_epochs():
    with pytest.raises(InputError, match="epochs"):
        TrainingConfig(epochs=0.125)


@pytest.mark.parametrize(
    "common_words, trained_from", [(300_000, 20), (30, 20), (0, 2**63)]
)
def test_unigram_scores_match_counter_reference(spark, common_words, trained_from):
    rows = [
        (n, text(generate_words(n % 25, 60)).title()) for n in range(60)
    ] + make_edge_case_rows()
    train_rows = [row for row in rows if row[0] is not None and row[0] >= trained_from]
    counts = Counter(
        token for row in train_rows for token in [*tokenize_words(row[1]), None]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    result = unigram_scores(
        documents(spark, rows), documents(spark, train_rows), common_words
    )
    scores = result.collect()
    texts = get_texts_by_id(rows)
    assert sorted(row.doc_id for row in scores) == sorted(texts)
    for doc_id, *actual in scores:
        token_counts = [
            counts[token] for token in [*tokenize_words(texts[doc_id]), None]
        ]
        score = pytest.approx(
            sum(math.log10((count + 0.1) / smoothed_total) for count in token_counts),
            abs=1e-6,
        )
        assert actual == [
            len(token_counts),
            sum(map(bool, token_counts)),
            counts.total(),
            score,
        ]
