"""Tests for the quality classifier's solver convergence and accuracy on held-out labels."""

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_same_rows
from tests.llm.corpora import documents, make_edge_case_rows, generate_words, text
from townledger.llm import jobs, quality
from townledger.llm.corpus import read_table
from townledger.operators.ordering import create_local_df

# Synthetic data: uppercase text with exclamation marks represents a low-quality document.
ROWS = [
    (
        n,
        (
            text(generate_words(n, 40))
            if n % 3
            else "!! ".join(generate_words(n, 40)).upper()
        ),
    )
    for n in range(90)
]
LABELS = [(n, int(n % 3 > 0)) for n in range(45)]


def make_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id long, label int")


def test_predicts_held_out_labels_with_high_recall(spark, large_dir):
    scores_df = jobs.quality_classifier(spark, large_dir).where("held_out")
    labelled_df = scores_df.join(read_table(spark, large_dir, "labels"), "doc_id")
    evaluation_df = labelled_df.selectExpr(
        "quality", "int(predicted = quality) AS is_right"
    )
    recalls = dict(evaluation_df.groupBy("quality").avg("is_right").collect())
    assert recalls[0] > 0.97 and recalls[1] > 0.99


def test_dual_coordinate_descent_minimises_the_hinge_loss():
    rng = np.random.default_rng(0)
    rows = [np.flatnonzero(rng.random(12) < 0.5) for _ in range(80)]
    signs = np.array(
        [1.0 if (0 in row) != (rng.random() < 0.1) else -1.0 for row in rows]
    )
    model = quality.fit_examples(rows, signs, cost=1.0)
    indicators = np.array([np.isin(range(12), row) for row in rows])
    positive_counts, negative_counts = (
        1 + indicators[signs == sign].sum(axis=0) for sign in (1, -1)
    )
    ratios = np.log(positive_counts / positive_counts.sum()) - np.log(
        negative_counts / negative_counts.sum()
    )
    assert model.ratios[:12] == pytest.approx(ratios, abs=1e-6)
    scaled = indicators * ratios
    features = np.column_stack(
        [scaled / np.linalg.norm(scaled, axis=1)[:, None], np.ones(80)]
    )

    def compute_loss(weights: np.ndarray) -> float:
        return (
            weights @ weights / 2
            + np.maximum(1 - signs * (features @ weights), 0).sum()
        )

    reference_weights = np.zeros(13)
    for step in range(1, 20_000):
        reference_weights -= (
            reference_weights
            - (signs * (signs * (features @ reference_weights) < 1)) @ features
        ) / step
    assert compute_loss(
        np.append(model.weights[:12], model.bias)
    ) < 1.02 * compute_loss(reference_weights)


def test_ngram_features_are_binary_and_do_not_cross_document_boundaries():
    batch_features, offsets = quality.extract_ngram_features(
        pa.array(["ab ab ab", "", "Cd ef"])
    )
    single_features, _ = quality.extract_ngram_features(pa.array(["Cd ef"]))
    assert (
        offsets.tolist() == [0, 4, 4, 10]
        and batch_features[4:].tolist() == single_features.tolist()
    )


def test_handles_edge_case_rows_and_labels_and_drops_low_quality_documents(spark):
    docs_df = documents(spark, ROWS + make_edge_case_rows())
    edge_case_labels = [(46, 1), (46, 0), (47, None), (None, 1), (5_000, 0), LABELS[0]]
    model = quality.fit_quality_model(
        docs_df, make_labels_df(spark, LABELS + edge_case_labels)
    )
    baseline_model = quality.fit_quality_model(docs_df, make_labels_df(spark, LABELS))
    assert np.array_equal(model.weights, baseline_model.weights)
    scores = quality.score_quality(docs_df, model).collect()
    assert len(scores) == len(ROWS + make_edge_case_rows()) - 1 and all(
        0 <= r.score <= 1 for r in scores
    )
    assert all(
        row.predicted == (row.doc_id % 3 > 0) for row in scores if 0 <= row.doc_id < 90
    )
    blank_scores = [row.score for row in scores if row.doc_id in (900, 901, 902)]
    assert blank_scores == pytest.approx([(1 + np.tanh(model.bias)) / 2] * 3)
    accepted_df = docs_df.where(
        docs_df.doc_id.isin([row.doc_id for row in scores if row.predicted])
    )
    assert_same_rows(quality.drop_low_quality(docs_df, model), accepted_df.collect())


@pytest.mark.parametrize("bound", [{"max_examples": 4}, {"max_indicators": 400}])
def test_training_sample_respects_size_limits(spark, bound):
    model = quality.fit_quality_model(
        documents(spark, ROWS), make_labels_df(spark, LABELS), **bound
    )
    assert 0 < np.count_nonzero(model.ratios) <= 400


def test_training_sample_is_fetched_in_small_partitions_without_changing_model(
    spark, monkeypatch
):
    docs_df = documents(spark, ROWS)
    partition_sizes = []
    original_to_local_iterator = type(docs_df).toLocalIterator

    def spy_to_local_iterator(df):
        partition_sizes.extend(df.rdd.glom().map(len).collect())
        return original_to_local_iterator(df)

    monkeypatch.setattr(type(docs_df), "toLocalIterator", spy_to_local_iterator)
    monkeypatch.setattr(quality, "_INDICATORS_AT_ONCE", 400, raising=False)
    model = quality.fit_quality_model(docs_df, make_labels_df(spark, LABELS))
    assert sum(partition_sizes) == len(LABELS) and max(partition_sizes) <= 8
    rows = [
        quality.extract_ngram_features(pa.array([ROWS[n][1]]))[0] for n, _ in LABELS
    ]
    reference_model = quality.fit_examples(
        rows, np.array([2.0 * label - 1 for _, label in LABELS]), 1.0
    )
    assert (
        np.array_equal(model.weights, reference_model.weights)
        and model.bias == reference_model.bias
    )


def test_every_document_scores_one_half_without_labels(spark):
    docs_df = documents(spark, ROWS)
    model = quality.fit_quality_model(docs_df, make_labels_df(spark, []))
    assert quality.score_quality(docs_df, model).drop(
        "doc_id"
    ).distinct().collect() == [(0.5, 1)]
