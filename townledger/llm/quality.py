"""Document quality classifier: a support vector machine over naive Bayes features (NBSVM).

Following Wang and Manning, "Baselines and Bigrams" (2012), each n-gram's indicator is scaled by
its log-count ratio between the classes. A linear hinge-loss model is then fitted by dual
coordinate descent (Hsieh et al., 2008). The n-grams are hashed unigrams and bigrams of words, and
of word shapes such as 'Aa,' or 'A!!', which generalise to words and languages unseen in training.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, isnotnull, xxhash64, zeroifnull

from townledger.errors import check_count
from townledger.llm.batches import (
    chunks,
    ngram_hashes,
    lengths_to_offsets,
    offsets_to_segment_ids,
    pack_arrays,
    permute_hashes,
    split_words,
    hash_strings,
)
from townledger.llm.corpus import bounded_sample, select_texts, sanitised_text
from townledger.llm.tasks import Batches, map_batches, map_column
from townledger.workspace import release_shuffles, written

FEATURE_BITS = 20
NUM_FEATURES = 1 << FEATURE_BITS
NGRAM_WIDTHS = (1, 2)

# Minimum score for a document to be classified as high quality.
ACCEPTANCE_THRESHOLD = 0.5

# Word-shape placeholders for runs of lowercase letters, uppercase letters and digits.
_WORD_SHAPE_PATTERNS = (
    (r"[\p{Ll}\p{Lo}\p{M}]+", "a"),
    (r"\p{Lu}+", "A"),
    (r"\p{N}+", "0"),
)
_MAX_PASSES = 50
_TOLERANCE = 0.05
_INDICATOR_BYTES = 4
_INDICATORS_AT_ONCE = 1 << 18


@dataclass(frozen=True)
class QualityModel:
    """NBSVM parameters: log-count ``ratios`` and ``weights`` per hashed n-gram, and a ``bias``."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return each text's margin mapped to [0, 1], with the decision boundary at 0.5."""
        features, offsets = extract_ngram_features(texts)
        text_indices = offsets_to_segment_ids(offsets)
        values = self.ratios[features]
        norms = np.sqrt(np.bincount(text_indices, values * values, len(texts)))
        dot_products = np.bincount(
            text_indices, values * self.weights[features], len(texts)
        )
        return (
            1 + np.tanh(dot_products / np.where(norms > 0, norms, 1) + self.bias)
        ) / 2


def extract_ngram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's distinct hashed n-grams, and the per-text offsets."""
    words = split_words(texts)
    shapes = words.distinct
    text_indices = offsets_to_segment_ids(words.offsets)
    for pattern, replacement in _WORD_SHAPE_PATTERNS:
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    key_arrays = []
    for seed, strings in enumerate((words.distinct, shapes)):
        hashes = permute_hashes(hash_strings(strings), seed)[words.codes]
        for width in NGRAM_WIDTHS:
            features = (ngram_hashes(hashes, width) >> (64 - FEATURE_BITS)).astype(
                np.int64
            )
            start_text_ids = text_indices[: len(features)]
            end_text_ids = text_indices[width - 1 :]
            key_arrays.append(
                (start_text_ids * NUM_FEATURES + features)[
                    start_text_ids == end_text_ids
                ]
            )
    keys = np.sort(np.concatenate(key_arrays))
    keys = keys[np.diff(keys, prepend=-1) > 0]
    counts = np.bincount(keys >> FEATURE_BITS, minlength=len(texts))
    return (keys & (NUM_FEATURES - 1)).astype(np.int32), lengths_to_offsets(counts)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    cost: float = 1.0,
    max_examples: int = 20_000,
    max_indicators: int = 16_000_000,
) -> QualityModel:
    """Train on the documents labelled 1 or 0 in ``labels`` (``doc_id``, ``label``).

    Training samples deterministically by id, using at most ``max_examples`` whole documents and
    ``max_indicators`` n-gram indicators in total. ``cost`` is the hinge-loss penalty.
    Null labels and documents with conflicting labels are ignored, and duplicate rows count once.
    With no labels, the model scores every text 0.5.
    """
    check_count("the number of examples", max_examples)
    sample = _collect_examples(
        _build_labelled_examples(docs, labels, max_examples), max_indicators
    )
    release_shuffles(docs.sparkSession)
    rows = [np.frombuffer(example.features, np.int32) for example in sample]
    return fit_examples(
        rows, np.array([2 * example.label - 1 for example in sample]), cost
    )


def fit_examples(
    rows: list[np.ndarray], targets: np.ndarray, cost: float
) -> QualityModel:
    """Fit the model to each example's distinct features and target class (+1 or -1)."""
    ratios = _log_count_ratios(rows, targets)
    weights = np.zeros(NUM_FEATURES)
    bias = 0.0
    duals = np.zeros(len(rows))
    rng = np.random.default_rng(0)
    for _ in range(_MAX_PASSES):
        max_step = 0.0
        for index in rng.permutation(len(rows)):
            features, target = rows[index], targets[index]
            values = ratios[features]
            values /= np.linalg.norm(values) or 1.0
            gradient = target * (values @ weights[features] + bias) - 1
            dual = min(max(duals[index] - gradient / (values @ values + 1), 0.0), cost)
            if step := dual - duals[index]:
                weights[features] += step * target * values
                bias += step * target
                duals[index], max_step = dual, max(max_step, abs(step))
        if max_step < _TOLERANCE * min(cost, 1.0):
            break
    return QualityModel(
        ratios.astype(np.float32), weights.astype(np.float32), float(bias)
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` in [0, 1] and ``predicted`` class (1 if >= 0.5).

    Null and empty texts are scored by the bias alone. Duplicate rows are each scored, rows with
    a null id are dropped, and empty input produces empty output.
    """
    scored = select_texts(docs).select(
        "doc_id", _score(docs.sparkSession, model).alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= ACCEPTANCE_THRESHOLD).cast("int")
    )


def drop_low_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Keep rows with a non-null id that meet the acceptance threshold, preserving all columns."""
    return docs.where(isnotnull("doc_id")).where(
        _score(docs.sparkSession, model) >= ACCEPTANCE_THRESHOLD
    )


def _score(spark: SparkSession, model: QualityModel) -> Column:
    broadcast_model = spark.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> pa.Array:
        text_chunks = chunks([pa.record_batch({"text": texts})])
        return pa.array(
            np.concatenate(
                [[], *(broadcast_model.value.scores(chunk[0]) for chunk in text_chunks)]
            )
        )

    return map_column(spark, sanitised_text(), score, "double")


def _build_labelled_examples(
    docs: DataFrame, labels: DataFrame, count: int
) -> DataFrame:
    """Return ``doc_id``, ``label`` and packed ``features`` for at most ``count`` documents."""
    texts = select_texts(docs)
    consistent_labels = (
        labels.select("doc_id", col("label").cast("int"))
        .where("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .where("label IN (0, 1)")
        .join(texts.select("doc_id").distinct().hint("merge"), "doc_id")
    )
    sampled_labels = broadcast(written(bounded_sample(consistent_labels, count)))
    return written(
        texts.join(sampled_labels, "doc_id")
        .distinct()
        .transform(
            map_batches,
            _featurise_examples,
            "doc_id long, label double, features binary",
        )
    )


def _collect_examples(examples: DataFrame, max_indicators: int) -> list[Row]:
    """Collect the examples that fit within the ``max_indicators`` budget, sorted by id.

    Rows are fetched one small partition at a time. Collecting them all at once would create
    several copies in the JVM, which would retain that memory for the rest of the session.
    """
    cumulative_size = F.sum("size").over(Window.orderBy(xxhash64("doc_id"), "doc_id"))
    sizes = examples.selectExpr(
        "doc_id", f"length(features) DIV {_INDICATOR_BYTES} AS size"
    )
    within_budget = written(
        sizes.withColumn("taken", cumulative_size).where(col("taken") <= max_indicators)
    )
    num_partitions = (
        within_budget.agg(zeroifnull(F.max("taken"))).first()[0] // _INDICATORS_AT_ONCE
        + 1
    )
    sample = examples.join(broadcast(within_budget), "doc_id", "left_semi").repartition(
        num_partitions
    )
    return sorted(sample.toLocalIterator())


def _featurise_examples(batches: Batches) -> Batches:
    for chunk in chunks(batches):
        features = pack_arrays(*extract_ngram_features(chunk["text"]))
        yield chunk.select(["doc_id", "label"]).append_column("features", features)


def _log_count_ratios(rows: list[np.ndarray], targets: np.ndarray) -> np.ndarray:
    """Return each feature's smoothed positive-to-negative log-count ratio, or 0 if unseen."""
    pos_counts = np.ones(NUM_FEATURES)
    neg_counts = np.ones(NUM_FEATURES)
    for features, target in zip(rows, targets):
        (pos_counts if target > 0 else neg_counts)[features] += 1
    seen = pos_counts + neg_counts > 2
    ratios = np.zeros(NUM_FEATURES)
    ratios[seen] = np.log(pos_counts[seen] / pos_counts[seen].sum()) - np.log(
        neg_counts[seen] / neg_counts[seen].sum()
    )
    return ratios
