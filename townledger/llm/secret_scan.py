"""Detect keys and passwords in text using regex patterns and a randomness model.

Two character-level Markov models are trained on labelled samples: one on random strings and one on
ordinary identifiers. A long run of key characters is reported if the log-likelihood ratio favours
the first, so secrets are detected even without a known prefix or a preceding keyword.
A run that looks ordinary as a whole, such as a long path, is searched for random substrings.
"""

import random
import re
import string
from dataclasses import dataclass
from itertools import compress, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from townledger.errors import check_count
from townledger.llm.batches import (
    chunks,
    lengths_to_offsets,
    offsets_to_segment_ids,
    expand_ranges,
)
from townledger.llm.corpus import bounded_sample, select_texts
from townledger.llm.tasks import Batches, map_batches

# Secret kind -> (regex, capture group to check, minimum length of that group).
PATTERNS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
            r"([A-Za-z0-9+/_.=-]+)",
            re.IGNORECASE | re.ASCII,
        ),
        2,
        8,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}
RANDOM = "random"

KEY_CHARACTERS = string.ascii_letters + string.digits + "+/_=-"
# Matches runs of key characters, excluding those that also act as path or identifier separators.
_SEGMENT_PATTERN = re.compile(r"[A-Za-z0-9+]+")

# Number of preceding characters that the models use as context.
MARKOV_ORDER = 2

# Common key alphabets: hex, base32, base36, base62 and base64.
_KEY_ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_uppercase + "234567",
    string.ascii_uppercase + string.digits,
    string.ascii_lowercase + string.digits,
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "-_",
)
# Matches a word that could be part of an identifier.
_PLAIN_WORD = re.compile(r"(?<![A-Za-z0-9])[A-Za-z][a-z]{1,63}(?![A-Za-z0-9])")
_SAMPLES_PER_LABEL = 60_000

# Symbol 0 represents the start of a string and any character outside ``KEY_CHARACTERS``.
_NUM_SYMBOLS = len(KEY_CHARACTERS) + 1
_BYTE_TO_SYMBOL = np.array([KEY_CHARACTERS.find(chr(byte)) + 1 for byte in range(256)])
_NUM_TRANSITIONS = _NUM_SYMBOLS ** (MARKOV_ORDER + 1)
# Smoothing weight of the lower-order estimate, as a pseudocount.
_BACKOFF = 20.0

_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
# (text index within the batch, start offset, end offset)
_SpanLocation = tuple[int, int, int]


@dataclass(frozen=True)
class RandomnessModel:
    """Random-to-ordinary log-likelihood ratios, in bits, for each (context, character) pair."""

    log_ratios: np.ndarray

    def bits(self, strings: list[str]) -> np.ndarray:
        """Return each string's log-likelihood ratio, which is positive if it looks random."""
        transition_ids, string_indices = _encode_transitions(strings)
        return np.bincount(
            string_indices, self.log_ratios[transition_ids], len(strings)
        )


def labelled_samples(docs: DataFrame, max_documents: int = 4_000) -> DataFrame:
    """Generate synthetic training rows (``sample``, ``is_random``) for an unlabelled corpus.

    Ordinary samples are identifiers, paths and numbers built from the words of at most
    ``max_documents`` documents, so they reflect the corpus's languages. Random samples are
    drawn from common key alphabets. Both are deterministic across runs.
    """
    check_count("the number of documents", max_documents)
    texts = select_texts(docs)
    sampled_ids = bounded_sample(texts.select("doc_id"), max_documents)
    pairs_per_doc = -(-_SAMPLES_PER_LABEL // max(sampled_ids.count(), 1))

    def generate_samples(batches: Batches) -> Batches:
        for doc in (doc for chunk in chunks(batches) for doc in chunk.to_pylist()):
            if words := _PLAIN_WORD.findall(doc["text"]):
                rng = random.Random(doc["doc_id"])
                labels = [False, True] * pairs_per_doc
                samples = [
                    _generate_key(rng) if label else _generate_identifier(rng, words)
                    for label in labels
                ]
                yield pa.record_batch({"sample": samples, "is_random": labels})

    sampled_texts = texts.join(broadcast(sampled_ids), "doc_id", "left_semi").distinct()
    return map_batches(
        sampled_texts, generate_samples, "sample string, is_random boolean"
    )


def fit_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both Markov models on all rows with non-null ``sample`` and ``is_random``.

    With no samples the models are identical, and no string is classified as random.
    """

    def count_transitions(batches: Batches) -> Batches:
        counts = np.zeros(2 * _NUM_TRANSITIONS, np.int64)
        for chunk in chunks(batches, "sample"):
            transition_ids, sample_indices = _encode_transitions(
                chunk["sample"].to_pylist()
            )
            labels = chunk["is_random"].to_numpy(zero_copy_only=False)
            np.add.at(
                counts, labels[sample_indices] * _NUM_TRANSITIONS + transition_ids, 1
            )
        yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})

    labelled = samples.select("sample", "is_random").dropna()
    partial_counts = map_batches(labelled, count_transitions, "cell long, n long")
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.bincount(
        totals["cell"].to_numpy(), totals["n"].to_numpy(), 2 * _NUM_TRANSITIONS
    )
    ordinary_probs, random_probs = map(
        _smoothed_probabilities, counts.reshape(2, *[_NUM_SYMBOLS] * (MARKOV_ORDER + 1))
    )
    return RandomnessModel(
        np.log2(random_probs / ordinary_probs).astype(np.float32).ravel()
    )


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_chars: int = 16,
    min_bits_per_char: float = 1.0,
) -> DataFrame:
    """Return each row's ``doc_id`` and detected secret ``spans`` (``kind``, ``start``, ``end``).

    Positions are code point offsets with an exclusive end. Spans are sorted by start and then by
    kind, with ``PATTERNS`` kinds before ``RANDOM``; spans of different kinds may overlap. Null and
    empty texts have no spans. Duplicate rows are each scanned, rows with a null id are dropped,
    and empty input produces empty output.
    """
    check_count("the length of a secret", min_chars)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Batches) -> Batches:
        for chunk in chunks(batches):
            texts = chunk["text"].to_pylist()
            spans_by_text = [_find_pattern_spans(text) for text in texts]
            for text_index, start, end in _find_random_spans(
                texts, broadcast_model.value, min_chars, min_bits_per_char
            ):
                spans_by_text[text_index].append((RANDOM, start, end))
            sorted_spans = [
                sorted(spans, key=lambda span: span[1]) for spans in spans_by_text
            ]
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "spans": pa.array(sorted_spans, pa.list_(_SPAN_TYPE)),
                }
            )

    schema = "doc_id long, spans array<struct<kind: string, start: long, end: long>>"
    return map_batches(select_texts(docs), scan, schema)


def _find_pattern_spans(text: str) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[group]) >= min_length
    ]


def _find_random_spans(
    texts: list[str], model: RandomnessModel, min_chars: int, min_bits_per_char: float
) -> list[_SpanLocation]:
    """Find long runs of key characters that look random, and random subspans of the other runs."""

    def are_random(spans: list[_SpanLocation]) -> np.ndarray:
        lengths = np.array([end - start for _, start, end in spans])
        bits = model.bits([texts[i][start:end] for i, start, end in spans])
        return (lengths >= min_chars) & (bits >= min_bits_per_char * lengths)

    run_pattern = re.compile(f"[{re.escape(KEY_CHARACTERS)}]{{{min_chars},}}")
    runs = [
        (i, *run.span())
        for i, text in enumerate(texts)
        for run in run_pattern.finditer(text)
    ]
    is_random = are_random(runs)
    subspans = _find_random_subspans(texts, list(compress(runs, ~is_random)), model)
    return [*compress(runs, is_random), *compress(subspans, are_random(subspans))]


def _find_random_subspans(
    texts: list[str], runs: list[_SpanLocation], model: RandomnessModel
) -> list[_SpanLocation]:
    """Merge consecutive segments with a positive log-likelihood ratio into spans within each run."""
    segments = [
        (run, segment)
        for run in runs
        for segment in _SEGMENT_PATTERN.finditer(texts[run[0]], *run[1:])
    ]
    random_mask = model.bits([segment[0] for _, segment in segments]) > 0
    classified = (
        (run, is_random, segment)
        for (run, segment), is_random in zip(segments, random_mask)
    )
    subspans = []
    for (run, is_random), group in groupby(classified, itemgetter(0, 1)):
        if is_random:
            matches = [segment for _, _, segment in group]
            subspans.append((run[0], matches[0].start(), matches[-1].end()))
    return subspans


def _encode_transitions(strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the (context, character) transition id and the string index of every character."""
    padding = " " * MARKOV_ORDER
    encoded = "".join(padding + value for value in strings).encode(
        "ascii", errors="replace"
    )
    symbols = _BYTE_TO_SYMBOL[np.frombuffer(encoded, np.uint8)]
    lengths = np.fromiter(map(len, strings), np.int64, len(strings))
    positions = expand_ranges(
        lengths_to_offsets(lengths + MARKOV_ORDER)[:-1] + MARKOV_ORDER, lengths
    )
    transition_ids = sum(
        symbols[positions - lag] * _NUM_SYMBOLS**lag for lag in range(MARKOV_ORDER + 1)
    )
    return transition_ids, offsets_to_segment_ids(lengths_to_offsets(lengths))


def _smoothed_probabilities(counts: np.ndarray) -> np.ndarray:
    """Return P(symbol | context), recursively smoothed towards the lower-order estimate."""
    lower_order_probs = (
        _smoothed_probabilities(counts.sum(axis=0))
        if counts.ndim > 1
        else 1 / _NUM_SYMBOLS
    )
    return (counts + _BACKOFF * lower_order_probs) / (
        counts.sum(axis=-1, keepdims=True) + _BACKOFF
    )


def _generate_key(rng: random.Random) -> str:
    return "".join(rng.choices(rng.choice(_KEY_ALPHABETS), k=rng.randint(16, 48)))


def _generate_identifier(rng: random.Random, words: list[str]) -> str:
    """Join a few random words or numbers in the style of an identifier, path or date."""
    numeric_prob = rng.choice((0, 0, 0, 0.3, 1))
    convert_case = rng.choice((str.lower, str.lower, str.capitalize, str.upper))
    parts = [
        (
            str(rng.randrange(10 ** rng.randint(1, 8)))
            if rng.random() < numeric_prob
            else convert_case(word)
        )
        for word in rng.choices(words, k=rng.randint(1, 5))
    ]
    return rng.choice(("", "", "_", "-", "/", "=")).join(parts)
