"""Tests for secret scanning. All keys and passwords in this file are synthetic."""

import math
import random
import string

import pytest

from tests.llm.corpora import documents, make_edge_case_rows, generate_words, text
from townledger.llm import secret_scan
from townledger.llm.corpus import read_table
from townledger.operators.ordering import create_local_df

SAMPLES_SCHEMA = "sample string, is_random boolean"


def collect_secret_spans(spark, rows, model) -> dict[int, list[tuple]]:
    results = secret_scan.find_secrets(documents(spark, rows), model).collect()
    return {doc_id: list(map(tuple, spans)) for doc_id, spans in results}


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    docs_df = read_table(spark, sample_dir, "documents")
    return secret_scan.fit_randomness_model(
        secret_scan.labelled_samples(docs_df, max_documents=300)
    )


def test_patterns_match_leftmost_with_code_point_offsets_and_drop_short_matches(spark):
    untrained_model = secret_scan.fit_randomness_model(
        create_local_df(spark, [], SAMPLES_SCHEMA)
    )
    cases = {
        "😀 API_KEY' : 'abcdefgh'": [("assign", 2, 22)],
        "password=1234567 passwd:12345678": [("assign", 17, 32)],
        "token=secret: abcdefgh": [],
        "to\N{KELVIN SIGN}en=abcdefgh secret\t=abcdefgh": [],
        "AKIA12345678901 xAKIAAKIA12345678": [("access", 17, 33)],
        "a" * 31 + " " + "A" * 32 + " g" + "0" * 32: [("hex", 66, 98)],
        "secret=" + "f" * 32: [("assign", 0, 39), ("hex", 7, 39)],
    }
    assert collect_secret_spans(spark, list(enumerate(cases)), untrained_model) == dict(
        enumerate(cases.values())
    )


def test_score_is_log_likelihood_ratio_of_two_smoothed_markov_chains(spark):
    rows = [("ab", True)] * 5 + [(None, True), ("ab", None), ("", False)]
    model = secret_scan.fit_randomness_model(
        create_local_df(spark, rows, SAMPLES_SCHEMA)
    )
    uniform_prob = 1 / 68
    smoothed_prob = (5 + 20 * (5 + 20 * (5 + 20 * uniform_prob) / 30) / 25) / 25
    assert model.bits(["ab", ""]) == pytest.approx(
        [2 * math.log2(smoothed_prob / uniform_prob), 0]
    )


def test_detects_unseen_keys_without_a_matching_pattern(spark, model):
    rng = random.Random(99)
    alphabets = [string.ascii_letters + string.digits, string.digits + "ABCDEF"]
    keys = ["".join(rng.choices(alphabets[n % 2], k=24 + n % 40)) for n in range(300)]
    spans_by_id = collect_secret_spans(
        spark, [(n, f"é use {key}.") for n, key in enumerate(keys)], model
    )
    assert (
        sum(
            spans_by_id[n] == [("random", 6, 6 + len(key))]
            for n, key in enumerate(keys)
        )
        >= 294
    )


def test_detects_key_embedded_in_long_path(spark, model):
    rng = random.Random(7)
    alphabet = string.ascii_letters + string.digits
    keys = [
        "-".join("".join(rng.choices(alphabet, k=14)) for _ in "ab") for _ in range(200)
    ]
    paths = ["/".join(generate_words(n, 90)).replace("é", "e") for n in range(200)]
    spans_by_id = collect_secret_spans(
        spark, [(n, f"{paths[n]}/{keys[n]}/there") for n in range(200)], model
    )
    starts = [len(path) + 1 for path in paths]
    assert (
        sum(
            spans_by_id[n] == [("random", start, start + 29)]
            for n, start in enumerate(starts)
        )
        >= 196
    )
    assert not any(collect_secret_spans(spark, list(enumerate(paths)), model).values())


def test_does_not_flag_long_words_names_or_numbers(spark, model):
    names = [
        separator.join(generate_words(n, 4)).title()
        for n in range(100)
        for separator in ("", "_", "/")
    ]
    rows = [(1, text(names)), (2, "4785380592391139 2024-01-31/2024-02-29")]
    assert collect_secret_spans(spark, rows, model) == {1: [], 2: []}


def test_scans_edge_case_rows_and_long_documents_in_full(spark, model):
    filler = text(generate_words(1, 50_000))
    rows = [
        *make_edge_case_rows()[:9],
        (None, "token=abcdefgh"),
        (1, f"{filler} token=abcdefgh"),
    ]
    expected = {1: [("assign", len(filler) + 1, len(filler) + 15)]}
    assert (
        collect_secret_spans(spark, rows, model)
        == dict.fromkeys(range(900, 908), []) | expected
    )


def test_samples_from_edge_case_rows_have_both_labels_and_bounded_length(spark):
    samples_df = secret_scan.labelled_samples(documents(spark, make_edge_case_rows()))
    max_lengths_df = (
        samples_df.selectExpr("is_random", "length(sample) AS n")
        .groupBy("is_random")
        .max("n")
    )
    assert sorted((label, n < 400) for label, n in max_lengths_df.collect()) == [
        (0, True),
        (1, True),
    ]
