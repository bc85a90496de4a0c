"""Test temperature-based source mixing: the sampling exponent, token budgets and block order."""

import math
from collections import Counter
from itertools import groupby

import pytest

from tests.compare import assert_same_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_words,
    text,
    tokenize_words,
)
from townledger.errors import InputError
from townledger.llm.mixing import (
    MixTarget,
    build_mix_schedule,
    mix_documents,
    solve_exponent,
)
from townledger.workspace import written

SOURCES = ["hot"] * 16 + ["warm"] * 3 + [None]
ROWS = [(n, text(generate_words(n, n % 23)), SOURCES[n % 20]) for n in range(2_000)]


def test_exponent_meets_target_entropy_subject_to_max_epochs():
    sizes = {900: 1, 100: 1}
    three_to_one_entropy = -(0.75 * math.log2(0.75) + 0.25 * math.log2(0.25))
    assert solve_exponent(
        sizes, MixTarget(three_to_one_entropy, 9, budget=1)
    ) == pytest.approx(0.5)
    assert solve_exponent(
        sizes, MixTarget(1, max_epochs=2.5, budget=1)
    ) == pytest.approx(0.5)
    assert solve_exponent(sizes, MixTarget(1, 9, budget=1)) == pytest.approx(
        0, abs=1e-6
    )
    assert (
        solve_exponent(sizes, MixTarget(0.1))
        == solve_exponent({5: 1}, MixTarget())
        == 1
    )
    with pytest.raises(InputError, match="no more than the limit"):
        MixTarget(max_epochs=2, budget=3)


def test_each_source_fills_its_budget_with_permuted_blocks(spark, as_if_large):
    token_counts = Counter()
    for _, content, source in ROWS:
        token_counts[source] += len(tokenize_words(content)) + 1
    target = MixTarget(entropy=0.9, max_epochs=9, budget=1)
    docs = documents(spark, ROWS)
    schedule = (
        build_mix_schedule(docs, target, block_ids=100).orderBy("position").collect()
    )
    raw_weights = {
        source: size ** schedule[0].exponent for source, size in token_counts.items()
    }
    weights = {
        source: raw_weight / sum(raw_weights.values())
        for source, raw_weight in raw_weights.items()
    }
    assert -sum(w * math.log(w, 3) for w in weights.values()) == pytest.approx(0.9)
    for source, weight in weights.items():
        source_rows, budget = [
            row for row in schedule if row.source == source
        ], weight * token_counts.total()
        assert source_rows[0].weight == pytest.approx(weight)
        assert abs(sum(row.n_tokens for row in source_rows) - budget) <= 12
        sample_counts = Counter(row.doc_id for row in source_rows)
        epochs = math.floor(budget / token_counts[source])
        assert {sample_counts[row[0]] for row in ROWS if row[2] == source} == {
            epochs,
            epochs + 1,
        }
        block_order = [
            key for key, _ in groupby((row.epoch, row.block) for row in source_rows)
        ]
        assert len(block_order) == len(set(block_order)) and block_order != sorted(
            block_order
        )
    assert_same_rows(
        build_mix_schedule(docs.coalesce(1), target, block_ids=100), schedule
    )


def test_mixing_handles_edge_cases_and_preserves_columns(spark):
    docs = documents(spark, make_edge_case_rows())
    target = MixTarget(entropy=0, budget=2)
    schedule = build_mix_schedule(docs, target)
    assert {
        row.n_tokens for row in schedule.where("doc_id BETWEEN 900 AND 902").collect()
    } == {1}
    distinct_rows = docs.where("doc_id IS NOT NULL").distinct().collect()
    assert_same_rows(mix_documents(docs, target), distinct_rows * 2)


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_document_counts_match_schedule(spark, configure, broadcast_limit):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    docs = documents(spark, ROWS + ROWS[:50])
    options = dict(target=MixTarget(0.9, max_epochs=9, budget=1), block_ids=100, seed=7)
    rows_by_id = {row.doc_id: row for row in docs.collect()}
    scheduled_ids = [
        row.doc_id for row in build_mix_schedule(docs, **options).collect()
    ]
    assert {scheduled_ids.count(doc_id) for doc_id in rows_by_id} >= {0, 1, 2, 3}
    assert_same_rows(mix_documents(docs, **options), map(rows_by_id.get, scheduled_ids))


def test_texts_are_mixed_without_a_shuffle(spark):
    mixed = mix_documents(written(documents(spark, ROWS)))
    assert "partitioning(" not in mixed._jdf.queryExecution().executedPlan().toString()
