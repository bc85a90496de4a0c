"""Tests for SimHash clustering against brute-force fingerprints and connected components."""

import random
from itertools import combinations

import pytest
import xxhash

from tests.compare import assert_same_rows
from tests.llm.corpora import (
    get_texts_by_id,
    documents,
    make_edge_case_rows,
    generate_words,
    text,
    tokenize_words,
)
from tests.test_scaling import (
    get_executed_plan_nodes,
    get_max_broadcast_rows,
    get_max_shuffle_rows,
)
from townledger.errors import InputError
from townledger.llm import simhash
from townledger.operators import identity, joins
from townledger.operators.ordering import create_local_df


def compute_reference_fingerprint(content: str) -> int:
    words = tokenize_words(content)
    shingles = (
        [words[n : n + 4] for n in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(text(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << n for n in range(64) if 2 * sum(h >> n & 1 for h in hashes) > len(hashes)
    )


def compute_reference_components(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    components = {}
    for root_id in sorted(fingerprints):
        pending = [] if root_id in components else [root_id]
        components.setdefault(root_id, root_id)
        while pending:
            fingerprint, unvisited = (
                fingerprints[pending.pop()],
                fingerprints.keys() - components,
            )
            neighbours = [
                n
                for n in unvisited
                if (fingerprint ^ fingerprints[n]).bit_count() <= max_distance
            ]
            components |= dict.fromkeys(neighbours, root_id)
            pending += neighbours
    return components


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def assert_components_match_reference(
    spark, values: list[int], max_distance: int, num_blocks: int
) -> None:
    fingerprints = dict(enumerate(values))
    rows = [(doc_id, to_signed_int64(value)) for doc_id, value in fingerprints.items()]
    fingerprints_df = create_local_df(spark, rows, "doc_id long, fingerprint long")
    linked_df = simhash.link_fingerprints(fingerprints_df, max_distance, num_blocks)
    assert_same_rows(
        linked_df.drop("fingerprint"),
        compute_reference_components(fingerprints, max_distance).items(),
    )


@pytest.fixture
def stored_steps(monkeypatch) -> list:
    """Capture the executed plan nodes of every intermediate DataFrame the search materialises."""
    plan_nodes, original_written = [], simhash.written

    def spy_written(df):
        plan_nodes.extend(get_executed_plan_nodes(df))
        return original_written(df)

    monkeypatch.setattr(simhash, "written", spy_written)
    return plan_nodes


def test_clusters_match_all_pairs_comparison(spark):
    rows = [
        (
            n,
            text(
                generate_words(n % 10, 600), generate_words(100 + n, n // 10 * 6)
            ).title(),
        )
        for n in range(80)
    ]
    texts = get_texts_by_id(rows + make_edge_case_rows())
    fingerprints = {
        doc_id: compute_reference_fingerprint(content)
        for doc_id, content in texts.items()
    }
    components = compute_reference_components(fingerprints, 4)
    assert 20 < len(set(components.values())) < 60
    assert_same_rows(
        simhash.find_near_duplicates(documents(spark, rows + make_edge_case_rows())),
        [
            (n, to_signed_int64(fingerprints[n]), components[n], 1 + (n == 905))
            for n in texts
        ],
    )


@pytest.mark.parametrize("distance, blocks", [(4, 7), (3, 4)])
def test_finds_all_links_with_transitive_chains_and_hot_keys(
    spark, as_if_large, monkeypatch, distance, blocks
):
    monkeypatch.setattr(simhash, "TILE_SIZE", 8)
    rng, values = random.Random(0), [0]
    for step in range(300):
        values.append(
            values[-1] ^ sum(1 << n for n in rng.sample(range(64), 3 + step % 20 // 9))
        )
    values += [rng.getrandbits(20) << 44 | 0xABCDEF for _ in range(150)] + values[
        :1
    ] * 200
    fingerprints = dict(zip(rng.sample(range(10_000), len(values)), values))
    rows = [(doc_id, to_signed_int64(value)) for doc_id, value in fingerprints.items()]
    fingerprints_df = create_local_df(spark, rows, "doc_id long, fingerprint long")
    linked_df = simhash.link_fingerprints(fingerprints_df, distance, blocks)
    assert_same_rows(
        linked_df.drop("fingerprint"),
        compute_reference_components(fingerprints, distance).items(),
    )


@pytest.mark.parametrize("distance, blocks", [(4, 7), (4, 8), (2, 4), (0, 1)])
def test_links_pairs_that_share_any_single_blocking_key(spark, distance, blocks):
    rng, values = random.Random(0), []
    for changed_blocks in combinations(range(blocks), distance):
        value = rng.getrandbits(64)
        values += [value, value ^ sum(1 << block for block in changed_blocks)]
    assert_components_match_reference(spark, values, distance, blocks)


def test_fingerprint_is_shuffled_once_per_group_of_blocking_keys(
    spark, as_if_large, stored_steps
):
    rng = random.Random(0)
    values = [rng.getrandbits(64) for _ in range(500)]
    values += [value ^ 1 for value in values[:10]]
    assert_components_match_reference(spark, values, 4, 7)
    assert get_max_shuffle_rows(stored_steps) == 9 * len(values)


def test_skewed_routing_key_is_split_across_tasks(
    spark, as_if_large, configure, stored_steps
):
    configure({"spark.sql.shuffle.partitions": "30"})
    rng = random.Random(0)
    two_block_mask = sum(1 << bit for bit in range(64) if bit % 7 in (0, 2))
    values = [rng.getrandbits(64) | two_block_mask for _ in range(900)]
    values += [value ^ 0b1111000 for value in values[:100]]
    assert_components_match_reference(spark, values, 4, 7)
    assert get_max_shuffle_rows(stored_steps) == 8 * len(values)


def test_links_null_and_empty_texts_and_counts_duplicate_ids(spark):
    content = text(generate_words(1, 50))
    rows = [
        (1, None),
        (2, ""),
        (2, ""),
        (3, " "),
        (3, content),
        (4, content),
        (None, content),
    ]
    docs_df = create_local_df(spark, rows, "doc_id long, text string")
    fingerprint = to_signed_int64(compute_reference_fingerprint(content))
    assert_same_rows(
        simhash.find_near_duplicates(docs_df),
        [
            (1, 0, 1, 1),
            (2, 0, 1, 2),
            (3, 0, 1, 1),
            (3, fingerprint, 3, 1),
            (4, fingerprint, 3, 1),
        ],
    )
    assert simhash.find_near_duplicates(docs_df.limit(0)).isEmpty()


def test_deduplication_keeps_one_row_per_cluster_with_all_columns(spark):
    docs_df = documents(spark, make_edge_case_rows())
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df,
        docs_df.where("doc_id NOT IN (901, 902, 906)").distinct().collect(),
    )


def test_full_blocking_key_table_is_not_broadcast(spark, stored_steps):
    docs_df = documents(
        spark, [(n, text(generate_words(n // 2, 600), [str(n)])) for n in range(100)]
    )
    assert simhash.find_near_duplicates(docs_df).count() == 100
    assert get_max_broadcast_rows(stored_steps) <= 100


def test_dropping_near_duplicates_broadcasts_no_more_rows_than_documents(
    spark, stored_steps
):
    docs_df = documents(
        spark, [(n, text(generate_words(n // 2, 600), [str(n)])) for n in range(100)]
    )
    retained_ids = {
        row.doc_id for row in simhash.drop_near_duplicates(docs_df).collect()
    }
    fingerprints = {
        n: compute_reference_fingerprint(content)
        for n, content in get_texts_by_id(docs_df.collect()).items()
    }
    assert retained_ids == set(compute_reference_components(fingerprints, 4).values())
    assert get_max_broadcast_rows(stored_steps) <= 100


def test_broadcast_size_does_not_grow_with_near_duplicate_count(
    spark, stored_steps, monkeypatch
):
    monkeypatch.setattr(identity, "written", simhash.written)
    monkeypatch.setattr(joins, "FILTER_WORDS", 8)
    rows = [
        (n, text(generate_words(n // 10, 300), generate_words(100 + n, 3)))
        for n in range(100)
    ]
    deduplicated_df = simhash.drop_near_duplicates(documents(spark, rows))
    root_ids = set(
        compute_reference_components(
            {n: compute_reference_fingerprint(content) for n, content in rows}, 4
        ).values()
    )
    assert (
        get_max_broadcast_rows(stored_steps + get_executed_plan_nodes(deduplicated_df))
        <= 8
    )
    assert len(root_ids) < 50 and sorted(
        row.doc_id for row in deduplicated_df.collect()
    ) == sorted(root_ids)


def test_rejects_too_few_blocks():
    with pytest.raises(InputError, match="from 5 to 64"):
        simhash.block_masks(4, 4)
