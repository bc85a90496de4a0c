"""Tests for duplicate passage detection, using brute-force references on small corpora."""

import random
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from tests.compare import assert_same_rows
from tests.llm.corpora import (
    get_texts_by_id,
    documents,
    make_edge_case_rows,
    generate_words,
    text,
    tokenize_words,
)
from townledger.llm import buckets, near_copies
from townledger.llm.batches import ngram_hashes, permute_hashes
from townledger.llm.compact_windows import (
    PassageMatchConfig,
    Places,
    build_compact_windows,
    find_similar_spans,
)
from townledger.llm.corpus import read_table
from townledger.llm.passages import (
    _verify_candidates,
    _word_hashes,
    remove_passages,
    find_duplicate_passages,
)


def jaccard_similarity(left: list[str], right: list[str]) -> float:
    left_shingles, right_shingles = (
        {tuple(w[n : n + 5]) for n in range(len(w) - 4)} for w in (left, right)
    )
    return len(left_shingles & right_shingles) / len(left_shingles | right_shingles)


def find_exact_duplicate_words(
    words_by_id: dict[int, list[str]],
) -> set[tuple[int, int]]:
    first_doc_ids, duplicates = {}, set()
    for doc_id in sorted(words_by_id):
        for start in range(len(words_by_id[doc_id]) - 49):
            if (
                first_doc_ids.setdefault(
                    hash(tuple(words_by_id[doc_id][start : start + 50])), doc_id
                )
                != doc_id
            ):
                duplicates.update(
                    (doc_id, position) for position in range(start, start + 50)
                )
    return duplicates


def find_near_duplicate_words(
    words_by_id: dict[int, list[str]],
) -> set[tuple[int, int]]:
    """Return word positions in 50-word windows that are similar to an earlier document's window.

    The earlier window must also contain the matching window's first and last shingles.
    """
    windows_by_shingle, duplicates = {}, set()
    for doc_id, words in sorted(words_by_id.items()):
        shingles = [hash(tuple(words[n : n + 5])) for n in range(len(words) - 4)]
        windows = [frozenset(shingles[n : n + 46]) for n in range(len(words) - 49)]
        for start, window in enumerate(windows):
            candidates = (
                w
                for w in windows_by_shingle.get(shingles[start], ())
                if shingles[start + 45] in w
            )
            if any(
                len(window & candidate) / len(window | candidate) >= 0.8
                for candidate in candidates
            ):
                duplicates.update(
                    (doc_id, position) for position in range(start, start + 50)
                )
        for window in windows:
            for shingle in window:
                windows_by_shingle.setdefault(shingle, set()).add(window)
    return duplicates


def find_minhash_candidate_words(
    words_by_id: dict[int, list[str]],
) -> set[tuple[int, int]]:
    """Return word positions in 50-word windows that are MinHash candidates.

    A candidate shares at least 4 of 8 MinHash values with a window in the previous document.
    """
    previous_signatures = np.zeros((0, 8), np.uint64)
    candidates = set()
    for doc_id, words in sorted(words_by_id.items()):
        shingles = ngram_hashes(_word_hashes(pa.array([text(words)]))[0], 5)
        windows = np.stack(
            [sliding_window_view(permute_hashes(shingles, n), 46) for n in range(8)], 1
        )
        signatures = windows.min(axis=2)
        for start in np.flatnonzero(
            ((signatures[:, None] == previous_signatures).sum(2) >= 4).any(1)
        ).tolist():
            candidates.update(
                (doc_id, position) for position in range(start, start + 50)
            )
        previous_signatures = signatures
    return candidates


def replace_words(
    words: list[str], *positions: int, mark: str = "changed"
) -> list[str]:
    return [f"{mark}{n}" if n in positions else word for n, word in enumerate(words)]


def behind_a_variant(seed: int) -> list[list[str]]:
    passage = generate_words(seed, 60)
    return [replace_words(passage, 15, 45), passage, replace_words(passage, 30)]


def behind_its_lines(seed: int) -> list[list[str]]:
    passage = generate_words(seed, 60)
    lines = [
        passage[n : n + 20] + generate_words(10_000 + 100 * seed + n, 30)
        for n in (0, 20, 40)
    ]
    return [*lines, passage, replace_words(passage, 30)]


def chain_of_variants(seed: int) -> list[list[str]]:
    rng = random.Random(seed)
    chain = [generate_words(seed, 70)]
    for step in range(7):
        chain.append(replace_words(chain[-1], rng.randrange(70), mark=f"step{step}-"))
    return chain


def verify_covered_words(
    passages_df, words_by_id: dict[int, list[str]]
) -> set[tuple[int, int]]:
    """Verify each passage's bounds and reported similarity, and return the covered word positions."""
    covered = set()
    for (
        doc_id,
        start,
        end,
        source_id,
        source_start,
        source_end,
        similarity,
    ) in passages_df.collect():
        expected = jaccard_similarity(
            words_by_id[doc_id][start:end],
            words_by_id[source_id][source_start:source_end],
        )
        assert (
            source_id < doc_id and end - start >= 50 and end <= len(words_by_id[doc_id])
        )
        assert expected >= 0.8 and expected == pytest.approx(similarity)
        covered.update((doc_id, position) for position in range(start, end))
    return covered


def test_compact_windows_give_min_hash_of_every_min_length_passage():
    lengths = np.array([0, 6, 7, 300, 40])
    starts = np.array([0, 0, 9, 20, 320])
    hashes = np.random.default_rng(0).integers(0, 30, 360).astype(
        np.uint64
    ) << np.uint64(40)
    text_indices, positions = build_compact_windows(
        hashes, starts, lengths, 7, function=3
    )
    assert all(map(np.array_equal, Places.unpacked(positions.packed()), positions))
    actual = [
        (text_index, start, hashes[starts[text_index] + centre])
        for text_index, _, centre, first, last in zip(text_indices, *positions)
        for start in range(first, last + 1)
    ]
    assert sorted(actual) == [
        (text_index, start, hashes[starts[text_index] + start :][:7].min())
        for text_index, length in enumerate(lengths)
        for start in range(length - 6)
    ]


def test_span_is_trimmed_to_shared_shingles_and_split_when_below_threshold():
    target = [-1, -2, *range(100), -3]
    config = PassageMatchConfig()
    source = [*range(50), *range(500, 560), *range(50, 100)]
    assert sorted(
        find_similar_spans(target, source, config), key=lambda span: span[0].start
    ) == [
        (range(2, 52), range(0, 50), 1.0),
        (range(52, 102), range(110, 160), 1.0),
    ]
    assert not list(find_similar_spans(target, list(range(45)), config))


@pytest.mark.parametrize("head, tail", [(49, 49), (200, 20), (20, 200)])
def test_full_span_is_scored_before_splitting_at_inserted_words(head, tail):
    passage = generate_words(1, head + tail)
    copy = passage[:head] + generate_words(2, 10) + passage[head:]
    target, source = (
        [hash(tuple(w[n : n + 5])) for n in range(len(w) - 4)] for w in (copy, passage)
    )
    assert list(find_similar_spans(target, source, PassageMatchConfig())) == [
        (
            range(len(target)),
            range(len(source)),
            pytest.approx(jaccard_similarity(copy, passage)),
        )
    ]


def test_finds_all_exact_duplicates_in_sample_without_false_positives(
    spark, sample_dir
):
    docs_df = read_table(spark, sample_dir, "documents")
    words_by_id = {
        doc_id: tokenize_words(content)
        for doc_id, content in get_texts_by_id(docs_df.collect()).items()
    }
    duplicates = find_exact_duplicate_words(words_by_id)
    assert duplicates and duplicates <= verify_covered_words(
        find_duplicate_passages(docs_df), words_by_id
    )


def test_finds_injected_passages_regardless_of_partitioning(spark, as_if_large):
    rng = random.Random(0)
    common = generate_words(1_000, 50)
    halves = [generate_words(1_001, 30), generate_words(1_002, 30)]
    words_by_id = {
        0: generate_words(0, 3_000),
        1: generate_words(1, 40) + halves[0],
        2: halves[1] + generate_words(2, 40),
    }
    words_by_id |= {
        n: generate_words(n, n) + common + generate_words(-n - 2_000, 30)
        for n in range(10, 210)
    }
    words_by_id |= {
        n: generate_words(n, 20) + halves[0] + halves[1] for n in range(210, 220)
    }
    words_by_id |= {
        n: generate_words(n, 60) + words_by_id[0][n : n + 44] + generate_words(2 * n, 9)
        for n in range(220, 240)
    }
    edited_ids = range(240, 340)
    for n in edited_ids:
        passage = words_by_id[0][(n - 240) * 25 :][:120]
        passage[40:41], passage[80:81] = ["changed"], rng.choice([[], ["two", "more"]])
        words_by_id[n] = generate_words(n, 100) + passage
    docs_df = documents(
        spark, [(doc_id, text(words)) for doc_id, words in words_by_id.items()]
    )
    passages_df = find_duplicate_passages(docs_df)
    covered = verify_covered_words(passages_df, words_by_id)
    assert find_exact_duplicate_words(words_by_id) <= covered
    assert sum({(n, 100), (n, 140), (n, 215)} <= covered for n in edited_ids) >= 98
    assert not {doc_id for doc_id, _ in covered} & {0, 1, 2, 10, 210, *range(220, 240)}
    assert_same_rows(
        find_duplicate_passages(docs_df.coalesce(1)), passages_df.collect()
    )


def test_finds_all_exact_duplicates_in_texts_built_from_shared_short_phrases(spark):
    rng = random.Random(0)
    phrases = [generate_words(n, 12 + 5 * n) for n in range(6)]
    words_by_id = {
        n: sum(rng.choices([*phrases, generate_words(100 + n, 2)], k=12), [])
        for n in range(150)
    }
    docs_df = documents(
        spark, [(doc_id, text(words)) for doc_id, words in words_by_id.items()]
    )
    assert find_exact_duplicate_words(words_by_id) <= verify_covered_words(
        find_duplicate_passages(docs_df), words_by_id
    )


def test_finds_near_duplicates_when_earlier_documents_partially_overlap(
    spark, as_if_large, monkeypatch
):
    # The texts and their edits are synthetic.
    generators = [behind_a_variant, behind_its_lines, chain_of_variants] * 40
    words_by_id = dict(
        enumerate(
            words
            for seed, generate in enumerate(generators)
            for words in generate(seed)
        )
    )
    docs_df = documents(
        spark, [(doc_id, text(words)) for doc_id, words in words_by_id.items()]
    )
    monkeypatch.setattr("townledger.llm.near_copies._SHARD_BYTES", 40_000)
    duplicates = find_near_duplicate_words(words_by_id)
    covered = verify_covered_words(find_duplicate_passages(docs_df), words_by_id)
    duplicate_ids, missed_ids = (
        {doc_id for doc_id, _ in positions}
        for positions in (duplicates, duplicates - covered)
    )
    assert len(duplicate_ids) >= 360 and len(missed_ids) <= len(duplicate_ids) / 100


def test_shared_footer_does_not_replicate_passage_to_every_shard(spark, monkeypatch):
    # The texts, their edits and the shared footer are synthetic.
    footer = generate_words(5_000, 8)
    original_shards = near_copies._shards
    shard_rows = []
    words_by_id = dict(
        enumerate(
            words + footer for seed in range(60) for words in behind_a_variant(seed)
        )
    )
    docs_df = documents(
        spark, [(doc_id, text(words)) for doc_id, words in words_by_id.items()]
    )

    def spy_shards(*args):
        shards_df = original_shards(*args)
        shard_rows.extend(shards_df.collect())
        return shards_df

    monkeypatch.setattr(near_copies, "_shards", spy_shards)
    monkeypatch.setattr(near_copies, "_SHARD_BYTES", 600)
    duplicates = find_near_duplicate_words(words_by_id)
    covered = verify_covered_words(find_duplicate_passages(docs_df), words_by_id)
    query_doc_ids = [row.doc_id for row in shard_rows if row.is_seeker]
    assert len({row.shard for row in shard_rows}) > 4
    assert 0 < len(query_doc_ids) <= 2 * len(set(query_doc_ids))
    assert (
        len(duplicates) > 6_000
        and duplicates & find_minhash_candidate_words(words_by_id) <= covered
    )


def test_every_potentially_similar_source_contains_a_probe():
    rng = np.random.default_rng(0)
    config = PassageMatchConfig()
    candidate_count = 0
    for _ in range(300):
        distinct, shingle_ids = np.unique(
            rng.integers(0, 2_000, 120), return_inverse=True
        )
        frequencies = rng.integers(1, 1_000, len(distinct)) * (
            rng.random(len(distinct)) < 0.95
        )
        is_unresolved = np.arange(75) == rng.integers(75)
        is_shared = frequencies > 0
        candidate_count += (
            near_copies._passes_count_filter(
                shingle_ids, is_shared[shingle_ids], config
            )
            & is_unresolved
        ).any()
        probes = near_copies._select_probes(
            shingle_ids, frequencies, is_unresolved, is_unresolved, config
        )
        is_shared[probes] = False
        assert len(probes) < 0.6 * len(distinct)
        assert not (
            near_copies._passes_count_filter(
                shingle_ids, is_shared[shingle_ids], config
            )
            & is_unresolved
        ).any()
    assert candidate_count > 250


def test_set_overlap_filter_matches_brute_force_on_repetitive_text():
    rng = np.random.default_rng(0)
    config = PassageMatchConfig(min_words=12)
    expected = []
    for _ in range(400):
        lines = [np.arange(n, n + 3) for n in rng.integers(0, 18, 12)]
        distinct, shingle_ids = np.unique(np.concatenate(lines), return_inverse=True)
        is_shared, start = rng.random(len(distinct)) < 0.7, rng.integers(28)
        endpoints = np.flatnonzero(is_shared[shingle_ids])
        enclosing_spans = [
            shingle_ids[a : b + 1]
            for a in endpoints[endpoints <= start]
            for b in endpoints[endpoints >= start + 7]
        ]
        if enclosing_spans:
            expected.append(
                any(
                    is_shared[np.unique(span)].mean() >= 0.8 for span in enclosing_spans
                )
            )
            assert (
                near_copies._passes_set_overlap_filter(
                    shingle_ids, is_shared, np.array([start]), config
                )
                == expected[-1]
            )
    assert 50 < sum(expected) < len(expected) - 50


def test_union_filter_keeps_all_similar_spans_and_rejects_low_similarity_copies():
    rng = random.Random(0)
    config = PassageMatchConfig()
    span_count = 0

    def apply_union_filter(target: list[int], source: list[int]) -> np.ndarray:
        match_positions = [
            [n for n, other in enumerate(source) if other == shingle] or [-1]
            for shingle in target
        ]
        earliest, latest = (
            np.array([[positions[end] for positions in match_positions]])
            for end in (0, -1)
        )
        duplicate_count = sum(
            len(shingles) - len(set(shingles)) for shingles in (target, source)
        )
        return near_copies._passes_union_filter(
            earliest, latest, np.array([duplicate_count]), config
        )[0]

    for _ in range(300):
        target, source = list(range(150)), list(range(150))
        for side in rng.choices([target, source], k=6):
            position = rng.randrange(140)
            first = rng.randrange(1_000)
            side[position : position + rng.randrange(9)] = range(
                first, first + rng.randrange(9)
            )
        passes_filter = apply_union_filter(target, source)
        for target_span, *_ in find_similar_spans(target, source, config):
            span_count += 1
            assert passes_filter[
                target_span.start : target_span.stop - config.min_shingles + 1
            ].all()
    assert span_count > 200
    assert not apply_union_filter(
        list(range(150)), [n if n % 6 else -1 - n for n in range(150)]
    ).any()


def test_finds_similar_passage_that_crosses_a_split_point():
    target = [-n if n // 5 in (3, 8, 14) else n for n in range(96)]
    spans = [
        target_span
        for target_span, *_ in find_similar_spans(
            target, list(range(96)), PassageMatchConfig()
        )
    ]
    assert set().union(*spans) == set(range(20, 96))


def test_candidates_are_hashed_in_batch_and_verified_independently(monkeypatch):
    hash_spy = Mock(wraps=ngram_hashes)
    words = np.arange(80, dtype=np.uint32)
    monkeypatch.setattr("townledger.llm.passages.ngram_hashes", hash_spy)
    base_row = dict(
        start=0, end=80, source_id=-1, source_start=0, source_end=80, familiar=bytes(10)
    )
    rows = [
        dict(
            base_row,
            doc_id=length,
            ours=words.tobytes(),
            theirs=words[:length].tobytes(),
        )
        for length in (0, 3, 60, 49, 80)
    ]
    matches = pa.Table.from_batches(
        _verify_candidates(PassageMatchConfig(), [pa.RecordBatch.from_pylist(rows)])
    )
    assert matches["doc_id"].to_pylist() == matches["end"].to_pylist() == [60, 80]
    assert hash_spy.call_count == 2


def test_windows_and_shingles_are_packed_for_shuffle_and_bucket_count_does_not_change_results(
    spark, monkeypatch
):
    # The texts and their edits are synthetic.
    generators = [behind_a_variant, behind_its_lines, chain_of_variants] * 8
    texts = [
        words + generate_words(5_000, 60)
        for seed, generate in enumerate(generators)
        for words in generate(seed)
    ]
    docs_df = documents(spark, [(n - 50, text(words)) for n, words in enumerate(texts)])
    original_map_batches = buckets.map_batches
    shuffled_dfs = []

    def spy_map_batches(df, *args):
        shuffled_dfs.append(df)
        return original_map_batches(df, *args)

    monkeypatch.setattr(buckets, "map_batches", spy_map_batches)
    expected = find_duplicate_passages(docs_df.coalesce(1)).collect()
    assert len({row.doc_id for row in expected}) == len(texts) - 1
    assert max(df.count() for df in shuffled_dfs) <= len(texts) + 1
    monkeypatch.setattr(buckets, "_BUCKET_RECORDS", 2_000)
    assert_same_rows(find_duplicate_passages(docs_df), expected)


def test_span_similarity_equals_set_jaccard_for_repetitive_texts():
    rng = random.Random(0)
    config = PassageMatchConfig()
    span_count = 0
    for _ in range(100):
        lines = [
            list(range(n, n + rng.randrange(3, 30))) for n in rng.sample(range(300), 7)
        ]
        target, source = (sum(rng.choices(lines[n : n + 6], k=25), []) for n in (0, 1))
        for target_span, source_span, similarity in find_similar_spans(
            target, source, config
        ):
            target_set = {target[n] for n in target_span}
            source_set = {source[n] for n in source_span}
            assert (
                similarity
                == len(target_set & source_set) / len(target_set | source_set)
                >= config.threshold
            )
            span_count += 1
    assert span_count > 200


def test_shard_hashes_and_sorts_each_segment_only_once(monkeypatch):
    hash_spy = Mock(wraps=ngram_hashes)
    sort_spy = Mock(wraps=near_copies.Shingles)
    monkeypatch.setattr(near_copies, "ngram_hashes", hash_spy)
    monkeypatch.setattr(near_copies, "Shingles", sort_spy)
    words = np.arange(300, dtype=np.uint32)
    flags = dict(uncut=b"\1" * 300, open=b"\1" * 251)
    rows = [
        dict(
            flags, doc_id=n, start=0, words=segment.tobytes(), shard=0, is_seeker=n >= 5
        )
        for n, segment in enumerate([*np.split(words, 5), words, words])
    ]
    match_batches = near_copies._search(
        PassageMatchConfig(), [pa.RecordBatch.from_pylist(rows)]
    )
    assert (
        pa.Table.from_batches(match_batches)["source_id"].to_pylist() == [*range(5)] * 2
    )
    assert (hash_spy.call_count, sort_spy.call_count) == (1, len(rows))


def test_remove_passages_keeps_first_occurrence_and_handles_edge_case_rows(spark):
    passage = generate_words(1, 60)
    prefix = "Kept,\t as\nit was: "
    suffix = "the\xa0end.\n"
    reformatted = "\n".join(passage).upper().replace("É", "é")
    rows = [(1, text(passage)), (2, f"{prefix}{reformatted}  {suffix}")]
    rows += [
        *make_edge_case_rows(),
        (910, "ha " * 3_000),
        (911, make_edge_case_rows()[8][1][-1_000:].split(" ", 1)[1]),
    ]
    docs_df = documents(spark, rows)
    texts = get_texts_by_id(rows)
    source_ids = {2: 1, 906: 905, 910: 908, 911: 907}
    expected = {
        n: (n in source_ids.values(), 0, [], content) for n, content in texts.items()
    }
    expected |= {
        n: (True, len(tokenize_words(texts[n])), [source_ids[n]], "")
        for n in source_ids
    }
    expected[2] = (True, 60, [1], prefix + suffix)
    assert_same_rows(
        remove_passages(docs_df, find_duplicate_passages(docs_df)),
        [(row[0], *expected[row[0]]) for row in rows if row[0] is not None],
    )
