"""Detect and remove exact and near-duplicate passages across documents.

1. Build compact windows for each document under several MinHash functions.
2. Link each window to the earliest one with the same signature. A passage shared by n documents
   therefore produces n - 1 links per window rather than all pairs.
3. Within each document, run an interval join on the linked windows to find candidate segments
   where enough hash functions agree on a source.
4. Verify the candidates against their sources shingle by shingle.
5. A passage composed of shorter, earlier phrases does not link to a single source. If all its
   MinHashes were seen before but the source lacks the passage, match it by a hash of its words.
6. The earliest documents containing a passage's MinHashes may not be similar to it even when a
   later one is, so ``near_copies`` searches all such documents for any text still unmatched.

No exact duplicate is missed: either its first occurrence introduces a new MinHash, making it the
latest source that the duplicate's windows link to, or both occurrences go through step 5.
Two passages that share enough MinHashes are compared regardless of where else those occur, unless
the later one is already marked for removal or shares too few shingles with the other.

Words are split on ASCII whitespace, lowercased (A-Z only), and compared by 32-bit hashes.
"""

import re
from collections.abc import Iterator
from functools import partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_list,
    collect_set,
    dense_rank,
    inline,
    isnotnull,
    lit,
    octet_length,
    struct,
    substring,
    when,
    zeroifnull,
)

from townledger.llm.batches import (
    rows_to_batch,
    chunks,
    ngram_hashes,
    pack_arrays,
    permute_hashes,
    split_words,
    hash_strings,
    unpack_arrays,
)
from townledger.llm.buckets import (
    INT64_MAX,
    PACKED_SCHEMA,
    estimate_bucket_count,
    assign_buckets,
    min_by_group,
    map_buckets,
    factorize_keys,
    packed,
    columns_to_records,
    unpacked,
)
from townledger.llm.compact_windows import (
    Candidate,
    PassageMatchConfig,
    Places,
    build_compact_windows,
    find_first_occurrences,
    has_min_window_coverage,
    merge_candidate_intervals,
    find_shared_segments,
    compute_tie_breakers,
    find_verified_spans,
)
from townledger.llm.corpus import WHITE_SPACE, prefilter_by_keys, select_texts
from townledger.llm.near_copies import (
    SPAN_COLUMNS,
    SEGMENTS_SCHEMA,
    rolling_any,
    add_near_duplicates,
)
from townledger.llm.tasks import Batches, map_batches
from townledger.operators.joins import salted_join, split_by_bloom_filter
from townledger.workspace import release_shuffles, written

_WINDOW_DTYPE = np.dtype(
    [(name, np.int64) for name in ("signature", "doc_id", "place")]
)
_LINK_DTYPE = np.dtype(
    [(name, np.int64) for name in ("doc_id", "place", "source_id", "source_place")]
)
_BY_SIGNATURE, _BY_DOCUMENT = 0, 1
_CANDIDATE_TYPE = pa.struct(
    {**dict.fromkeys(SPAN_COLUMNS[1:], pa.int64()), "familiar": pa.binary()}
)
_MATCHES_SCHEMA = pa.schema(
    {
        **dict.fromkeys(SPAN_COLUMNS, pa.int64()),
        "similarity": pa.float64(),
        "wording": pa.binary(),
    }
)
_BOUND_TYPE = pa.struct(
    {"start": pa.int64(), "end": pa.int64(), "suspects": pa.binary()}
)
_DOC_CANDIDATES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "bounds": pa.list_(_BOUND_TYPE),
        "candidates": pa.list_(_CANDIDATE_TYPE),
    }
)
# Approximate size of a word plus its separator. Only affects bucket sizing.
_AVG_WORD_BYTES = 6
_MATCH_BATCH_SIZE = 10_000
_WORD_HASH_BYTES = 4
_IS_WHITESPACE = np.array(
    [bool(re.match(f"[{WHITE_SPACE}]", chr(byte))) for byte in range(256)]
)


def find_duplicate_passages(
    docs: DataFrame, rule: PassageMatchConfig = PassageMatchConfig()
) -> DataFrame:
    """Find passages that duplicate a passage in a document with a smaller id.

    Each row has ``doc_id``, ``start``, ``end``, ``source_id``, ``source_start``, ``source_end``
    and the Jaccard ``similarity`` of the two passages' shingles. Positions are zero-based word
    offsets with an exclusive end, and a document's passages may overlap. Repetition within a
    document and duplicate input rows do not count as matches. Null, empty and short texts have no
    passages, rows with a null id are dropped, and empty input produces empty output.
    """
    texts = select_texts(docs)
    doc_candidates = written(_find_candidates(texts, rule))
    candidates = doc_candidates.select("doc_id", inline("candidates"))
    candidate_ids = written(
        doc_candidates.select("doc_id").union(candidates.select("source_id"))
    )
    # Spark retains its latest query's shuffles, so the large ones cannot be released any earlier.
    release_shuffles(docs.sparkSession)
    words = written(
        map_batches(
            prefilter_by_keys(texts, candidate_ids),
            _hash_words,
            "doc_id long, words binary",
        )
    )
    segment_pairs = _with_segment_pairs(candidates, words)
    release_shuffles(docs.sparkSession)
    results = written(
        map_batches(segment_pairs, partial(_verify_candidates, rule), _MATCHES_SCHEMA)
    )
    verified = results.where("wording IS NULL").drop("wording")
    matches = written(
        verified.unionByName(_find_exact_matches(results.where("wording IS NOT NULL")))
    )
    release_shuffles(docs.sparkSession)
    return add_near_duplicates(
        matches,
        written(_build_shared_segments(doc_candidates, words, matches, rule)),
        rule,
    )


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and ``text`` with ``find_duplicate_passages`` matches removed.

    The earliest occurrence of a passage is kept. ``removed_words`` counts the removed words,
    ``source_ids`` lists their source documents, and ``shares_passage`` is also true for sources.
    Whitespace after a removed passage is removed with it; all other text is unchanged. Null texts
    become empty strings, duplicate rows are preserved, and rows with a null id are dropped.
    """
    sources = passages.select(col("source_id").alias("doc_id")).distinct()
    cuts = written(
        passages.unionByName(sources, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            collect_list(when(isnotnull("start"), array("start", "end"))).alias("cuts"),
            array_sort(collect_set("source_id")).alias("source_ids"),
        )
    )
    candidate_docs, unmatched_docs = split_by_bloom_filter(
        select_texts(docs), cuts, "doc_id"
    )
    deduplicated = map_batches(
        candidate_docs.join(cuts, "doc_id", "left"),
        _remove_text_spans,
        "doc_id long, source_ids array<long>, text string, removed_words long",
    )
    return deduplicated.unionByName(unmatched_docs, allowMissingColumns=True).select(
        "doc_id",
        isnotnull("source_ids").alias("shares_passage"),
        coalesce("removed_words", lit(0)).alias("removed_words"),
        coalesce("source_ids", array().cast("array<long>")).alias("source_ids"),
        "text",
    )


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(pc.ascii_lower(texts))
    return hash_strings(words.distinct).astype(np.uint32)[words.codes], words.offsets


def _hash_words(batches: Batches) -> Batches:
    for chunk in chunks(batches):
        words = pack_arrays(*_word_hashes(chunk["text"]))
        yield pa.record_batch({"doc_id": chunk["doc_id"], "words": words})


def _find_candidates(texts: DataFrame, rule: PassageMatchConfig) -> DataFrame:
    """Return each document's ``candidates`` and the ``bounds`` of segments with shared windows.

    Windows are pre-aggregated per chunk, and only the first for each signature is shuffled by
    signature. This avoids partition skew when most documents share a signature. The remaining
    windows go to the bucket of that window's document, where they are linked to the global first.
    """
    total_bytes = texts.agg(zeroifnull(F.sum(octet_length("text")))).first()[0]
    num_buckets = estimate_bucket_count(
        total_bytes / _AVG_WORD_BYTES * rule.hashes * 2 / (rule.min_shingles + 1)
    )
    rows = map_batches(texts, partial(_emit_windows, rule, num_buckets), PACKED_SCHEMA)
    for step in (_resolve_signature_collisions, _link_windows):
        rows = map_buckets(rows, num_buckets, partial(step, num_buckets))
    return map_buckets(
        rows, num_buckets, partial(_links_to_candidates, rule), _DOC_CANDIDATES_SCHEMA
    )


def _emit_windows(rule: PassageMatchConfig, count: int, batches: Batches) -> Batches:
    for chunk in chunks(batches):
        words, offsets = _word_hashes(chunk["text"])
        shingles = ngram_hashes(words, rule.shingle_words)
        starts = np.minimum(offsets[:-1], len(shingles))
        lengths = np.diff(offsets) - rule.shingle_words + 1
        window_arrays = []
        tie_breakers = compute_tie_breakers(starts, len(shingles))
        min_shingles = rule.min_shingles
        for hash_index in range(rule.hashes):
            hashes = permute_hashes(shingles, hash_index)
            text_indices, positions = build_compact_windows(
                hashes, starts, lengths, min_shingles, hash_index, tie_breakers
            )
            signatures = hashes[starts[text_indices] + positions.centre].view(np.int64)
            window_arrays.append(
                np.stack(
                    [
                        signatures,
                        chunk["doc_id"].to_numpy()[text_indices],
                        positions.packed(),
                    ]
                )
            )
        windows = columns_to_records(
            _WINDOW_DTYPE, *np.concatenate(window_arrays, axis=1)
        )
        first_windows, group_ids = _first_window_per_signature(windows)
        yield packed(
            first_windows,
            assign_buckets(first_windows["signature"], count),
            _BY_SIGNATURE,
        )
        colliding_windows, local_sources = _filter_colliding_windows(
            windows, first_windows, group_ids
        )
        yield packed(
            colliding_windows,
            assign_buckets(local_sources["doc_id"], count),
            _BY_DOCUMENT,
        )


def _first_window_per_signature(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first window per signature and each input window's index into that array."""
    signatures, group_ids = factorize_keys(windows["signature"])
    doc_ids = min_by_group(group_ids, windows["doc_id"], len(signatures))
    positions = np.where(
        windows["doc_id"] == doc_ids.take(group_ids), windows["place"], INT64_MAX
    )
    return (
        columns_to_records(
            _WINDOW_DTYPE,
            signatures,
            doc_ids,
            min_by_group(group_ids, positions, len(doc_ids)),
        ),
        group_ids,
    )


def _filter_colliding_windows(
    windows: np.ndarray, first_windows: np.ndarray, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the windows that share a signature and, for each, the first window in its group."""
    indices = np.flatnonzero((np.bincount(group_ids) > 1).take(group_ids))
    return windows.take(indices), first_windows.take(group_ids[indices])


def _resolve_signature_collisions(count: int, rows: pa.Table) -> Batches:
    windows = unpacked(rows, _WINDOW_DTYPE, _BY_SIGNATURE)
    colliding_windows, first_windows = _filter_colliding_windows(
        windows, *_first_window_per_signature(windows)
    )
    bucket_ids = assign_buckets(colliding_windows["doc_id"], count)
    yield from (
        packed(records, bucket_ids, _BY_DOCUMENT)
        for records in (colliding_windows, first_windows)
    )
    yield from rows.filter(pc.equal(rows["kind"], _BY_DOCUMENT)).cast(
        PACKED_SCHEMA
    ).to_batches()


def _link_windows(count: int, rows: pa.Table) -> Batches:
    """Link later windows to the first window with their signature, and that window to itself."""
    windows = unpacked(rows, _WINDOW_DTYPE, _BY_DOCUMENT)
    first_windows, group_ids = _first_window_per_signature(windows)
    window_cols, first_cols = (
        [records["doc_id"], records["place"]] for records in (windows, first_windows)
    )
    later_indices = np.flatnonzero(
        (window_cols[0] != first_cols[0][group_ids])
        | (window_cols[1] != first_cols[1][group_ids])
    )
    group_ids = group_ids[later_indices]
    source_indices = np.flatnonzero(np.bincount(group_ids))
    for columns in (
        [column[later_indices] for column in window_cols]
        + [column[group_ids] for column in first_cols],
        [column[source_indices] for column in first_cols] * 2,
    ):
        yield packed(
            columns_to_records(_LINK_DTYPE, *columns), assign_buckets(columns[0], count)
        )


def _links_to_candidates(rule: PassageMatchConfig, rows: pa.Table) -> Batches:
    links = unpacked(rows, _LINK_DTYPE)
    order = np.lexsort((links["place"], links["doc_id"]))
    doc_ids, positions, source_ids, source_positions = (
        links[name][order] for name in _LINK_DTYPE.names
    )
    unique_doc_ids, counts = np.unique(doc_ids, return_counts=True)
    unique_doc_ids = unique_doc_ids[counts >= rule.min_shared]

    def deduplicate(indices: np.ndarray) -> np.ndarray:
        is_new = np.ones(len(indices), bool)
        is_new[1:] = (np.diff(doc_ids[indices]) != 0) | (
            np.diff(positions[indices]) != 0
        )
        return indices[is_new]

    def group_by_document(indices: np.ndarray) -> Iterator[tuple[Places, np.ndarray]]:
        windows = np.stack(Places.unpacked(positions[indices]))
        window_doc_ids = doc_ids[indices]
        boundaries = (
            window_doc_ids.searchsorted(unique_doc_ids, side).tolist()
            for side in ("left", "right")
        )
        return (
            (Places(*windows[:, start:end]), indices[start:end])
            for start, end in zip(*boundaries)
        )

    doc_candidates = []
    for doc_id, (shared, _), (later, _), (linked, link_indices) in zip(
        unique_doc_ids.tolist(),
        group_by_document(deduplicate(np.arange(len(positions)))),
        group_by_document(deduplicate(np.flatnonzero(source_ids < doc_ids))),
        group_by_document(
            np.flatnonzero((source_ids != doc_ids) | (source_positions != positions))
        ),
    ):
        if bounds := list(find_shared_segments(shared, later, rule)):
            candidates = []
            if (
                len(link_indices)
                and has_min_window_coverage(linked, linked.last.max() + 1, rule).any()
            ):
                centres = Places.unpacked(source_positions[link_indices]).centre
                candidates += merge_candidate_intervals(
                    linked, source_ids[link_indices], centres, rule
                )
            doc_candidates.append((doc_id, bounds, candidates))
    yield rows_to_batch(doc_candidates, _DOC_CANDIDATES_SCHEMA)


def _with_segment_pairs(candidates: DataFrame, words: DataFrame) -> DataFrame:
    """Add the word hashes of each candidate segment (``ours``) and its source (``theirs``)."""

    def select_words_by(key: str) -> DataFrame:
        filtered_words = prefilter_by_keys(
            words, candidates.select(col(key).alias("doc_id"))
        )
        return filtered_words.toDF(key, "words")

    def with_segment(
        df: DataFrame, output_col: str, start_col: str, end_col: str
    ) -> DataFrame:
        start_byte = col(start_col) * _WORD_HASH_BYTES + 1
        num_bytes = (col(end_col) - col(start_col)) * _WORD_HASH_BYTES
        return df.withColumn(
            output_col, substring("words", start_byte, num_bytes)
        ).drop("words")

    candidate_words = candidates.join(
        select_words_by("doc_id").dropDuplicates(["doc_id"]), "doc_id"
    )
    joined = salted_join(
        with_segment(candidate_words, "ours", "start", "end"),
        select_words_by("source_id"),
        ["source_id"],
        ["doc_id"],
        census=candidates,
        one_per_key=True,
    )
    return with_segment(joined, "theirs", "source_start", "source_end")


def _verify_candidates(rule: PassageMatchConfig, batches: Batches) -> Batches:
    def iter_matches(chunk: pa.RecordBatch) -> Iterator[tuple]:
        shingle_iters = (
            _iter_segment_shingles(chunk[side], rule) for side in ("ours", "theirs")
        )
        for row, shingles, source_shingles in zip(
            chunk.drop_columns("theirs").to_pylist(), *shingle_iters
        ):
            yield from (
                (row["doc_id"], *match)
                for match in _match_candidate(row, shingles, source_shingles, rule)
            )

    matches = (
        match for chunk in chunks(batches, "ours") for match in iter_matches(chunk)
    )
    while batch_rows := list(islice(matches, _MATCH_BATCH_SIZE)):
        yield rows_to_batch(batch_rows, _MATCHES_SCHEMA)


def _iter_segment_shingles(
    segments: pa.Array, rule: PassageMatchConfig
) -> Iterator[np.ndarray]:
    """Yield the shingles of each packed segment, hashing all segments in a single pass."""
    words, offsets = unpack_arrays(segments, np.uint32)
    shingles = ngram_hashes(words, rule.shingle_words)
    for start, end in pairwise(offsets.tolist()):
        yield shingles[start : max(start, end - rule.shingle_words + 1)]


def _match_candidate(
    candidate: dict,
    shingles: np.ndarray,
    source_shingles: np.ndarray,
    rule: PassageMatchConfig,
) -> Iterator[tuple]:
    """Yield a candidate's verified passages, then content hashes for exact matching.

    A passage is hashed if all its MinHashes were seen before but the source does not contain it.
    """
    start, _, source_id, source_start, _, seen_bitmap = map(
        candidate.get, Candidate._fields
    )
    words = memoryview(candidate["ours"]).cast("I")
    first_occurrences = find_first_occurrences(
        shingles, source_shingles, rule.min_shingles
    )
    trailing_words = rule.shingle_words - 1
    is_unmatched = first_occurrences < 0
    if source_id == candidate["doc_id"]:
        is_unmatched |= source_start + first_occurrences >= start + np.arange(
            len(first_occurrences)
        )
    else:
        for span, source_span, similarity in find_verified_spans(
            shingles, source_shingles, first_occurrences, rule
        ):
            bounds = start + span.start, start + span.stop + trailing_words
            source_bounds = (
                source_start + source_span.start,
                source_start + source_span.stop + trailing_words,
            )
            yield *bounds, source_id, *source_bounds, similarity, None
    is_seen = np.unpackbits(
        np.frombuffer(seen_bitmap, np.uint8), count=len(first_occurrences)
    )
    for offset in (is_unmatched & is_seen).nonzero()[0].tolist():
        content_hash = xxhash.xxh3_128_digest(words[offset : offset + rule.min_words])
        yield start + offset, start + offset + rule.min_words, None, None, None, None, content_hash


def _find_exact_matches(hashed_passages: DataFrame) -> DataFrame:
    """Find passages whose content hash occurs in an earlier document, merging consecutive ones."""
    passages = hashed_passages.select("wording", "doc_id", "start", "end")
    first_occurrences = passages.groupBy("wording").agg(
        F.min(struct("doc_id", "start")).alias("first")
    )
    duplicates = (
        salted_join(passages, first_occurrences, ["wording"], ["doc_id"])
        .where("first.doc_id < doc_id")
        .selectExpr("*", "first.doc_id AS source_id", "first.start - start AS shift")
    )
    partition_cols = ["doc_id", "source_id", "shift"]
    run_id = col("start") - dense_rank().over(
        Window.partitionBy(*partition_cols).orderBy("start")
    )
    return (
        duplicates.withColumn("run", run_id)
        .groupBy(*partition_cols, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .selectExpr(
            *SPAN_COLUMNS[:4],
            "start + shift AS source_start",
            "`end` + shift AS source_end",
            "1D AS similarity",
        )
    )


def _build_shared_segments(
    doc_candidates: DataFrame,
    words: DataFrame,
    matches: DataFrame,
    rule: PassageMatchConfig,
) -> DataFrame:
    """Build segments covering both sides of every passage pair that shares enough MinHashes."""
    cuts = matches.groupBy("doc_id").agg(
        collect_list(array("start", "end")).alias("cuts")
    )
    candidate_words = words.dropDuplicates(["doc_id"]).join(
        doc_candidates.select("doc_id", "bounds"), "doc_id"
    )
    return map_batches(
        candidate_words.join(cuts, "doc_id", "left"),
        partial(_extract_segments, rule),
        SEGMENTS_SCHEMA,
    )


def _extract_segments(rule: PassageMatchConfig, batches: Batches) -> Batches:
    for chunk in chunks(batches, "words"):
        hashes, offsets = unpack_arrays(chunk["words"], np.uint32)
        rows = []
        for row, (doc_start, doc_end) in zip(
            chunk.drop_columns("words").to_pylist(), pairwise(offsets)
        ):
            is_retained = np.ones(doc_end - doc_start, bool)
            for start, end in row["cuts"] or ():
                is_retained[start:end] = False
            for start, end, candidate_bitmap in map(dict.values, row["bounds"]):
                words = hashes[doc_start:doc_end][start:end]
                retained_mask = is_retained[start:end]
                needs_search = rolling_any(retained_mask, rule.min_words)
                needs_search &= (
                    np.unpackbits(
                        np.frombuffer(candidate_bitmap, np.uint8),
                        count=len(needs_search),
                    )
                    > 0
                )
                flags = needs_search.tobytes() if needs_search.any() else None
                rows.append(
                    (
                        row["doc_id"],
                        start,
                        words.tobytes(),
                        retained_mask.tobytes(),
                        flags,
                    )
                )
        yield rows_to_batch(rows, SEGMENTS_SCHEMA)


def _remove_text_spans(batches: Batches) -> Batches:
    for chunk in chunks(batches):
        texts, removed_counts = zip(
            *map(_cut, chunk["text"].to_pylist(), chunk["cuts"].to_pylist())
        )
        output_batch = chunk.select(["doc_id", "source_ids"]).append_column(
            "text", pa.array(texts)
        )
        yield output_batch.append_column("removed_words", pa.array(removed_counts))


def _cut(text: str, cuts: list[list[int]] | None) -> tuple[str, int]:
    """Remove the given word ranges and return the remaining text and number of words removed."""
    if not cuts:
        return text, 0
    encoded = text.encode()
    is_word_byte = ~_IS_WHITESPACE.take(np.frombuffer(b" " + encoded, np.uint8))
    word_starts = np.flatnonzero(is_word_byte[1:] > is_word_byte[:-1])
    is_removed = np.zeros(len(word_starts), bool)
    for start, end in cuts:
        is_removed[start:end] = True
    transitions = np.flatnonzero(np.diff(is_removed, prepend=False, append=False))
    boundaries = [
        0,
        *np.append(word_starts, len(encoded))[transitions].tolist(),
        len(encoded),
    ]
    retained_bytes = b"".join(
        encoded[a:b] for a, b in zip(boundaries[::2], boundaries[1::2])
    )
    return retained_bytes.decode(), int(is_removed.sum())
