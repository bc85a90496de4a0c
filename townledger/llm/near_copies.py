"""Search all earlier segments for near-duplicate passages not matched by their first sources.

A passage is *open* if it shares enough min-hashes with earlier documents and some of its words are
still *uncut* (not yet marked for removal). It is compared with every earlier segment that could be
similar enough, until all its words are marked. Candidates are pruned only by bounds that produce
no false negatives:

1. Skip passages with too many shingles that appear in no earlier segment. This resolves the text
   around a common line in one step, regardless of how many documents contain the line.
2. Look up the remaining passages by their *probes* (prefix filtering): their rarest shingles, just
   enough that a segment with none of them cannot be similar. A common footer is rarely a probe.
3. Index the segments that contain a probe in size-bounded shards, removing exact duplicates and
   co-locating segments that share a probe. Route each passage to the shards with one of its probes,
   where the count filter of step 1 prunes individual sources. Segment pairs are never shuffled.
"""

import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, isnotnull, lit, pmod, struct, zeroifnull

from townledger.llm.batches import (
    rows_to_batch,
    chunks,
    ngram_hashes,
    lengths_to_offsets,
    offsets_to_segment_ids,
    expand_ranges,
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
    PassageMatchConfig,
    Shingles,
    find_matching_spans,
)
from townledger.llm.tasks import Batches, map_batches
from townledger.operators.joins import union_by_name, join_lookup
from townledger.operators.ordering import with_exclusive_prefix_sum
from townledger.workspace import release_shuffles, written

# A segment stores its hashed ``words`` and a per-word ``uncut`` mask. If it has open passages,
# ``open`` is a mask over the possible passage start positions.
SEGMENTS_SCHEMA = pa.schema(
    dict.fromkeys(("doc_id", "start"), pa.int64())
    | dict.fromkeys(("words", "uncut", "open"), pa.binary())
)
SPAN_COLUMNS = ("doc_id", "start", "end", "source_id", "source_start", "source_end")

_SEGMENT_KEY = ["doc_id", "start"]
_QUERIES_SCHEMA = SEGMENTS_SCHEMA.append(pa.field("probes", pa.list_(pa.int64())))
_SOURCES_SCHEMA = pa.schema(
    dict.fromkeys((*_SEGMENT_KEY, "demand", "anchor"), pa.int64())
    | {"words": pa.binary(), "hits": pa.list_(pa.int64())}
)
# A task's partial aggregate for a shingle, and the segment bucket requesting the global total.
_PARTIAL_COUNT_DTYPE = np.dtype(
    [(name, np.int64) for name in ("shingle", "least", "count", "asker")]
)
_TOTAL_DTYPE = np.dtype(_PARTIAL_COUNT_DTYPE.descr[:3])
_NO_REQUESTER = -1
_PASSAGES_SCHEMA = pa.schema(
    {**dict.fromkeys(SPAN_COLUMNS, pa.int64()), "similarity": pa.float64()}
)
_SHARD_BYTES = 1 << 19
_COMPARISON_BATCH_SIZE = 1 << 16
_PASSAGE_BATCH_SIZE = 10_000
# Above this many distinct shingles or spans, searching is cheaper than the set overlap filter.
_LOW_CARDINALITY_THRESHOLD = 256
# Relax the bounds by this much so that rounding never prunes a pair exactly at the threshold.
_ROUNDING_TOLERANCE = 1e-3


def add_near_duplicates(
    found: DataFrame, stretches: DataFrame, rule: PassageMatchConfig
) -> DataFrame:
    """Union ``found`` with the near-duplicate matches for the segments' open passages."""
    count = estimate_bucket_count(
        stretches.agg(zeroifnull(F.sum(F.length("uncut")))).first()[0]
    )
    release_shuffles(stretches.sparkSession)
    stretches = stretches.withColumn("bucket", pmod(F.hash(*_SEGMENT_KEY), lit(count)))
    queries = written(_build_query_segments(stretches, count, rule))
    if queries.isEmpty():
        return found
    release_shuffles(stretches.sparkSession)
    matches = map_batches(
        _shards(queries, stretches, count, rule),
        partial(_search, rule),
        _PASSAGES_SCHEMA,
    )
    source = F.min(struct(*SPAN_COLUMNS[3:], "similarity")).alias("source")
    return found.unionByName(
        matches.groupBy(*SPAN_COLUMNS[:3])
        .agg(source)
        .select(*SPAN_COLUMNS[:3], "source.*")
    )


def rolling_any(flags: np.ndarray, length: int) -> np.ndarray:
    """Return whether any flag is set in each sliding window of ``length`` flags."""
    prefix_sums = lengths_to_offsets(flags)
    return prefix_sums[length:] > prefix_sums[:-length]


def _build_query_segments(
    stretches: DataFrame, count: int, rule: PassageMatchConfig
) -> DataFrame:
    """Return the segments whose open passages have enough previously seen shingles, with probes."""
    partial_counts = map_buckets(
        stretches.drop("uncut"), count, partial(_count_shingle_occurrences, rule, count)
    )
    totals = map_buckets(partial_counts, count, partial(_totals, 2))
    open_segments = stretches.where(isnotnull("open"))
    return map_buckets(
        union_by_name([open_segments, totals]),
        count,
        partial(_select_query_segments, rule),
        _QUERIES_SCHEMA,
    )


def _shards(
    seekers: DataFrame, stretches: DataFrame, count: int, rule: PassageMatchConfig
) -> DataFrame:
    """Build one partition per shard, with its sources sorted before the queries routed to it."""
    probes = seekers.select(*_SEGMENT_KEY, explode("probes").alias("shingle"))
    sources = written(
        _sources(_holders(probes, stretches.drop("uncut", "open"), count, rule))
    )
    shard_lookup = written(
        sources.select("doc_id", "shard", explode("hits").alias("shingle"))
        .groupBy("shingle", "shard")
        .agg(F.min("doc_id").alias("first_id"))
    )
    release_shuffles(stretches.sparkSession)
    query_shards = (
        join_lookup(probes, shard_lookup, ["shingle"], ["doc_id"])
        .where("first_id < doc_id")
        .select(*_SEGMENT_KEY, "shard")
        .distinct()
    )
    routed_queries = seekers.drop("probes").join(
        query_shards.hint("merge"), _SEGMENT_KEY
    )
    return (
        union_by_name([sources.drop("hits"), routed_queries])
        .withColumn("is_seeker", isnotnull("open"))
        .repartitionById(
            sources.agg(zeroifnull(F.max("shard"))).first()[0] + 1, "shard"
        )
        .sortWithinPartitions("shard", "is_seeker", *_SEGMENT_KEY)
    )


def _holders(
    probes: DataFrame, stretches: DataFrame, count: int, rule: PassageMatchConfig
) -> DataFrame:
    """Return the segments with ``hits``, shingles that a later segment uses as probes.

    The ``anchor`` is the most frequently probed hit, and ``demand`` is its probe count.
    """
    probe_counts = map_batches(probes, partial(_count_probes, count), PACKED_SCHEMA)
    requests = map_buckets(
        stretches, count, partial(_request_shingle_totals, rule, count)
    )
    totals = map_buckets(probe_counts.union(requests), count, partial(_totals, 1))
    return map_buckets(
        union_by_name([stretches, totals]),
        count,
        partial(_select_source_segments, rule),
        _SOURCES_SCHEMA,
    )


def _sources(candidates: DataFrame) -> DataFrame:
    """Deduplicate the segments with hits and assign each a ``shard`` by its most probed shingle."""
    deduplicated = written(
        candidates.groupBy("words")
        .agg(F.min(struct(*_SEGMENT_KEY, "demand", "anchor", "hits")).alias("first"))
        .select("first.*", "words", F.length("words").alias("bytes"))
    )
    with_offsets = with_exclusive_prefix_sum(
        deduplicated, "bytes", "before", ["demand", "anchor", *_SEGMENT_KEY]
    )
    release_shuffles(candidates.sparkSession)
    return with_offsets.selectExpr(
        *_SEGMENT_KEY, "words", "hits", f"int(before DIV {_SHARD_BYTES}) AS shard"
    )


def _flatten_shingles(
    stretches: pa.Table, rule: PassageMatchConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated shingles of all segments and the segment index of each shingle."""
    words, offsets = unpack_arrays(stretches["words"].combine_chunks(), np.uint32)
    shingles = ngram_hashes(words, rule.shingle_words)
    segment_ids = offsets_to_segment_ids(offsets)
    within_segment = (
        segment_ids[: len(shingles)] == segment_ids[rule.shingle_words - 1 :]
    )
    return (
        shingles[within_segment].view(np.int64),
        segment_ids[: len(shingles)][within_segment],
    )


def _pack_partial_counts(
    count: int, shingles: np.ndarray, *columns: np.ndarray | int
) -> pa.RecordBatch:
    """Pack one partial count per distinct shingle, so frequent shingles do not skew a bucket."""
    return packed(
        columns_to_records(_PARTIAL_COUNT_DTYPE, shingles, *columns),
        assign_buckets(shingles, count),
    )


def _count_shingle_occurrences(
    rule: PassageMatchConfig, count: int, stretches: pa.Table
) -> Batches:
    """Emit each shingle's minimum document id and count, requesting totals for open segments."""
    shingles, segment_ids = _flatten_shingles(stretches, rule)
    distinct, groups = factorize_keys(shingles)
    first_ids = min_by_group(
        groups, stretches["doc_id"].to_numpy().take(segment_ids), len(distinct)
    )
    requesters = np.full(len(distinct), _NO_REQUESTER)
    is_open = stretches["open"].is_valid().to_numpy()
    requesters[groups[is_open.take(segment_ids)]] = stretches["bucket"][0].as_py()
    yield _pack_partial_counts(
        count, distinct, first_ids, np.bincount(groups), requesters
    )


def _count_probes(count: int, batches: Batches) -> Batches:
    """Emit each probe's count and maximum document id, bit-inverted so a min aggregate finds it."""
    for batch in batches:
        distinct, groups = factorize_keys(batch["shingle"].to_numpy())
        inverted_ids = min_by_group(groups, ~batch["doc_id"].to_numpy(), len(distinct))
        yield _pack_partial_counts(
            count, distinct, inverted_ids, np.bincount(groups), _NO_REQUESTER
        )


def _request_shingle_totals(
    rule: PassageMatchConfig, count: int, stretches: pa.Table
) -> Batches:
    distinct = pc.unique(_flatten_shingles(stretches, rule)[0]).to_numpy()
    yield _pack_partial_counts(
        count, distinct, INT64_MAX, 0, stretches["bucket"][0].as_py()
    )


def _totals(at_least: int, rows: pa.Table) -> Batches:
    """Merge partial counts and send totals of ``at_least`` or more to the requesting buckets."""
    partial_counts = unpacked(rows, _PARTIAL_COUNT_DTYPE)
    shingles, groups = factorize_keys(partial_counts["shingle"])
    min_ids = min_by_group(groups, partial_counts["least"], len(shingles))
    counts = np.bincount(groups, partial_counts["count"])
    requested = np.flatnonzero(
        (counts >= at_least).take(groups) & (partial_counts["asker"] != _NO_REQUESTER)
    )
    totals = (column.take(groups[requested]) for column in (shingles, min_ids, counts))
    yield packed(
        columns_to_records(_TOTAL_DTYPE, *totals), partial_counts["asker"][requested]
    )


def _lookup_totals(
    shingles: np.ndarray, rows: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Look up each shingle's minimum and count in the ``_totals`` output; missing counts are 0."""
    totals = unpacked(rows, _TOTAL_DTYPE)
    indices = (
        pc.index_in(shingles, pa.array(totals["shingle"])).fill_null(-1).to_numpy()
    )
    return (
        np.append(totals["least"], INT64_MAX)[indices],
        np.append(totals["count"], 0)[indices],
    )


def _select_source_segments(rule: PassageMatchConfig, rows: pa.Table) -> Batches:
    segments = rows.filter(rows["words"].is_valid())
    shingles, segment_ids = _flatten_shingles(segments, rule)
    inverted_ids, probe_counts = _lookup_totals(shingles, rows)
    hits = np.flatnonzero(
        segments["doc_id"].to_numpy().take(segment_ids) < ~inverted_ids
    )
    shingles = shingles[hits]
    probe_counts = probe_counts[hits]
    source_indices, offsets, sizes = np.unique(
        segment_ids[hits], return_index=True, return_counts=True
    )
    max_counts = np.maximum.reduceat(probe_counts, offsets)
    anchor_candidates = np.where(
        probe_counts == max_counts.repeat(sizes), shingles, ~INT64_MAX
    )
    anchors = np.maximum.reduceat(anchor_candidates, offsets)
    doc_ids, starts, words = (
        segments.select([*_SEGMENT_KEY, "words"]).take(source_indices).columns
    )
    hit_lists = pa.ListArray.from_arrays(
        lengths_to_offsets(sizes).astype(np.int32), shingles
    )
    yield from pa.table(
        [doc_ids, starts, max_counts, anchors, words, hit_lists], _SOURCES_SCHEMA
    ).to_batches()


def _with_shingles(
    stretches: pa.RecordBatch, rule: PassageMatchConfig
) -> Iterator[dict]:
    """Yield each segment with its ``shingles``, hashing the whole batch in one pass."""
    shingles, segment_ids = _flatten_shingles(pa.table(stretches), rule)
    bounds = pairwise(segment_ids.searchsorted(np.arange(len(stretches) + 1)).tolist())
    for row, (low, high) in zip(stretches.drop_columns("words").to_pylist(), bounds):
        yield row | {"shingles": Shingles(shingles[low:high])}


def _select_query_segments(rule: PassageMatchConfig, rows: pa.Table) -> Batches:
    segments = rows.select(SEGMENTS_SCHEMA.names).filter(rows["words"].is_valid())
    shingles, segment_ids = _flatten_shingles(segments, rule)
    first_ids, counts = _lookup_totals(shingles, rows)
    counts[first_ids >= segments["doc_id"].to_numpy().take(segment_ids)] = 0
    queries = []
    offsets = segment_ids.searchsorted(np.arange(len(segments) + 1)).tolist()
    for row, (low, high) in zip(segments.to_pylist(), pairwise(offsets)):
        distinct, codes = np.unique(shingles[low:high], return_inverse=True)
        frequencies = np.zeros(len(distinct), np.int64)
        frequencies[codes] = counts[low:high]
        is_open = np.frombuffer(row["open"], bool) & _passes_count_filter(
            codes, frequencies[codes] > 0, rule
        )
        if not is_open.any():
            continue
        has_uncut = rolling_any(np.frombuffer(row["uncut"], bool), rule.min_words)
        if len(probes := _select_probes(codes, frequencies, is_open, has_uncut, rule)):
            row |= {"open": is_open.tobytes(), "probes": distinct[probes]}
            queries.append(itemgetter(*_QUERIES_SCHEMA.names)(row))
    yield rows_to_batch(queries, _QUERIES_SCHEMA)


def _select_probes(
    codes: np.ndarray,
    frequencies: np.ndarray,
    is_open: np.ndarray,
    has_uncut: np.ndarray,
    rule: PassageMatchConfig,
) -> np.ndarray:
    """Select enough of the rarest shingle codes that every source of an open passage contains one.

    Shingles absent from all earlier segments have frequency 0. Among shingles of similar frequency,
    those inside open passages come first because they prune the most candidates.
    """
    is_inside = rolling_any(np.pad(is_open, rule.min_shingles - 1), rule.min_shingles)
    is_outside = np.bincount(codes[is_inside], minlength=len(frequencies)) == 0
    seen = np.flatnonzero(frequencies)
    rarest = seen[
        np.lexsort(
            (
                frequencies[seen],
                is_outside[seen],
                np.log2(frequencies[seen]).astype(int),
            )
        )
    ]
    ranks = np.full(len(frequencies), -1)
    ranks[rarest] = np.arange(len(rarest))

    def has_enough_probes(count: int) -> bool:
        is_shared = ranks >= count
        passes_count = _passes_count_filter(codes, is_shared[codes], rule)
        starts = np.flatnonzero(passes_count & has_uncut)
        return not (
            (passes_count & is_open).any()
            and _passes_set_overlap_filter(codes, is_shared, starts, rule)
        )

    max_probes = (
        0
        if has_enough_probes(0)
        else len(rarest) - _min_shared_shingles(codes, is_open, rule) + 1
    )
    return rarest[: bisect_left(range(max_probes), True, key=has_enough_probes)]


def _passes_set_overlap_filter(
    codes: np.ndarray,
    is_shared: np.ndarray,
    starts: np.ndarray,
    rule: PassageMatchConfig,
) -> bool:
    """Check whether a span covering a candidate passage could share enough *distinct* shingles.

    The count filter prunes nothing in text that repeats a few lines. However, its spans have few
    distinct shingle sets, one for each number of new shingles added on the left and on the right.
    """
    cardinality = len(is_shared)
    if cardinality > min(_LOW_CARDINALITY_THRESHOLD, len(codes) * rule.threshold):
        return True
    scores, shared_positions = is_shared - rule.threshold, np.flatnonzero(
        is_shared[codes]
    )
    core_starts = shared_positions[
        np.searchsorted(shared_positions, starts, "right") - 1
    ]
    core_ends = shared_positions[
        np.searchsorted(shared_positions, starts + rule.min_shingles - 1)
    ]
    if (
        not 0
        < len(cores := set(zip(core_starts.tolist(), core_ends.tolist())))
        <= _LOW_CARDINALITY_THRESHOLD
    ):
        return bool(cores)
    # A span must reach the end of the next core (the minimal span covering a passage). It starts
    # at that core or wherever extending left adds a new distinct shingle.
    span_starts = np.arange(core_starts[-1] + 1)
    span_ends = core_ends[core_starts.searchsorted(span_starts)]
    is_boundary = _next_occurrences(codes)[: len(span_starts)] > span_ends
    is_boundary[core_starts] = True
    span_starts, span_ends, step = (
        span_starts[is_boundary],
        span_ends[is_boundary],
        _COMPARISON_BATCH_SIZE // cardinality,
    )
    scores = np.append(scores[codes], 0)

    def compute_max_score(batch: slice) -> float:
        positions = np.arange(span_starts[batch][0], len(codes), dtype=np.int32)
        first_seen = np.full(
            (len(span_starts[batch]), cardinality + 1), len(codes), np.int32
        )
        flat_indices = (span_starts[batch].searchsorted(positions, "right") - 1) * (
            cardinality + 1
        ) + codes[positions]
        np.minimum.at(first_seen.ravel(), flat_indices, positions)
        first_seen = np.sort(np.minimum.accumulate(first_seen[::-1])[::-1], axis=1)
        return (
            scores.take(first_seen[:, :-1])
            .cumsum(axis=1)[first_seen[:, 1:] > span_ends[batch, None]]
            .max()
        )

    return any(
        compute_max_score(slice(n, n + step)) >= -_ROUNDING_TOLERANCE
        for n in range(0, len(span_starts), step)
    )


def _next_occurrences(codes: np.ndarray) -> np.ndarray:
    """Return the index of each element's next occurrence, or ``len(codes)`` if there is none."""
    order = codes.astype(np.min_scalar_type(codes.max())).argsort(kind="stable")
    next_positions = np.full(len(codes), len(codes))
    is_repeat = np.diff(codes[order]) == 0
    next_positions[order[:-1][is_repeat]] = order[1:][is_repeat]
    return next_positions


def _min_shared_shingles(
    codes: np.ndarray, is_open: np.ndarray, rule: PassageMatchConfig
) -> int:
    """Return the minimum number of distinct shingles a source must share with an open passage."""
    min_distinct = _rolling_distinct_count(codes, rule.min_shingles)[is_open].min()
    return math.ceil(min_distinct * rule.threshold - _ROUNDING_TOLERANCE)


def _passes_count_filter(
    codes: np.ndarray, is_shared: np.ndarray, rule: PassageMatchConfig
) -> np.ndarray:
    """Flag each minimum-length passage covered by a span with enough shared shingles to be similar.

    ``codes`` holds the factorized query shingles, and ``is_shared`` may have one row per source. A
    span starts and ends on shared shingles. Similarity is set-based, so a missing shingle is not
    penalized if it repeats in the query.
    """
    is_unique = np.bincount(codes)[codes] == 1
    scores = np.where(is_shared, 1 - rule.threshold, -rule.threshold * is_unique)
    prefix_sums = np.cumsum(scores, axis=-1)
    return _has_nonnegative_span(prefix_sums - scores, prefix_sums, is_shared, rule)


def _passes_union_filter(
    first_pos: np.ndarray,
    last_pos: np.ndarray,
    repeats: np.ndarray,
    rule: PassageMatchConfig,
) -> np.ndarray:
    """Filter like ``_passes_count_filter``, but also count each source's unmatched shingles.

    Each row of ``first_pos`` and ``last_pos`` locates the query shingles in one source, with -1 if
    absent. A source span is at least as long as either the query span or the distance between the
    matches of its endpoints. The two set sizes fall short of those lengths by at most ``repeats``,
    the number of duplicate shingles in both segments.
    """
    is_shared = first_pos >= 0
    query_pos = np.arange(first_pos.shape[1])
    scores = np.where(is_shared, 1 - rule.threshold, -2 * rule.threshold)
    prefix_sums = np.cumsum(scores, axis=-1)
    start_sums = prefix_sums - scores
    end_sums = prefix_sums + rule.threshold * repeats[:, None]
    shifted = start_sums - rule.threshold * (
        last_pos - query_pos
    ), end_sums - rule.threshold * (first_pos - query_pos)
    return _has_nonnegative_span(
        start_sums, end_sums, is_shared, rule
    ) | _has_nonnegative_span(*shifted, is_shared, rule)


def _has_nonnegative_span(
    start_sums: np.ndarray,
    end_sums: np.ndarray,
    is_shared: np.ndarray,
    rule: PassageMatchConfig,
) -> np.ndarray:
    """Flag each minimum-length passage covered by a span with a non-negative total score."""
    num_starts = is_shared.shape[-1] - rule.min_shingles + 1
    min_start_sums = np.minimum.accumulate(
        np.where(is_shared, start_sums, np.inf)[..., :num_starts], -1
    )
    valid_end_sums = np.where(is_shared, end_sums, -np.inf)[..., -num_starts:]
    return (
        np.maximum.accumulate(valid_end_sums[..., ::-1], -1)[..., ::-1]
        >= min_start_sums - _ROUNDING_TOLERANCE
    )


def _first_and_last_positions(shingles: Shingles) -> np.ndarray:
    """Return three rows: the distinct shingles, their first positions and their last positions."""
    group_starts = np.flatnonzero(shingles.earlier.take(shingles.order) < 0)
    group_ends = np.append(group_starts[1:], len(shingles.order)) - 1
    return np.array(
        [
            shingles.ordered[group_starts],
            shingles.order[group_starts],
            shingles.order[group_ends],
        ]
    )


def _rolling_distinct_count(codes: np.ndarray, length: int) -> np.ndarray:
    """Count the distinct values in each sliding window of ``length`` values."""
    next_positions = _next_occurrences(codes)
    last_window = np.flatnonzero(
        next_positions < np.minimum(np.arange(len(codes)) + length, len(codes))
    )
    first_window = np.maximum(next_positions[last_window] - length + 1, 0)
    deltas = np.bincount(first_window, minlength=len(codes)) - np.bincount(
        last_window + 1, minlength=len(codes)
    )
    return length - np.cumsum(deltas)[: len(codes) - length + 1]


class _ShingleIndex:
    """Inverted index from shingles to the source segments of one shard."""

    def __init__(self, sources: Iterable[dict], rule: PassageMatchConfig):
        self._rule, self._sources = rule, list(sources)
        self._doc_ids = np.array([source["doc_id"] for source in self._sources])
        self._shingles = [source["shingles"] for source in self._sources]
        postings = list(map(_first_and_last_positions, self._shingles))
        sizes = np.array([source_postings.shape[1] for source_postings in postings])
        self._repeats = np.array([shingles.repeats[-1] for shingles in self._shingles])
        postings = np.concatenate(postings, axis=1)
        order = np.argsort(postings[0])
        keys = postings[0].take(order)
        self._holders = offsets_to_segment_ids(lengths_to_offsets(sizes)).take(order)
        self._borders = np.flatnonzero(
            np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        )
        self._keys = keys.take(self._borders[:-1])
        # The last entry is a sentinel for shingles missing from a source.
        self._places = np.pad(
            postings[1:].take(order, axis=1), [(0, 0), (0, 1)], constant_values=-1
        )

    def passages(self, query: dict) -> Iterator[tuple]:
        """Yield the query's passages that match a source and mark additional words for removal."""
        rule = self._rule
        query_shingles = query["shingles"]
        is_uncut, is_open = (
            np.frombuffer(query[name], bool).copy() for name in ("uncut", "open")
        )
        trailing_words = rule.shingle_words - 1

        def to_doc_span(segment: dict, span: range) -> tuple[int, int, int]:
            start = segment["start"]
            return (
                segment["doc_id"],
                start + span.start,
                start + span.stop + trailing_words,
            )

        has_uncut = rolling_any(is_uncut, rule.min_words)
        for source_idx, passes_count, passes_union in self._rivals(
            query["doc_id"], query_shingles, is_open
        ):
            if not (
                (passes_union & has_uncut).any() and (passes_count & is_open).any()
            ):
                continue
            uncut_count = np.count_nonzero(is_uncut)
            for query_span, source_span, similarity in find_matching_spans(
                query_shingles, self._shingles[source_idx], rule
            ):
                if np.count_nonzero(
                    is_uncut[query_span.start : query_span.stop + trailing_words]
                ):
                    is_uncut[query_span.start : query_span.stop + trailing_words] = (
                        False
                    )
                    yield *to_doc_span(query, query_span), *to_doc_span(
                        self._sources[source_idx], source_span
                    ), similarity
            if np.count_nonzero(is_uncut) < uncut_count:
                has_uncut = rolling_any(is_uncut, rule.min_words)
                is_open &= has_uncut
                if not is_open.any():
                    return

    def _rivals(
        self, doc_id: int, shingles: Shingles, is_open: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield earlier candidate sources by descending overlap, with count and union filter masks."""
        query_hashes = shingles.values
        is_first = shingles.earlier.take(shingles.order) < 0
        distinct = shingles.ordered[is_first]
        codes = np.empty(len(query_hashes), np.intp)
        codes[shingles.order] = is_first.cumsum() - 1
        key_indices = self._keys.searchsorted(distinct).clip(max=len(self._keys) - 1)
        posting_starts = self._borders.take(key_indices)
        counts = (self._borders.take(key_indices + 1) - posting_starts) * (
            self._keys.take(key_indices) == distinct
        )
        postings = expand_ranges(posting_starts, counts)
        posting_codes = np.arange(len(distinct)).repeat(counts)
        source_indices = self._holders.take(postings)
        overlaps = np.bincount(source_indices, minlength=len(self._sources))
        has_min_overlap = overlaps >= _min_shared_shingles(codes, is_open, self._rule)
        candidates = np.flatnonzero(has_min_overlap & (self._doc_ids < doc_id))
        if not len(candidates):
            return
        candidates = candidates[np.argsort(-overlaps[candidates], kind="stable")]
        ranks = np.full(
            len(self._sources), len(candidates), np.min_scalar_type(len(candidates))
        )
        ranks[candidates] = np.arange(len(candidates))
        by_rank = ranks.take(source_indices).argsort(kind="stable")
        offsets = lengths_to_offsets(overlaps[candidates])
        step = _COMPARISON_BATCH_SIZE // len(query_hashes) + 1
        for start in range(0, len(candidates), step):
            batch = candidates[start : start + step]
            posting_indices = by_rank[offsets[start] : offsets[start + len(batch)]]
            row_offsets = (np.arange(len(batch)) * len(distinct)).repeat(
                overlaps[batch]
            )
            matches = np.full((len(batch), len(distinct)), -1)
            matches.ravel()[row_offsets + posting_codes.take(posting_indices)] = (
                postings.take(posting_indices)
            )
            passes_count = _passes_count_filter(
                codes, (matches >= 0).take(codes, axis=1), self._rule
            )
            can_match = (passes_count & is_open).any(axis=1)
            if not can_match.any():
                continue
            batch = batch[can_match]
            positions = self._places.take(
                matches[can_match].take(codes, axis=1), axis=1
            )
            repeats = self._repeats[batch] + len(query_hashes) - len(distinct)
            passes_union = _passes_union_filter(*positions, repeats, self._rule)
            yield from zip(batch.tolist(), passes_count[can_match], passes_union)


def _search(rule: PassageMatchConfig, batches: Batches) -> Batches:
    def iter_passages() -> Iterator[tuple]:
        rows = (
            row
            for chunk in chunks(batches, "words")
            for row in _with_shingles(chunk, rule)
        )
        for (_, is_query), group in groupby(rows, itemgetter("shard", "is_seeker")):
            if not is_query:
                index = _ShingleIndex(group, rule)
            else:
                yield from (
                    passage for query in group for passage in index.passages(query)
                )

    matches = iter_passages()
    while batch := list(islice(matches, _PASSAGE_BATCH_SIZE)):
        yield rows_to_batch(batch, _PASSAGES_SCHEMA)
