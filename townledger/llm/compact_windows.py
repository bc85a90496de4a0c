"""Compact windows: the per-document steps of near-duplicate passage detection.

Hash a text's shingles and build their Cartesian tree: the minimum hash is the root, and the
intervals to its left and right are its subtrees. Every subsequence that lies within a node's
interval and covers the node has that node's hash as its min-hash. One *compact window* therefore
represents all of them, and only about 2 n / t of the n nodes can fit a subsequence of t shingles
(Peng, Wang and Deng, "Near-Duplicate Sequence Search at Scale", 2023).
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from townledger.errors import InputError, check_count
from townledger.llm.batches import lengths_to_offsets, expand_ranges

# Break hash ties with a permutation of the positions, which keeps the trees shallow.
_PERMUTATION_MULTIPLIER = 0x9E3779B1
_INVERSE_MULTIPLIER = pow(_PERMUTATION_MULTIPLIER, -1, 1 << 32)
_LOW_32_MASK = (1 << 32) - 1
_SORT_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class PassageMatchConfig:
    """Match criteria and MinHash settings for duplicate passage detection.

    A duplicate passage has at least ``min_words`` words and a Jaccard similarity of at least
    ``threshold`` with an earlier passage, over shingles of ``shingle_words`` words. Two passages
    are compared if they share ``min_shared`` of ``hashes`` min-hashes. The defaults give 99%
    recall at a similarity of 0.8.
    """

    min_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    hashes: int = 8
    min_shared: int = 4

    def __post_init__(self):
        check_count("the words in a shingle", self.shingle_words)
        check_count(
            "the words in a passage", self.min_words, at_least=self.shingle_words
        )
        if not (
            0 < self.threshold <= 1 and 1 <= self.min_shared <= self.hashes <= 1 << 8
        ):
            raise InputError(
                f"{self} has a threshold or a number of hashes out of range"
            )
        if self.min_shingles > 1 << 12:
            raise InputError(
                f"the least length of a passage cannot be {self.min_words} words"
            )

    @property
    def min_shingles(self) -> int:
        """The number of shingles in a minimum-length passage."""
        return self.min_words - self.shingle_words + 1


class Places(NamedTuple):
    """Compact windows in a text: hash function index, node position and passages covered.

    A window covers the minimum-length passages that start from ``first`` to ``last`` inclusive.
    For a given hash function, each start position belongs to exactly one window.
    """

    function: np.ndarray
    centre: np.ndarray
    first: np.ndarray
    last: np.ndarray

    def packed(self) -> np.ndarray:
        """Pack each window into a single integer that sorts by node position."""
        offset_bits = (self.centre - self.first) << 12 | (self.centre - self.last)
        return self.centre << 32 | self.function << 24 | offset_bits

    @classmethod
    def unpacked(cls, packed: np.ndarray) -> "Places":
        """Decode windows from the integers returned by ``packed()``."""
        centre = packed >> 32
        first_offset = packed >> 12 & 0xFFF
        last_offset = packed & 0xFFF
        return cls(
            packed >> 24 & 0xFF, centre, centre - first_offset, centre - last_offset
        )


class Candidate(NamedTuple):
    """A word range to compare with a source range. Ends are exclusive and may be out of bounds.

    ``familiar`` is a bitmask with one bit per word, set if all min-hashes of the minimum-length
    passage starting there have been seen before, the latest of them in this source.
    """

    start: int
    end: int
    source_id: int
    source_start: int
    source_end: int
    familiar: bytes


class Shingles:
    """The shingles of a segment, sorted once for reuse across comparisons.

    ``earlier`` holds the position of each shingle's previous occurrence, or -1. ``repeats`` holds
    the cumulative count of repeated shingles before each position.
    """

    def __init__(self, values: Sequence[int] | np.ndarray):
        self.values = np.asarray(values)
        self.order = self.values.argsort(kind="stable")
        self.ordered = self.values.take(self.order)
        self.earlier = np.full(len(values), -1)
        self.repeats = np.zeros(len(values) + 1, np.int64)
        (duplicate_idx,) = (self.ordered[1:] == self.ordered[:-1]).nonzero()
        if len(duplicate_idx):
            self.earlier[self.order[duplicate_idx + 1]] = self.order[duplicate_idx]
            (self.earlier >= 0).cumsum(out=self.repeats[1:])

    def distinct(self, span: range) -> int:
        """Count the distinct shingles in a span."""
        if self.repeats[span.start] == self.repeats[span.stop]:
            return len(span)
        return np.count_nonzero(self.earlier[span.start : span.stop] < span.start)


def compute_tie_breakers(starts: np.ndarray, size: int) -> np.ndarray:
    """Compute hash tie-breakers for the ``size`` positions of texts that begin at ``starts``."""
    positions = np.arange(size) - np.repeat(starts, np.diff(starts, append=size))
    return (positions * _PERMUTATION_MULTIPLIER).astype(np.uint32)


def build_compact_windows(
    hashes: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    min_len: int,
    function: int,
    tie_keys: np.ndarray | None = None,
) -> tuple[np.ndarray, Places]:
    """Return the text index and position of every window that fits ``min_len`` shingles.

    Text ``i`` has ``lengths[i]`` hashes starting at ``starts[i]``. All trees are built level by
    level. Pass ``tie_keys`` from ``compute_tie_breakers`` to reuse them across hash functions.
    """
    ranks = np.append(hashes, np.uint64(0)).astype("<u8", copy=False)
    ranks.view("<u4")[:-2:2] = (
        compute_tie_breakers(starts, len(hashes)) if tie_keys is None else tie_keys
    )
    text_idx = np.arange(len(starts))
    left = np.zeros_like(lengths)
    right = lengths
    levels = [np.zeros((4, 0), np.int64)]
    while len(active_idx := np.flatnonzero(right - left >= min_len)):
        text_idx = text_idx[active_idx]
        left = left[active_idx]
        right = right[active_idx]
        offsets = starts[text_idx]
        bounds = np.column_stack([offsets + left, offsets + right])
        min_ranks = np.minimum.reduceat(ranks[: bounds[-1, 1] + 1], bounds.ravel())[::2]
        centre = (
            min_ranks * np.uint64(_INVERSE_MULTIPLIER) & np.uint64(_LOW_32_MASK)
        ).view(np.int64)
        first = np.maximum(left, centre - min_len + 1)
        last = np.minimum(centre, right - min_len)
        levels.append(np.stack([text_idx, centre, first, last]))
        text_idx = np.repeat(text_idx, 2)
        left = np.column_stack([left, centre + 1]).ravel()
        right = np.column_stack([centre, right]).ravel()
    text_idx, *window_fields = np.concatenate(levels, axis=1)
    return text_idx, Places(np.full(len(text_idx), function), *window_fields)


def merge_candidate_intervals(
    windows: Places,
    source_ids: np.ndarray,
    source_centres: np.ndarray,
    config: PassageMatchConfig,
) -> Iterator[Candidate]:
    """Yield the intervals of a document in which enough windows match the same earlier passage.

    Windows are grouped into one alignment if they match the same source at a similar shift. When
    a passage's windows match different sources, only the latest can contain the whole passage.
    """
    shifts = source_centres - windows.centre
    order = np.lexsort((shifts, source_ids))
    shifts = shifts[order]
    source_ids = source_ids[order]
    tolerance = config.min_shingles * (1 - config.threshold)
    is_new = np.append(
        True, (source_ids[1:] != source_ids[:-1]) | (np.diff(shifts) > tolerance)
    )
    bounds = np.append(np.flatnonzero(is_new), len(order))
    lengths = (windows.last - windows.first + 1)[order]
    size = windows.last.max() + 1
    alignments = np.full((size, config.hashes), -1, np.int32)
    covered = expand_ranges(windows.first[order], lengths), np.repeat(
        windows.function[order], lengths
    )
    alignments[covered] = np.repeat(np.cumsum(is_new) - 1, lengths)
    alignments.sort(axis=1)
    all_seen = alignments[:, 0] >= 0
    upper = alignments[:, config.min_shared - 1 :]
    is_candidate = alignments[:, : upper.shape[1]] == upper
    is_candidate[:, -1] |= all_seen
    starts, columns = np.nonzero(is_candidate & (upper >= 0))
    margin = config.min_shingles
    candidate_keys = np.sort(upper[starts, columns] * (size + margin) + starts)
    breaks = np.flatnonzero(np.diff(candidate_keys) > margin) + 1
    for run in np.split(candidate_keys, breaks) if len(candidate_keys) else ():
        alignment, first = divmod(run[0], size + margin)
        start = max(first - margin, 0)
        end = first + run[-1] - run[0] + config.min_words + margin
        min_idx = bounds[alignment]
        max_idx = bounds[alignment + 1] - 1
        source_bounds = max(start + shifts[min_idx], 0), end + shifts[max_idx]
        seen_mask = np.packbits(
            all_seen[start:end] & (alignments[start:end, -1] == alignment)
        ).tobytes()
        yield Candidate(start, end, source_ids[min_idx], *source_bounds, seen_mask)


def has_min_window_coverage(
    windows: Places, size: int, config: PassageMatchConfig
) -> np.ndarray:
    """Flag which of ``size`` minimum-length passages have at least ``min_shared`` windows."""
    coverage_deltas = np.bincount(windows.first, minlength=size)
    coverage_deltas[1:] -= np.bincount(windows.last, minlength=size)[:-1]
    return coverage_deltas.cumsum() >= config.min_shared


def find_shared_segments(
    shared_windows: Places, later_windows: Places, config: PassageMatchConfig
) -> Iterator[tuple[int, int, bytes]]:
    """Yield the segments of a document around passages covered by enough ``shared_windows``.

    Each segment is a start, an end that may be out of bounds, and a bitmask with one bit per word.
    A bit is set if the minimum-length passage starting there is covered by enough
    ``later_windows``, which are those that already occurred in another text.
    """
    size = shared_windows.last.max() + 1
    margin = config.min_shingles
    (starts,) = has_min_window_coverage(shared_windows, size, config).nonzero()
    if not len(starts):
        return
    is_candidate = has_min_window_coverage(later_windows, size, config)
    (breaks,) = (starts[1:] - starts[:-1] > config.min_words + 2 * margin).nonzero()
    for prev_last, last in pairwise([-1, *breaks.tolist(), -1]):
        start = max(starts[prev_last + 1] - margin, 0)
        end = starts[last] + config.min_words + margin
        yield start, end, np.packbits(is_candidate[start:end]).tobytes()


def find_verified_spans(
    query: np.ndarray,
    source: np.ndarray,
    occurrences: np.ndarray,
    config: PassageMatchConfig,
) -> Iterator[tuple[range, range, float]]:
    """Yield ``find_similar_spans`` results, plus any ``find_first_occurrences`` hits they miss."""
    is_uncovered = occurrences >= 0
    length = config.min_shingles
    if len(occurrences) and np.array_equal(query, source):
        yield range(len(query)), range(len(source)), 1.0
        return
    for query_span, source_span, similarity in find_similar_spans(
        query, source, config
    ):
        is_uncovered[query_span.start : query_span.stop - length + 1] = False
        yield query_span, source_span, similarity
    for start, source_start in zip(
        is_uncovered.nonzero()[0].tolist(), occurrences[is_uncovered].tolist()
    ):
        yield range(start, start + length), range(
            source_start, source_start + length
        ), 1.0


def find_similar_spans(
    query: Sequence[int] | np.ndarray,
    source: Sequence[int] | np.ndarray,
    config: PassageMatchConfig,
) -> Iterator[tuple[range, range, float]]:
    """Run ``find_matching_spans`` on two raw shingle sequences, for a one-off comparison."""
    return find_matching_spans(Shingles(query), Shingles(source), config)


def find_matching_spans(
    query: Shingles, source: Shingles, config: PassageMatchConfig
) -> Iterator[tuple[range, range, float]]:
    """Yield span pairs that meet the minimum length and the threshold, with their similarity.

    Spans start and end on shared shingles. Each is scored whole and split at its widest gap only
    if it is below the threshold. Query gaps too wide for a minimum-length passage are split first.
    A split may cut through a similar passage, so minimum-length spans over the uncovered shingles
    are scored too.
    """
    query_pos, source_pos = _match_shingles(query, source)
    if not len(query_pos) or query_pos[-1] - query_pos[0] + 1 < config.min_shingles:
        return
    stack, gaps = [(0, len(query_pos))], None
    is_uncovered = np.ones(len(query.values), bool)
    prev_pos = query.earlier.take(query_pos)
    while stack:
        low, high = stack.pop()
        query_span = range(query_pos[low], query_pos[high - 1] + 1)
        if len(query_span) < config.min_shingles:
            continue
        positions = source_pos[low:high]
        source_span = range(
            positions[positions.argmin()], positions[positions.argmax()] + 1
        )
        if len(source_span) < config.min_shingles * config.threshold:
            continue
        n_shared = np.count_nonzero(prev_pos[low:high] < query_span.start)
        similarity = n_shared / (
            query.distinct(query_span) + source.distinct(source_span) - n_shared
        )
        if similarity >= config.threshold:
            is_uncovered[query_span.start : query_span.stop] = False
            yield query_span, source_span, float(similarity)
        else:
            gaps = (
                _compute_gap_widths(query_pos, source_pos, config)
                if gaps is None
                else gaps
            )
            span_gaps = gaps[low : high - 1]
            (widest_idx,) = (span_gaps == span_gaps[span_gaps.argmax()]).nonzero()
            split_idx = low + int(widest_idx[len(widest_idx) // 2]) + 1
            stack += [(low, split_idx), (split_idx, high)]
    if gaps is None:
        return
    for query_span, source_span, similarity in _find_shortest_spans(
        query, source, query_pos, source_pos, is_uncovered, config
    ):
        if np.count_nonzero(is_uncovered[query_span.start : query_span.stop]):
            is_uncovered[query_span.start : query_span.stop] = False
            yield query_span, source_span, similarity


def find_first_occurrences(
    query: np.ndarray, source: np.ndarray, length: int
) -> np.ndarray:
    """Return the first source position matching each run of ``length`` query shingles, or -1."""
    query_sums = _rolling_sums(query, length)
    source_sums = _rolling_sums(source, length)
    if not len(source_sums):
        return np.full(len(query_sums), -1)
    order = source_sums.argsort(kind="stable")
    positions = order.take(source_sums[order].searchsorted(query_sums), mode="clip")
    return np.where(source_sums[positions] == query_sums, positions, -1)


def _rolling_sums(shingles: np.ndarray, length: int) -> np.ndarray:
    prefix_sums = np.zeros(len(shingles) + 1, np.uint64)
    shingles.cumsum(out=prefix_sums[1:])
    return prefix_sums[length:] - prefix_sums[:-length]


def _compute_gap_widths(
    query_pos: np.ndarray, source_pos: np.ndarray, config: PassageMatchConfig
) -> np.ndarray:
    """Return the effective gap width after each match, ranking oversized query gaps highest."""
    query_gaps = query_pos[1:] - query_pos[:-1]
    gaps = np.maximum(query_gaps, np.abs(source_pos[1:] - source_pos[:-1] - 1) + 1)
    gap_limit = config.min_shingles * (1 - config.threshold) + config.shingle_words
    return np.where(query_gaps > gap_limit, query_gaps + gaps.max(initial=0), gaps)


def _find_shortest_spans(
    query: Shingles,
    source: Shingles,
    query_pos: np.ndarray,
    source_pos: np.ndarray,
    is_uncovered: np.ndarray,
    config: PassageMatchConfig,
) -> Iterator[tuple[range, range, float]]:
    """Yield the minimum-length span starting at each match, if it meets the threshold.

    A span needs enough matches and at least one uncovered shingle. Its source span is bounded by
    the matches or, if they are too scattered, aligned with the first or the last match.
    """
    last_idx = query_pos.searchsorted(query_pos + (config.min_shingles - 1))
    last_idx = last_idx[: last_idx.searchsorted(len(query_pos))]
    starts, stops, (uncovered,) = (
        query_pos[: len(last_idx)],
        query_pos.take(last_idx) + 1,
        is_uncovered.nonzero(),
    )
    n_matches = last_idx - np.arange(-1, len(last_idx) - 1)
    has_uncovered = uncovered.searchsorted(stops) > uncovered.searchsorted(starts)
    (first_idx,) = (
        (n_matches / (stops - starts) >= config.threshold) & has_uncovered
    ).nonzero()
    if not len(first_idx):
        return
    starts = starts[first_idx]
    stops = stops[first_idx]
    n_matches = n_matches[first_idx]
    bounds = np.array([first_idx, first_idx + n_matches]).T.ravel()
    positions = np.concatenate([source_pos, [0]])
    lows = np.minimum.reduceat(positions, bounds)[::2]
    highs = np.maximum.reduceat(positions, bounds)[::2] + 1
    lengths = stops - starts
    is_scattered = lengths / (highs - lows) < config.threshold
    # With no repeats and a source span bounded by the matches, the intersection is just the matches.
    is_simple = (query.repeats[starts] == query.repeats[stops]) & ~is_scattered
    is_simple &= source.repeats[lows] == source.repeats[highs]
    similarities = np.where(
        is_simple, n_matches / (lengths + highs - lows - n_matches), np.nan
    )
    pairs = np.array([starts, stops, lows, highs])
    if is_scattered.any():
        n_copies = is_scattered + 1
        source_starts = np.array(
            [source_pos[first_idx], source_pos[first_idx + n_matches - 1] + 1 - lengths]
        )
        aligned = np.array([source_starts, source_starts + lengths]).clip(
            0, len(source.values)
        )
        pairs = pairs.repeat(n_copies, axis=1)
        similarities = similarities.repeat(n_copies)
        pairs[2:, is_scattered.repeat(n_copies)] = (
            aligned.T[is_scattered].reshape(-1, 2).T
        )
    similarities[pairs[3] - pairs[2] < config.min_shingles * config.threshold] = 0
    (unscored,), batch_size = (
        np.isnan(similarities).nonzero(),
        _SORT_BATCH_SIZE // config.min_shingles,
    )
    for offset in range(0, len(unscored), batch_size):
        batch = unscored[offset : offset + batch_size]
        similarities[batch] = _jaccard_similarities(
            query.values, source.values, pairs[:, batch]
        )
    is_similar = similarities >= config.threshold
    for pair, similarity in zip(
        pairs.T[is_similar].tolist(), similarities[is_similar].tolist()
    ):
        yield range(*pair[:2]), range(*pair[2:]), similarity


def _jaccard_similarities(
    query: np.ndarray, source: np.ndarray, pairs: np.ndarray
) -> np.ndarray:
    """Score short span pairs. The rows of ``pairs`` are query start/stop, then source start/stop."""

    def pad_spans(
        shingles: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        positions = starts[:, None] + np.arange((stops - starts).max())
        return shingles.take(np.minimum(positions, stops[:, None] - 1))

    def count_distinct(rows: np.ndarray) -> np.ndarray:
        rows.sort(axis=1)
        return (rows[:, 1:] != rows[:, :-1]).sum(axis=1) + 1

    query_rows = pad_spans(query, *pairs[:2])
    source_rows = pad_spans(source, *pairs[2:])
    union_size = count_distinct(np.concatenate([query_rows, source_rows], axis=1))
    return (
        count_distinct(query_rows) + count_distinct(source_rows) - union_size
    ) / union_size


def _match_shingles(query: Shingles, source: Shingles) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and source positions of shared shingles.

    If a shingle repeats in the source, use the occurrence closest to the previous match's shift.
    """
    lows, highs = np.empty((2, len(query.order)), np.intp)
    lows[query.order] = source.ordered.searchsorted(query.ordered)
    highs[query.order] = source.ordered.searchsorted(query.ordered, "right")
    (query_pos,) = (highs > lows).nonzero()
    lows = lows.take(query_pos)
    source_pos = source.order.take(lows)
    if not source.repeats[-1]:
        return query_pos, source_pos
    last_idx = highs.take(query_pos) - 1
    (ambiguous,) = (last_idx > lows).nonzero()
    # Each match uses the previous match's shift; the first uses the trailing zero sentinel.
    source_order = source.order.tolist()
    shifts = [*(source_pos - query_pos).tolist(), 0]
    columns = (
        arr.tolist()
        for arr in (
            ambiguous,
            query_pos[ambiguous],
            lows[ambiguous] + 1,
            last_idx[ambiguous],
        )
    )
    for i, pos, low, high in zip(*columns):
        expected_pos = pos + shifts[i - 1]
        upper_idx = bisect_left(source_order, expected_pos, low, high)
        lower = source_order[upper_idx - 1]
        upper = source_order[upper_idx]
        shifts[i] = (
            lower if expected_pos - lower <= upper - expected_pos else upper
        ) - pos
    return query_pos, query_pos + np.array(shifts[:-1], np.intp)
