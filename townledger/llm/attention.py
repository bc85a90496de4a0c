"""Forward and backward passes of a one-layer causal self-attention model over batches of windows.

A window holds ``context + 1`` token ids. Only its last ``stride`` tokens are predicted, each from
the preceding tokens, and a text's windows advance by that stride. Windows therefore overlap, but
every token is scored once. The output layer is a hierarchical softmax over a Huffman tree built
from the training counts (Morin and Bengio, 2005). It is exactly normalised and costs about ten dot
products per token.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from townledger.errors import check_count
from townledger.llm.batches import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    expand_ranges,
)

# Attention logits are clipped to this magnitude so the softmax needs no max subtraction.
_LOGIT_LIMIT = 30
# Windows per attention batch and targets per tree traversal batch, sized to fit the CPU cache.
_ATTENTION_BATCH_SIZE = 256
_DESCENT_BATCH_SIZE = 1024
# Minimum token count at which one matrix product is cheaper than scoring the path edge by edge.
_FREQUENT = 64
# Most paths are at least this deep. Huffman's algorithm creates the nodes of these levels last.
_TOP_LEVELS = 6
# Number of training steps whose paths are looked up together while the tree is in the CPU cache.
_ROUTING_BATCH_SIZE = 16


@dataclass(frozen=True)
class Architecture:
    """Model dimensions: embedding width, context length and tokens predicted per window."""

    width: int = 16
    context: int = 32
    stride: int = 16

    def __post_init__(self):
        check_count("the width", self.width)
        check_count("the stride", self.stride)
        check_count("the context", self.context, at_least=self.stride)


class ContextWindows(NamedTuple):
    """Per-window token ``ids``, non-padding target count (``real``) and text index (``owners``)."""

    ids: np.ndarray
    real: np.ndarray
    owners: np.ndarray


def build_context_windows(
    ids: np.ndarray, offsets: np.ndarray, boundary_id: int, architecture: Architecture
) -> ContextWindows:
    """Split concatenated texts into windows. ``boundary_id`` left-pads and terminates each text."""
    lengths = np.diff(offsets)
    left_padding = architecture.context + 1 - architecture.stride
    window_counts = lengths // architecture.stride + 1
    starts = lengths_to_offsets(left_padding + window_counts * architecture.stride)
    padded = np.full(starts[-1], boundary_id, np.min_scalar_type(boundary_id))
    padded[expand_ranges(starts[:-1] + left_padding, lengths)] = ids
    text_indices = offsets_to_segment_ids(lengths_to_offsets(window_counts))
    window_offsets = (
        expand_ranges(np.zeros_like(window_counts), window_counts) * architecture.stride
    )
    windows = sliding_window_view(padded, architecture.context + 1)[
        starts[text_indices] + window_offsets
    ]
    return ContextWindows(
        windows,
        np.minimum(lengths[text_indices] + 1 - window_offsets, architecture.stride),
        text_indices,
    )


class CodeTree(NamedTuple):
    """Flattened Huffman tree paths. Token ``i`` has ``depths[i]`` edges from offset ``starts[i]``.

    Each edge stores its internal node, its branch direction as a sign, and the prior log odds of
    that branch based on the token counts.
    """

    starts: np.ndarray
    depths: np.ndarray
    nodes: np.ndarray
    signs: np.ndarray
    log_odds: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "CodeTree":
        """Build the tree from token counts, which must all be positive."""
        paths = [[] for _ in counts]
        heap = [(count, leaf, [leaf]) for leaf, count in enumerate(counts.tolist())]
        heapq.heapify(heap)
        for node in range(len(counts) - 1):
            (left_count, _, left), (right_count, _, right) = heapq.heappop(
                heap
            ), heapq.heappop(heap)
            for leaves, sign in ((left, -1), (right, 1)):
                edge = (node, sign, sign * np.log(right_count / left_count))
                for leaf in leaves:
                    paths[leaf].append(edge)
            heapq.heappush(
                heap, (left_count + right_count, len(counts) + node, left + right)
            )
        depths = np.array([len(path) for path in paths])
        edges = np.fromiter((edge for path in paths for edge in path), "i4,f4,f4")
        return cls(
            lengths_to_offsets(depths),
            depths,
            *(edges[name].copy() for name in edges.dtype.names),
        )


class _Turns(NamedTuple):
    """A batch of tree edges. Signs and log odds are halved for the tanh form of the sigmoid."""

    nodes: np.ndarray
    signs: np.ndarray
    log_odds: np.ndarray

    @classmethod
    def at(cls, tree: CodeTree, edges: np.ndarray) -> "_Turns":
        nodes = tree.nodes.take(edges).astype(np.intp)
        return cls(nodes, tree.signs.take(edges) * 0.5, tree.log_odds.take(edges) * 0.5)

    def errors(self, node_vectors: np.ndarray, states: np.ndarray) -> np.ndarray:
        """Return each edge's gradient w.r.t. its node-state dot product, repeated across a row."""
        errors = np.einsum("ij,ij->i", node_vectors, states)
        errors *= self.signs
        errors += self.log_odds
        np.subtract(1, np.tanh(errors, out=errors), out=errors)
        errors *= self.signs
        return _expand_rows(errors, node_vectors)


class _TreePaths(NamedTuple):
    """The weight ``rows`` used by a batch of windows, and the tree paths of its targets.

    ``top`` has one edge per top level and target, with sign 0 where the path has no edge. ``low``
    has the remaining edges, and ``owners`` maps each of them to its target. ``input_places`` and
    ``low_places`` are indices into ``rows``.
    """

    rows: np.ndarray
    top: _Turns
    low: _Turns
    owners: np.ndarray
    input_places: np.ndarray
    low_places: np.ndarray


class _AttentionOutput(NamedTuple):
    inputs: np.ndarray
    columns: np.ndarray
    latest: np.ndarray
    probes: np.ndarray
    attention: np.ndarray
    mixtures: np.ndarray
    states: np.ndarray


@dataclass(frozen=True)
class AttentionModel:
    """Self-attention model with all parameters stored as rows of ``weights`` for sparse updates.

    In order, the rows hold the token embeddings, internal node vectors, position embeddings, and
    the query, key and value matrices. The last token id, ``mark``, is the text boundary token.
    """

    shape: Architecture
    tree: CodeTree
    weights: np.ndarray

    @classmethod
    def untrained(
        cls, counts: np.ndarray, architecture: Architecture, seed: int
    ) -> "AttentionModel":
        """Initialise a model that predicts the unigram distribution regardless of context."""
        size = (
            2 * len(counts) - 1 + architecture.context + 3 * architecture.width,
            architecture.width,
        )
        weights = np.random.default_rng(seed).normal(0, architecture.width**-0.5, size)
        weights[len(counts) : 2 * len(counts) - 1] = 0
        return cls(
            architecture, CodeTree.from_counts(counts), weights.astype(np.float32)
        )

    @property
    def mark(self) -> int:
        """The id of the boundary token (BOS/EOS) that starts and ends each text."""
        return len(self.tree.depths) - 1

    def log_probabilities(
        self, ids: np.ndarray, target_counts: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each target in each window, or 0 for padding."""
        states = np.empty(
            (len(ids), self.shape.stride, self.shape.width), self.weights.dtype
        )
        for start in range(0, len(ids), _ATTENTION_BATCH_SIZE):
            batch = slice(start, start + _ATTENTION_BATCH_SIZE)
            states[batch] = self._attend(ids[batch]).states
        losses = self._losses(*self._by_target(states, ids))
        return -losses.reshape(len(ids), -1) * self._is_real(target_counts)

    def gradient(
        self, ids: np.ndarray, target_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return unique row indices into ``weights`` and the log-likelihood gradient for each.

        The gradient is zero for all other rows.
        """
        return next(self.gradients(ids, target_counts, len(ids)))

    def gradients(
        self, ids: np.ndarray, target_counts: np.ndarray, batch_size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the ``gradient`` of each mini-batch, computed lazily from the current weights."""
        batches = [
            slice(start, start + batch_size) for start in range(0, len(ids), batch_size)
        ]
        for start in range(0, len(batches), _ROUTING_BATCH_SIZE):
            batch_group = batches[start : start + _ROUTING_BATCH_SIZE]
            for batch, paths in zip(
                batch_group,
                [
                    self._route(ids[batch], target_counts[batch])
                    for batch in batch_group
                ],
            ):
                yield paths.rows, self._slopes(ids[batch], paths)

    @property
    def _nodes(self) -> np.ndarray:
        return self.weights[self.mark + 1 : 2 * self.mark + 1]

    @property
    def _first_top_node(self) -> int:
        return max(self.mark + 1 - 2**_TOP_LEVELS, 0)

    @property
    def _projections(self) -> np.ndarray:
        return self.weights[-3 * self.shape.width :].reshape(3, self.shape.width, -1)

    def _node_rows(self, edges: np.ndarray) -> np.ndarray:
        return self.tree.nodes.take(edges) + (self.mark + 1)

    def _is_real(self, target_counts: np.ndarray) -> np.ndarray:
        return np.arange(self.shape.stride) < target_counts[:, None]

    def _attend(self, ids: np.ndarray) -> _AttentionOutput:
        """Run the attention forward pass.

        Key and value projections are applied on the target side, as targets are fewer than inputs.
        """
        context = self.shape.context
        stride = self.shape.stride
        query, key, value = self._projections
        inputs = self.weights.take(ids[:, :-1], axis=0)
        inputs += self.weights[2 * self.mark + 1 :][:context]
        inputs_transposed = inputs.swapaxes(1, 2).copy()
        query_inputs = inputs[:, -stride:].copy()
        projected_queries = _matmul(
            query_inputs, query @ key.T * self.shape.width**-0.5
        )
        attention = projected_queries @ inputs_transposed
        np.exp(
            attention.clip(-_LOGIT_LIMIT, _LOGIT_LIMIT, out=attention), out=attention
        )
        attention *= _causal_mask(context, stride)
        attention /= _expand_rows(_row_sums(attention), attention)
        context_vectors = attention @ inputs
        states = _matmul(context_vectors, value)
        states += query_inputs
        return _AttentionOutput(
            inputs,
            inputs_transposed,
            query_inputs,
            projected_queries,
            attention,
            context_vectors,
            states,
        )

    def _route(self, ids: np.ndarray, target_counts: np.ndarray) -> _TreePaths:
        """Precompute the weight-independent tree paths and row indices for the backward pass."""
        tree, node_offset = self.tree, self.mark + 1
        inputs = ids[:, :-1].ravel()
        targets = ids[:, -self.shape.stride :].astype(np.intp).ravel()
        starts = tree.starts.take(targets)
        target_mask = self._is_real(target_counts).ravel()
        top_offsets = tree.depths.take(targets) + np.arange(-_TOP_LEVELS, 0)[:, None]
        top_edges = _Turns.at(tree, starts + np.maximum(top_offsets, 0))
        np.multiply(
            top_edges.signs, (top_offsets >= 0) & target_mask, out=top_edges.signs
        )
        lengths = np.maximum(top_offsets[0], 0) * target_mask
        target_indices = np.arange(len(targets)).repeat(lengths)
        shifts = starts + lengths - lengths.cumsum()
        low_edges = _Turns.at(
            tree, shifts.take(target_indices) + np.arange(len(target_indices))
        )
        dense_rows = np.arange(node_offset + self._first_top_node, len(self.weights))
        active_rows = np.concatenate(
            [inputs, node_offset + low_edges.nodes, dense_rows]
        )
        rows, inverse = _unique_with_inverse(active_rows, len(self.weights))
        inverse = inverse[: -len(dense_rows)]
        return _TreePaths(
            rows,
            top_edges,
            low_edges,
            target_indices,
            inverse[: len(inputs)],
            inverse[len(inputs) :],
        )

    def _slopes(self, ids: np.ndarray, paths: _TreePaths) -> np.ndarray:
        """Compute the gradients for ``paths.rows`` by backpropagation.

        Training amplifies rounding errors, so reordering any sum here changes the scores.
        """
        width = self.shape.width
        stride = self.shape.stride
        activations = self._attend(ids)
        states = activations.states.reshape(-1, width)
        grads, d_states = self._low_slopes(states, paths)
        self._add_top_slopes(states, paths.top, grads, d_states)
        d_states = d_states.reshape(activations.states.shape)
        query, key, value = self._projections
        d_value = _outer_sum(activations.mixtures, d_states)
        d_context_vectors = _matmul(d_states, value.T.copy())
        d_logits = d_context_vectors @ activations.columns
        d_logits -= _expand_rows(
            _row_sums(d_context_vectors * activations.mixtures), d_logits
        )
        d_logits *= activations.attention
        d_inputs = activations.attention.swapaxes(1, 2) @ d_context_vectors
        d_inputs += d_logits.swapaxes(1, 2) @ activations.probes
        d_projected_queries = d_logits @ activations.inputs
        d_projected_queries *= width**-0.5
        d_query_key = _outer_sum(activations.latest, d_projected_queries)
        d_states += _matmul(d_projected_queries, key @ query.T)
        d_inputs[:, -stride:] += d_states
        _scatter_add_rows(grads, paths.input_places, d_inputs)
        dense_grads = [
            d_inputs.sum(0),
            d_query_key @ key,
            d_query_key.T @ query,
            d_value,
        ]
        np.concatenate(dense_grads, out=grads[-sum(map(len, dense_grads)) :])
        return grads

    def _low_slopes(
        self, states: np.ndarray, paths: _TreePaths
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the weight and hidden state gradients from the edges below the top levels."""
        node_vectors = self._nodes.take(paths.low.nodes, axis=0)
        edge_states = states.take(paths.owners, axis=0)
        errors = paths.low.errors(node_vectors, edge_states)
        grads = np.zeros((len(paths.rows), self.shape.width), states.dtype)
        _scatter_add_rows(
            grads, paths.low_places, np.multiply(edge_states, errors, out=edge_states)
        )
        d_states = np.zeros(states.shape, states.dtype)
        _scatter_add_rows(
            d_states, paths.owners, np.multiply(node_vectors, errors, out=node_vectors)
        )
        return grads, d_states

    def _add_top_slopes(
        self,
        states: np.ndarray,
        top_edges: _Turns,
        grads: np.ndarray,
        d_states: np.ndarray,
    ) -> None:
        """Accumulate the gradients from the top tree levels in place.

        Each level has one edge per hidden state, so no states are copied.
        """
        node_weights = self._nodes
        first_top_node = self._first_top_node
        d_nodes = grads[self.mark + 1 + first_top_node - len(self.weights) :]
        for level in map(_Turns, *top_edges):
            node_vectors = node_weights.take(level.nodes, axis=0)
            errors = level.errors(node_vectors, states)
            d_states += np.multiply(node_vectors, errors, out=node_vectors)
            _scatter_add_rows(
                d_nodes,
                level.nodes - first_top_node,
                np.multiply(errors, states, out=errors),
            )

    def _by_target(
        self, states: np.ndarray, ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hidden states flattened across windows, and the target id for each state."""
        return (
            states.reshape(-1, self.shape.width),
            ids[:, -self.shape.stride :].ravel(),
        )

    def _losses(self, states: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the negative log-likelihood of each target given its hidden state."""
        tree, counts = self.tree, np.bincount(targets)
        order = np.argsort(targets, kind="stable")
        target_offsets = lengths_to_offsets(counts)
        losses = np.empty(len(targets), states.dtype)
        frequent_ids = np.flatnonzero(counts >= _FREQUENT)
        edges = expand_ranges(tree.starts[frequent_ids], tree.depths[frequent_ids])
        signed_vectors = (
            self.weights.take(self._node_rows(edges), axis=0) * tree.signs[edges, None]
        )
        log_odds = tree.log_odds[edges, None]
        path_offsets = lengths_to_offsets(tree.depths[frequent_ids]).tolist()
        for target, (start, stop) in zip(frequent_ids.tolist(), pairwise(path_offsets)):
            indices = order[target_offsets[target] : target_offsets[target + 1]]
            logits = signed_vectors[start:stop] @ states.take(indices, axis=0).T
            logits += log_odds[start:stop]
            losses[indices] = _logistic_losses(logits).sum(0)
        rare_indices = np.flatnonzero((counts < _FREQUENT).take(targets))
        for batch_start in range(0, len(rare_indices), _DESCENT_BATCH_SIZE):
            indices = rare_indices[batch_start : batch_start + _DESCENT_BATCH_SIZE]
            depths, logits = self._descend(
                states.take(indices, axis=0), targets[indices]
            )
            losses[indices] = np.add.reduceat(
                _logistic_losses(logits), lengths_to_offsets(depths)[:-1]
            )
        return losses

    def _descend(
        self, states: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each target's tree depth and the logit of every edge on its path."""
        depths = self.tree.depths.take(targets)
        edges = expand_ranges(self.tree.starts.take(targets), depths)
        node_vectors = self.weights.take(self._node_rows(edges), axis=0)
        states = np.repeat(states, depths, axis=0)
        signed_scores = np.einsum(
            "ij,ij->i", node_vectors, states
        ) * self.tree.signs.take(edges)
        return depths, signed_scores + self.tree.log_odds.take(edges)


@cache
def _causal_mask(context: int, stride: int) -> np.ndarray:
    """Return a multiplicative attention mask that zeroes future inputs and decays with distance."""
    distances = np.arange(context - stride, context)[:, None] - np.arange(context)
    return ((distances >= 0) / np.maximum(distances, 1) ** 2).astype(np.float32)


@cache
def _identity_blocks(count: int) -> list[np.ndarray]:
    """Split an identity matrix into column blocks.

    The matrix has at least two columns so that BLAS does not treat it as a vector.
    """
    identity = np.eye(max(count, 2), dtype=np.float32)
    return [
        block.copy()
        for block in np.array_split(identity, -(-count // _SUMMED_AT_ONCE), axis=1)
    ]


def _logistic_losses(logits: np.ndarray) -> np.ndarray:
    losses = np.abs(logits)
    negative_logits = np.zeros(logits.shape, logits.dtype)
    np.log1p(np.exp(np.negative(losses, out=losses), out=losses), out=losses)
    losses -= np.minimum(logits, negative_logits, out=negative_logits)
    return losses


def _expand_rows(values: np.ndarray, like: np.ndarray) -> np.ndarray:
    """Repeat each value across its row. This is faster than broadcasting for short rows."""
    return values.repeat(like.shape[-1]).reshape(like.shape)


def _matmul(vectors: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    return (vectors.reshape(-1, len(matrix)) @ matrix).reshape(*vectors.shape[:-1], -1)


def _row_sums(values: np.ndarray) -> np.ndarray:
    return _matmul(values, np.ones((values.shape[-1], 1), values.dtype))


def _outer_sum(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.reshape(-1, left.shape[-1]).T @ right.reshape(-1, right.shape[-1])


def _unique_with_inverse(
    values: np.ndarray, upper_bound: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique values, ordered by last occurrence, and the inverse indices.

    All values must be less than ``upper_bound``.
    """
    lookup = np.empty(upper_bound, np.intp)
    indices = np.arange(len(values))
    lookup[values] = indices
    unique_values = values.compress(lookup[values] == indices)
    lookup[unique_values] = indices[: len(unique_values)]
    return unique_values, lookup[values]


def _scatter_add_rows(
    totals: np.ndarray, indices: np.ndarray, rows: np.ndarray
) -> None:
    """Add ``rows`` into ``totals`` at ``indices``. A complex view adds two columns at a time."""
    if totals.shape[1] % 2 == 0:
        complex_dtype = f"c{2 * rows.itemsize}"
        totals = totals.view(complex_dtype)
        rows = rows.view(complex_dtype)
    flat_indices = np.arange(totals.size).reshape(totals.shape).take(indices, axis=0)
    np.add.at(totals.ravel(), flat_indices.ravel(), rows.ravel())
