"""The geometry that the peer search needs inside a task: boxes in profile space, and distances.

A *tree* is either the number of a cell or a tuple (axis, cut, lower tree, upper tree).
"""

from collections.abc import Iterator, Mapping
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Tree = int | tuple

# How many distances are held in memory at a time.
MAX_DISTANCES_PER_BLOCK = 1 << 18

# Far more than the relative error of a squared distance that comes from a matrix product.
ROUNDING_TOLERANCE = 1e-12


def profiles_to_matrix(profiles: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Profiles as the rows of a matrix."""
    return np.asarray(pc.list_flatten(profiles)).reshape(len(profiles), -1)


def build_kd_tree(sample: np.ndarray, min_size: int, max_size: int) -> Tree:
    """Halve the space along its widest axis until a cell has few enough of the sample's points."""
    numbers = count()

    def split(points: np.ndarray) -> Tree:
        size = len(points)
        for axis in np.argsort(-points.var(axis=0)) if size > max_size else ():
            cuts, repeats = np.unique(points[:, axis], return_counts=True)
            smaller_side = np.minimum(repeats.cumsum(), size - repeats.cumsum())
            if smaller_side.max() >= min_size:
                cut = float(cuts[smaller_side.argmax()])
                is_lower = points[:, axis] <= cut
                return int(axis), cut, split(points[is_lower]), split(points[~is_lower])
        return next(numbers)

    return split(sample)


def attach_subtrees(tree: Tree, subtrees: Mapping[int, Tree]) -> Tree:
    """The tree with some cells replaced by trees of their own, and all cells numbered anew."""
    numbers = count()

    def copy(node: Tree, grafts: Mapping[int, Tree]) -> Tree:
        if not isinstance(node, int):
            return *node[:2], copy(node[2], grafts), copy(node[3], grafts)
        return copy(grafts[node], {}) if node in grafts else next(numbers)

    return copy(tree, subtrees)


def find_cells_within_radius(
    tree: Tree, points: np.ndarray, radii: np.ndarray
) -> Iterator[tuple]:
    """Each cell with the indices of the points that lie in it or within their radius of it."""
    pending = [(tree, np.arange(len(points)), np.zeros_like(points))]
    while pending:
        node, rows, gaps = pending.pop()
        if isinstance(node, int):
            yield node, rows
            continue
        axis, cut, lower, upper = node
        across = gaps.copy()
        across[:, axis] = points[rows, axis] - cut
        reaches_across = np.linalg.norm(across, axis=1) <= radii[rows]
        for side, is_here in (
            (lower, across[:, axis] <= 0),
            (upper, across[:, axis] > 0),
        ):
            goes = is_here | reaches_across
            if goes.any():
                pending.append(
                    (side, rows[goes], np.where(is_here[:, None], gaps, across)[goes])
                )


def assign_cells(tree: Tree, points: np.ndarray) -> np.ndarray:
    """The cell in which each point lies."""
    homes = np.empty(len(points), dtype=np.int32)
    for cell, rows in find_cells_within_radius(
        tree, points, np.full(len(points), -1.0)
    ):
        homes[rows] = cell
    return homes


def knn_radii(points: np.ndarray, wanted: int) -> np.ndarray:
    """Around each point, the radius that holds ``wanted`` of them, or all if there are fewer."""
    rows, _, distances = find_k_nearest(points, points, wanted)
    radii = np.zeros(len(points))
    np.maximum.at(radii, rows, distances)
    return radii


def find_k_nearest(
    points: np.ndarray, others: np.ndarray, wanted: int, radii: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each point's ``wanted`` nearest others, as arrays of point, other and distance.

    With ``radii``, only others about that close count. Ties go to the earlier one. A matrix
    product draws up a short list, generously enough for its rounding, and that is measured exactly.
    """
    centre = np.median(others, axis=0)
    near, far = points - centre, others - centre
    near_squares = (near**2).sum(axis=1)
    far_squares = (far**2).sum(axis=1)
    last = min(wanted, len(others)) - 1
    step = max(MAX_DISTANCES_PER_BLOCK // len(others), 1)
    found = []
    for start in range(0, len(points), step):
        block = slice(start, start + step)
        # The squared distances, less the point's own square, which is the same along a row.
        scores = (-2 * near[block]) @ far.T
        scores += far_squares
        if radii is None:
            limits = np.partition(scores, last)[:, last]
        else:
            limits = radii[block] ** 2 - near_squares[block]
        limits = limits + ROUNDING_TOLERANCE * (np.abs(limits) + near_squares[block])
        rows, columns = np.divmod(
            np.flatnonzero(scores <= limits[:, None]), len(others)
        )
        distances = np.linalg.norm(points[start + rows] - others[columns], axis=1)
        order = np.lexsort((distances, rows))
        kept = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < wanted]
        found.append((start + rows[kept], columns[kept], distances[kept]))
    return tuple(map(np.concatenate, zip(*found)))
