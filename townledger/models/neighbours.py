"""Exact k-nearest-neighbour search over city profiles, without an all-pairs comparison.

A k-d tree partitions profile space into cells with about the same number of cities, and Spark
groups by cell. The neighbours in a city's own cell give an upper bound on its search radius. The
city then probes only the cells within that radius, and the nearest matches from them are kept.
"""

import pickle

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrow_udf,
    ceil,
    col,
    collect_list,
    greatest,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    xxhash64,
)

from townledger.functions import typed_literal
from townledger.models import cells
from townledger.operators.joins import join_on
from townledger.operators.ordering import top_n_per_key
from townledger.workspace import checkpoint

CELL_SIZE = 4_096

# Each oversized cell is split using its own sample. These set the sampled profiles per new cell and
# the approximate cap on new cells per split. Sampling affects load balancing, never the result.
SAMPLE_PER_CELL = 32
MAX_SPLITS_PER_PASS = 1_024

# Pads a radius to cover any floating-point error when comparing it with a cell boundary.
_TOLERANCE_FACTOR = 1 + 1e-9

_PROBE_SCHEMA = "guest string, point array<double>, radius double, host int"

# Pickle the module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(cells)


def find_nearest_peers(
    profiles: DataFrame, num_peers: int, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Return each city's ``num_peers`` nearest peers by Euclidean ``distance``, breaking ties by name.

    Among cities with identical profiles, only the first ``num_peers + 1`` enter the search, since
    the rest could only tie and can take those as peers. This keeps duplicates from skewing a cell.
    """
    k = num_peers + 1
    profiles = checkpoint(profiles)
    candidates = checkpoint(
        top_n_per_key(profiles, ["profile"], ["city"], k).drop("rank_pos")
    )
    pairs = _find_candidate_pairs(candidates, k, cell_size).where("peer != city")
    nearest_peers = top_n_per_key(pairs, ["city"], ["distance", "peer"], num_peers)
    duplicate_groups = (
        candidates.groupBy("profile")
        .agg(sort_array(collect_list("city")).alias("firsts"))
        .where(size("firsts") == k)
    )
    identical_peers = (
        join_on(profiles, duplicate_groups, ["profile"])
        .where(~array_contains("firsts", col("city")))
        .select(
            "city", posexplode(F.slice("firsts", 1, num_peers)).alias("index", "peer")
        )
        .selectExpr("city", "peer", "0D AS distance", "index + 1 AS rank_pos")
    )
    peers = nearest_peers.unionByName(identical_peers)
    return peers.selectExpr("city", "rank_pos AS peer_rank", "peer", "distance")


def _find_candidate_pairs(candidates: DataFrame, k: int, cell_size: int) -> DataFrame:
    """Return (city, peer, distance) for a superset of each city's ``k`` nearest, including itself."""
    tree, assignments = _partition_into_cells(candidates, k, cell_size)

    def build_probes(cell: pa.Table) -> pa.Table:
        points = cells.profiles_to_matrix(cell["profile"])
        radii = cells.knn_radii(points, k) * _TOLERANCE_FACTOR
        cell_ids, rows_per_cell = zip(
            *cells.find_cells_within_radius(tree, points, radii)
        )
        probes = pa.table(
            {"guest": cell["city"], "point": cell["profile"], "radius": radii}
        )
        target_cells = np.repeat(
            np.array(cell_ids, np.int32), [len(rows) for rows in rows_per_cell]
        )
        return probes.take(np.concatenate(rows_per_cell)).append_column(
            "host", pa.array(target_cells)
        )

    def search_cell(probes: pa.Table, cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("city")
        points = cells.profiles_to_matrix(probes["point"])
        radii = probes["radius"].to_numpy()
        cell_points = cells.profiles_to_matrix(cell["profile"])
        probe_rows, peer_rows, distances = cells.find_k_nearest(
            points, cell_points, k, radii
        )
        pairs = {
            "city": probes["guest"].take(probe_rows),
            "peer": cell["city"].take(peer_rows),
        }
        return pa.table(pairs | {"distance": distances})

    grouped_by_cell = assignments.groupBy("cell")
    return (
        grouped_by_cell.applyInArrow(build_probes, _PROBE_SCHEMA)
        .groupBy("host")
        .cogroup(grouped_by_cell)
        .applyInArrow(search_cell, "city string, peer string, distance double")
    )


def _partition_into_cells(
    candidates: DataFrame, min_size: int, cell_size: int
) -> tuple[cells.Tree, DataFrame]:
    """Return a k-d tree and the candidates with their assigned ``cell``.

    Cells hold about ``cell_size`` candidates and at least ``min_size``. Starting from a single
    cell, oversized cells are split, each in its own task, until none remain or none can be split.
    """
    tree, assignments = 0, candidates.withColumn("cell", lit(0))
    leaf_size = max(min(SAMPLE_PER_CELL, cell_size), 2 * min_size)

    def split_cell(sample: pa.Table) -> pa.Table:
        subtree = cells.build_kd_tree(
            cells.profiles_to_matrix(sample["profile"]), min_size, leaf_size
        )
        return pa.table(
            {"cell": sample["cell"][:1], "subtree": [pickle.dumps(subtree)]}
        )

    def assign_cell(profiles: pa.Array) -> pa.Array:
        return pa.array(cells.assign_cells(tree, cells.profiles_to_matrix(profiles)))

    while True:
        oversized_cells = (
            assignments.groupBy("cell").count().where(col("count") > 2 * cell_size)
        )
        stride = (
            greatest(lit(cell_size), col("count") / MAX_SPLITS_PER_PASS) / leaf_size
        )
        strides = dict(oversized_cells.select("cell", ceil(stride)).collect())
        cell_stride = typed_literal(strides, "map<string, long>")[
            col("cell").cast("string")
        ]
        samples = assignments.where(pmod(xxhash64("city"), cell_stride) == 0).groupBy(
            "cell"
        )
        splits = (
            samples.applyInArrow(split_cell, "cell int, subtree binary").collect()
            if strides
            else []
        )
        new_tree = cells.attach_subtrees(
            tree, {cell: pickle.loads(subtree) for cell, subtree in splits}
        )
        if new_tree == tree:
            return tree, assignments
        tree = new_tree
        assignments = checkpoint(
            candidates.withColumn("cell", arrow_udf(assign_cell, "int")("profile"))
        )
