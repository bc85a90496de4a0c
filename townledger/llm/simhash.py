"""SimHash near-duplicate detection, with pigeonhole blocking to generate candidate pairs.

When split into ``blocks`` blocks, two fingerprints within Hamming distance ``d`` match on at least
``blocks - d`` of them (Manku et al., "Detecting Near-Duplicates for Web Crawling", 2007). Every
combination of that many blocks is a join key, so each near-duplicate pair shares at least one key.

Keys that share two blocks are co-located. A fingerprint is shuffled on the bits of those two
blocks, its ``route``, and the receiving task expands it into the individual keys.
"""

from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    isnotnull,
    map_from_arrays,
    pmod,
    struct,
    xxhash64,
)

from townledger.errors import InputError, check_count
from townledger.functions import typed_literal
from townledger.llm.batches import chunks
from townledger.llm.corpus import select_texts
from townledger.llm.tasks import Batches, map_batches
from townledger.operators.identity import connected_components
from townledger.operators.joins import salted_join, split_by_bloom_filter
from townledger.workspace import checkpoint, release_shuffles, written

BITS = 64
SEED = 42

# Fingerprints sharing a key are split into tiles of about this size and compared per tile pair.
TILE_SIZE = 1024
_SHINGLE_BATCH_SIZE = 1 << 15

# Fraction of rows sampled to detect hot routes and keys. Does not affect results.
_SAMPLE_FRACTION = 0.02


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash: the bits set in over half of the text's shingle hashes.

    The text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
    bit_counts = np.zeros(BITS, np.int64)
    n_shingles = len(words) - width + 1
    for _ in range(0, n_shingles, _SHINGLE_BATCH_SIZE):
        batch = np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, BITS)
            .sum(0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "little", signed=True
    )


def block_masks(max_distance: int, blocks: int) -> list[int]:
    """Return signed bit masks; fingerprints within ``max_distance`` match under at least one."""
    check_count("the distance", max_distance, at_least=0)
    if not max_distance < blocks <= BITS:
        raise InputError(f"the blocks must number from {max_distance + 1} to {BITS}")
    block_bits = [
        sum(1 << bit for bit in range(block, BITS, blocks)) for block in range(blocks)
    ]
    masks = [sum(subset) for subset in combinations(block_bits, blocks - max_distance)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, blocks: int = 7
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``n_rows`` for each document.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the
    smallest ``doc_id`` in the connected component. Null, empty and blank texts have fingerprint 0
    and are linked like any other. ``n_rows`` is the document's row count, including duplicates.
    Rows with a null id are dropped, and empty input produces empty output.

    ``blocks`` does not affect the result. At distance 4, seven blocks give 35 keys of 27 bits; for
    billions of documents, eight give 70 keys of 32 bits and therefore fewer random collisions.
    """
    check_count("the words in a shingle", shingle_words)
    fingerprints = map_batches(
        select_texts(docs),
        partial(_compute_fingerprints, shingle_words),
        "doc_id long, fingerprint long",
    )
    counts = written(
        fingerprints.groupBy("doc_id", "fingerprint").agg(count("*").alias("n_rows"))
    )
    linked = link_fingerprints(counts, max_distance, blocks)
    return linked.select("doc_id", "fingerprint", "component_id", "n_rows")


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, blocks: int
) -> DataFrame:
    """Add ``component_id`` to a materialized DataFrame of ``doc_id`` and ``fingerprint``."""
    routes = _masks_by_route(max_distance, blocks)
    nodes = written(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    edges = written(_build_edges(nodes, routes, max_distance))
    release_shuffles(fingerprints.sparkSession)
    roots = connected_components(edges).selectExpr("high AS node", "low")
    release_shuffles(fingerprints.sparkSession)
    # Force a sort-merge join: the ids look broadcastable on disk but are far larger as a hash table.
    components = nodes.join(roots.hint("merge"), "node", "left").select(
        "fingerprint", coalesce("low", "node").alias("component_id")
    )
    return salted_join(fingerprints, components, ["fingerprint"], ["doc_id"])


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep one full row for the smallest ``doc_id`` in each ``find_near_duplicates`` component."""
    is_duplicate = "doc_id != component_id OR n_rows > 1"
    duplicates = written(find_near_duplicates(docs, **options).where(is_duplicate))
    release_shuffles(docs.sparkSession)
    candidates, unique_docs = split_by_bloom_filter(
        docs.where(isnotnull("doc_id")), duplicates, "doc_id"
    )
    ids_to_drop = (
        duplicates.where("doc_id != component_id").select("doc_id").hint("merge")
    )
    deduplicated = candidates.join(ids_to_drop, "doc_id", "left_anti").dropDuplicates(
        ["doc_id"]
    )
    return unique_docs.unionByName(deduplicated)


def _compute_fingerprints(shingle_words: int, batches: Batches) -> Batches:
    for chunk in chunks(batches):
        texts = chunk["text"].cast(pa.large_binary()).to_pylist()
        fingerprints = pa.array(
            [fingerprint(text, shingle_words) for text in texts], pa.int64()
        )
        yield pa.record_batch({"doc_id": chunk["doc_id"], "fingerprint": fingerprints})


def _masks_by_route(max_distance: int, blocks: int) -> dict[int, list[int]]:
    """Group the ``block_masks`` by route mask: two of a mask's blocks, or its only block.

    Blocks are assigned round-robin to fewer groups than a mask has blocks, so every mask contains
    two from the same group. Only those pairs are needed: at distance 4 with seven blocks, nine
    pairs cover all 35 masks.
    """
    masks = block_masks(max_distance, blocks)
    block_bits = block_masks(blocks - 1, blocks)
    n_groups = blocks - max_distance - 1
    pairs = [
        a | b
        for i in range(n_groups)
        for a, b in combinations(block_bits[i::n_groups], 2)
    ]
    routes: dict[int, list[int]] = {}
    for mask in masks:
        route_mask = next((pair for pair in pairs if mask & pair == pair), mask)
        routes.setdefault(route_mask, []).append(mask)
    return routes


def _build_edges(
    nodes: DataFrame, routes: dict[int, list[int]], max_distance: int
) -> DataFrame:
    """Return distinct (``high``, ``low``) edges that connect all near-duplicate fingerprints."""
    verify = partial(_verify_candidates, max_distance)
    return map_batches(
        _build_tile_pairs(nodes, routes), verify, "high long, low long"
    ).distinct()


def _build_tile_pairs(nodes: DataFrame, routes: dict[int, list[int]]) -> DataFrame:
    """Return the ``members`` of each tile and tile pair within a key, dropping singleton keys."""
    tiles = written(_build_tiles(nodes, routes))
    left_tiles = tiles.where(col("count") > TILE_SIZE)
    right_tiles = left_tiles.selectExpr(
        "key", "tile AS other_tile", "members AS others"
    )
    tile_pairs = (
        salted_join(left_tiles, right_tiles, ["key"], ["tile"])
        .where("tile < other_tile")
        .select(concat("members", "others").alias("members"))
    )
    return tiles.select("members").union(tile_pairs)


def _build_tiles(nodes: DataFrame, routes: dict[int, list[int]]) -> DataFrame:
    """Collect the ``members`` of each ``tile`` for keys with a fingerprint ``count`` above one.

    A single task counts all keys of a route. A route with more rows than an average partition
    would overload that task, so its keys are shuffled individually and salted instead. There are
    always fewer hot routes than partitions, which bounds the size of their broadcast.
    """
    n_partitions = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    route_masks = typed_literal(list(routes), "array<long>")
    masks = map_from_arrays(
        route_masks, typed_literal(list(routes.values()), "array<array<long>>")
    )
    routed = nodes.withColumn("route_mask", explode(route_masks))
    route = _bucket_key("route_mask")

    def explode_keys(df: DataFrame) -> DataFrame:
        expanded = df.select("*", route.alias("route"))
        expanded = expanded.withColumn("mask", explode(masks[col("route_mask")]))
        return expanded.select(
            "node", "fingerprint", "route", _bucket_key("mask").alias("key")
        )

    def group_into_tiles(df: DataFrame) -> DataFrame:
        tile = pmod(F.hash("fingerprint"), ceil(col("count") / TILE_SIZE))
        members = collect_list(struct("node", "fingerprint")).alias("members")
        return (
            df.groupBy("key", "route", "count", tile.alias("tile"))
            .agg(members)
            .drop("route")
        )

    sample = routed.sample(_SAMPLE_FRACTION, seed=0)
    hot_threshold = sample.count() // n_partitions + 1
    route_counts = sample.groupBy(route.alias("hot_route")).count()
    hot_routes = broadcast(checkpoint(route_counts.where(col("count") > hot_threshold)))
    is_hot = route == col("hot_route")

    # Rows are exploded after this shuffle, so Spark must not coalesce partitions by shuffle size.
    regular = explode_keys(
        routed.join(hot_routes, is_hot, "left_anti").repartition(n_partitions, route)
    )
    regular = regular.withColumn(
        "count", count("*").over(Window.partitionBy("key", "route"))
    )

    skewed = explode_keys(routed.join(hot_routes, is_hot, "left_semi"))
    shared_keys = skewed.groupBy("key").count().where("count > 1")
    key_sample = explode_keys(sample.join(hot_routes, is_hot, "left_semi"))
    skewed = salted_join(skewed, shared_keys, ["key"], ["node"], census=key_sample)
    return group_into_tiles(regular.where("count > 1")).union(group_into_tiles(skewed))


def _bucket_key(mask_col: str) -> Column:
    """Hash the mask column together with the masked fingerprint bits."""
    return xxhash64(mask_col, col("fingerprint").bitwiseAND(col(mask_col)))


def _verify_candidates(max_distance: int, batches: Batches) -> Batches:
    """Link each member to the smallest node reachable within its list, in at most n - 1 edges."""
    for batch in batches:
        members = batch["members"].flatten()
        nodes = members.field("node").to_numpy()
        fingerprints = members.field("fingerprint").to_numpy().view(np.uint64)
        roots, start = nodes.copy(), 0
        for length in batch["members"].value_lengths().to_pylist():
            span = slice(start, start + length)
            adjacency = (
                np.bitwise_count(fingerprints[span, None] ^ fingerprints[span])
                <= max_distance
            )
            roots[span] = _find_component_roots(nodes[span], adjacency)
            start += length
        has_edge = roots != nodes
        yield pa.record_batch({"high": nodes[has_edge], "low": roots[has_edge]})


def _find_component_roots(nodes: np.ndarray, adjacency: np.ndarray) -> np.ndarray:
    roots = nodes.copy()
    unvisited = adjacency.sum(1) > 1
    while unvisited.any():
        component = frontier = adjacency[unvisited.argmax()]
        while frontier.any():
            frontier = adjacency[frontier].any(0) & ~component
            component = component | frontier
        roots[component] = nodes[component].min()
        unvisited &= ~component
    return roots
