"""Tests for nearest-neighbour search and clustering against brute-force, non-Spark references."""

import numpy as np
import pandas as pd
import pytest

from tests.compare import assert_same_rows, fetch_rows
from townledger.models.clusters import cluster_profiles
from townledger.models.neighbours import find_nearest_peers
from townledger.operators.ordering import create_local_df
from townledger.plans import peers

DATA_DIR_FIXTURES = ["odd_dir", "sample_dir", "large_dir"]


def compute_reference_profiles(data_dir: str) -> pd.DataFrame:
    spending_rows = fetch_rows(
        """SELECT city, category, greatest(sum(amount), 0)::DOUBLE
           FROM total_fund
           WHERE categ = 'EXP' AND rep_period = DATE '2023-12-01'
             AND city IS NOT NULL AND category IS NOT NULL
           GROUP BY ALL""",
        data_dir,
    )
    spending_pdf = (
        pd.DataFrame(spending_rows).pivot(index=0, columns=1, values=2).fillna(0)
    )
    return spending_pdf.div(spending_pdf.sum(axis=1), axis=0).dropna()


def make_profiles_df(spark, profiles: pd.DataFrame):
    rows = list(zip(profiles.index, profiles.to_numpy().tolist()))
    return create_local_df(spark, rows, "city string, profile array<double>")


def pairwise_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points[:, None] - other_points[None], axis=2)


def assert_five_nearest_neighbours(result_df, profiles: pd.DataFrame) -> None:
    points = profiles.to_numpy()
    distance_matrix = pd.DataFrame(
        pairwise_distances(points, points), profiles.index, profiles.index
    )
    peers_by_city = result_df.toPandas().sort_values("peer_rank").groupby("city")
    assert set(peers_by_city.groups) == set(profiles.index)
    for city, peers_pdf in peers_by_city:
        distances = distance_matrix[city].drop(city)
        assert peers_pdf.peer.is_unique and list(peers_pdf.peer_rank) == list(
            range(1, len(peers_pdf) + 1)
        )
        assert list(peers_pdf.distance) == pytest.approx(
            list(distances[peers_pdf.peer])
        )
        assert list(peers_pdf.distance) == pytest.approx(sorted(distances)[:5])


def compute_best_kmeans_inertia(points: np.ndarray) -> float:
    """Return the lowest inertia from ten randomly initialised runs of Lloyd's algorithm."""
    rng, inertias = np.random.default_rng(0), []
    for _ in range(10):
        centroids = rng.choice(points, 5, replace=False)
        for _ in range(200):
            assignments = pairwise_distances(points, centroids).argmin(axis=1)
            centroids = np.array(
                [points[assignments == n].mean(axis=0) for n in np.unique(assignments)]
            )
        inertias.append((pairwise_distances(points, centroids).min(axis=1) ** 2).sum())
    return min(inertias)


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_similar_cities_match_brute_force_nearest_neighbours(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_five_nearest_neighbours(
        peers.similar_cities(spark, data_dir), compute_reference_profiles(data_dir)
    )


def test_neighbour_search_is_exact_with_many_cells_and_duplicate_profiles(
    spark, as_if_large
):
    rng = np.random.default_rng(0)
    points = np.vstack([rng.dirichlet([0.6] * 4, 400), [[0.25] * 4] * 200, np.eye(4)])
    profiles = pd.DataFrame(points, [f"city {n}" for n in range(len(points))])
    assert_five_nearest_neighbours(
        find_nearest_peers(make_profiles_df(spark, profiles), 5, cell_size=16), profiles
    )


def test_neighbour_search_returns_all_other_cities_when_fewer_than_k(spark):
    profiles = pd.DataFrame([[1.0, 0.0], [1.0, 0.0], [0.5, 0.5]], list("ABC"))
    assert_five_nearest_neighbours(
        find_nearest_peers(make_profiles_df(spark, profiles), 5), profiles
    )
    assert find_nearest_peers(make_profiles_df(spark, profiles[:1]), 5).isEmpty()


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_clustering_converges_with_low_inertia(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    profiles = compute_reference_profiles(data_dir)
    result_pdf = (
        peers.spending_profile_clusters(spark, data_dir).toPandas().set_index("city")
    )
    assert sorted(result_pdf.index) == sorted(profiles.index)
    assert set(result_pdf.cluster_id) <= set(range(5))

    result_pdf = result_pdf.loc[profiles.index]
    points = profiles.to_numpy()
    clusters = profiles.groupby(result_pdf.cluster_id)
    centroid_distances = np.linalg.norm(profiles - clusters.transform("mean"), axis=1)
    assert list(result_pdf.distance) == pytest.approx(
        list(centroid_distances), abs=1e-9
    )
    assert (
        centroid_distances
        <= pairwise_distances(points, clusters.mean().to_numpy()).min(axis=1) + 0.001
    ).all()
    assert (centroid_distances**2).sum() <= 1.25 * compute_best_kmeans_inertia(
        points
    ) + 1e-12


def test_clustering_is_independent_of_row_order_and_partitioning(spark, large_dir):
    profiles = compute_reference_profiles(large_dir)
    shuffled_df = make_profiles_df(spark, profiles[::-1]).repartition(3)
    assert_same_rows(
        cluster_profiles(shuffled_df, 5),
        cluster_profiles(make_profiles_df(spark, profiles), 5),
    )


def test_fewer_distinct_profiles_than_clusters(spark):
    profiles = pd.DataFrame([[1.0, 0.0], [1.0, 0.0], [0.5, 0.5]], list("ABC"))
    clusters_df = cluster_profiles(make_profiles_df(spark, profiles), 5)
    assert_same_rows(clusters_df, [("A", 1, 0.0), ("B", 1, 0.0), ("C", 0, 0.0)])
