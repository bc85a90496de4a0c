"""K-means clustering of cities into peer groups with similar profiles."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    broadcast,
    col,
    lit,
    sqrt,
    transform,
    zip_with,
)

from townledger.functions import array_from_exprs, typed_literal
from townledger.workspace import checkpoint, run_concurrently

# A single k-means run can converge to a poor local optimum, so the best of several is kept.
NUM_INITIALIZATIONS = 8
MAX_ITERATIONS = 100

# A run converges once no centroid moves by more than this: 0.02 percentage points of spending.
TOLERANCE = 2e-4

PROFILES_PER_TASK = 50_000


def cluster_profiles(profiles: DataFrame, k: int) -> DataFrame:
    """Return each city's 0-based ``cluster_id`` and ``distance`` from the cluster's mean profile.

    Only the ``k`` centroids and means are collected from the executors.
    """
    profiles = checkpoint(profiles)
    centroids = _fit_centroids(profiles, k)
    if not centroids:
        return profiles.selectExpr("city", "0 AS cluster_id", "0D AS distance")
    distances = transform(
        typed_literal(centroids, "array<array<double>>"), _distance_to
    )
    nearest_cluster = array_position("gaps", array_min("gaps")).cast("int") - 1
    assignments = profiles.withColumn("gaps", distances).withColumn(
        "cluster_id", nearest_cluster
    )
    # Rounding drops the last digits, which depend on the order in which tasks finish.
    mean = array_from_exprs(
        f"round(avg(profile[{axis}]), 12)" for axis in range(len(centroids[0]))
    )
    means = assignments.groupBy("cluster_id").agg(mean.alias("mean"))
    with_means = assignments.join(broadcast(means), "cluster_id", "left")
    return with_means.select(
        "city", "cluster_id", _distance_to(col("mean")).alias("distance")
    )


def _fit_centroids(profiles: DataFrame, k: int) -> list[list[float]]:
    """Return the lowest-cost run's sorted centroids; fewer than ``k`` if few profiles are distinct."""
    num_profiles = profiles.count()
    if num_profiles == 0:
        return []
    # Seeded initialization is reproducible only with deterministic partitioning and row order.
    points = checkpoint(
        profiles.repartition(num_profiles // PROFILES_PER_TASK + 1, "city")
        .sortWithinPartitions("city")
        .select(array_to_vector(col("profile")).alias("features"))
    )
    estimators = [
        KMeans(k=k, seed=n, maxIter=MAX_ITERATIONS, tol=TOLERANCE)
        for n in range(NUM_INITIALIZATIONS)
    ]
    models = run_concurrently(
        points.sparkSession, [partial(kmeans.fit, points) for kmeans in estimators]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())


def _distance_to(point: Column) -> Column:
    """Return the Euclidean distance from ``profile`` to a point."""
    squared_diffs = zip_with("profile", point, lambda x, y: (x - y) ** 2)
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
