"""Jobs that find comparable peer cities based on their spending profiles."""

from pyspark.sql import DataFrame, SparkSession

from townledger.categories import EXPENSE
from townledger.defaults import LAST_FULL_YEAR
from townledger.errors import check_count
from townledger.models.clusters import cluster_profiles
from townledger.models.neighbours import find_nearest_peers
from townledger.models.profiles import spending_profiles
from townledger.sources.inputs import COARSE_TAXONOMY, InputReader


def similar_cities(
    spark: SparkSession, data_dir: str, year: int = LAST_FULL_YEAR, peers: int = 5
) -> DataFrame:
    """Return each city's nearest peers with the Euclidean distance between spending shares."""
    check_count("peers", peers)
    return find_nearest_peers(_load_profiles(spark, data_dir, year), peers)


def spending_profile_clusters(
    spark: SparkSession, data_dir: str, year: int = LAST_FULL_YEAR, clusters: int = 5
) -> DataFrame:
    """Cluster cities by spending profile and return each city's distance to its centroid."""
    check_count("clusters", clusters, at_least=2)
    return cluster_profiles(_load_profiles(spark, data_dir, year), clusters)


def _load_profiles(spark: SparkSession, data_dir: str, year: int) -> DataFrame:
    return spending_profiles(
        *InputReader(spark, data_dir).ledger_with(COARSE_TAXONOMY, categs=[EXPENSE]),
        year
    )
