"""Utilities for storing intermediate results and running Spark actions concurrently."""

import gc
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from townledger.errors import InputError
from townledger.sources.folders import Folder

T = TypeVar("T")

# During a sort, rows take about 30 times as much space as they do in Parquet files.
SMALL_SCAN_BYTES = 16 << 20
_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which outlives any executor.

    Only a session that runs on a single machine may leave it unset; it gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise InputError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="townledger-"))
    return configured_dir or sc.getCheckpointDir()


def generate_shared_path(spark: SparkSession) -> str:
    """Generate a unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/townledger-{uuid.uuid4().hex}"


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a directory at a unique shared path and schedule its deletion on application exit."""
    path = generate_shared_path(spark)
    Folder(spark, path).remove_at_exit()
    return path


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory, truncating its lineage."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def written(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet so that downstream joins use its actual size.

    Like ``checkpoint``, this truncates lineage, but a checkpoint inherits its plan's size estimate.
    In iterative joins, the estimate's digit count grows exponentially until query planning hangs.
    """
    path = f"{create_scratch_dir(rows.sparkSession)}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def release_shuffles(spark: SparkSession) -> None:
    """Trigger garbage collection so executors can delete the shuffle files of persisted results.

    Spark removes shuffle files only after a driver JVM GC, which runs just every 30 minutes on an
    idle driver. Python GC runs first because uncollected Python objects keep JVM objects alive.
    """
    gc.collect()
    spark._jvm.System.gc()


@contextmanager
def small_scans(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit each task's file input to ``SMALL_SCAN_BYTES`` or a single row group.

    This bounds memory use for tasks that sort their entire input. The setting is session-wide,
    so wrap the ``run_concurrently`` call rather than its individual actions.
    """
    if spark._jconf.filesMaxPartitionBytes() <= SMALL_SCAN_BYTES:
        yield
        return
    original_max_bytes = spark.conf.get(_MAX_PARTITION_BYTES_KEY)
    spark.conf.set(_MAX_PARTITION_BYTES_KEY, SMALL_SCAN_BYTES)
    try:
        yield
    finally:
        spark.conf.set(_MAX_PARTITION_BYTES_KEY, original_max_bytes)


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent actions concurrently, wait for all and return results in input order."""
    if len(actions) <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
