"""Helpers for Python tasks on executors: package distribution and shared filesystem access."""

import io
import re
import uuid
import zipfile
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path
from urllib.parse import quote
from weakref import WeakSet

import pyarrow as pa
from pyarrow import fs
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_schema

from townledger.llm.batches import CHUNK_BYTES
from townledger.sources.folders import Folder
from townledger.workspace import create_scratch_dir

Batches = Iterator[pa.RecordBatch]

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_SCHEME_AND_HOST = re.compile(r"[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?")
_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def map_batches(
    rows: DataFrame, task: Callable[[Batches], Batches], schema: pa.Schema | str
) -> DataFrame:
    """Apply ``task`` with ``mapInArrow``, even on executors without this package installed."""
    _prepare_session(rows.sparkSession)
    spark_schema = schema if isinstance(schema, str) else from_arrow_schema(schema)
    return rows.mapInArrow(partial(_run_and_release_memory, task), spark_schema)


def map_column(
    spark: SparkSession,
    column: Column,
    task: Callable[[pa.Array], pa.Array],
    data_type: str,
) -> Column:
    """Like ``map_batches``, but as an Arrow UDF on one column. Other columns stay in the JVM."""
    _prepare_session(spark)
    return arrow_udf(task, data_type)(column)


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve an absolute Hadoop-style path to an Arrow filesystem and a path within it."""
    if prefix := _SCHEME_AND_HOST.match(path):
        path = prefix[0].replace("s3a:", "s3:", 1) + quote(path[prefix.end() :])
    return fs.FileSystem.from_uri(path)


def _run_and_release_memory(
    task: Callable[[Batches], Batches], batches: Batches
) -> Batches:
    """Run a task, then release unused Arrow memory that the worker would retain across tasks."""
    yield from task(batches)
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _prepare_session(spark: SparkSession) -> None:
    """Ship the package, and cap the Arrow batch size in bytes unless a limit is already set.

    By default a batch holds 10,000 texts, and both the JVM and the Python worker keep copies.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, CHUNK_BYTES)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Ship the package to executors once, unless it was loaded from an archive they also receive."""
    if spark.sparkContext in _contexts_with_package or not _PACKAGE_DIR.is_dir():
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zip_file:
        for source in _PACKAGE_DIR.rglob("*.py"):
            zip_file.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    folder = Folder(spark, create_scratch_dir(spark))
    name = f"{uuid.uuid4().hex}.zip"
    folder.create_file(name, archive.getvalue())
    spark.sparkContext.addPyFile(folder.path(name))
    _contexts_with_package.add(spark.sparkContext)
