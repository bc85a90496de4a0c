"""Hash bucketing to group large numbers of small records, such as a corpus's shingles, by key.

With one row per record, sorting and shuffling would cost far more than the processing itself.
Instead, a task packs the records of each *bucket* of keys into a single row, and Spark assigns each
bucket its own partition. The bucket count scales with the data, which bounds per-task memory.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from townledger.llm.batches import pack_arrays, permute_hashes, unpack_arrays
from townledger.llm.tasks import Batches, map_batches

# The ``kind`` column distinguishes record types that share a shuffle.
PACKED_SCHEMA = pa.schema(
    {"bucket": pa.int32(), "kind": pa.int8(), "records": pa.binary()}
)
INT64_MAX = np.iinfo(np.int64).max

_BUCKET_RECORDS = 1 << 20


def estimate_bucket_count(records: float) -> int:
    """Return the number of buckets needed for an approximate record count."""
    return int(records // _BUCKET_RECORDS) + 1


def assign_buckets(keys: np.ndarray, count: int) -> np.ndarray:
    """Hash each 64-bit key into one of ``count`` buckets."""
    return (permute_hashes(keys.view(np.uint64), 0) >> 32) * count >> 32


def columns_to_records(dtype: np.dtype, *columns: np.ndarray | int) -> np.ndarray:
    """Combine columns into a structured array. Any column but the first may be a scalar."""
    records = np.empty(len(columns[0]), dtype)
    for name, column in zip(dtype.names, columns, strict=True):
        records[name] = column
    return records


def packed(
    records: np.ndarray, bucket_ids: np.ndarray, kind: int = 0
) -> pa.RecordBatch:
    """Pack records into one ``PACKED_SCHEMA`` row per non-empty bucket."""
    bucket_ids = bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0)))
    order = bucket_ids.argsort(kind="stable")
    sorted_ids = bucket_ids.take(order).astype(np.int32)
    starts = np.flatnonzero(np.diff(sorted_ids, prepend=-1))
    payloads = pack_arrays(records.take(order), np.append(starts, len(records)))
    return pa.record_batch(
        [sorted_ids[starts], np.full(len(starts), kind, np.int8), payloads],
        PACKED_SCHEMA,
    )


def unpacked(rows: pa.Table, dtype: np.dtype, kind: int = 0) -> np.ndarray:
    """Unpack all records of the given ``kind`` from ``PACKED_SCHEMA`` rows."""
    chunks = rows["records"].filter(pc.equal(rows["kind"], kind)).chunks
    buffers = [unpack_arrays(chunk, np.uint8)[0] for chunk in chunks if len(chunk)]
    return np.concatenate([np.empty(0, np.uint8), *buffers]).view(dtype)


def map_buckets(
    rows: DataFrame,
    count: int,
    task: Callable[[pa.Table], Batches],
    schema: pa.Schema = PACKED_SCHEMA,
) -> DataFrame:
    """Repartition by ``bucket`` into ``count`` partitions and run ``task`` on each non-empty one."""
    return map_batches(
        rows.repartitionById(count, "bucket"), partial(_run_bucket_task, task), schema
    )


def factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique keys and each input key's index into them."""
    encoded = pa.array(np.ascontiguousarray(keys)).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.intp)


def min_by_group(group_ids: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    """Return the minimum value in each of ``count`` groups."""
    min_values = np.full(count, INT64_MAX)
    np.minimum.at(min_values, group_ids, values)
    return min_values


def _run_bucket_task(task: Callable[[pa.Table], Batches], batches: Batches) -> Batches:
    if partition_batches := list(batches):
        yield from task(pa.Table.from_batches(partition_batches))
