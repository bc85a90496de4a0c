"""Pack token ids into Arrow files of fixed-length sequences that a training loop can memory-map.

A folder contains the files and a Parquet ``manifest`` table that lists them. Each file is an Arrow
record-batch stream with an IPC file footer, which allows random access. Each row contains:

``input_ids``       a fixed-size list of token ids; documents can span sequences
``attention_mask``  a fixed-size list that is false for padding, found only at the end of a file
``doc_ids``         the documents that end in this sequence
``doc_ends``        the exclusive end offset of each of those documents within the sequence

Each task attempt writes to unique file names. The manifest is written last and lists only files
from successful attempts, so executor loss cannot add partial or duplicate data to it.
"""

import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id, xxhash64

from townledger.errors import InputError, check_count
from townledger.llm.batches import chunks
from townledger.llm.corpus import select_texts
from townledger.llm.subwords import encoder_for, resolve_tokenizer_path
from townledger.llm.tasks import Batches, resolve_filesystem, map_batches
from townledger.operators.ordering import with_exclusive_prefix_sum
from townledger.sources.folders import Folder
from townledger.workspace import written

MANIFEST = "manifest"
PADDING_ID = 0


@dataclass(frozen=True)
class Layout:
    """Tokens per sequence, sequences per batch, and the token count at which a file rolls over."""

    sequence_length: int = 2048
    batch_sequences: int = 256
    file_tokens: int = 1 << 28

    def __post_init__(self):
        for name, value in vars(self).items():
            check_count(name, value)


class _Run(NamedTuple):
    """A contiguous run of token ids, with the documents that end in it and their end offsets."""

    ids: np.ndarray
    doc_ids: np.ndarray
    ends: np.ndarray

    def followed_by(self, other: "_Run") -> "_Run":
        shifted = other._replace(ends=other.ends + len(self.ids))
        return _Run(*map(np.concatenate, zip(self, shifted)))

    def split(self, length: int) -> tuple["_Run", "_Run"]:
        n_docs = np.searchsorted(self.ends, length, side="right")
        head = _Run(self.ids[:length], self.doc_ids[:n_docs], self.ends[:n_docs])
        return head, _Run(
            self.ids[length:], self.doc_ids[n_docs:], self.ends[n_docs:] - length
        )


def write_token_files(
    docs: DataFrame,
    folder: str,
    end_id: int,
    tokenizer: str | None = None,
    layout: Layout = Layout(),
    order: Sequence[str] = (),
) -> DataFrame:
    """Write each text's token ids followed by the EOS token ``end_id``, and return the manifest.

    The manifest lists each ``file`` with its ``n_docs``, ``n_tokens`` and ``start``, its global
    token offset. Texts are sorted by the ``order`` columns (such as the position in a data
    mixture), nulls first, and then by ``doc_id``.

    A null or empty text produces only the EOS token. Duplicate rows are all written, as source
    mixing requires. Rows with a null id are dropped, and empty input produces no token files.
    ``folder`` must be an absolute path or URI accessible to both Spark and Arrow, and must not
    already contain a manifest.
    """
    spark = docs.sparkSession
    tokenizer = resolve_tokenizer_path(tokenizer)
    if not 0 <= end_id <= np.iinfo(encoder_for(tokenizer).dtype).max:
        raise InputError(f"the end id {end_id} does not fit the ids of {tokenizer}")
    if Folder(spark, folder).exists(MANIFEST):
        raise InputError(f"{folder} already holds token files")
    sort_keys = {f"key_{i}": docs[name] for i, name in enumerate(order)}
    # The partition id is a tiebreaker that lets the sort split up heavily duplicated rows.
    extra_columns = sort_keys | {"origin": spark_partition_id()}
    texts = select_texts(
        docs, *(column.alias(name) for name, column in extra_columns.items())
    )
    ordered = texts.orderBy(*sort_keys, "doc_id", xxhash64("text"), "origin").drop(
        *extra_columns
    )
    files = map_batches(
        ordered,
        partial(_write_partition, folder, tokenizer, end_id, layout),
        "file string, n_docs long, n_tokens long",
    )
    manifest = with_exclusive_prefix_sum(
        written(files), "n_tokens", "start", order=["file"]
    )
    manifest.write.parquet(f"{folder}/{MANIFEST}")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's token file manifest. Sorting by file name gives the order of the data."""
    return spark.read.parquet(f"{folder}/{MANIFEST}")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``doc_id``, ``start``, ``n_tokens`` and ``ids`` of each stored document.

    ``start`` is the document's global token offset. ``ids`` holds little-endian unsigned 32-bit
    integers, including the EOS token.
    """
    n_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    files = (
        read_manifest(spark, folder)
        .select("file", "start")
        .repartitionByRange(n_tasks, "file")
    )
    return map_batches(
        files,
        partial(_read_files, folder),
        "doc_id long, start long, n_tokens long, ids binary",
    )


class TokenFile:
    """Random access to one file's sequences. Local files are memory-mapped for zero-copy reads."""

    def __init__(self, path: str):
        filesystem, fs_path = resolve_filesystem(path)
        is_local = isinstance(filesystem, fs.LocalFileSystem)
        self._source = (
            pa.memory_map(fs_path) if is_local else filesystem.open_input_file(fs_path)
        )
        self._reader = pa.ipc.open_file(self._source)
        self._batch_sequences = int(self._reader.schema.metadata[b"batch_sequences"])

    def __enter__(self) -> "TokenFile":
        return self

    def __exit__(self, *_) -> None:
        self._source.close()

    def __len__(self) -> int:
        last_index = self._reader.num_record_batches - 1
        return last_index * self._batch_sequences + len(
            self._reader.get_batch(last_index)
        )

    def __getitem__(self, number: int) -> tuple[pa.Array, pa.BooleanArray]:
        """Return the token ids and attention mask of a sequence."""
        batch_index, row = divmod(number, self._batch_sequences)
        if not 0 <= batch_index < self._reader.num_record_batches:
            raise IndexError(number)
        batch = self._reader.get_batch(batch_index)
        return batch["input_ids"][row].values, batch["attention_mask"][row].values

    def documents(self) -> Iterator[_Run]:
        """Yield a run of complete documents for each batch in which at least one document ends."""
        pending: list[np.ndarray] = []
        for batch in map(
            self._reader.get_batch, range(self._reader.num_record_batches)
        ):
            ids = batch["input_ids"].flatten().to_numpy()
            doc_ends = batch["doc_ends"]
            rows = doc_ends.value_parent_indices().to_numpy()
            ends = (
                rows * batch["input_ids"].type.list_size + doc_ends.flatten().to_numpy()
            )
            if len(ends):
                run_ids = np.concatenate([*pending, ids[: ends[-1]]])
                doc_ids = batch["doc_ids"].flatten().to_numpy()
                yield _Run(run_ids, doc_ids, ends + len(run_ids) - ends[-1])
                pending, ids = [], ids[ends[-1] :]
            pending.append(ids)


def _write_partition(
    folder: str, tokenizer: str, end_id: int, layout: Layout, batches: Batches
) -> Batches:
    def encode_chunk(chunk: pa.RecordBatch) -> _Run:
        ids, offsets = encoder_for(tokenizer).encode(chunk["text"])
        ends = offsets[1:] + np.arange(1, len(offsets))
        return _Run(
            np.insert(ids, offsets[1:], end_id), chunk["doc_id"].to_numpy(), ends
        )

    runs = map(encode_chunk, chunks(batches))
    for number, first in zip(count(), runs):
        name = f"part-{TaskContext.get().partitionId():08d}-{number:05d}-{uuid.uuid4().hex}.arrow"
        n_docs, n_tokens = _write_file(
            folder, name, chain([first], runs), first.ids.dtype, layout
        )
        yield pa.record_batch(
            {"file": [name], "n_docs": [n_docs], "n_tokens": [n_tokens]}
        )


def _write_file(
    folder: str, name: str, runs: Iterable[_Run], dtype: np.dtype, layout: Layout
) -> tuple[int, int]:
    """Write runs until the file is full, and return its document and token counts."""
    filesystem, fs_path = resolve_filesystem(folder)
    filesystem.create_dir(fs_path)
    schema = _build_schema(dtype, layout)
    tokens_per_batch = layout.sequence_length * layout.batch_sequences
    pending, n_docs, n_tokens = None, 0, 0
    with filesystem.open_output_stream(f"{fs_path}/{name}") as sink, pa.ipc.new_file(
        sink, schema
    ) as writer:
        for run in runs:
            pending = run if pending is None else pending.followed_by(run)
            while len(pending.ids) >= tokens_per_batch:
                batch_run, pending = pending.split(tokens_per_batch)
                writer.write_batch(
                    _build_sequence_batch(batch_run, schema, layout.sequence_length)
                )
            n_docs, n_tokens = n_docs + len(run.doc_ids), n_tokens + len(run.ids)
            if n_tokens >= layout.file_tokens:
                break
        if len(pending.ids):
            writer.write_batch(
                _build_sequence_batch(pending, schema, layout.sequence_length)
            )
    return n_docs, n_tokens


def _build_schema(dtype: np.dtype, layout: Layout) -> pa.Schema:
    fields = {
        "input_ids": pa.list_(pa.from_numpy_dtype(dtype), layout.sequence_length),
        "attention_mask": pa.list_(pa.bool_(), layout.sequence_length),
        "doc_ids": pa.list_(pa.int64()),
        "doc_ends": pa.list_(pa.int32()),
    }
    return pa.schema(fields, {"batch_sequences": str(layout.batch_sequences)})


def _build_sequence_batch(run: _Run, schema: pa.Schema, length: int) -> pa.RecordBatch:
    ids = np.pad(run.ids, (0, -len(run.ids) % length), constant_values=PADDING_ID)
    mask = np.arange(len(ids)) < len(run.ids)
    rows, positions = np.divmod(run.ends - 1, length)
    offsets = np.searchsorted(rows, np.arange(len(ids) // length + 1)).astype(np.int32)
    columns = [
        pa.FixedSizeListArray.from_arrays(pa.array(ids), length),
        pa.FixedSizeListArray.from_arrays(pa.array(mask), length),
        pa.ListArray.from_arrays(offsets, run.doc_ids),
        pa.ListArray.from_arrays(offsets, (positions + 1).astype(np.int32)),
    ]
    return pa.record_batch(columns, schema=schema)


def _read_files(folder: str, batches: Batches) -> Batches:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        start = entry["start"]
        with TokenFile(f"{folder}/{entry['file']}") as file:
            for ids, doc_ids, ends in file.documents():
                lengths = np.diff(ends, prepend=0)
                packed = [
                    part.tobytes() for part in np.split(ids.astype("<u4"), ends[:-1])
                ]
                columns = [
                    doc_ids,
                    start + ends - lengths,
                    lengths,
                    pa.array(packed, pa.binary()),
                ]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])
                start += len(ids)
