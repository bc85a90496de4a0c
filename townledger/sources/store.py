"""Publish tables with atomic commits.

Spark's overwrite mode deletes before it writes, so a failure in between loses the table. Here
every write goes to a new subdirectory, and a small numbered JSON commit file then lists the
subdirectories that make up each table::

    <root>/_commits/0000000007.json
    <root>/_data/budget_mart-<id>/part-*.parquet
    <root>/_data/incomes-<id>/month=2024-09-01/part-*.parquet
    <root>/budget_mart.parquet/part-*.parquet

The last path is an exported copy of the latest version, for readers that do not use the commit
log. Old versions are retained so in-flight reads can finish. Each root directory supports a single
writer at a time.
"""

import json
import logging
import posixpath
import re
import threading
import uuid
from collections.abc import Collection, Mapping, Sequence
from itertools import count
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, trunc, xxhash64
from pyspark.sql.types import StructType

from townledger.errors import CommitConflict, InputError
from townledger.sources import csv_files
from townledger.sources.folders import Folder
from townledger.sources.retention import RetentionPolicy
from townledger.workspace import generate_shared_path

log = logging.getLogger(__name__)

# Partition values to select, such as month start dates as ISO strings; None selects all.
PartitionFilter = Collection[str] | None

_COMMITS_DIR = "_commits"
_PINNED_DIR = "_pinned"
_DATA_DIR = "_data"
_COPIED_FROM = "_copied_from"
_PARTITION_PATTERN = re.compile(r"/(?:month|bucket)=(.*)")
_READ_OPTIONS = {"parquet": {}, "csv": csv_files.READ_BACK_OPTIONS}
_WRITE_OPTIONS = {"parquet": {}, "csv": csv_files.WRITE_OPTIONS}


class Layout(NamedTuple):
    """A table's partitioning scheme. Partitions can be read and overwritten independently."""

    name: str
    part: Column

    @classmethod
    def by_month(cls, column: str = "rep_period") -> "Layout":
        """Partition by the month of a date column."""
        return cls("month", trunc(column, "month"))

    @classmethod
    def by_hash(cls, column: str, num_buckets: int) -> "Layout":
        """Hash-partition by a column into a fixed number of buckets."""
        return cls("bucket", pmod(xxhash64(column), lit(num_buckets)))

    def parts_of(self, rows: DataFrame) -> list[str]:
        """Return the sorted, distinct partition values of the rows."""
        partitions_df = rows.select(self.part.alias("part")).distinct()
        return sorted(
            partition
            for (partition,) in partitions_df.selectExpr(
                "CAST(part AS STRING)"
            ).collect()
        )


def get_month_partitions(rows: DataFrame) -> list[str]:
    """Return the distinct ``rep_period`` months as ``Store`` partition values."""
    return Layout.by_month().parts_of(rows)


class Store:
    """The tables in an output directory, as of the latest commit when the store was opened.

    If ``root`` is omitted, a new directory under the cluster's shared directory is used. If
    ``keep_commits`` is set, files written by this instance are deleted once none of the last
    ``keep_commits`` commits reference them.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        keep_commits: int | None = None,
    ):
        self.spark = spark
        self.root = Folder(spark, root or generate_shared_path(spark))
        self._has_readers = bool(root)
        self._retention = (
            None if keep_commits is None else RetentionPolicy(self.root, keep_commits)
        )
        self._lock = threading.Lock()
        self._state = {"number": 0, "tables": {}}
        commit_files = [
            name for name in self.root.names(_COMMITS_DIR) if name.endswith(".json")
        ]
        if commit_files:
            self._state = json.loads(
                self.root.read_text(f"{_COMMITS_DIR}/{commit_files[-1]}")
            )

    def __contains__(self, table: str) -> bool:
        return table in self._state["tables"]

    @property
    def tables(self) -> list[str]:
        """The names of the committed tables."""
        return sorted(self._state["tables"])

    @property
    def commit_number(self) -> int:
        """The latest commit number, or 0 if there are no commits."""
        return self._state["number"]

    def note(self, table: str) -> Any:
        """Return the metadata from a table's latest commit, such as its lineage."""
        return self._entry(table).get("note") if table in self else None

    def has_files(self, table: str) -> bool:
        """Return whether a table has data files; a table that is only declared has none."""
        return table in self and bool(self._entry(table)["folders"])

    def paths(self, table: str) -> list[str]:
        """Return a table's data directories, for readers other than Spark."""
        return [self.root.path(folder) for folder in self._entry(table)["folders"]]

    def read(self, table: str, partitions: PartitionFilter = None) -> DataFrame:
        """Read a snapshot of a table or selected partitions, unaffected by later commits."""
        entry = self._entry(table)
        return self._load(
            entry,
            [
                folder
                for folder in entry["folders"]
                if _matches_partitions(folder, partitions)
            ],
        )

    def publish(
        self,
        table: str,
        rows: DataFrame,
        file_format: str = "parquet",
        note: Any = None,
    ) -> DataFrame:
        """Overwrite a table and read it back. Also ``export`` it if ``root`` was specified."""
        transaction = Transaction(self)
        transaction.replace(table, rows, file_format)
        transaction.commit(note)
        if self._has_readers:
            self.export(table)
        return self.read(table)

    def export(self, table: str) -> DataFrame:
        """Refresh the exported copy at ``<root>/<table>.<format>`` and read it back.

        The new copy is staged and the old one is moved to a ``superseded`` directory, so the path
        never mixes versions. The path is missing between the two moves; a rerun recovers from a
        failure at that point.
        """
        entry = self._entry(table)
        export_dir = f"{table}.{entry['format']}"
        source_folders_json = json.dumps(entry["folders"])
        export_exists = self.root.exists(export_dir)
        marker_file = f"{export_dir}/{_COPIED_FROM}"
        if export_exists and not self.root.exists(marker_file):
            raise InputError(
                f"{self.root.path(export_dir)} was not published here; use another folder"
            )
        if not export_exists or self.root.read_text(marker_file) != source_folders_json:
            staging_dir = self._write(table, self.read(table), entry["format"])
            self.root.create_file(
                f"{staging_dir}/{_COPIED_FROM}", source_folders_json.encode()
            )
            if export_exists:
                self.root.move(export_dir, _generate_data_path(table))
            self.root.move(staging_dir, export_dir)
        return self._load(entry, [export_dir])

    def declare(self, table: str, schema: StructType | str) -> None:
        """Create an empty table if it does not exist."""
        if table not in self:
            schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
            self._commit({table: _build_table_entry(schema, [])})

    def pin(self, key: str, value: Any) -> None:
        """Persist a JSON value that must match across runs; raise ``InputError`` if it changed."""
        pin_file = f"{_PINNED_DIR}/{key.replace(' ', '_')}.json"
        value_json = json.dumps(value)
        if not self.root.exists(pin_file):
            self.root.create_file(pin_file, value_json.encode())
        if self.root.read_text(pin_file) != value_json:
            raise InputError(
                f"{self.root} was begun with another {key}; use a new folder"
            )

    def compact(self, table: str, fan_in: int = 8) -> None:
        """Merge a table's appended directories whenever a compaction level has ``fan_in`` of them.

        After n appends, both the directory count and the write amplification are O(log n).
        """
        for level in count():
            entry = self._entry(table)
            appended_folders = [
                folder
                for folder in entry["folders"]
                if not _PARTITION_PATTERN.search(folder)
            ]
            level_folders = [
                folder for folder in appended_folders if folder.count("+") == level
            ]
            if len(level_folders) < fan_in:
                return
            df = self._load(entry, level_folders).hint("rebalance")
            compacted_folder = self._write(table + "+" * (level + 1), df)
            folders = [
                *(folder for folder in entry["folders"] if folder not in level_folders),
                compacted_folder,
            ]
            self._commit({table: entry | {"folders": folders}}, made=[compacted_folder])

    def superseded(self) -> list[str]:
        """List the directories that no table references. Call only while no job is writing."""
        referenced_folders = {
            folder
            for entry in self._state["tables"].values()
            for folder in entry["folders"]
        }
        parent_folders = {posixpath.dirname(folder) for folder in referenced_folders}
        candidates = []
        for folder in (f"{_DATA_DIR}/{name}" for name in self.root.names(_DATA_DIR)):
            candidates += self._parts(folder) if folder in parent_folders else [folder]
        return [
            self.root.path(folder)
            for folder in candidates
            if folder not in referenced_folders
        ]

    def _parts(self, folder: str) -> list[str]:
        return [f"{folder}/{name}" for name in self.root.names(folder) if "=" in name]

    def _entry(self, table: str) -> dict[str, Any]:
        if table not in self:
            raise InputError(f"{self.root} has no table {table}")
        return self._state["tables"][table]

    def _load(self, entry: Mapping[str, Any], folders: Sequence[str]) -> DataFrame:
        paths = list(map(self.root.path, folders))
        schema = StructType.fromJson(entry["schema"])
        options = _READ_OPTIONS[entry["format"]]
        return self.spark.read.load(paths, entry["format"], schema, **options)

    def _write(
        self,
        name: str,
        rows: DataFrame,
        file_format: str = "parquet",
        by: str | None = None,
    ) -> str:
        folder = _generate_data_path(name)
        options = _WRITE_OPTIONS[file_format]
        rows.write.save(self.root.path(folder), file_format, partitionBy=by, **options)
        return folder

    def _commit(self, entries: dict[str, Any], made: Sequence[str] = ()) -> None:
        with self._lock:
            commit_number = self.commit_number + 1
            state = {"number": commit_number, "tables": self._state["tables"] | entries}
            commit_file = f"{_COMMITS_DIR}/{commit_number:010d}.json"
            if not self.root.create_file(commit_file, json.dumps(state).encode()):
                raise CommitConflict(
                    f"another job wrote to {self.root}; run this one again"
                )
            self._state = state
            if self._retention:
                referenced_folders = [
                    folder
                    for entry in state["tables"].values()
                    for folder in entry["folders"]
                ]
                referenced_paths = [
                    commit_file,
                    *referenced_folders,
                    *map(posixpath.dirname, referenced_folders),
                ]
                self._retention.after_commit([commit_file, *made], referenced_paths)
        log.info("%s: commit %d wrote %s", self.root, commit_number, ", ".join(entries))


class Transaction:
    """Staged writes to a store, one per table, that become visible atomically on ``commit``."""

    def __init__(self, store: Store):
        self.store = store
        self._entries: dict[str, dict[str, Any]] = {}
        self._written: dict[str, list[str]] = {}
        self._made: list[str] = []

    def replace(
        self, table: str, rows: DataFrame, file_format: str = "parquet"
    ) -> None:
        """Overwrite the entire table with the rows."""
        folder = self._write(table, rows, file_format)
        self._record(table, rows.schema, [folder], [], file_format)

    def append(self, table: str, rows: DataFrame) -> None:
        """Append the rows to the table."""
        self._record(
            table, rows.schema, [self._write(table, rows)], self._present(table)
        )

    def replace_parts(
        self,
        table: str,
        rows: DataFrame,
        partitions: PartitionFilter = None,
        layout: Layout | None = None,
        rebalance: bool = True,
    ) -> None:
        """Overwrite the given partitions of a table. The default layout is by ``rep_period`` month.

        Rebalancing writes one file per small partition and splits large ones across tasks. Without
        it there is no shuffle, and each task writes one file per partition it has rows for.
        """
        partition_column, partition_expr = layout or Layout.by_month()
        partitioned_df = rows.withColumn(partition_column, partition_expr)
        folder = self._write(
            table,
            (
                partitioned_df.hint("rebalance", partition_column)
                if rebalance
                else partitioned_df
            ),
            by=partition_column,
        )
        written_folders = self._parts(folder)
        if not all(
            _matches_partitions(folder, partitions) for folder in written_folders
        ):
            raise ValueError(
                f"rows for {table} lie outside the {partition_column}s that they replace"
            )
        retained_folders = [
            folder
            for folder in self._present(table)
            if not _matches_partitions(folder, partitions)
        ]
        self._record(table, rows.schema, written_folders, retained_folders)

    def route(
        self,
        rows: DataFrame,
        columns_by_table: Mapping[str, Sequence[str]],
        append: bool = False,
    ) -> None:
        """Write each row to the table named in its ``target`` column, in a single pass.

        Every table in ``columns_by_table`` is overwritten unless ``append`` is set.
        """
        routed_folder = self._write("routed", rows, by="target")
        folders_by_table = {
            unquote(folder.rpartition("=")[2]): [folder]
            for folder in self._parts(routed_folder)
        }
        if not folders_by_table.keys() <= columns_by_table.keys():
            raise ValueError(
                f"rows are routed to unknown tables: {folders_by_table.keys() - columns_by_table.keys()}"
            )
        for table, columns in columns_by_table.items():
            schema = StructType([rows.schema[column] for column in columns])
            retained_folders = self._present(table) if append else []
            self._record(
                table, schema, folders_by_table.get(table, []), retained_folders
            )

    def written(self, table: str) -> DataFrame:
        """Read back the rows that this transaction has written to a table."""
        return self.store._load(self._entries[table], self._written[table])

    def read(self, table: str) -> DataFrame:
        """Read the entire table, including this transaction's uncommitted changes."""
        entry = self._entries.get(table) or self.store._entry(table)
        return self.store._load(entry, entry["folders"])

    def discard(self) -> None:
        """Roll back the transaction by deleting its uncommitted files."""
        while self._made:
            self.store.root.remove(self._made.pop())

    def commit(self, note: Any = None) -> None:
        """Commit all writes atomically, storing ``note`` as JSON metadata on each written table."""
        entries = {
            name: entry | {"note": note} for name, entry in self._entries.items()
        }
        self.store._commit(entries, self._made)
        self._made = []

    def _present(self, table: str) -> list[str]:
        return self.store._entry(table)["folders"] if table in self.store else []

    def _write(self, *args, **kwargs) -> str:
        self._made.append(folder := self.store._write(*args, **kwargs))
        return folder

    def _parts(self, folder: str) -> list[str]:
        self._made += (partition_folders := self.store._parts(folder))
        return partition_folders

    def _record(
        self,
        table: str,
        schema: StructType,
        written_folders: list[str],
        retained_folders: list[str],
        file_format: str = "parquet",
    ) -> None:
        self._written[table] = written_folders
        self._entries[table] = _build_table_entry(
            schema, retained_folders + written_folders, file_format
        )


def _build_table_entry(
    schema: StructType, folders: list[str], file_format: str = "parquet"
) -> dict:
    return {"format": file_format, "schema": schema.jsonValue(), "folders": folders}


def _generate_data_path(table: str) -> str:
    return f"{_DATA_DIR}/{table}-{uuid.uuid4().hex}"


def _matches_partitions(folder: str, partitions: PartitionFilter) -> bool:
    partition_match = _PARTITION_PATTERN.search(folder)
    if partitions is not None and not partition_match:
        raise ValueError(f"{folder} is not stored by month or bucket")
    return partitions is None or partition_match[1] in partitions
