"""Comparing results as multisets of rows, with a small tolerance on doubles."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from townledger.sources.schemas import SCHEMAS
from townledger.statements import load_sql_statements, with_shared_subqueries

STATEMENTS = load_sql_statements()

# DuckDB's name for each type that a result may have.
SQL_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
    "array<int>": "INTEGER[]",
    "array<string>": "VARCHAR[]",
}


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """An in-memory DuckDB with a view for each input table in a folder."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
    return connection


def fetch_rows(statement: str, data_dir: str | Path) -> list[tuple]:
    """The rows of a DuckDB statement, which may use the shared named subqueries."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(with_shared_subqueries(statement)).fetchall()


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Fail unless both hold the same rows equally often, in any order."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame, job: str, data_dir: str | Path) -> None:
    """Fail unless a result has the columns, the types and the rows of a job's statement."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(STATEMENTS[job])
        types = [(name, SQL_TYPES[data_type]) for name, data_type in result.dtypes]
        assert types == list(zip(expected.columns, map(str, expected.types)))
        assert_same_rows(result, expected.fetchall())


def _sort_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, rows), key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    """Exact values first, so that a double's last digits decide only among otherwise equal rows."""
    exact = ["" if isinstance(value, float) else repr(value) for value in row]
    return exact, [value for value in row if isinstance(value, float)]


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-12, abs_tol=1e-9)
    return one == other
