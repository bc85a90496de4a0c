"""Reference implementations of the jobs in DuckDB SQL, used to cross-check the Spark results.

Each statement reads the input tables by name and uses the job's default parameters. It may use
the CTEs in ``plans/sql/_shared.sql``. Approximate and model-based jobs have no SQL statement.
"""

from importlib.resources import files

_SQL_DIRS = (files("townledger.plans") / "sql", files("townledger.streaming") / "sql")
_SHARED_SQL_FILE = _SQL_DIRS[0] / "_shared.sql"


def load_sql_statements() -> dict[str, str]:
    """Load the complete SQL statement for each job that has one, keyed by job name."""
    return {
        sql_file.name.removesuffix(".sql"): with_shared_subqueries(
            sql_file.read_text(encoding="utf-8")
        )
        for sql_dir in _SQL_DIRS
        for sql_file in sorted(sql_dir.iterdir(), key=lambda path: path.name)
        if sql_file.name != _SHARED_SQL_FILE.name
    }


def with_shared_subqueries(statement: str) -> str:
    """Prepend the shared CTEs to a SQL statement."""
    return (
        f"{_SHARED_SQL_FILE.read_text(encoding='utf-8')}SELECT * FROM (\n{statement})"
    )
