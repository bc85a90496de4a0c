"""DuckDB SQL reference implementations of some jobs, used to cross-check the Spark results."""

from importlib.resources import files


def load_sql_statement(name: str) -> str:
    """Load the named statement from the ``sql`` folder. It queries the ``documents`` table."""
    return (files("townledger.llm") / "sql" / f"{name}.sql").read_text(encoding="utf-8")
