"""Small, static lookup tables that describe the data, held in memory and used to build queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row

from townledger.errors import InputError

MAX_LOOKUP_ROWS = 2_000


def collect_lookup_rows(
    lookup: DataFrame, name: str, filled: Sequence[str]
) -> list[Row]:
    """Collect a lookup table, validating its size and that the ``filled`` columns have no nulls."""
    rows = lookup.take(MAX_LOOKUP_ROWS + 1)
    if len(rows) > MAX_LOOKUP_ROWS:
        raise InputError(
            f"{name} has more than {MAX_LOOKUP_ROWS} rows, too many for a lookup"
        )
    null_columns = [
        column for column in filled if any(row[column] is None for row in rows)
    ]
    if null_columns:
        raise InputError(
            f"{name} lacks the column(s) {', '.join(null_columns)} in some or all rows"
        )
    return rows
