"""Column expressions that use only built-in Spark functions and run in the JVM.

Throughout the package, expressions repeated per category, month or year are written as SQL
strings, which take one Py4J call per expression instead of one per operator. Only numbers,
package constants and validated names are interpolated into these strings, never row values.
"""

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, from_json, lit

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def array_from_exprs(expressions: Iterable[str]) -> Column:
    """Build an array column with one element per SQL expression."""
    return expr(f"array({', '.join(expressions)})")


def typed_literal(value: Sequence | Mapping, data_type: str) -> Column:
    """Nested Python lists and dicts as one literal of a type such as ``array<string>``."""
    return from_json(lit(json.dumps(value)), data_type)
