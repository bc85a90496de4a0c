"""The data dictionary: column names and types for each dataset's source files."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from townledger.errors import InputError, check_choice
from townledger.lookups import collect_lookup_rows

# The dictionary's type codes: text, factor, integer and double.
COLUMN_TYPES = {
    "c": StringType(),
    "f": StringType(),
    "i": LongType(),
    "d": DoubleType(),
}


class Variable(NamedTuple):
    """A dataset's column definition, with the upper-case names used in the source files."""

    budget_item: str
    name: str
    col_type: str

    @property
    def column(self) -> str:
        """The lower-case column name used in loaded tables."""
        return self.name.lower()

    @property
    def data_type(self) -> DataType:
        """The Spark data type; unknown type codes fall back to string."""
        return COLUMN_TYPES.get(self.col_type, StringType())


class DataDictionary:
    """Column definitions for all datasets."""

    def __init__(self, rows: Iterable[Sequence[str]]):
        """Initialize from rows of (budget_item, variable, col_type)."""
        self.variables = [Variable(*row) for row in rows]
        self.budget_items = sorted(
            {variable.budget_item for variable in self.variables}
        )

    @classmethod
    def from_table(cls, variable_types: DataFrame) -> "DataDictionary":
        """Load and validate the dictionary."""
        columns = ("budget_item", "variable", "col_type")
        return cls(
            collect_lookup_rows(
                variable_types.select(*columns), "variable_types", filled=columns
            )
        )

    def of(self, budget_item: str) -> list[Variable]:
        """Return the variables of a dataset."""
        check_choice("dataset", budget_item, self.budget_items)
        return [
            variable
            for variable in self.variables
            if variable.budget_item == budget_item
        ]

    def names(self, budget_item: str) -> list[str]:
        """Return the column names expected in a dataset's header."""
        return [variable.name for variable in self.of(budget_item)]

    def code_column(self, budget_item: str) -> str:
        """Return a dataset's line code column, which must be its only integer column."""
        int_columns = [
            variable.column
            for variable in self.of(budget_item)
            if variable.col_type == "i"
        ]
        if len(int_columns) != 1:
            raise InputError(
                f"{budget_item} needs exactly one integer column, not {len(int_columns)}"
            )
        return int_columns[0]

    def schema(self, budget_item: str) -> StructType:
        """Return the schema for reading a dataset's files with ``csv_files.read_csv``."""
        return StructType(
            [StructField(var.name, var.data_type) for var in self.of(budget_item)]
        )

    def distinct_variables(self) -> list[Variable]:
        """Deduplicate variables by name; datasets that share a name must agree on its type."""
        by_name: dict[str, Variable] = {}
        for variable in self.variables:
            if (
                by_name.setdefault(variable.name, variable).data_type
                != variable.data_type
            ):
                raise InputError(
                    f"the data dictionary gives {variable.name} two different types"
                )
        return list(by_name.values())
