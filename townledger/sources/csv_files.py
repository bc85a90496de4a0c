"""Read CSV files with a header row using a declared schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

_DIALECT = {"header": "true", "escape": '"'}

# Fail the job on malformed values or mismatched file headers.
INPUT_OPTIONS = {
    **_DIALECT,
    "nullValue": "NA",
    "mode": "FAILFAST",
    "enforceSchema": "false",
}

# Published files must round-trip exactly, including spaces and line breaks in city names.
WRITE_OPTIONS = {
    **_DIALECT,
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Spark reads quoted empty strings as null unless nullValue is set to a distinct sentinel.
READ_BACK_OPTIONS = {**WRITE_OPTIONS, "multiLine": "true", "nullValue": "\0"}


def normalize_column_name(name: str) -> str:
    """Lowercase a name and remove underscores, so ``REP_PERIOD`` matches ``repPeriod``."""
    return name.lower().replace("_", "")


def read_csv(
    spark: SparkSession, paths: str | Sequence[str], schema: StructType
) -> DataFrame:
    """Read CSV files, matching columns to the schema by name; undeclared columns are strings."""
    column_types = {
        normalize_column_name(field.name): field.dataType for field in schema
    }
    header = spark.read.options(**_DIALECT).csv(paths).columns
    fields = [
        StructField(name, column_types.get(normalize_column_name(name), StringType()))
        for name in header
    ]
    return spark.read.options(**INPUT_OPTIONS).schema(StructType(fields)).csv(paths)
