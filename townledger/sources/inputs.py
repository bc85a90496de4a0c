"""Locate a job's input tables in a directory, then validate and cast them before processing."""

from collections.abc import Mapping, Sequence
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64

from townledger.categories import CATEGS
from townledger.errors import InputError
from townledger.functions.periods import PERIOD_FORMAT
from townledger.lookups.dictionary import DataDictionary
from townledger.lookups.taxonomy import Taxonomy
from townledger.sources.csv_files import INPUT_OPTIONS, normalize_column_name, read_csv
from townledger.sources.folders import Folder
from townledger.sources.schemas import DATE, LEDGERS, SCHEMAS, TEXT
from townledger.sources.store import Store
from townledger.workspace import run_concurrently

FORMATS = ("parquet", "csv")
LEDGER_COLUMNS = ("city", "rep_period", "fund_typ", "code", "fakt_amt")

# Names of the category lookup tables.
COARSE_TAXONOMY = "budget_categories"
DETAILED_TAXONOMY = "budget_categories_l2"


class InputReader:
    """Reader for a directory of input tables.

    A table is either ``<name>.parquet`` or ``<name>.csv`` (a single file or a directory of files),
    or a table that another job has published to the directory.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.folder = Folder(spark, data_dir)

    def __contains__(self, name: str) -> bool:
        return self._format(name) is not None or name in self._store

    def as_stored(self, name: str) -> DataFrame:
        """Read a table with all of its stored columns."""
        file_format = self._format(name)
        if file_format is None:
            return self._published(name).read(name)
        path = self.folder.path(f"{name}.{file_format}")
        if file_format == "csv":
            return read_csv(self.spark, path, SCHEMAS[name])
        return self.spark.read.parquet(path)

    def table(self, name: str, *columns: str) -> DataFrame:
        """Read the given columns (default: all declared) with their declared names and types."""
        return _conform_to_schema(self._open(name), name, columns)

    def ledger(self, *extra_columns: str, categs: Sequence[str] = CATEGS) -> DataFrame:
        """Union incomes and expenses, selecting ``categ``, ``LEDGER_COLUMNS`` and extra columns.

        ``code`` and ``line_name`` are aliases for the ledger-specific code and name columns.
        """
        columns = (*LEDGER_COLUMNS, *extra_columns)
        read_tasks = [partial(self._ledger_side, categ, columns) for categ in categs]
        return reduce(DataFrame.unionByName, run_concurrently(self.spark, read_tasks))

    def ledger_with(
        self,
        *lookup_names: str,
        columns: Sequence[str] = (),
        categs: Sequence[str] = CATEGS,
    ) -> tuple:
        """Return the ``ledger`` followed by each lookup's ``taxonomy``, loaded concurrently."""
        read_tasks = [partial(self.ledger, *columns, categs=categs)]
        read_tasks += [partial(self.taxonomy, name) for name in lookup_names]
        return tuple(run_concurrently(self.spark, read_tasks))

    def taxonomy(self, name: str = COARSE_TAXONOMY) -> Taxonomy:
        """Load and validate a category lookup."""
        return Taxonomy.from_table(self._lookup(name), name)

    def dictionary(self) -> DataDictionary:
        """Load and validate the data dictionary."""
        return DataDictionary.from_table(self._lookup("variable_types"))

    def fingerprint(self, *table_names: str) -> str:
        """Return a fingerprint that changes when a table's file is added, removed or rewritten."""
        paths = [path for name in table_names for path in self._paths(name)]
        files_df = self.spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
        checksum = bit_xor(xxhash64("path", "length", "modificationTime"))
        return "{}:{}".format(*files_df.agg(count("*"), checksum).first())

    def _open(self, name: str) -> DataFrame:
        return self.as_stored(name)

    def _lookup(self, name: str) -> DataFrame:
        if self._format(name) != "parquet":
            return _conform_to_schema(self.as_stored(name), name)
        # Skip schema inference from footers: missing columns read as null, which validation reports.
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            self.folder.path(f"{name}.parquet")
        )

    def _ledger_side(self, categ: str, columns: Sequence[str]) -> DataFrame:
        name, source_columns = LEDGERS[categ]
        df = self._open(name)
        column_mapping = {
            column: source_columns.get(column, column) for column in columns
        }
        return df.selectExpr(
            f"'{categ}' AS categ", *_build_cast_expressions(df, name, column_mapping)
        )

    def _format(self, name: str) -> str | None:
        """Return the table's file format, or None if it is missing or published.

        Published tables are safer to read through the commit log than from their exported copy.
        """
        if name in self._store:
            return None
        return next(
            (fmt for fmt in FORMATS if self.folder.exists(f"{name}.{fmt}")), None
        )

    def _paths(self, name: str) -> list[str]:
        file_format = self._format(name)
        if file_format is None:
            return self._published(name).paths(name)
        return [self.folder.path(f"{name}.{file_format}")]

    def _published(self, name: str) -> Store:
        if name not in self._store:
            raise self._missing(name)
        return self._store

    def _missing(self, name: str) -> InputError:
        return InputError(f"{self.folder} has neither {name}.parquet nor {name}.csv")

    @cached_property
    def _store(self) -> Store:
        return Store(self.spark, self.folder.root)


class StreamingInputReader(InputReader):
    """Reader that opens input tables as file streams. Lookups are static and read once."""

    def __init__(self, spark: SparkSession, data_dir: str, files_per_batch: int):
        super().__init__(spark, data_dir)
        self.files_per_batch = files_per_batch

    def _open(self, name: str) -> DataFrame:
        file_format = self._format(name)
        if file_format is None:
            raise self._missing(name)
        entry = f"{name}.{file_format}"
        schema = (
            self.as_stored(name).schema
            if self.folder.has_files(entry)
            else SCHEMAS[name]
        )
        # The file source requires a directory or a glob, so wrap a single file name in a glob.
        path = self.folder.path(f"{{{entry}}}" if self.folder.is_file(entry) else entry)
        options = INPUT_OPTIONS if file_format == "csv" else {}
        reader = self.spark.readStream.option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        # By default Spark skips files more than a week older than the latest file it has seen.
        return reader.load(path, file_format, schema, maxFileAge="36500d", **options)


def read_csv_table(
    spark: SparkSession, path: str, name: str, *columns: str
) -> DataFrame:
    """Read a table like ``InputReader.table``, from a CSV file with a header at any path."""
    return _conform_to_schema(read_csv(spark, str(path), SCHEMAS[name]), name, columns)


def _conform_to_schema(
    df: DataFrame, name: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Rename and cast columns to the declared schema; raise ``InputError`` if any are missing."""
    column_mapping = {column: column for column in columns or SCHEMAS[name].names}
    return df.selectExpr(*_build_cast_expressions(df, name, column_mapping))


def _build_cast_expressions(
    df: DataFrame, name: str, column_mapping: Mapping[str, str]
) -> list[str]:
    """Build SQL cast expressions from a mapping of output aliases to declared column names."""
    fields_by_name = {normalize_column_name(field.name): field for field in df.schema}
    missing_columns = [
        column
        for column in column_mapping.values()
        if normalize_column_name(column) not in fields_by_name
    ]
    if missing_columns:
        raise InputError(f"{name} lacks the column(s) {', '.join(missing_columns)}")
    expressions = []
    for alias, column in column_mapping.items():
        field, target_type = (
            fields_by_name[normalize_column_name(column)],
            SCHEMAS[name][column].dataType,
        )
        if (field.dataType, target_type) == (DATE, TEXT):
            expressions.append(
                f"date_format(`{field.name}`, '{PERIOD_FORMAT}') AS {alias}"
            )
        else:
            expressions.append(
                f"CAST(`{field.name}` AS {target_type.simpleString()}) AS {alias}"
            )
    return expressions
