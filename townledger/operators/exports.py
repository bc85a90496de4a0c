"""Parse raw CSV exports (one file per row, with its text in ``body``) into typed records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    isnotnull,
    isnull,
    posexplode,
    struct,
    transform,
    when,
)

from townledger.categories import TOTAL_FUND
from townledger.errors import InputError
from townledger.functions import typed_literal
from townledger.functions.csv_text import extract_header_line, split_fields, split_lines
from townledger.functions.periods import PERIOD_PATTERN, parse_period
from townledger.lookups.dictionary import DataDictionary, Variable
from townledger.operators.exact_sums import exact_total, sum_by_limb
from townledger.operators.joins import union_by_name

# Large files are split into blocks of this many lines so they can be parsed in parallel.
BLOCK_LINES = 500

# Valid number formats by data dictionary type code: integer ("i") and decimal ("d").
NUMBER_PATTERNS = {"i": r"-?[0-9]{1,18}+", "d": r"-?[0-9]++(?:\.[0-9]++)?+"}

PERIOD = "REP_PERIOD"
BUDGET = "COD_BUDGET"
AMOUNT = "FAKT_AMT"


def parse_exports(files: DataFrame, dictionary: DataDictionary) -> DataFrame:
    """Parse each distinct ``file_id`` into one row per non-empty data line.

    The output has the input columns except ``body``, then ``line_no``, a typed column for each
    dictionary variable, and ``reason``. ``reason`` is null for valid lines; otherwise it names the
    first failed check: 'shape', 'period', 'budget' or 'number'. ``line_text`` is set only for
    rejected lines. ``amount_text`` keeps the raw executed amount, as a double may lose precision.
    """
    variables = dictionary.distinct_variables()
    names = [var.name for var in variables]
    if not {PERIOD, BUDGET, AMOUNT} <= set(names):
        raise InputError(
            f"the data dictionary must declare {PERIOD}, {BUDGET} and {AMOUNT}"
        )
    metadata_cols = [column for column in files.columns if column != "body"]

    def to_struct(fields: Column) -> Column:
        values = (
            fields[expr(f"places[{i}]")].alias(name) for i, name in enumerate(names)
        )
        return struct(*values)

    def to_struct_or_null(fields: Column) -> Column:
        return when(array_size(fields) == col("width"), to_struct(fields))

    # Use a generator so each line is split once instead of again in every downstream filter. This
    # also keeps the generated code for the remaining steps small enough for the JVM to compile.
    record = explode(transform(array(split_fields("line")), to_struct_or_null))
    raw_records = (
        _split_line_blocks(files, metadata_cols)
        .transform(_with_header_layout, dictionary, names)
        .select("*", posexplode("lines").alias("index", "line"))
        .where("line != ''")
        .select("*", record.alias("record"))
        .select("*", "record.*")
    )
    # A generator also blocks predicate pushdown on ``reason``. A pushed-down filter would reference
    # every variable, and planning any later join would infer exponentially many constraints from it.
    return raw_records.withColumn(
        "reason", explode(array(_rejection_reason(variables)))
    ).select(
        *metadata_cols,
        expr("block.first_line + index AS line_no"),
        *(_cast_variable(variable) for variable in variables),
        col(AMOUNT).alias("amount_text"),
        "reason",
        when(isnotnull("reason"), col("line")).alias("line_text"),
    )


def detect_header_drift(files: DataFrame, dictionary: DataDictionary) -> DataFrame:
    """Return files with missing or undeclared header columns, without shuffling file bodies."""
    declared = {item: dictionary.names(item) for item in dictionary.budget_items}
    expected = typed_literal(declared, "map<string, array<string>>")[col("budget_item")]
    header_names = expr(
        """array_remove(split(replace(coalesce(header, ''), '"'), ','), '')"""
    )
    return (
        files.select(
            "file_id", "budget_item", extract_header_line("body").alias("header")
        )
        .distinct()
        .withColumns({"names": header_names, "expected": coalesce(expected, array())})
        .selectExpr(
            "file_id",
            "budget_item",
            "sort_array(array_except(expected, names)) AS missing_columns",
            "sort_array(array_except(names, expected)) AS unknown_columns",
        )
        .where("size(missing_columns) + size(unknown_columns) > 0")
    )


def total_fund_amount() -> Column:
    """Return ``amount_text`` for parsed total-fund lines, and null otherwise."""
    return when(col("fund_typ") == TOTAL_FUND, col("amount_text"))


def build_file_log(
    files: DataFrame, loaded: DataFrame, rejected: DataFrame
) -> DataFrame:
    """Summarize each file's loaded and rejected line counts and its loaded total-fund amount."""
    file_keys = ("file_id", "budget_item")
    sources = [
        loaded.selectExpr(*file_keys, "true AS is_loaded", "fund_typ", "amount_text"),
        rejected.selectExpr(*file_keys, "false AS is_loaded"),
        files.select(*file_keys),
    ]
    return (
        sum_by_limb(
            union_by_name(sources), [*file_keys, "is_loaded"], total_fund_amount()
        )
        .groupBy(*file_keys)
        .agg(
            expr("sum(IF(is_loaded, row_count, 0)) AS loaded_count"),
            expr("sum(IF(NOT is_loaded, row_count, 0)) AS rejected_count"),
            exact_total().alias("total_amt"),
        )
        .selectExpr(
            "*",
            """CASE WHEN loaded_count + rejected_count = 0 THEN 'empty'
                    WHEN rejected_count = 0 THEN 'clean'
                    WHEN loaded_count = 0 THEN 'rejected'
                    ELSE 'partial'
               END AS status""",
        )
    )


def _split_line_blocks(files: DataFrame, metadata_cols: Sequence[str]) -> DataFrame:
    """Split data lines into blocks; one shuffle deduplicates files and distributes large ones."""
    blocks_expr = f"""
        inline(transform(
            sequence(2, greatest(size(all_lines), 2), {BLOCK_LINES}),
            first_line -> struct(
                named_struct('file_id', file_id, 'first_line', first_line) AS block,
                slice(all_lines, first_line, {BLOCK_LINES}) AS lines)))"""
    return (
        files.where("body IS NOT NULL")
        .select(
            *metadata_cols,
            extract_header_line("body").alias("header"),
            split_lines("body").alias("all_lines"),
        )
        .selectExpr(*metadata_cols, "header", blocks_expr)
        .dropDuplicates(["block"])
    )


def _with_header_layout(
    blocks: DataFrame, dictionary: DataDictionary, names: Sequence[str]
) -> DataFrame:
    """Add the header's field count (``width``) and the field index of each name (``places``).

    The index is null if the name is missing from the header or not declared for the file's dataset.
    """
    declared = {
        item: [name if name in dictionary.names(item) else None for name in names]
        for item in dictionary.budget_items
    }
    return blocks.withColumns(
        {
            "found": split_fields("header"),
            "wanted": typed_literal(declared, "map<string, array<string>>")[
                col("budget_item")
            ],
        }
    ).selectExpr(
        "*",
        "array_size(found) AS width",
        "transform(wanted, name -> int(nullif(array_position(found, name), 0)) - 1) AS places",
    )


def _rejection_reason(variables: Sequence[Variable]) -> Column:
    """Validate a line's raw values and return the rejection reason, or null if it is valid."""
    return (
        when(isnull("record"), "shape")
        .when(isnull(PERIOD) | ~col(PERIOD).rlike(PERIOD_PATTERN), "period")
        .when(isnull(BUDGET), "budget")
        .when(
            ~(_numbers_are_valid(variables, "i") & _numbers_are_valid(variables, "d")),
            "number",
        )
    )


def _numbers_are_valid(variables: Sequence[Variable], col_type: str) -> Column:
    """Check that all non-null values of ``col_type`` are well formed, in a single regex match."""
    pattern = NUMBER_PATTERNS[col_type]
    values = concat_ws(
        "\n", *(var.name for var in variables if var.col_type == col_type)
    )
    return values.rlike(rf"\A(?:{pattern}(?:\n{pattern})*+)?\z")


def _cast_variable(variable: Variable) -> Column:
    if variable.name == PERIOD:
        return parse_period(PERIOD).alias(variable.column)
    data_type = variable.data_type.simpleString()
    return expr(f"try_cast(`{variable.name}` AS {data_type}) AS `{variable.column}`")
