"""Strict RFC 4180 parsing of CSV text stored in a column.

``from_csv`` silently repairs malformed quotes and pads short lines, and it requires the same column
order for all rows. Exports must be rejected for those errors, and each has its own column order.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring_index,
    transform,
    when,
)

from townledger.functions import ColumnOrName, as_column

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Field values that are parsed as null.
NULL_MARKERS = ("", "NA")

# Possessive quantifiers prevent recursion in Java's regex engine, regardless of field length.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_VALID_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def split_lines(body: ColumnOrName) -> Column:
    """Split file contents on LF or CRLF, keeping empty lines."""
    return split(replace(body, lit("\r\n"), lit("\n")), "\n")


def extract_header_line(body: ColumnOrName) -> Column:
    """Return the first line of a file, stripping the byte order mark and line ending."""
    return regexp_replace(
        substring_index(body, "\n", 1), rf"\A{BYTE_ORDER_MARK}|\r\z", ""
    )


def split_fields(line: ColumnOrName) -> Column:
    """Split a line into fields, with empty or ``NA`` as null; return null on invalid quoting."""
    line = as_column(line)
    regex_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),")
    )
    fields = when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_VALID_LINE_PATTERN), regex_fields
    )
    return transform(fields, _parse_field)


def _parse_field(field: Column) -> Column:
    null_markers = [*NULL_MARKERS, *(f'"{marker}"' for marker in NULL_MARKERS)]
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin(null_markers), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
