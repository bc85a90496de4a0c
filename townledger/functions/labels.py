"""Column expressions for formatting chart labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    floor,
    format_number,
    format_string,
    get,
    lit,
    pmod,
    replace,
    rpad,
    substring_index,
    when,
)

from townledger.functions import ColumnOrName, as_column, typed_literal

MINUS_SIGN = "\N{MINUS SIGN}"

# SI prefixes for powers of 1,000, from 1e-24 to 1e24.
SI_PREFIXES = (
    "y",
    "z",
    "a",
    "f",
    "p",
    "n",
    "µ",
    "m",
    "",
    "k",
    "M",
    "G",
    "T",
    "P",
    "E",
    "Z",
    "Y",
)


def signed_percent(fraction: ColumnOrName) -> Column:
    """Format a fraction as a signed percentage, e.g. ``+12.3%``.

    Ties round away from zero. Negative values that round to zero keep their minus sign.
    """
    fraction = as_column(fraction)
    sign = when(fraction >= 0, "+").when(fraction < 0, MINUS_SIGN)
    return concat(sign, format_string("%.1f%%", F.round(F.abs(fraction), 3) * 100))


def whole_number(value: ColumnOrName) -> Column:
    """Format a number as an integer with thousands separators, e.g. ``1,235``.

    Ties round away from zero. Zero has no sign.
    """
    rounded = F.round(value)
    return concat(
        when(rounded < 0, MINUS_SIGN).otherwise(""), format_number(F.abs(rounded), 0)
    )


def short_number(value: ColumnOrName) -> Column:
    """Format to two significant digits with an SI prefix, e.g. ``1.2k``, ``42`` or ``530m``."""
    value = as_column(value)
    # Round first, because rounding can change the prefix: 996 becomes 1.0k.
    scientific = when(value.isNotNull(), format_string("%.1e", F.abs(value)))
    mantissa = scientific.substr(1, 3)
    exponent = substring_index(scientific, "e", -1).cast("int")
    integer_digits = pmod(exponent, 3) + 1
    padded = rpad(replace(mantissa, lit(".")), integer_digits, "0")
    prefix_offset = floor(exponent / 3).cast("int")
    return concat(
        when(value < 0, MINUS_SIGN).otherwise(""),
        when(integer_digits == 1, mantissa).otherwise(padded),
        get(
            typed_literal(SI_PREFIXES, "array<string>"),
            prefix_offset + SI_PREFIXES.index(""),
        ),
    )


def format_year_to_date(month: ColumnOrName, year: ColumnOrName) -> Column:
    """Format a year-to-date period label, e.g. ``9m 2024``."""
    return concat(
        as_column(month).cast("string"), lit("m "), as_column(year).cast("string")
    )
