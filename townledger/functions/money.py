"""Exact arithmetic for monetary amounts.

Input amounts are doubles with two decimal places. They are converted to integer cents before
aggregation, so totals never depend on partitioning or row order, and are converted back to doubles
only in the final projection. A 64-bit cent value holds 92 quadrillion currency units, which is
ample for a city or a budget; totals across all cities use ``sum_as_decimal``.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, rint, shiftright, try_divide, when, zeroifnull

from townledger.functions import ColumnOrName, as_column

CENTS_PER_UNIT = 100.0
CENTS_PER_MILLION = 1e8

_LOW_BITS = 20


def cents(amount: ColumnOrName) -> Column:
    """Convert an amount in currency units to integer cents."""
    return rint(as_column(amount) * CENTS_PER_UNIT).cast("long")


def cents_to_units(amount_cents: ColumnOrName) -> Column:
    """Convert cents to currency units."""
    return as_column(amount_cents) / CENTS_PER_UNIT


def cents_to_millions(amount_cents: ColumnOrName) -> Column:
    """Convert cents to millions of currency units."""
    return as_column(amount_cents) / CENTS_PER_MILLION


def strict_sum(column: ColumnOrName) -> Column:
    """Sum a column, returning null if any value is null because the total is then unknown."""
    return when(count(column) == count("*"), F.sum(column))


def sum_or_zero(column: ColumnOrName) -> Column:
    """Sum a column's non-null values, returning 0 if there are none."""
    return zeroifnull(F.sum(column))


def sum_as_decimal(amount_cents: ColumnOrName) -> Column:
    """Compute ``sum_or_zero`` as a decimal, for totals that may overflow 64 bits.

    The high and low bits are summed separately as integers, which is far cheaper per row than
    summing high-precision decimals.
    """
    high_sum = F.sum(shiftright(amount_cents, _LOW_BITS)).cast("decimal(20, 0)")
    low_sum = F.sum(as_column(amount_cents).bitwiseAND(2**_LOW_BITS - 1))
    return zeroifnull(high_sum * 2**_LOW_BITS + low_sum)


def row_sum(*columns: ColumnOrName) -> Column:
    """Sum the columns row-wise, treating nulls as 0."""
    return reduce(add, map(zeroifnull, columns))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient as a double, or null if the denominator is 0."""
    return try_divide(as_column(numerator).cast("double"), denominator)


def relative_change(base: ColumnOrName, current: ColumnOrName) -> Column:
    """Return ``(current - base) / base``. A zero base gives null; a negative one flips the sign."""
    return ratio(as_column(current) - as_column(base), base)
