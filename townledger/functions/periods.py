"""Monthly reporting periods, each represented as the date of the first day of the month."""

from calendar import monthrange
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, make_date, month, when

from townledger.functions import ColumnOrName, as_column

# Period format in the raw files: strictly MM.YYYY.
PERIOD_FORMAT = "MM.yyyy"
PERIOD_PATTERN = r"\A(0[1-9]|1[0-2])\.[0-9]{4}\z"


def parse_period(text: ColumnOrName) -> Column:
    """Parse an ``MM.YYYY`` string into a period, returning null for any other format."""
    text = as_column(text)
    period = make_date(
        text.substr(4, 4).cast("int"), text.substr(1, 2).cast("int"), lit(1)
    )
    return when(text.rlike(PERIOD_PATTERN), period)


def month_index(period: ColumnOrName = "rep_period") -> Column:
    """Return an index that increases by one with each calendar month."""
    return F.year(period) * 12 + month(period)


def replace_year(year: int, period: ColumnOrName = "rep_period") -> Column:
    """Return the period for the same calendar month in the given year."""
    return make_date(lit(year), month(period), lit(1))


def within_years(years: Iterable[int]) -> Column:
    """Build a ``rep_period`` filter for the years, using date ranges for predicate pushdown."""
    predicates = (
        f"rep_period BETWEEN DATE '{y:04d}-01-01' AND DATE '{y:04d}-12-31'"
        for y in years
    )
    return expr(" OR ".join(sorted(set(predicates))) or "false")


def within_periods(periods: Iterable[date | str]) -> Column:
    """Build a ``rep_period`` filter for the months, using date ranges for predicate pushdown."""
    ranges: list[list[date]] = []
    for start in sorted({date.fromisoformat(str(period)) for period in periods}):
        end = start.replace(day=monthrange(start.year, start.month)[1])
        if ranges and (start - ranges[-1][1]).days == 1:
            ranges[-1][1] = end
        else:
            ranges.append([start, end])
    predicates = (
        f"rep_period BETWEEN DATE '{start}' AND DATE '{end}'" for start, end in ranges
    )
    return expr(" OR ".join(predicates) or "false")
