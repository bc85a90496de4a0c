"""Monthly consumer price index, for comparing year-to-date figures at constant prices."""

from collections.abc import Mapping
from datetime import date
from math import fsum

from pyspark.sql import DataFrame

from townledger.errors import InputError
from townledger.lookups import collect_lookup_rows


class PriceIndex:
    """Price levels by month. Null and non-positive levels are treated as missing."""

    def __init__(self, levels: Mapping[date, float | None]):
        self._levels = {
            month: level for month, level in levels.items() if (level or 0) > 0
        }

    @classmethod
    def from_table(cls, price_index: DataFrame) -> "PriceIndex":
        """Load and validate rows of ``rep_period`` and ``price_level``."""
        rows = collect_lookup_rows(price_index, "price_index", filled=["rep_period"])
        levels = {row.rep_period.replace(day=1): row.price_level for row in rows}
        if len(levels) < len(rows):
            raise InputError("price_index has a month twice")
        return cls(levels)

    def ratio(self, base_year: int, year: int, month: int) -> float | None:
        """Return the year-to-date mean price relative to the base year; None if a month is missing."""
        base, current = (
            [self._levels.get(date(y, m, 1)) for m in range(1, month + 1)]
            for y in (base_year, year)
        )
        return None if None in base + current else fsum(current) / fsum(base)
