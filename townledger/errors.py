"""Exceptions and validation helpers for caller-supplied data and configuration."""

from collections.abc import Collection
from datetime import MAXYEAR, MINYEAR


class InputError(ValueError):
    """Raised when an input table, parameter or setting is invalid for a job."""


class CommitConflict(RuntimeError):
    """Raised when another writer committed to the same output directory first."""


def check_choice(name: str, value: str, choices: Collection[str]) -> None:
    """Raise ``InputError`` if ``value`` is not in ``choices``."""
    if value not in choices:
        raise InputError(f"unknown {name} {value!r}; choose from {list(choices)}")


def check_years(base_year: int, selected_year: int) -> None:
    """Raise ``InputError`` unless the arguments are two distinct, valid calendar years."""
    for year in (base_year, selected_year):
        if not isinstance(year, int) or not MINYEAR <= year <= MAXYEAR:
            raise InputError(f"{year!r} is not a year")
    if base_year == selected_year:
        raise InputError(f"the base year and the selected year are both {base_year}")


def check_count(name: str, value: int, at_least: int = 1) -> None:
    """Raise ``InputError`` unless ``value`` is an integer greater than or equal to ``at_least``."""
    if not isinstance(value, int) or value < at_least:
        raise InputError(
            f"{name} must be a whole number of at least {at_least}, not {value!r}"
        )
