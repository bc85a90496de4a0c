"""Classification of line codes into categories by code range."""

from collections.abc import Collection, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, get

from townledger.categories import CATEGS
from townledger.errors import InputError
from townledger.functions import ColumnOrName, as_column, typed_literal
from townledger.lookups import collect_lookup_rows

CATEGORY_ID = "category_id"


class Interval(NamedTuple):
    """A lookup row covering ``first_code`` to ``break_end``; ``break_start`` is informational."""

    categ: str
    name_type: str
    break_start: int | None
    break_end: int
    first_code: int


class Category(NamedTuple):
    """A ledger category with its label and display position, both None for unclassified codes."""

    categ: str
    label: str | None = None
    position: int | None = None


class Taxonomy:
    """A category lookup compiled to column expressions over a ledger's ``categ`` and ``code``.

    A positive code matches the row in its categ with the smallest ``break_end`` at or above it.
    The lookup is small and static, so it compiles to a binary search of nested ``IF`` expressions:
    classification needs neither a range join nor a shuffle, and can never duplicate a row.

    Rows are grouped and shuffled by a *category id*, the index into ``categories``, and labels are
    attached only at the end. Ids follow display order: incomes before expenses, and within each
    ledger, labels ordered by their first interval, followed by the unclassified category.
    """

    def __init__(self, rows: Iterable[Sequence], name: str = "the category lookup"):
        """Initialize from rows of (categ, name_type, break_start, break_end), in any order."""
        self.intervals = _parse_intervals(rows, name)
        labels = dict.fromkeys(
            (interval.categ, interval.name_type) for interval in self.intervals
        )
        labelled = [
            Category(*pair, position) for position, pair in enumerate(labels, start=1)
        ]
        self.categories: list[Category] = []
        for categ in CATEGS:
            self.categories += [c for c in labelled if c.categ == categ]
            self.categories.append(Category(categ))
        self.ids = range(len(self.categories))

    @classmethod
    def from_table(
        cls, lookup: DataFrame, name: str = "the category lookup"
    ) -> "Taxonomy":
        """Load and validate a category lookup table."""
        lookup = lookup.select("categ", "name_type", "break_start", "break_end")
        return cls(
            collect_lookup_rows(
                lookup, name, filled=("categ", "name_type", "break_end")
            ),
            name,
        )

    def classify(self) -> Column:
        """Return each row's category id, which is never null."""
        ids = {(c.categ, c.label): index for index, c in enumerate(self.categories)}
        return self._search(
            inside=[
                ids.get((interval.categ, interval.name_type))
                for interval in self.intervals
            ],
            outside={categ: ids[categ, None] for categ in CATEGS},
        )

    def interval_index(self) -> Column:
        """Return the index in ``intervals`` of the range containing a row's code, or -1 if none."""
        return self._search(
            inside=range(len(self.intervals)), outside=dict.fromkeys(CATEGS, -1)
        )

    def categ(self) -> Column:
        """Return the ledger that a row's category id belongs to."""
        return get(
            typed_literal([c.categ for c in self.categories], "array<string>"),
            CATEGORY_ID,
        )

    def label(self, category_id: ColumnOrName = CATEGORY_ID) -> Column:
        """Return the label of a category id, or null if unclassified."""
        return get(
            typed_literal([c.label for c in self.categories], "array<string>"),
            category_id,
        )

    def position(self) -> Column:
        """Return the 1-based display position of a row's category, or null if unclassified."""
        return get(
            typed_literal([c.position for c in self.categories], "array<int>"),
            CATEGORY_ID,
        )

    def names(self) -> list[Column]:
        """Return the output columns ``categ`` and ``category`` for a row's category id."""
        return [self.categ().alias("categ"), self.label().alias("category")]

    def ids_of(self, labels: Collection[str | None]) -> list[int]:
        """Return the ids of the categories with the given labels, in either ledger."""
        return [index for index, c in enumerate(self.categories) if c.label in labels]

    def is_any_of(
        self, labels: Collection[str], category_id: ColumnOrName = CATEGORY_ID
    ) -> Column:
        """Return a predicate that matches category ids with any of the given labels."""
        return as_column(category_id).isin(self.ids_of(labels))

    def last_code(self, categ: str) -> int:
        """Return the largest code that the lookup covers for a categ, or 0 if it covers none."""
        return max(
            [
                0,
                *(
                    interval.break_end
                    for interval in self.intervals
                    if interval.categ == categ
                ),
            ]
        )

    def _search(
        self, inside: Sequence[int | None], outside: Mapping[str, int]
    ) -> Column:
        """Map a code to its interval's ``inside`` value, or to its categ's ``outside`` default."""
        cases = []
        for categ in CATEGS:
            result_by_break = {
                interval.break_end: result
                for interval, result in zip(self.intervals, inside)
                if interval.categ == categ and interval.break_end > 0
            }
            results = [outside[categ], *result_by_break.values(), outside[categ]]
            cases.append(
                f"WHEN '{categ}' THEN {_binary_search_sql([0, *result_by_break], results)}"
            )
        return expr(f"CASE categ {' '.join(cases)} END")


def _parse_intervals(rows: Iterable[Sequence], name: str) -> list[Interval]:
    intervals, previous_ends = [], {}
    for categ, label, start, end in sorted(rows, key=_display_sort_key):
        if previous_ends.get(categ) == end:
            raise InputError(f"{name} has break_end {end} twice in categ {categ}")
        first_code = max(previous_ends.get(categ, 0) + 1, 1)
        intervals.append(Interval(categ, label, start, end, first_code))
        previous_ends[categ] = end
    return intervals


def _display_sort_key(row: Sequence) -> tuple:
    categ, _, _, break_end = row
    return (CATEGS.index(categ) if categ in CATEGS else len(CATEGS), categ, break_end)


def _binary_search_sql(breaks: Sequence[int], results: Sequence[int]) -> str:
    """Build SQL that selects the result for the first break greater than or equal to ``code``.

    ``results`` has one more entry than ``breaks``: the fallback for larger codes and for null.
    """
    if not breaks:
        return str(results[0])
    mid = len(breaks) // 2
    lower_sql = _binary_search_sql(breaks[:mid], results[: mid + 1])
    upper_sql = _binary_search_sql(breaks[mid + 1 :], results[mid + 1 :])
    return f"IF(code <= {breaks[mid]:d}, {lower_sql}, {upper_sql})"
