"""Category totals per city and month: the long table, the wide mart and derived datasets."""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, posexplode, trunc

from townledger.categories import (
    CAPITAL_CATEGORIES,
    CATEGORY_COLUMNS,
    CORE_CATEGORIES,
    CURRENT_CATEGORIES,
    EXPENSE,
    REVENUE_CATEGORIES,
    TOTAL_FUND,
)
from townledger.functions import array_from_exprs
from townledger.functions.money import (
    CENTS_PER_MILLION,
    row_sum,
    cents,
    cents_to_millions,
    strict_sum,
)
from townledger.lookups.taxonomy import CATEGORY_ID, Taxonomy

REPORT_KEYS = ("city", "rep_period")
MART_COLUMNS = (
    *CATEGORY_COLUMNS.values(),
    "unclassified",
    "total_revenues",
    "current_surplus",
)

# Width of the BIGINT bitmasks that flag which of a report's categories contain a null amount.
_MASK_BITS = 64


def total_fund(rows: DataFrame) -> DataFrame:
    """Filter to the total fund; including the general and special funds would double-count."""
    return rows.where(col("fund_typ") == TOTAL_FUND)


def named_cities(rows: DataFrame) -> DataFrame:
    """Filter to rows with a non-null city."""
    return rows.where("city IS NOT NULL")


def classified_lines(ledger: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Filter to the total fund and add ``category_id`` and ``cents`` (negated for expenses).

    Truncates ``rep_period`` to the first of the month. Apply date filters before calling this to
    preserve predicate pushdown.
    """
    signed_cents = cents(F.expr(f"IF(categ = '{EXPENSE}', -fakt_amt, fakt_amt)"))
    month_start = trunc("rep_period", "month")
    return total_fund(ledger).withColumns(
        {
            "rep_period": month_start,
            CATEGORY_ID: taxonomy.classify(),
            "cents": signed_cents,
        }
    )


def category_totals(ledger: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Compute the ``row_count`` and signed total per city, month, categ and category.

    The total is returned in ``cents`` and as ``value`` in millions, and is null if any input
    amount is null. Unclassified codes have a null category. Supports streaming input.
    """
    return (
        classified_lines(ledger, taxonomy)
        .groupBy(*REPORT_KEYS, CATEGORY_ID)
        .agg(strict_sum("cents").alias("cents"), count("*").alias("row_count"))
        .select("*", *taxonomy.names(), cents_to_millions("cents").alias("value"))
    )


def report_totals(lines: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Aggregate ``classified_lines`` to one row per report, with two arrays indexed by category id.

    ``totals`` holds the cents, null for a category with no rows or any null amount, and
    ``reported`` flags the categories that have rows. All categories are conditional sums in one
    aggregation, so the single shuffle and any downstream window handle one row per report.
    """
    ids = taxonomy.ids
    null_mask_exprs = (
        f"bit_or(IF(cents IS NULL AND category_id DIV {_MASK_BITS} = {mask_index}, "
        f"shiftleft(1L, category_id % {_MASK_BITS}), 0L)) AS blanked_{mask_index}"
        for mask_index in range(ids[-1] // _MASK_BITS + 1)
    )
    sum_exprs = (f"sum(cents) FILTER (WHERE category_id = {n}) AS sum_{n}" for n in ids)
    reports = lines.groupBy(*REPORT_KEYS).agg(
        *map(F.expr, (*null_mask_exprs, *sum_exprs))
    )
    has_null = [
        f"bit_get(blanked_{n // _MASK_BITS}, {n % _MASK_BITS}) = 1" for n in ids
    ]
    return reports.select(
        *REPORT_KEYS,
        array_from_exprs(f"IF({has_null[n]}, NULL, sum_{n})" for n in ids).alias(
            "totals"
        ),
        array_from_exprs(f"{has_null[n]} OR isnotnull(sum_{n})" for n in ids).alias(
            "reported"
        ),
    )


def reported_categories(reports: DataFrame) -> DataFrame:
    """Explode ``report_totals`` into one row per reported category, with its id and ``cents``."""
    exploded = reports.select("*", posexplode("totals").alias(CATEGORY_ID, "cents"))
    return exploded.where(get("reported", CATEGORY_ID))


def mart_columns(reports: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Derive the ``MART_COLUMNS`` from ``report_totals``, in signed cents.

    A category is null if it has no rows or any null amount, except ``interest``, which defaults
    to 0. Total revenues and the current surplus ignore null categories. The surplus excludes
    capital categories but includes unclassified amounts.
    """
    capital_ids = taxonomy.ids_of(CAPITAL_CATEGORIES)
    columns = {
        column: _sum_or_null_sql(taxonomy.ids_of([label]))
        for label, column in CATEGORY_COLUMNS.items()
    }
    columns["interest"] = _sum_or_zero_sql(taxonomy.ids_of(["Interest"]))
    columns["unclassified"] = _sum_or_null_sql(taxonomy.ids_of([None]))
    columns["total_revenues"] = _sum_or_zero_sql(taxonomy.ids_of(REVENUE_CATEGORIES))
    columns["current_surplus"] = _sum_or_zero_sql(
        [n for n in taxonomy.ids if n not in capital_ids]
    )
    return reports.selectExpr(
        *REPORT_KEYS, *(f"{expr} AS {name}" for name, expr in columns.items())
    )


def monthly_reports(ledger: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Aggregate the ledger to one row per city and month with the ``MART_COLUMNS``."""
    return mart_columns(
        report_totals(classified_lines(ledger, taxonomy), taxonomy), taxonomy
    )


def to_millions(reports: DataFrame, columns: Iterable[str] = MART_COLUMNS) -> DataFrame:
    """Select the report keys and the given ``monthly_reports`` columns, converted to millions."""
    scaled_exprs = (
        f"{column} / {CENTS_PER_MILLION}D AS {column}" for column in columns
    )
    return reports.selectExpr(*REPORT_KEYS, *scaled_exprs)


def to_cents(mart: DataFrame) -> DataFrame:
    """Convert a mart stored in millions back to ``monthly_reports`` in integer cents."""
    amount_cols = [name for name in MART_COLUMNS if name in mart.columns]
    cents_exprs = (
        f"bigint(rint({name} * {CENTS_PER_MILLION}D)) AS {name}" for name in amount_cols
    )
    return mart.selectExpr(*REPORT_KEYS, *cents_exprs)


def revenue_dataset(reports: DataFrame) -> DataFrame:
    """Total revenues and their three parts, in millions."""
    component_cols = [CATEGORY_COLUMNS[label] for label in REVENUE_CATEGORIES]
    return to_millions(reports, [*component_cols, "total_revenues"])


def surplus_dataset(reports: DataFrame) -> DataFrame:
    """Return the current surplus and its components, in millions."""
    component_cols = [CATEGORY_COLUMNS[label] for label in CURRENT_CATEGORIES]
    return to_millions(reports, [*component_cols, "unclassified", "current_surplus"])


def ranking_indicators(reports: DataFrame) -> DataFrame:
    """Return the three indicators used to rank cities, in millions."""
    return reports.select(
        *REPORT_KEYS,
        cents_to_millions("total_revenues").alias("income"),
        cents_to_millions(row_sum(*map(CATEGORY_COLUMNS.get, CORE_CATEGORIES))).alias(
            "core_income"
        ),
        cents_to_millions("current_surplus").alias("op_surplus"),
    )


def pivot_categories(values: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Pivot the ``value`` of ``category_totals`` to a column per categ and label of any taxonomy.

    Columns are named like ``exp_heat_power_and_water``; underscores are appended on collision.
    """
    column_names: list[str] = []
    for categ, label, _ in taxonomy.categories:
        name = "_".join(
            re.findall(r"\w+", f"{categ} {label or 'unclassified'}".lower())
        )
        while name in column_names:
            name += "_"
        column_names.append(name)
    pivot_aggs = (
        F.expr(f"max(value) FILTER (WHERE category_id = {n}) AS `{name}`")
        for n, name in enumerate(column_names)
    )
    # With one row per cell, partial aggregation saves nothing, so shuffle the narrow rows first.
    return values.repartition(*REPORT_KEYS).groupBy(*REPORT_KEYS).agg(*pivot_aggs)


def _sum_or_zero_sql(ids: Sequence[int]) -> str:
    return " + ".join(f"coalesce(totals[{n}], 0L)" for n in ids) or "0L"


def _sum_or_null_sql(ids: Sequence[int]) -> str:
    any_non_null = " OR ".join(f"totals[{n}] IS NOT NULL" for n in ids) or "false"
    return f"IF({any_non_null}, {_sum_or_zero_sql(ids)}, NULL)"
