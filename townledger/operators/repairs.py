"""Repair unambiguous data quality errors. Jobs must opt in to these repairs explicitly."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    row_number,
    struct,
    to_json,
    trim,
    when,
)

from townledger.categories import FUNDS, TOTAL_FUND
from townledger.functions import typed_literal
from townledger.functions.money import cents, cents_to_millions, strict_sum, sum_or_zero
from townledger.lookups.taxonomy import CATEGORY_ID, Taxonomy
from townledger.operators.joins import union_by_name, with_city
from townledger.operators.totals import (
    REPORT_KEYS,
    classified_lines,
    mart_columns,
    report_totals,
)
from townledger.sources.schemas import LEDGERS

# Known fund code misspellings in source data: lowercase letters and Cyrillic homoglyphs.
MISSPELLED_FUNDS = {
    "c": "C",
    "s": "S",
    "t": "T",
    "\N{CYRILLIC CAPITAL LETTER ES}": "C",
    "\N{CYRILLIC SMALL LETTER ES}": "C",
    "\N{CYRILLIC CAPITAL LETTER TE}": "T",
    "\N{CYRILLIC SMALL LETTER TE}": "T",
}


def normalize_fund() -> Column:
    """Normalize case, surrounding spaces and homoglyphs in ``fund_typ``; null if unrecognized."""
    fund_mapping = {fund: fund for fund in FUNDS} | MISSPELLED_FUNDS
    return typed_literal(fund_mapping, "map<string, string>")[trim("fund_typ")]


def unknown_funds(ledger: DataFrame) -> DataFrame:
    """Summarize rows excluded from totals by an invalid fund, per report, ledger and spelling."""
    return (
        ledger.where(isnull("fund_typ") | ~col("fund_typ").isin(*FUNDS))
        .groupBy(*REPORT_KEYS, "categ", "fund_typ")
        .agg(
            normalize_fund().alias("likely_fund"),
            count("*").alias("row_count"),
            cents_to_millions(sum_or_zero(cents("fakt_amt"))).alias("amount"),
        )
    )


def budget_totals(ledgers: Mapping[str, DataFrame], taxonomy: Taxonomy) -> DataFrame:
    """Aggregate rows that normalize to the total fund by budget, month, city and category.

    ``ledgers`` maps each categ to its full table. Where ``is_shown`` is true, ``shown_cents`` sums
    the rows the dashboard counts; ``cents`` is the deduplicated sum. Duplicates share a line and
    amount, and must also match on all other fields if the code is null. When a row appears under
    multiple cities, ``is_first`` is true for exactly one of them.
    """
    dedup_keys = ["categ", "cod_budget", "rep_period", "code", "fakt_amt", "details"]
    is_first = row_number().over(Window.partitionBy(*dedup_keys).orderBy("city")) == 1
    is_shown = (col("shown") > 0).alias("is_shown")
    return (
        union_by_name(_with_details(categ, df) for categ, df in ledgers.items())
        .where(normalize_fund() == TOTAL_FUND)
        .groupBy(*dedup_keys, "city")
        .agg(count_if(col("fund_typ") == TOTAL_FUND).alias("shown"))
        .withColumns({"is_first": is_first, "fund_typ": lit(TOTAL_FUND)})
        .transform(classified_lines, taxonomy)
        .groupBy(*REPORT_KEYS, "cod_budget", CATEGORY_ID, "is_first", is_shown)
        .agg(
            strict_sum("cents").alias("cents"),
            strict_sum(col("cents") * col("shown")).alias("shown_cents"),
        )
    )


def build_dashboard_reports(totals: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Build the dashboard's unrepaired ``monthly_reports`` from ``budget_totals``."""
    lines = totals.where("is_shown").withColumn("cents", col("shown_cents"))
    return mart_columns(report_totals(lines, taxonomy), taxonomy)


def build_repaired_reports(
    totals: DataFrame, taxonomy: Taxonomy, city_codes: DataFrame
) -> DataFrame:
    """Build deduplicated ``monthly_reports`` with normalized funds and cities from ``city_codes``.

    Rows with conflicting amounts for a line are all retained, since the correct one is unknown.
    """
    lines = (
        with_city(totals, city_codes, "listed_city")
        .where("listed_city IS NULL OR is_first")
        .withColumn("city", coalesce("listed_city", "city"))
    )
    return mart_columns(report_totals(lines, taxonomy), taxonomy)


def diff_reports(dashboard: DataFrame, repaired: DataFrame) -> DataFrame:
    """Return the ``monthly_reports`` whose revenues or surplus differ between two versions.

    Amounts are in millions and are null for a version that is missing the report.
    """
    versions = union_by_name(
        reports.select(
            *REPORT_KEYS,
            cents_to_millions("total_revenues").alias(f"{prefix}_revenues"),
            cents_to_millions("current_surplus").alias(f"{prefix}_surplus"),
        )
        for prefix, reports in {"shown": dashboard, "repaired": repaired}.items()
    )
    return (
        versions.groupBy(*REPORT_KEYS)
        .agg(
            *(
                F.max(name).alias(name)
                for name in versions.columns
                if name not in REPORT_KEYS
            )
        )
        .where(
            "NOT (shown_revenues <=> repaired_revenues AND shown_surplus <=> repaired_surplus)"
        )
    )


def _with_details(categ: str, ledger: DataFrame) -> DataFrame:
    """Select the common ledger columns, with the rest as JSON ``details`` if the code is null."""
    code_col = LEDGERS[categ][1]["code"]
    common_cols = [*REPORT_KEYS, "cod_budget", "fund_typ", "fakt_amt"]
    details_json = to_json(
        struct(*(name for name in ledger.columns if name not in common_cols))
    )
    details = when(isnull(code_col), details_json).alias("details")
    return ledger.select(
        lit(categ).alias("categ"), *common_cols, col(code_col).alias("code"), details
    )
