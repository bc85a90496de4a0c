"""Data quality jobs that detect ledger issues before they reach the dashboards."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from townledger.errors import InputError
from townledger.operators import audits, coverage, identity, repairs
from townledger.sources.inputs import COARSE_TAXONOMY, InputReader
from townledger.sources.schemas import DATASETS, LEDGERS
from townledger.workspace import run_concurrently, written


def dictionary_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the datasets against the data dictionary for column presence and completeness.

    ``InputReader.dictionary().schema(budget_item)`` returns a dataset's declared read schema.
    """
    inputs = InputReader(spark, data_dir)
    names = [name for name in DATASETS if name in inputs]
    if not names:
        raise InputError(f"{data_dir} has none of the datasets {', '.join(DATASETS)}")
    tables = run_concurrently(
        spark, [partial(inputs.as_stored, name) for name in names]
    )
    return audits.dictionary_coverage(
        inputs.table("variable_types"), dict(zip(names, tables))
    )


def null_amount_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find category totals nullified by a missing amount, with the first budget to investigate."""
    ledger, taxonomy = InputReader(spark, data_dir).ledger_with(
        COARSE_TAXONOMY, columns=["cod_budget"]
    )
    return audits.find_nullified_totals(ledger, taxonomy)


def duplicate_ledger_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ledger lines and the amount by which they inflate the totals."""
    return audits.find_duplicate_lines(
        InputReader(spark, data_dir).ledger("cod_budget")
    )


def fund_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines where the total fund, which all charts use, differs from general plus special."""
    return audits.find_fund_mismatches(
        InputReader(spark, data_dir).ledger("cod_budget")
    )


def unknown_fund_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return amounts, in millions, that all charts exclude due to an invalid or null fund type."""
    return repairs.unknown_funds(InputReader(spark, data_dir).ledger())


def falling_line_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find decreasing year-to-date amounts, a sign of a refund, unreported restatement or typo."""
    return audits.find_decreasing_amounts(
        InputReader(spark, data_dir).ledger("cod_budget")
    )


def repair_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare dashboard values before and after fixing funds and cities and deduplicating rows."""
    inputs = InputReader(spark, data_dir)
    ledgers = {categ: inputs.table(name) for categ, (name, _) in LEDGERS.items()}
    taxonomy = inputs.taxonomy()
    totals = written(repairs.budget_totals(ledgers, taxonomy))
    repaired = repairs.build_repaired_reports(
        totals, taxonomy, inputs.table("city_codes")
    )
    return repairs.diff_reports(
        repairs.build_dashboard_reports(totals, taxonomy), repaired
    )


def reported_percent_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often a city's reported percentages are inconsistent with its reported amounts."""
    return audits.count_percent_errors(
        InputReader(spark, data_dir).ledger("zat_amt", "done_corr_year_pct")
    )


def missing_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the months for which a city has not reported incomes, expenses or both."""
    return coverage.find_missing_months(InputReader(spark, data_dir).ledger())


def city_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find budgets whose city in the ledgers is missing or does not match ``city_codes``."""
    inputs = InputReader(spark, data_dir)
    return audits.find_mislabelled_budgets(
        inputs.ledger("cod_budget"), inputs.table("city_codes")
    )


def city_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group city names into connected components linked by shared budget codes."""
    inputs = InputReader(spark, data_dir)
    groups = identity.name_groups(
        inputs.ledger("cod_budget"), inputs.table("city_codes")
    )
    return identity.with_group_sizes(groups)
