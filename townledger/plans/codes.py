"""Jobs for maintaining the category lookups: which line codes exist and how they are classified."""

from pyspark.sql import DataFrame, SparkSession

from townledger.operators import classification, estimates
from townledger.sources.inputs import COARSE_TAXONOMY, DETAILED_TAXONOMY, InputReader


def taxonomy_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate both lookups: each row's effective range, overlap or gap at its start, and usage."""
    ledger, coarse, detailed = InputReader(spark, data_dir).ledger_with(
        COARSE_TAXONOMY, DETAILED_TAXONOMY
    )
    return classification.interval_usage(ledger, {"l1": coarse, "l2": detailed})


def taxonomy_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each coarse category's amount by detailed category, in millions."""
    return classification.crosswalk(
        *InputReader(spark, data_dir).ledger_with(COARSE_TAXONOMY, DETAILED_TAXONOMY)
    )


def unclassified_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes unmatched by the coarse lookup, with the affected cities and amounts (millions)."""
    return classification.uncovered_codes(
        *InputReader(spark, data_dir).ledger_with(COARSE_TAXONOMY)
    )


def code_name_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every line code in both ledgers with its latest name and its period of use."""
    return classification.code_catalog(InputReader(spark, data_dir).ledger("line_name"))


def approx_distinct_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct budgets with an amount on each code, per year and overall."""
    return estimates.budgets_per_code(InputReader(spark, data_dir).ledger("cod_budget"))
