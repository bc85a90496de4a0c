"""Read the monthly reports used by the charts, from the ledgers or a materialized mart."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from townledger.operators import bridge, totals
from townledger.sources.inputs import COARSE_TAXONOMY, InputReader

MART_TABLE = "budget_mart"
MART_INPUTS = ("incomes", "expenses", COARSE_TAXONOMY)


def has_only_mart(reader: InputReader) -> bool:
    """Return whether the inputs contain a mart but no ledger, which would be the fresher source."""
    return MART_TABLE in reader and "incomes" not in reader


def read_reports(reader: InputReader) -> DataFrame:
    """Return ``monthly_reports`` from the ledgers, falling back to the stored mart."""
    if has_only_mart(reader):
        return totals.to_cents(reader.as_stored(MART_TABLE))
    return totals.monthly_reports(*reader.ledger_with(COARSE_TAXONOMY))


def read_surplus_changes(
    reader: InputReader, year_pairs: Sequence[tuple[int, int]]
) -> DataFrame:
    """Return ``surplus_changes``, filtering ledgers to the compared months before aggregating."""
    if has_only_mart(reader):
        return bridge.latest_changes(read_reports(reader), year_pairs)
    ledger_df, taxonomy = reader.ledger_with(COARSE_TAXONOMY)
    comparisons = bridge.latest_comparisons(totals.total_fund(ledger_df), year_pairs)
    reports_df = totals.monthly_reports(
        bridge.filter_compared_periods(ledger_df, comparisons), taxonomy
    )
    return bridge.surplus_changes(reports_df, comparisons)
