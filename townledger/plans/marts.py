"""Jobs that aggregate the ledgers by city, month and category. Values are in millions."""

from pyspark.sql import DataFrame, SparkSession

from townledger.operators import classification, identity, totals
from townledger.operators.totals import REPORT_KEYS
from townledger.sources.inputs import COARSE_TAXONOMY, DETAILED_TAXONOMY, InputReader
from townledger.sources.reports import MART_TABLE, MART_INPUTS
from townledger.sources.store import Transaction, Store


def budget_mart_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the wide mart: every category, total revenues and current surplus per report.

    Expenses are negative. A category is null if any of its amounts is null, and the two totals
    skip nulls. A rerun overwrites the ``budget_mart`` table.
    """
    inputs = InputReader(spark, data_dir)
    fingerprint = inputs.fingerprint(*MART_INPUTS) if output_dir else None
    reports = totals.monthly_reports(*inputs.ledger_with(COARSE_TAXONOMY))
    return Store(spark, output_dir).publish(
        MART_TABLE, totals.to_millions(reports), note=fingerprint
    )


def total_revenues_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish ``revenues``: taxes, non-tax revenues, transfers and their total per report.

    Capital revenues are excluded as non-recurring. A month with only expenses has a total of 0.
    """
    reports = totals.monthly_reports(
        *InputReader(spark, data_dir).ledger_with(COARSE_TAXONOMY)
    )
    return Store(spark, output_dir).publish("revenues", totals.revenue_dataset(reports))


def current_surplus_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish ``current_surplus``: current revenues minus current expenses."""
    reports = totals.monthly_reports(
        *InputReader(spark, data_dir).ledger_with(COARSE_TAXONOMY)
    )
    return Store(spark, output_dir).publish(
        "current_surplus", totals.surplus_dataset(reports)
    )


def ledger_indicator_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Derive the three ranking indicators from the ledgers and publish them as CSV.

    The table is named ``city_indicators``, so ranking jobs can use ``output_dir`` as their input.
    """
    reports = totals.monthly_reports(
        *InputReader(spark, data_dir).ledger_with(COARSE_TAXONOMY)
    )
    indicators = totals.ranking_indicators(reports)
    return Store(spark, output_dir).publish("city_indicators", indicators, "csv")


def category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate both ledgers into one long-format table; ``category_pos`` is the display order."""
    ledger, taxonomy = InputReader(spark, data_dir).ledger_with(COARSE_TAXONOMY)
    return totals.category_totals(ledger, taxonomy).select(
        *REPORT_KEYS,
        "categ",
        "category",
        taxonomy.position().alias("category_pos"),
        "value"
    )


def detailed_category_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish totals by detailed category in long and wide format, and return the long table."""
    ledger, taxonomy = InputReader(spark, data_dir).ledger_with(DETAILED_TAXONOMY)
    txn = Transaction(Store(spark, output_dir))
    txn.replace(
        "detailed_totals", totals.category_totals(ledger, taxonomy).drop("cents")
    )
    detailed_totals = txn.written("detailed_totals")
    txn.replace("detailed_mart", totals.pivot_categories(detailed_totals, taxonomy))
    txn.commit()
    return detailed_totals.select(
        *REPORT_KEYS, "categ", "category", "value", "row_count"
    )


def classified_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the ledger lines of all funds with coarse and detailed categories, for drill-down.

    Amounts are kept as reported: in currency units, with expenses positive. The table is as large
    as the ledgers, so it is exported only by an explicit call to ``Store.export``.
    """
    inputs = InputReader(spark, data_dir)
    ledger, coarse, detailed = inputs.ledger_with(
        COARSE_TAXONOMY, DETAILED_TAXONOMY, columns=["cod_budget"]
    )
    lines = ledger.select(
        "categ", *REPORT_KEYS, "fund_typ", "cod_budget", "code", "fakt_amt"
    )
    txn = Transaction(Store(spark, output_dir))
    txn.replace(
        "classified_ledger", classification.with_categories(lines, coarse, detailed)
    )
    txn.commit()
    return txn.written("classified_ledger")


def merged_city_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the wide mart with spelling variants and merged cities combined into one series each.

    Names resolve to the same city if one budget is listed under them or has reported a month
    mostly under them; isolated mislabelled rows create no link. The canonical name is the first in
    code point order. ``name_count`` and the truncated ``merged_names`` column summarise each group,
    and the ``merged_names`` table has the full mapping. Names are remapped on the totals, which are
    then re-aggregated, so no ledger row goes through a join.
    """
    inputs = InputReader(spark, data_dir)
    ledger, taxonomy = inputs.ledger_with(COARSE_TAXONOMY, columns=["cod_budget"])
    groups = identity.name_groups(
        identity.reporting_names(ledger), inputs.table("city_codes")
    )
    merged = (
        totals.report_totals(totals.classified_lines(ledger, taxonomy), taxonomy)
        .transform(identity.under_group_names, groups)
        .transform(totals.reported_categories)
        .transform(totals.report_totals, taxonomy)
        .transform(totals.mart_columns, taxonomy)
    )
    store = Store(spark, output_dir)
    name_mapping = store.publish(
        "merged_names", groups.where("city != group_city").drop("codes")
    )
    labelled = identity.with_merged_names(totals.to_millions(merged), name_mapping)
    return store.publish("merged_city_mart", labelled)
