"""Jobs that feed the dashboard directly: its selectors, its line chart and the full refresh."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from townledger.categories import CHART_INDICATORS
from townledger.defaults import BASE_YEAR, SELECTED_YEAR
from townledger.errors import check_choice, check_years
from townledger.operators import bridge, coverage, overlay, ranking, selection, totals
from townledger.operators.joins import union_by_name
from townledger.plans import marts
from townledger.sources.inputs import COARSE_TAXONOMY, InputReader
from townledger.sources.reports import (
    MART_TABLE,
    MART_INPUTS,
    has_only_mart,
    read_reports,
)
from townledger.sources.store import Store
from townledger.workspace import checkpoint, run_concurrently


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    base_year: int = BASE_YEAR,
    year: int = SELECTED_YEAR,
) -> DataFrame:
    """Publish the five dashboard datasets and return their row and city counts.

    Inputs and years are validated before anything is written. Each dataset is committed with its
    lineage (input fingerprint and years), so a rerun after an interruption builds only missing or
    stale datasets. The ledgers are scanned once for all datasets, and not at all if only the years
    or the indicator table have changed.
    """
    check_years(base_year, year)
    inputs = InputReader(spark, data_dir)
    store = Store(spark, output_dir)
    indicators = inputs.table("city_indicators", *totals.REPORT_KEYS, "income")
    ledger, taxonomy = inputs.ledger_with(COARSE_TAXONOMY)
    ledger_fingerprint = inputs.fingerprint(*MART_INPUTS)
    years = [base_year, year]
    lineages = dict.fromkeys(
        ["revenues", "current_surplus", "overlay"], [ledger_fingerprint]
    )
    lineages["bridge"] = [ledger_fingerprint, *years]
    lineages["ranking"] = [inputs.fingerprint("city_indicators"), *years]

    dataset_builders = {
        "revenues": totals.revenue_dataset,
        "current_surplus": totals.surplus_dataset,
        "overlay": overlay.calendar_overlay,
        "bridge": partial(_build_bridges, years=(base_year, year)),
    }
    stale_datasets = [
        name for name, lineage in lineages.items() if store.note(name) != lineage
    ]

    def publish_from_reports() -> None:
        names = [name for name in stale_datasets if name in dataset_builders]
        if not names:
            return
        if names == ["bridge"]:
            reports = totals.to_cents(store.read("current_surplus"))
        else:
            reports = checkpoint(totals.monthly_reports(ledger, taxonomy))

        def publish_dataset(name: str) -> None:
            store.publish(name, dataset_builders[name](reports), note=lineages[name])

        run_concurrently(spark, [partial(publish_dataset, name) for name in names])

    def publish_ranking() -> None:
        if "ranking" in stale_datasets:
            changes = ranking.latest_changes(indicators, ["income"], base_year, [year])
            ranked = ranking.rank_cities(changes).drop(*ranking.RANKING_KEYS)
            store.publish("ranking", ranked, note=lineages["ranking"])

    run_concurrently(spark, [publish_from_reports, publish_ranking])
    # An earlier run may have been interrupted between committing a dataset and exporting it.
    for name in lineages.keys() - stale_datasets:
        store.export(name)
    counts = (count("*").alias("row_count"), count_distinct("city").alias("city_count"))
    return union_by_name(
        store.read(n).select(lit(n).alias("output_name"), *counts) for n in lineages
    )


def mart_selection_serve(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    city: str | None = None,
    indicator: str = "Total revenues",
    base_year: int = BASE_YEAR,
    year: int = SELECTED_YEAR,
) -> DataFrame:
    """Return the line chart and bridge rows for one selection, using only the stored mart.

    ``data_dir`` may contain just the mart. If it contains the ledgers, they are first aggregated
    into a mart in ``output_dir``, unless the mart there was built from the same files.
    """
    check_choice("indicator", indicator, CHART_INDICATORS)
    check_years(base_year, year)
    inputs = InputReader(spark, data_dir)
    store = Store(spark, output_dir)
    if has_only_mart(inputs):
        mart = inputs.as_stored(MART_TABLE)
    elif MART_TABLE in store and store.note(MART_TABLE) == inputs.fingerprint(
        *MART_INPUTS
    ):
        mart = store.read(MART_TABLE)
    else:
        mart = marts.budget_mart_build(spark, data_dir, output_dir)
    return selection.chart_rows(
        totals.to_cents(mart), city, indicator, (base_year, year)
    )


def indicator_calendar_overlay(
    spark: SparkSession,
    data_dir: str,
    city: str | None = None,
    indicator: str | None = None,
) -> DataFrame:
    """The line chart: 'Total revenues' and 'Current surplus' of all years on one calendar."""
    return overlay.calendar_overlay(
        read_reports(InputReader(spark, data_dir)), city, indicator
    )


def overlay_line_labels(
    spark: SparkSession,
    data_dir: str,
    city: str | None = None,
    indicator: str | None = None,
) -> DataFrame:
    """Return the line chart title and the end-of-line year labels for each named city."""
    points = indicator_calendar_overlay(spark, data_dir, city, indicator)
    return overlay.line_labels(totals.named_cities(points))


def city_selector_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the selectable cities in order, each with its range of reported periods."""
    return coverage.city_list(InputReader(spark, data_dir).ledger())


def latest_month_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's lag behind a year's latest month; only up-to-date cities have a bridge."""
    return coverage.latest_months(InputReader(spark, data_dir).ledger())


def _build_bridges(reports: DataFrame, years: tuple[int, int]) -> DataFrame:
    return bridge.build_waterfall(bridge.latest_changes(reports, [years])).drop(
        *bridge.YEAR_COLUMNS
    )
