"""Scalability tests: scan pruning, shuffle counts and data skew handling."""

import re
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    input_file_name,
    least,
    lit,
    spark_partition_id,
    when,
)

from tests import made_up
from tests.compare import assert_same_rows
from townledger import workspace
from townledger.cli import JOBS
from townledger.models import forecast
from townledger.operators import repairs
from townledger.operators.joins import join_on, salted_join
from townledger.sources.inputs import InputReader
from townledger.sources.schemas import DATASETS
from townledger.sources.store import Transaction, Store

COPIES = 30_000


@pytest.fixture(scope="module")
def hot_dir(tmp_path_factory) -> str:
    """Write the edge-case tables, skewing each by repeating one ordinary row ``COPIES`` times."""
    edge_cases = made_up.make_edge_case_tables(seed=1)
    hot_row = made_up.make_revision_row(
        10**6, "2024-10-01", "Velmarosk", "2024-09", made_up.TAX, 1.0
    )
    hot_row |= dict(
        zat_amt=2.0, income=1.0, cod_fina=1, name_inc="rent", cod_cons_ek_name="rent"
    )
    hot_rows = dict.fromkeys(
        [*DATASETS, "city_indicators", "income_revisions"], hot_row
    )
    hot_rows |= dict.fromkeys(
        ["financing_debts", "credits"], hot_row | dict(rep_period="09.2024")
    )
    hot_rows["report_files"] = made_up.export(
        10**6, "2024-10-01", "09.2024,T,01,5,1.00"
    )
    skewed_tables = {
        name: edge_cases[name] + [row] * COPIES for name, row in hot_rows.items()
    }
    return made_up.write_tables(
        tmp_path_factory.mktemp("hot"), **edge_cases | skewed_tables
    )


def get_executed_plan_nodes(df: DataFrame) -> list[tuple[str, JavaObject]]:
    """Execute the query and return the (name, node) pairs of its final adaptive plan."""
    df.collect()
    nodes = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        name = node.nodeName().strip()
        nodes.append((name, node))
        if name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            stack.append(node.plan())
        for subplans in (node.children(), node.subqueries()):
            stack += [subplans.apply(index) for index in range(subplans.size())]
    return nodes


def get_pushed_date_bounds(scan_metadata: str) -> list[str]:
    """Return the inclusive ``rep_period`` bounds pushed down to a Parquet scan."""
    return re.findall(r"ThanOrEqual\(rep_period,([0-9-]+)\)", scan_metadata)


def get_max_shuffle_rows(nodes: list[tuple[str, JavaObject]]) -> int:
    shuffle_metrics = [node.metrics() for name, node in nodes if name == "Exchange"]
    return max(
        (metrics.apply("shuffleRecordsWritten").value() for metrics in shuffle_metrics),
        default=0,
    )


def get_max_broadcast_rows(nodes: list[tuple[str, JavaObject]]) -> int:
    broadcast_metrics = [
        node.metrics() for name, node in nodes if name == "BroadcastExchange"
    ]
    return max(
        (metrics.apply("numOutputRows").value() for metrics in broadcast_metrics),
        default=0,
    )


@pytest.mark.parametrize(
    "job, shuffles",
    [
        ("category_totals", 1),
        ("fiscal_ratios", 1),
        ("duplicate_ledger_lines", 1),
        ("fund_reconciliation", 1),
        ("falling_line_amounts", 1),
        ("surplus_bridge", 2),
        ("indicator_calendar_overlay", 2),
        ("category_lag_changes", 2),
        ("monthly_flows", 2),
        ("deficit_streaks", 2),
        ("latest_month_by_city", 2),
        ("missing_reports", 3),
        ("regional_rollup", 4),
    ],
)
def test_job_scans_each_ledger_once_and_avoids_slow_operators(
    spark, odd_dir, job, shuffles
):
    node_names = [
        name for name, _ in get_executed_plan_nodes(JOBS[job](spark, odd_dir))
    ]
    assert node_names.count("Scan parquet") == 2
    assert node_names.count("Exchange") == shuffles
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop|SortAggregate", " ".join(node_names)
    )


def test_duplicate_detection_shuffles_five_keys_and_four_aggregates(spark, odd_dir):
    nodes = dict(
        get_executed_plan_nodes(JOBS["duplicate_ledger_lines"](spark, odd_dir))
    )
    assert nodes["Exchange"].output().size() == 5 + 4


def test_city_bridge_pushes_down_fund_city_and_month_filters(spark, odd_dir):
    nodes = get_executed_plan_nodes(JOBS["city_bridge_labels"](spark, odd_dir))
    scans = [
        node.metadata().toString() for name, node in nodes if name == "Scan parquet"
    ]
    assert len(scans) == 2
    for scan in scans:
        assert "EqualTo(fund_typ,T)" in scan and "EqualTo(city,Velmarosk)" in scan
        assert get_pushed_date_bounds(scan) == [
            "2021-09-01",
            "2021-09-30",
            "2024-09-01",
            "2024-09-30",
        ]
        assert not re.search("name_inc|cod_cons_ek_name|zat_amt|cod_budget", scan)


@pytest.mark.parametrize(
    "job",
    [
        "category_totals",
        "surplus_change_top_codes",
        "regional_rollup",
        "revenue_concentration",
        "plan_amendment_history",
        "duplicate_ledger_lines",
        "code_name_catalog",
        "city_label_audit",
        "approx_amount_quantiles",
        "debt_financing_by_code",
        "overall_balance_financing",
        "restatement_impact",
        "indicator_outliers",
        "report_header_drift",
    ],
)
def test_hot_key_is_reduced_before_shuffle(spark, hot_dir, as_if_large, job):
    assert (
        0
        < get_max_shuffle_rows(get_executed_plan_nodes(JOBS[job](spark, hot_dir)))
        < COPIES / 5
    )


def test_repairs_scan_each_ledger_once_and_preaggregate_hot_key(
    spark, hot_dir, as_if_large
):
    reader = InputReader(spark, hot_dir)
    ledgers = {"INC": reader.table("incomes"), "EXP": reader.table("expenses")}
    nodes = get_executed_plan_nodes(repairs.budget_totals(ledgers, made_up.TAXONOMY))
    assert [name for name, _ in nodes].count("Scan parquet") == 2
    assert get_max_shuffle_rows(nodes) < COPIES / 5
    downstream_files = " ".join(JOBS["repair_impact"](spark, hot_dir).inputFiles())
    assert not re.search("incomes|expenses", downstream_files)


def test_forecast_pushes_down_september_and_december_filters(spark, tables):
    data_dir = tables(
        incomes=[made_up.make_ledger_row("A", "2023-09", made_up.TAX, 1.0)]
    )
    incomes_df = InputReader(spark, data_dir).ledger(categs=["INC"])
    nodes = dict(
        get_executed_plan_nodes(forecast.autumn_revenues(incomes_df, made_up.TAXONOMY))
    )
    scan = nodes["Scan parquet"].metadata().toString()
    assert get_pushed_date_bounds(scan) == [
        "2023-09-01",
        "2023-09-30",
        "2023-12-01",
        "2023-12-31",
    ]


@pytest.mark.parametrize("job", ["income_revision_upsert", "monthly_report_merge"])
def test_merge_does_not_shuffle_unchanged_rows_or_join_unaffected_months(
    spark, tables, as_if_large, monkeypatch, job
):
    periods = ("2024-08", "2024-09")
    data_dir = tables(
        incomes=[
            made_up.make_ledger_row(str(n), periods[n % 2], made_up.TAX, 1.0)
            for n in range(2_000)
        ],
        income_revisions=[
            made_up.make_revision_row(1, "2024-10-01", "1", "2024-09", made_up.TAX, 2.0)
        ],
        report_files=[made_up.export(1, "2024-10-01", "09.2024,T,011,5,2.00")],
    )
    writes = {}
    replace_parts = Transaction.replace_parts

    def spy_replace_parts(txn, table, df, *args, **kwargs):
        writes[table] = df, kwargs
        replace_parts(txn, table, df, *args, **kwargs)

    monkeypatch.setattr(Transaction, "replace_parts", spy_replace_parts)
    JOBS[job](spark, data_dir)
    ledger_df, write_options = writes["incomes"]
    nodes = get_executed_plan_nodes(ledger_df)
    assert write_options == {"rebalance": False} and get_max_shuffle_rows(nodes) < 10
    join_metrics = [node.metrics() for name, node in nodes if "Join" in name]
    assert (
        max(metrics.apply("numOutputRows").value() for metrics in join_metrics) <= 1_000
    )


@pytest.mark.parametrize("job", ["income_revision_upsert", "monthly_report_merge"])
def test_merge_distributes_ledger_sort_across_tasks(
    spark, tables, out, monkeypatch, job
):
    data_dir = tables(
        incomes=[
            made_up.make_ledger_row(str(n), "2024-09", made_up.TAX, 1.0)
            for n in range(2_000)
        ],
        income_revisions=[
            made_up.make_revision_row(1, "2024-10-01", "1", "2024-09", made_up.TAX, 2.0)
        ],
        report_files=[made_up.export(1, "2024-10-01", "09.2024,T,011,5,2.00")],
    )
    (ledger_path,) = Path(data_dir, "incomes.parquet").iterdir()
    pq.write_table(pq.read_table(ledger_path), ledger_path, row_group_size=100)
    monkeypatch.setattr(workspace, "SMALL_SCAN_BYTES", 8_000, raising=False)
    original_value = spark.conf.get(conf_key := "spark.sql.files.maxPartitionBytes")
    JOBS[job](spark, data_dir, out)
    files = Store(spark, out).read("incomes").select(input_file_name()).collect()
    assert len(files) >= 2_000 and max(Counter(files).values()) <= 700
    assert spark.conf.get(conf_key) == original_value


def test_new_reports_and_merge_summary_do_not_add_ledger_scans(
    spark, tables, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    october_lines = [f"10.2024,T,01{n},5,2.00" for n in range(100)]
    data_dir = tables(
        incomes=[
            made_up.make_ledger_row(str(n), "2024-09", made_up.TAX, 1.0)
            for n in range(100)
        ],
        report_files=[
            made_up.export(1, "2024-11-01", "09.2024,T,011,5,2.00", *october_lines)
        ],
    )
    writes = {}
    replace_parts = Transaction.replace_parts

    def spy_replace_parts(txn, table, df, *args, **kwargs):
        writes[table] = df
        replace_parts(txn, table, df, *args, **kwargs)

    monkeypatch.setattr(Transaction, "replace_parts", spy_replace_parts)
    reports_df = JOBS["monthly_report_merge"](spark, data_dir)
    nodes = get_executed_plan_nodes(writes["incomes"]) + get_executed_plan_nodes(
        reports_df
    )
    scan_locations = [
        node.relation().location() for name, node in nodes if name == "Scan parquet"
    ]
    assert (
        sum(
            "incomes.parquet" in location.rootPaths().toString()
            for location in scan_locations
        )
        == 2
    )
    action_counts = Counter(row.merge_action for row in reports_df.collect())
    assert action_counts == {"kept": 99, "replaced": 1, "added": 100}


def test_mart_refresh_does_not_broadcast_large_batch(spark, tables, monkeypatch):
    data_dir = tables(
        incomes=[
            made_up.make_ledger_row(str(n), "2024-09", made_up.TAX, 1.0)
            for n in range(600)
        ],
        income_revisions=[
            made_up.make_revision_row(
                n + offset, day, str(n), "2024-09", made_up.TAX, 2.0
            )
            for offset, day in ((0, "2024-10-01"), (200, "2024-11-01"))
            for n in range(offset, offset + 400)
        ],
    )
    nodes = []
    replace_parts = Transaction.replace_parts

    def spy_replace_parts(txn, table, df, *args, **kwargs):
        nodes.extend(get_executed_plan_nodes(df))
        replace_parts(txn, table, df, *args, **kwargs)

    monkeypatch.setattr(Transaction, "replace_parts", spy_replace_parts)
    monkeypatch.setattr("townledger.operators.joins._fits_broadcast", lambda df: False)
    monkeypatch.setattr("townledger.operators.joins.FILTER_WORDS", 16)
    totals_df = JOBS["revenue_mart_incremental_refresh"](spark, data_dir)
    assert_same_rows(totals_df.select("value", "row_count"), [(2e-6, 1)] * 600)
    assert get_max_broadcast_rows(nodes) <= 16


@pytest.mark.parametrize("hot_key", [7, None])
def test_salted_join_distributes_hot_key_and_matches_unsalted_join(
    spark, as_if_large, hot_key
):
    join_key = when(col("id") % 10 > 0, lit(hot_key)).otherwise(col("id") % 100)
    skewed_df = spark.range(7_000).withColumn("key", join_key)
    lookup_df = spark.range(50).toDF("key")
    lookup_df = lookup_df.withColumn("value", -col("key"))
    joined_df = salted_join(skewed_df, lookup_df, ["key"], ["id"], "left")
    rows = joined_df.withColumn("task", spark_partition_id()).collect()
    assert max(Counter(row.task for row in rows).values()) < 3_500
    assert_same_rows(
        [row[:-1] for row in rows], skewed_df.join(lookup_df, "key", "left").collect()
    )


def test_join_with_aggregated_lookup_uses_aqe_skew_join(spark, as_if_large, configure):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(COPIES, numPartitions=4).withColumn(
        "key", least("id", lit(100))
    )
    nodes = get_executed_plan_nodes(
        join_on(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    )
    assert "SortMergeJoin(skew=true)" in dict(nodes)
