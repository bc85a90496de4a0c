"""Tests that sketch-based approximations stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql.functions import isnull

from tests.compare import fetch_rows
from townledger.operators.estimates import QUANTILES, budgets_per_code
from townledger.plans import codes, rankings, structure


@pytest.fixture(params=["odd_dir", "large_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_quantile_rank_error_is_within_one_percent(spark, data_dir):
    groups = fetch_rows(
        """SELECT categ, category, rep_period, list_sort(list(fakt_amt))
           FROM total_fund WHERE fakt_amt IS NOT NULL GROUP BY ALL""",
        data_dir,
    )
    amounts_by_group = {tuple(key): amounts for *key, amounts in groups}
    rows = structure.approx_amount_quantiles(spark, data_dir).collect()
    assert len(rows) == len(amounts_by_group)
    for row in rows:
        amounts = amounts_by_group[row.categ, row.category, row.rep_period]
        assert row.row_count == len(amounts)
        assert amounts[0] <= row.p50 <= row.p90 <= row.p99 <= amounts[-1]
        for name, probability in QUANTILES.items():
            assert (
                bisect_left(amounts, row[name])
                <= (probability + 0.01) * len(amounts) + 1
            )
            assert (
                bisect_right(amounts, row[name])
                >= (probability - 0.01) * len(amounts) - 1
            )


def test_approx_distinct_budget_counts_are_within_five_percent(spark, data_dir):
    groups = fetch_rows(
        """SELECT categ, code, year(rep_period) AS year, count(*), count(DISTINCT cod_budget)
           FROM total_fund WHERE code IS NOT NULL AND fakt_amt <> 0
           GROUP BY categ, code, ROLLUP (year)""",
        data_dir,
    )
    exact_counts = {row[:3]: row[3:] for row in groups}
    rows = codes.approx_distinct_budgets(spark, data_dir).collect()
    assert len(rows) == len(exact_counts)
    for row in rows:
        row_count, budget_count = exact_counts[row.categ, row.code, row.report_year]
        assert row.row_count == row_count
        assert row.budget_count == pytest.approx(budget_count, rel=0.05)


def test_duplicates_do_not_change_high_cardinality_budget_count(spark):
    ledger_df = spark.range(200_000).selectExpr(
        "'INC' AS categ",
        "'T' AS fund_typ",
        "5L AS code",
        "1D AS fakt_amt",
        "DATE '2024-01-01' AS rep_period",
        "CAST(id AS STRING) AS cod_budget",
    )
    baseline_count, count_with_duplicates = (
        budgets_per_code(df).where(isnull("report_year")).first().budget_count
        for df in (ledger_df.coalesce(1), ledger_df.union(ledger_df).repartition(5))
    )
    assert baseline_count == count_with_duplicates == pytest.approx(200_000, rel=0.05)


def test_approx_percentile_ranks_are_monotonic_and_within_one_percent(spark, data_dir):
    exact_changes = fetch_rows(
        """SELECT now.city, now.rep_period, (now.figure - base.figure) / base.figure
           FROM figures now
           JOIN figures base ON base.city = now.city AND base.indicator = now.indicator
                            AND base.rep_period = make_date(2021, month(now.rep_period), 1)
           WHERE now.indicator = 'income' AND year(now.rep_period) BETWEEN 2022 AND 2024
             AND now.figure IS NOT NULL AND base.figure <> 0""",
        data_dir,
    )
    rows = rankings.approx_change_percentiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(exact_changes)
    pairs_by_month = defaultdict(list)
    for row in rows:
        pairs_by_month[row.rep_period].append((row.pct_change, row.standing))
    for pairs in pairs_by_month.values():
        changes, percentile_ranks = zip(*sorted(pairs))
        assert list(percentile_ranks) == sorted(percentile_ranks)
        assert len(set(pairs)) == len(set(changes))
        for change, percentile_rank in pairs:
            assert percentile_rank >= bisect_left(changes, change) / len(pairs) - 0.01
            assert percentile_rank <= bisect_right(changes, change) / len(pairs) + 0.01
