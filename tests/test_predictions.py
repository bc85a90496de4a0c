"""Tests that the ML jobs beat naive baselines on held-out data without leaking future data."""

import shutil
import statistics
from collections import Counter
from pathlib import Path

import pytest

from tests.compare import assert_same_rows, connect_duckdb, fetch_rows
from tests.made_up import STAFF, TAX, UNMAPPED_CODE, make_ledger_row, month
from townledger.plans import predictions
from townledger.sources.store import Store


def write_transformed_copy(
    data_dir: str, target_dir: Path, **query_templates: str
) -> str:
    """Copy the lookups and ledgers, applying optional per-ledger SQL (``{}`` is the table name)."""
    with connect_duckdb(data_dir) as connection:
        for table in ("incomes", "expenses"):
            query = query_templates.get(table, "FROM {}").format(table)
            connection.execute(f"COPY ({query}) TO '{target_dir / table}.parquet'")
    for lookup_path in Path(data_dir).glob("budget_categories*.parquet"):
        shutil.copyfile(lookup_path, target_dir / lookup_path.name)
    return str(target_dir)


def fetch_revenues(data_dir: str) -> dict:
    rows = fetch_rows(
        """SELECT city, strftime(rep_period, '%Y-%m'), sum(amount)::DOUBLE / 1e6 AS revenue
           FROM total_fund
           WHERE category IN ('Tax revenues', 'Non-tax revenues', 'Incoming transfers')
             AND city IS NOT NULL
           GROUP BY ALL HAVING revenue > 0""",
        data_dir,
    )
    return {(city, period): revenue for city, period, revenue in rows}


def fetch_december_surpluses(data_dir: str) -> dict:
    rows = fetch_rows(
        """SELECT city, year(rep_period), current_surplus
           FROM mart WHERE month(rep_period) = 12 AND city IS NOT NULL""",
        data_dir,
    )
    return {(city, year): surplus for city, year, surplus in rows}


def test_every_positive_september_revenue_has_finite_forecast(spark, odd_dir):
    result_df = predictions.year_end_revenue_forecast(spark, odd_dir)
    expected = [
        (city, int(period[:4]), revenue)
        for (city, period), revenue in fetch_revenues(odd_dir).items()
        if period in ("2023-09", "2024-09")
    ]
    assert_same_rows(result_df.drop("forecast"), expected)
    assert all(0 < row.forecast < float("inf") for row in result_df.collect())


@pytest.mark.parametrize("folder", ["sample_dir", "large_dir"])
def test_forecast_beats_run_rate_baseline_and_writes_metrics(
    spark, request, out, folder
):
    data_dir = request.getfixturevalue(folder)
    actuals = fetch_revenues(data_dir)
    eval_pairs = [
        (row, actuals[row.city, "2023-12"])
        for row in predictions.year_end_revenue_forecast(spark, data_dir, out).collect()
        if row.report_year == 2023 and (row.city, "2023-12") in actuals
    ]
    model_errors = [abs(row.forecast / actual - 1) for row, actual in eval_pairs]
    baseline_errors = [
        abs(row.september_revenue * 12 / 9 / actual - 1) for row, actual in eval_pairs
    ]
    assert statistics.median(model_errors) < statistics.median(baseline_errors)
    assert_same_rows(
        Store(spark, out).read("revenue_forecast_quality"),
        [
            (
                2023,
                len(eval_pairs),
                statistics.median_low(model_errors),
                statistics.median_low(baseline_errors),
            )
        ],
    )


def test_forecast_falls_back_to_run_rate_without_history(spark, tables):
    data_dir = tables(incomes=[make_ledger_row("A", "2024-09", TAX, 9e6)])
    forecasts_df = predictions.year_end_revenue_forecast(spark, data_dir)
    assert_same_rows(forecasts_df, [("A", 2024, 9.0, 12.0)])


def test_every_december_report_has_risk_score(spark, odd_dir):
    result_df = predictions.deficit_risk_model(spark, odd_dir)
    expected = [
        (city, year + 1, surplus)
        for (city, year), surplus in fetch_december_surpluses(odd_dir).items()
        if year in (2022, 2023)
    ]
    assert_same_rows(result_df.drop("risk"), expected)
    assert all(0 <= row.risk <= 1 for row in result_df.collect())


def test_risk_model_beats_prior_year_base_rate_and_writes_metrics(
    spark, large_dir, out
):
    in_deficit = {
        key: surplus < 0 for key, surplus in fetch_december_surpluses(large_dir).items()
    }
    base_rate = statistics.mean(
        outcome for (_, year), outcome in in_deficit.items() if year == 2022
    )
    eval_pairs = [
        (row.risk, in_deficit[row.city, 2023])
        for row in predictions.deficit_risk_model(spark, large_dir, out).collect()
        if row.target_year == 2023 and (row.city, 2023) in in_deficit
    ]
    model_brier = statistics.mean((risk - outcome) ** 2 for risk, outcome in eval_pairs)
    baseline_brier = statistics.mean(
        (base_rate - outcome) ** 2 for _, outcome in eval_pairs
    )
    assert model_brier < baseline_brier
    assert_same_rows(
        Store(spark, out).read("deficit_risk_quality"),
        [(2023, len(eval_pairs), model_brier, baseline_brier)],
    )


@pytest.mark.parametrize(
    "job, last_visible",
    [
        (predictions.year_end_revenue_forecast, "2023-09-01"),
        (predictions.deficit_risk_model, "2022-12-01"),
    ],
)
def test_future_data_does_not_leak_into_predictions(
    spark, sample_dir, tmp_path, job, last_visible
):
    cutoff_sql = (
        f"FROM {{}} WHERE rep_period <= DATE '{last_visible}' ORDER BY fakt_amt"
    )
    truncated_dir = write_transformed_copy(
        sample_dir, tmp_path, incomes=cutoff_sql, expenses=cutoff_sql
    )
    predictions_2023 = [
        row for row in job(spark, sample_dir).collect() if row[1] == 2023
    ]
    assert sorted(job(spark, truncated_dir).collect()) == sorted(predictions_2023)


def fetch_train_and_inference_examples(data_dir: str) -> tuple[list, list]:
    """Return the training examples and the inference examples (unlabelled or held out)."""
    query = """SELECT DISTINCT categ, code, line_name, category FROM classified
                   WHERE line_name IS NOT NULL AND (category IS NULL OR code % 7 = 0) = {}"""
    return fetch_rows(query.format("false"), data_dir), fetch_rows(
        query.format("true"), data_dir
    )


def test_every_inference_example_gets_category_from_same_ledger(spark, odd_dir):
    train_examples, inference_examples = fetch_train_and_inference_examples(odd_dir)
    rows = predictions.category_from_line_name(spark, odd_dir).collect()
    assert_same_rows([row[:4] for row in rows], inference_examples)
    train_labels = {(categ, category) for categ, _, _, category in train_examples}
    assert {(row.categ, row.suggested_category) for row in rows} <= train_labels


def test_name_classifier_beats_majority_class_baseline_and_writes_metrics(
    spark, large_dir, out
):
    train_examples, _ = fetch_train_and_inference_examples(large_dir)
    class_counts = Counter(
        (categ, category) for categ, _, _, category in train_examples
    )
    majority_class = dict(pair for pair, _ in reversed(class_counts.most_common()))
    result_df = predictions.category_from_line_name(spark, large_dir, out)
    held_out = result_df.where("true_category IS NOT NULL").collect()
    model_accuracy = statistics.fmean(
        row.suggested_category == row.true_category for row in held_out
    )
    baseline_accuracy = statistics.fmean(
        majority_class[row.categ] == row.true_category for row in held_out
    )
    assert model_accuracy > baseline_accuracy
    assert_same_rows(
        Store(spark, out).read("suggested_categories_quality"),
        [(len(held_out), model_accuracy, baseline_accuracy)],
    )


def test_name_classifier_ignores_code_case_and_extra_whitespace(spark, tables):
    names = {1: "податок на землю", 2: "податок на дохід", 31: "субвенція на освіту"}
    names |= {7: " СУБВЕНЦІЯ   на Освіту ", UNMAPPED_CODE: "субвенція", None: "Податок"}
    data_dir = tables(
        incomes=[
            make_ledger_row("A", "2024-03", code, 1.0, name_inc=name)
            for code, name in names.items()
        ],
        expenses=[
            make_ledger_row(
                "A", "2024-03", UNMAPPED_CODE, 1.0, cod_cons_ek_name="податок"
            )
        ],
    )
    result_df = predictions.category_from_line_name(spark, data_dir)
    assert_same_rows(
        result_df.select("categ", "code", "suggested_category"),
        [
            ("INC", 7, "Incoming transfers"),
            ("INC", UNMAPPED_CODE, "Incoming transfers"),
            ("INC", None, "Tax revenues"),
            ("EXP", UNMAPPED_CODE, None),
        ],
    )


# Synthetic anomalies. Each predicate selects the expense rows to corrupt for some cities and months.
UNIT_ERROR_PREDICATE = "length(city) = 10 AND rep_period = DATE '2024-06-01'"
DOUBLED_ROWS_PREDICATE = (
    "length(city) = 11 AND rep_period = DATE '2024-02-01' AND cod_budget = last_budget"
)
MISSING_ROWS_PREDICATE = """rep_period IN (DATE '2024-04-01', DATE '2024-09-01')
          AND cod_budget = last_budget AND cod_budget != first_budget"""
BUDGET_BOUNDS_SUBQUERY = """(SELECT *, min(cod_budget) OVER report AS first_budget,
                          max(cod_budget) OVER report AS last_budget
                   FROM expenses WINDOW report AS (PARTITION BY city, rep_period))"""

# Reports that cover all of their city's budgets and have no duplicate, incomplete or mislabelled rows.
VALID_REPORTS_SQL = """
    SELECT city, rep_period
    FROM (
        SELECT *, bool_and(
            coalesce(fund_typ IN ('C', 'S', 'T') AND code > 0, false)
            AND city IS NOT NULL AND fakt_amt IS NOT NULL
        ) OVER (PARTITION BY cod_budget, rep_period) AS is_whole
        FROM ledger
    )
    WHERE fund_typ = 'T' AND year(rep_period) = 2024 AND city IS NOT NULL
    GROUP BY city, rep_period
    QUALIFY bool_and(is_whole) AND count(*) = count(DISTINCT (categ, cod_budget, code))
        AND count(DISTINCT (categ, cod_budget)) = max(count(DISTINCT (categ, cod_budget)))
                OVER (PARTITION BY city)"""


def test_anomaly_detection_has_high_recall_and_low_false_positive_rate(
    spark, large_dir, tmp_path
):
    expenses_sql = f"""
        SELECT * REPLACE (fakt_amt * IF({UNIT_ERROR_PREDICATE}, 100, 1) AS fakt_amt)
        FROM {BUDGET_BOUNDS_SUBQUERY} WHERE ({MISSING_ROWS_PREDICATE}) IS NOT TRUE
        UNION ALL FROM {BUDGET_BOUNDS_SUBQUERY} WHERE {DOUBLED_ROWS_PREDICATE}"""
    data_dir = write_transformed_copy(large_dir, tmp_path, expenses=expenses_sql)
    scores = predictions.report_anomaly_scores(spark, data_dir).collect()
    flagged_reports = {(row.city, row.rep_period) for row in scores if row.needs_review}
    valid_reports = set(fetch_rows(VALID_REPORTS_SQL, large_dir))
    for predicate in (
        UNIT_ERROR_PREDICATE,
        DOUBLED_ROWS_PREDICATE,
        MISSING_ROWS_PREDICATE,
    ):
        affected_sql = f"SELECT city, rep_period FROM {BUDGET_BOUNDS_SUBQUERY} WHERE fund_typ = 'T' AND {predicate}"
        corrupted_reports = set(fetch_rows(affected_sql, large_dir)) & valid_reports
        valid_reports -= corrupted_reports
        assert len(corrupted_reports) >= 20
        assert len(corrupted_reports & flagged_reports) >= 0.95 * len(corrupted_reports)
    assert len(valid_reports) > len(scores) / 2 and len(
        flagged_reports & valid_reports
    ) <= 0.05 * len(valid_reports)


def test_report_missing_recurring_category_needs_review(spark, tables):
    periods = [
        f"{year}-{month_num:02d}" for year in (2023, 2024) for month_num in range(1, 13)
    ]
    data_dir = tables(
        incomes=[
            make_ledger_row("A", period, TAX, month(period).month * 2e6)
            for period in periods
        ],
        expenses=[
            make_ledger_row("A", period, STAFF, month(period).month * 1e6)
            for period in periods[:-1]
        ],
    )
    [flagged] = (
        predictions.report_anomaly_scores(spark, data_dir)
        .where("needs_review")
        .collect()
    )
    assert (flagged.rep_period, flagged.missing_categories) == (
        month("2024-12"),
        ["Staff costs"],
    )
