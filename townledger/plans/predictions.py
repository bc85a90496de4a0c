"""Jobs that train and apply models on the ledgers.

Each of the three prediction jobs also publishes and logs its holdout metrics alongside a naive
baseline, so it is immediately visible when a model stops outperforming the baseline.
"""

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from townledger.categories import INCOME
from townledger.defaults import LAST_FULL_YEAR, SELECTED_YEAR
from townledger.models import anomalies, forecast, names, risk
from townledger.operators.totals import monthly_reports
from townledger.sources.inputs import COARSE_TAXONOMY, InputReader
from townledger.sources.store import Transaction, Store
from townledger.workspace import checkpoint

log = logging.getLogger(__name__)

# The last full year, which can be evaluated against December actuals, and the year in progress.
PREDICTED_YEARS = (LAST_FULL_YEAR, SELECTED_YEAR)


def year_end_revenue_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Sequence[int] = PREDICTED_YEARS,
) -> DataFrame:
    """Publish ``revenue_forecast``: each city's year-end revenue, forecast as of September."""
    incomes, taxonomy = InputReader(spark, data_dir).ledger_with(
        COARSE_TAXONOMY, categs=[INCOME]
    )
    revenues = checkpoint(forecast.autumn_revenues(incomes, taxonomy))
    forecasts = forecast.forecast_year_end(revenues, years)
    published = _publish(
        spark, output_dir, "revenue_forecast", forecasts, forecast.forecast_errors
    )
    return published.selectExpr(
        "city", "report_year", "september AS september_revenue", "forecast"
    )


def deficit_risk_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Sequence[int] = PREDICTED_YEARS,
) -> DataFrame:
    """Publish ``deficit_risk``: each city's deficit probability, predicted from prior years."""
    reports = monthly_reports(
        *InputReader(spark, data_dir).ledger_with(COARSE_TAXONOMY)
    )
    risks = risk.predict_deficit_risk(
        checkpoint(risk.build_year_end_features(reports)), years
    )
    published = _publish(spark, output_dir, "deficit_risk", risks, risk.risk_errors)
    return published.select("city", "target_year", "previous_surplus", "risk")


def category_from_line_name(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish ``suggested_categories`` for unclassified lines, predicted from their names.

    The output also includes the classified lines held out from training, with their true category.
    """
    ledger, taxonomy = InputReader(spark, data_dir).ledger_with(
        COARSE_TAXONOMY, columns=["line_name"]
    )
    lines = checkpoint(names.prepare_line_names(ledger, taxonomy))
    suggestions = names.suggest_categories(lines)
    evaluate = partial(names.held_out_accuracy, lines)
    return _publish(spark, output_dir, "suggested_categories", suggestions, evaluate)


def report_anomaly_scores(
    spark: SparkSession,
    data_dir: str,
    year: int = SELECTED_YEAR,
    limit: float = anomalies.REVIEW_THRESHOLD,
) -> DataFrame:
    """Score a year's reports for review before publishing, with each one's most anomalous category.

    This detects reports that were loaded twice or in the wrong unit, or that are missing a budget,
    a category or an entire ledger.
    """
    ledger, taxonomy = InputReader(spark, data_dir).ledger_with(
        COARSE_TAXONOMY, columns=["cod_budget"]
    )
    reports = checkpoint(monthly_reports(ledger, taxonomy))
    return anomalies.score_reports(
        reports, anomalies.check_budget_ledgers(ledger), year, limit
    )


def _publish(
    spark: SparkSession,
    output_dir: str | None,
    table: str,
    predictions: DataFrame,
    assess: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Commit predictions to ``table`` and metrics (at most one row per year) to <table>_quality."""
    txn = Transaction(Store(spark, output_dir))
    metrics_table = f"{table}_quality"
    txn.replace(table, predictions)
    stored_predictions = txn.written(table)
    txn.replace(metrics_table, assess(stored_predictions))
    txn.commit()
    for row in txn.written(metrics_table).collect():
        log.info("%s: %s", metrics_table, row.asDict())
    return stored_predictions
