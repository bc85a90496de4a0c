"""The probability that a city ends a year in deficit, predicted from the previous year's reports.

The model is a logistic regression on three features, each scaled to [-1, 1]. The December margin is
the strongest predictor, but one null amount can flip it, so the other two use all of the year's
reports.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    bool_or,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    month,
    rint,
    when,
)

from townledger.functions import typed_literal
from townledger.functions.money import cents_to_millions
from townledger.operators.totals import named_cities
from townledger.workspace import run_concurrently

FEATURES = ["december_margin", "mean_margin", "deficit_share"]

# Margins are clipped here: larger ones usually indicate an incomplete report and add no signal.
MAX_MARGIN = 0.3

# Regularizes towards even odds, which keeps the weights finite with few cities or a single class.
L2_PENALTY = 1.0

# Much coarser than the noise from Spark's summation order, so that reruns are reproducible.
WEIGHT_DECIMALS = 6


def build_year_end_features(reports: DataFrame) -> DataFrame:
    """Build features for each named city and year with a December report.

    ``target_year`` is the following year, and ``in_deficit`` is its label, null until its December
    report is available. A margin is the surplus divided by revenues.
    """
    surplus = col("current_surplus")
    is_december = month("rep_period") == 12
    scaled_margin = surplus / greatest("total_revenues", lit(1)) / MAX_MARGIN
    # Quantize to whole hundredths, so that the mean does not depend on summation order.
    margin = rint(least(greatest(scaled_margin, lit(-1)), lit(1)) * 100)
    features = [
        F.max(when(is_december, margin)) / 100,
        avg(margin) / 100,
        avg(when(surplus < 0, 1).otherwise(-1)),
    ]
    next_year_window = (
        Window.partitionBy("city").orderBy("target_year").rangeBetween(1, 1)
    )
    return (
        named_cities(reports)
        .groupBy("city", (F.year("rep_period") + 1).alias("target_year"))
        .agg(
            cents_to_millions(F.max(when(is_december, surplus))).alias(
                "previous_surplus"
            ),
            *(feature.alias(name) for name, feature in zip(FEATURES, features)),
        )
        .where("previous_surplus IS NOT NULL")
        .withColumn(
            "in_deficit", bool_or(col("previous_surplus") < 0).over(next_year_window)
        )
    )


def predict_deficit_risk(features: DataFrame, years: Sequence[int]) -> DataFrame:
    """Predict each target year's ``risk`` from ``build_year_end_features``, training on prior years."""
    examples = features.where("in_deficit IS NOT NULL")
    fit_tasks = [
        partial(_fit, examples.where(col("target_year") < year)) for year in years
    ]
    models = dict(zip(years, run_concurrently(features.sparkSession, fit_tasks)))
    weights = typed_literal(models, "map<string, array<double>>")[
        col("target_year").cast("string")
    ]
    log_odds = weights[0] + sum(
        weights[n] * col(name) for n, name in enumerate(FEATURES, 1)
    )
    risks = features.withColumn("risk", 1 / (1 + exp(-log_odds)))
    return risks.where(col("target_year").isin(*years))


def risk_errors(risks: DataFrame) -> DataFrame:
    """Return the Brier score of the model and of a constant baseline per year with December actuals.

    The baseline predicts the share of cities that were in deficit the previous December.
    """
    label = col("in_deficit").cast("int")
    rate = avg(label)
    baseline = avg((col("previous_surplus") < 0).cast("int"))
    return (
        risks.groupBy("target_year")
        .agg(
            count(label).alias("city_count"),
            avg((col("risk") - label) ** 2).alias("model_error"),
            (rate * (1 - rate) + (baseline - rate) ** 2).alias("constant_guess_error"),
        )
        .where("city_count > 0")
    )


def _fit(examples: DataFrame) -> list[float]:
    """Return the intercept and weights, fitted with one all-zero synthetic example added per class."""
    synthetic_rows = examples.sparkSession.range(2, numPartitions=1).select(
        "id", array_repeat(lit(0.0), len(FEATURES))
    )
    rows = examples.select(col("in_deficit").cast("long"), array(*FEATURES)).union(
        synthetic_rows
    )
    training = rows.toDF("label", "values").withColumn(
        "features", array_to_vector("values")
    )
    model = LogisticRegression(
        regParam=L2_PENALTY / rows.count(), standardization=False
    ).fit(training)
    return [
        round(float(weight), WEIGHT_DECIMALS)
        for weight in (model.intercept, *model.coefficients)
    ]
