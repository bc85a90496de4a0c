"""Multinomial naive Bayes classifier that suggests a line's category from its name.

Training is a word count and scoring is a join on the word, so the vocabulary never has to fit on
one machine; broadcast tables have at most one row per category. Each ledger has its own model.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    isnotnull,
    isnull,
    lit,
    ln,
    lower,
    map_from_entries,
    min_by,
    mode,
    regexp_extract_all,
    size,
    struct,
    upper,
    when,
    zeroifnull,
)

from townledger.lookups.taxonomy import Taxonomy
from townledger.operators.joins import join_on
from townledger.workspace import checkpoint

# Codes divisible by this are held out of training to evaluate the suggestions.
HOLD_OUT_DIVISOR = 7

# Additive smoothing: the pseudocount added to each word's count in each category.
SMOOTHING = 0.5

# Log-likelihoods are summed as integer millionths, so summation order cannot change a prediction.
_LOG_SCALE = 1_000_000

_NAME_KEYS = ("categ", "words")


def prepare_line_names(ledger: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Return the distinct codes and names, with ``true_category``, ``words`` and ``is_training``.

    The ledger must include ``line_name``. Tokenization ignores case, whitespace and punctuation.
    """
    words = regexp_extract_all(upper(lower("line_name")), lit(r"([\p{L}\p{M}\p{N}]+)"))
    is_held_out = col("code") % HOLD_OUT_DIVISOR == 0
    return (
        ledger.where("line_name IS NOT NULL")
        .select("categ", "code", "line_name")
        .distinct()
        .withColumns(
            {"true_category": taxonomy.label(taxonomy.classify()), "words": words}
        )
        .withColumn("is_training", isnotnull("true_category") & ~is_held_out)
    )


def suggest_categories(lines: DataFrame) -> DataFrame:
    """Predict ``suggested_category`` for held-out and unclassified ``prepare_line_names`` rows."""
    training = lines.where("is_training").selectExpr(
        *_NAME_KEYS, "true_category AS category"
    )
    lines_to_score = lines.where("NOT is_training")
    word_counts = checkpoint(
        training.selectExpr("categ", "category", "explode(words) AS word")
        .groupBy("categ", "word", "category")
        .count()
    )
    vocabulary = word_counts.groupBy("categ", "word").agg(
        map_from_entries(collect_list(struct("category", "count"))).alias("uses")
    )
    # Out-of-vocabulary words contribute nothing to any category's score.
    word_count = zeroifnull(col("uses")[col("category")])
    likelihood = (word_count + SMOOTHING) / col("smoothed_length")
    log_likelihood = when(isnull("uses"), 0).otherwise(_scaled_log(likelihood))
    best_category = min_by("category", struct(-col("score"), "category"))
    suggestions = (
        lines_to_score.select(*_NAME_KEYS)
        .distinct()
        .selectExpr(*_NAME_KEYS, "explode_outer(words) AS word")
        .transform(join_on, vocabulary, ["categ", "word"], "left")
        .join(broadcast(_category_stats(training, vocabulary)), "categ")
        .groupBy(*_NAME_KEYS, "category")
        .agg((_scaled_log(F.max("examples")) + F.sum(log_likelihood)).alias("score"))
        .groupBy(*_NAME_KEYS)
        .agg(best_category.alias("suggested_category"))
    )
    return join_on(lines_to_score, suggestions, _NAME_KEYS, "left").drop(
        "words", "is_training"
    )


def held_out_accuracy(lines: DataFrame, suggested: DataFrame) -> DataFrame:
    """Return the held-out accuracy of the suggestions and of a majority-class baseline."""
    majority_classes = (
        lines.where("is_training")
        .groupBy("categ")
        .agg(mode("true_category", deterministic=True).alias("guess"))
    )
    return (
        suggested.where("true_category IS NOT NULL")
        .join(broadcast(majority_classes), "categ", "left")
        .selectExpr(
            "count(*) AS example_count",
            "avg(CAST(suggested_category <=> true_category AS INT)) AS model_accuracy",
            "avg(CAST(guess <=> true_category AS INT)) AS constant_guess_accuracy",
        )
    )


def _category_stats(training: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return each category's number of ``examples`` and their total ``smoothed_length`` in words."""
    vocabulary_sizes = vocabulary.groupBy("categ").count()
    return (
        training.groupBy("categ", "category")
        .agg(count("*").alias("examples"), F.sum(size("words")).alias("length"))
        .join(broadcast(vocabulary_sizes), "categ", "left")
        .withColumn("smoothed_length", col("length") + SMOOTHING * col("count"))
        .select("categ", "category", "examples", "smoothed_length")
    )


def _scaled_log(value: Column) -> Column:
    return (ln(value) * _LOG_SCALE).cast("long")
