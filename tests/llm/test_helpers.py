"""Test Bloom filters, bounded sampling and text decoding."""

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from townledger.llm import corpus
from townledger.operators import joins


def test_bloom_filter_has_few_false_positives_and_no_false_negatives_when_saturated(
    spark, monkeypatch
):
    df = spark.range(20_000).select(col("id").cast("int").alias("doc_id"))
    keys = spark.range(0, 20_000, 10).toDF("doc_id")
    candidates, unmatched = joins.split_by_bloom_filter(df, keys, "doc_id")
    assert 2_000 <= candidates.count() == 20_000 - unmatched.count() < 2_020
    monkeypatch.setattr(joins, "FILTER_WORDS", 16)
    assert corpus.prefilter_by_keys(df, keys).where("doc_id % 10 = 0").count() == 2_000


def test_bounded_sample_has_requested_size_and_is_independent_of_partitioning(spark):
    df = spark.range(5_000).toDF("doc_id")
    sample = corpus.bounded_sample(df, 40).collect()
    assert (
        len(sample) == 40
        and sample == corpus.bounded_sample(df.repartition(5), 40).collect()
    )


def test_invalid_utf8_decodes_to_replacement_character(spark):
    # The corrupted text is synthetic test data.
    docs = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert corpus.select_texts(docs).select(F.hex("text")).collect() == [
        ("61EFBFBD62",)
    ]
