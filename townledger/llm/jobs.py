"""Jobs that run each operator with its default parameters on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from townledger.llm import (
    decontamination,
    language_model,
    mixing,
    passages,
    quality,
    revisits,
    secret_scan,
    simhash,
    token_files,
    warc,
)
from townledger.llm.corpus import assign_fold, read_table, select_texts
from townledger.llm.exact_dedup import content_digest, exact_duplicates
from townledger.llm.unigram import unigram_scores
from townledger.workspace import generate_shared_path, release_shuffles, written

EOS_TOKEN_ID = 2

# Hold out the labels of one of three folds to evaluate the classifier.
QUALITY_FOLDS, QUALITY_TEST_FOLD = 3, 1
# Likewise, hold out the texts of one of ten folds to evaluate the language models.
TEXT_FOLDS, TEXT_TEST_FOLD = 10, 0


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with the attention and unigram models, flagging the held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    held_out = assign_fold(TEXT_FOLDS) == TEXT_TEST_FOLD
    baseline = unigram_scores(docs, docs.where(~held_out)).withColumnRenamed(
        "score", "base_score"
    )
    baseline = written(
        baseline.select("doc_id", held_out.alias("held_out"), *baseline.columns[1:])
    )
    release_shuffles(spark)
    encoded = language_model.encode_texts(docs)
    model = language_model.train_model(encoded.where(~held_out))
    return baseline.join(language_model.score_texts(encoded, model), "doc_id").select(
        *baseline.columns,
        "score",
        "n_subwords",
        expr("pow(10, -score / n_subwords) AS perplexity"),
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the first document in its near-duplicate group."""
    groups = simhash.find_near_duplicates(read_table(spark, data_dir, "documents"))
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select(
        "doc_id",
        fingerprint_hex.alias("fingerprint"),
        "component_id",
        (col("doc_id") == col("component_id")).alias("kept"),
    )


def token_id_output(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents as token files, then read them back and summarise each document."""
    return export_tokens(read_table(spark, data_dir, "documents"), output_dir)


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the exact duplicate that is kept, and include its content digest."""
    docs = read_table(spark, data_dir, "documents")
    digests = select_texts(docs).select(
        "doc_id", content_digest("text").alias("text_sha256")
    )
    return exact_duplicates(docs).join(digests.distinct(), "doc_id")


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, flagging those whose labels were held out."""
    docs = read_table(spark, data_dir, "documents")
    scores = quality.score_quality(docs, train_quality_classifier(spark, data_dir))
    held_out = assign_fold(QUALITY_FOLDS) == QUALITY_TEST_FOLD
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def secret_scanning(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets, with counts per kind and a digest of the pattern matches."""
    docs = read_table(spark, data_dir, "documents")
    model = secret_scan.fit_randomness_model(secret_scan.labelled_samples(docs))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return size(filter_spans(kind)).cast("long").alias(f"n_{kind}")

    return secret_scan.find_secrets(docs, model).select(
        "doc_id",
        *map(count_spans, secret_scan.PATTERNS),
        sha2(format_spans(filter_spans(*secret_scan.PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
        count_spans(secret_scan.RANDOM),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that already appear in an earlier document."""
    docs = read_table(spark, data_dir, "documents")
    return passages.remove_passages(
        docs, written(passages.find_duplicate_passages(docs))
    )


def archive_revisits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each 'not modified' record in a directory of WARC files to its original page."""
    return revisits.resolve_revisits(warc.read_archives(spark, data_dir))


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the documents into a mix in which no source dominates."""
    return mixing.build_mix_schedule(read_table(spark, data_dir, "documents"))


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item."""
    docs = read_table(spark, data_dir, "documents")
    matches = decontamination.find_contained_items(
        docs, read_table(spark, data_dir, "benchmark")
    )
    return decontamination.build_contamination_report(docs, matches)


def train_quality_classifier(
    spark: SparkSession, data_dir: str
) -> quality.QualityModel:
    """Train the classifier on the ``documents`` and ``labels`` tables, excluding the test fold."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    train_labels = labels.where(assign_fold(QUALITY_FOLDS) != QUALITY_TEST_FOLD)
    return quality.fit_quality_model(
        docs, train_labels.selectExpr("doc_id", "quality AS label")
    )


def export_tokens(docs: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write token files, by default to the shared directory, and checksum each stored document."""
    output_path = output_dir or generate_shared_path(docs.sparkSession)
    token_files.write_token_files(docs, output_path, EOS_TOKEN_ID)
    stored_docs = token_files.read_documents(docs.sparkSession, output_path)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
