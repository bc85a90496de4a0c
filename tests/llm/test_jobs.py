"""Test the jobs and pipeline end to end on sample data, edge cases and empty tables."""

import zlib
from functools import partial
from pathlib import Path

import duckdb
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.compare import SQL_TYPES, assert_same_rows
from tests.llm.corpora import documents, make_edge_case_rows, generate_words, text
from tests.llm.test_simhash import compute_reference_fingerprint
from townledger.llm import jobs
from townledger.llm.corpus import read_table
from townledger.llm.statements import load_sql_statement
from townledger.llm.subwords import resolve_tokenizer_path
from townledger.operators.ordering import create_local_df
from townledger.workspace import run_concurrently, written

JOBS = (
    jobs.lm_scoring,
    jobs.simhash_near_dedup,
    jobs.token_id_output,
    jobs.exact_dedup,
    jobs.quality_classifier,
    jobs.secret_scanning,
    jobs.substring_dedup,
    jobs.source_mixing,
    jobs.benchmark_decontamination,
)


def write_input_tables(spark, data_dir: Path, rows=(), labels=(), items=()) -> str:
    tables = {
        "documents": documents(spark, rows),
        "labels": create_local_df(spark, labels, "doc_id long, quality int"),
        "benchmark": create_local_df(spark, items, "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory) -> str:
    """Write a corpus with known defects and return its directory.

    Documents 0-19 are low-quality uppercase text, 60-69 duplicate 20-29, and 70-74 contain a
    benchmark item and a fake secret.
    """
    item_words = generate_words(500, 30)
    rows = [(n, "!! ".join(generate_words(n, 50)).upper()) for n in range(20)]
    rows += [(n, text(generate_words(n, 200)), "ab"[n % 8 == 0]) for n in range(20, 60)]
    rows += [(n, "\n".join(generate_words(n - 40, 200))) for n in range(60, 70)]
    rows += [
        (n, text(generate_words(n, 300), item_words, [f"é Token: {'0a' * 16}"]))
        for n in range(70, 75)
    ]
    labels = [(n, int(n >= 20)) for n in range(0, 60, 2)] + [(None, 1), (3, None)]
    data_dir = tmp_path_factory.mktemp("planted")
    return write_input_tables(
        spark,
        data_dir,
        rows + make_edge_case_rows(),
        labels,
        [(1, text(item_words)), (2, None)],
    )


@pytest.mark.parametrize(
    "job, statement",
    [
        (jobs.exact_dedup, "exact_duplicates"),
        (jobs.lm_scoring, "word_count_scores"),
        (jobs.secret_scanning, "pattern_secret_counts"),
    ],
)
def test_job_matches_reference_sql(spark, sample_dir, planted_dir, job, statement):
    def assert_matches_reference(data_dir: str) -> None:
        with duckdb.connect() as connection:
            connection.register(
                "documents", read_table(spark, data_dir, "documents").toArrow()
            )
            connection.create_function(
                "crc32", lambda s: zlib.crc32(s.encode()), [str], int
            )
            expected = connection.sql(load_sql_statement(statement))
            result = job(spark, data_dir).select(*expected.columns)
            assert [SQL_TYPES[dtype] for _, dtype in result.dtypes] == list(
                map(str, expected.types)
            )
            assert_same_rows(result, expected.fetchall())

    run_concurrently(
        spark,
        [partial(assert_matches_reference, path) for path in (sample_dir, planted_dir)],
    )


def test_fingerprints_and_checksums_match_reference(spark, planted_dir):
    rows = (
        read_table(spark, planted_dir, "documents")
        .where("doc_id IS NOT NULL")
        .collect()
    )
    fingerprints = {
        (row.doc_id, f"{compute_reference_fingerprint(row.text):016x}") for row in rows
    }
    groups = jobs.simhash_near_dedup(spark, planted_dir)
    assert_same_rows(groups.select("doc_id", "fingerprint"), fingerprints)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    checksums = []
    for row in rows:
        ids = [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 2]
        checksums.append(
            (row.doc_id, zlib.crc32(b"".join(n.to_bytes(4, "little") for n in ids)))
        )
    token_output = jobs.token_id_output(spark, planted_dir)
    assert_same_rows(token_output.select("doc_id", "ids_crc32"), checksums)


def test_empty_input_returns_no_rows(spark, tmp_path):
    data_dir = write_input_tables(spark, tmp_path)
    tasks = [partial(job, spark, data_dir) for job in (*JOBS, corpus_pipeline.run)]
    assert all(result.collect() == [] for result in run_concurrently(spark, tasks))


def test_mixing_balanced_sources_keeps_every_document_once(spark, tmp_path):
    rows = [(n, text(generate_words(n, 10 + n % 7)), "abc"[n % 3]) for n in range(300)]
    data_dir = write_input_tables(spark, tmp_path, rows)
    docs = read_table(spark, data_dir, "documents")
    assert_same_rows(
        jobs.source_mixing(spark, data_dir).select("doc_id"), [r[:1] for r in rows]
    )
    assert_same_rows(corpus_pipeline.mix_sources(spark, docs, data_dir), docs.collect())


def test_each_pipeline_stage_returns_expected_documents(spark, planted_dir):
    docs, ids_by_stage = read_table(spark, planted_dir, "documents"), []
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = written(stage(spark, docs, planted_dir))
        ids_by_stage.append(
            sorted(row.doc_id for row in docs.select("doc_id").collect())
        )
    filtered_ids, deduped_ids, clean_ids, mixed_ids, encoded_ids = ids_by_stage
    assert [n for n in filtered_ids if 0 <= n < 900] == list(range(20, 75))
    assert [n for n in deduped_ids if 0 <= n < 900] == [*range(20, 60), *range(70, 75)]
    assert set(deduped_ids) - set(clean_ids) == set(range(70, 75)) and len(
        clean_ids
    ) == len(set(clean_ids))
    assert set(mixed_ids) <= set(clean_ids) and mixed_ids.count(24) > 1
    assert encoded_ids == mixed_ids
    assert_same_rows(corpus_pipeline.run(spark, planted_dir), docs.collect())
