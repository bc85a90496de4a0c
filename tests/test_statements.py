"""Check jobs against their DuckDB reference queries on sample, edge-case and empty input."""

from functools import partial

import pytest

from tests.compare import STATEMENTS, assert_matches_sql
from townledger.cli import JOBS
from townledger.workspace import run_concurrently


@pytest.mark.parametrize("job", STATEMENTS)
def test_job_matches_reference_sql(spark, sample_dir, odd_dir, empty_dir, job):
    def check_job(data_dir: str) -> None:
        assert_matches_sql(JOBS[job](spark, data_dir), job, data_dir)

    # A small query leaves most cores idle, so run the three checks concurrently.
    run_concurrently(
        spark, [partial(check_job, path) for path in (sample_dir, odd_dir, empty_dir)]
    )


@pytest.mark.parametrize("job", sorted(JOBS.keys() - STATEMENTS.keys()))
def test_job_without_reference_sql_returns_no_rows_for_empty_input(
    spark, empty_dir, job
):
    assert JOBS[job](spark, empty_dir).collect() == []
