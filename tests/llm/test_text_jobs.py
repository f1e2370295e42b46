"""Test text jobs on the sample corpus against reference SQL covering their full output or its rule-based part."""

import pytest

from airsift.llm import jobs
from airsift.statements import build_statement
from tests.support import assert_same_rows, run_duckdb_query

JOBS_BY_STATEMENT = {
    "repeated_passages": jobs.repeated_passages,
    "word_statistics": jobs.quality_verdicts,
    "near_duplicate_groups": jobs.near_duplicate_groups,
    "exact_benchmark_hits": jobs.benchmark_overlaps,
    "unigram_scores": jobs.language_model_scores,
}


@pytest.mark.parametrize("name", JOBS_BY_STATEMENT)
def test_job_matches_reference_sql(spark, sample_dir, name):
    expected = run_duckdb_query(build_statement(name), sample_dir)
    assert_same_rows(
        JOBS_BY_STATEMENT[name](spark, sample_dir).select(*expected[0]), expected
    )
