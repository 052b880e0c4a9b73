"""Tests that jobs with exact results return the same rows as their reference SQL queries."""

import pytest

from rentalmart.llm import jobs, sql
from tests.helpers import assert_matches_sql

SQL_BY_JOB = {
    jobs.group_near_duplicates: sql.NEAR_DUPLICATE_GROUPS,
    jobs.group_similar_embeddings: sql.EMBEDDING_GROUPS,
    jobs.cut_repeated_passages: sql.REMOVED_PASSAGES,
}


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, sample, job):
    assert_matches_sql(job(spark, sample), sample, SQL_BY_JOB[job])
