"""Compare deterministic job output with reference SQL on sample, edge-case and empty datasets."""

import pytest

from commentlens.plans import (
    collector,
    collector_sql,
    enrichment,
    enrichment_sql,
    topics,
    topics_sql,
)
from commentlens.streaming import ingest, ingest_sql
from tests.support.compare import assert_matches_sql
from tests.support.statements import JOBS_WITH_SQL

FULL_SQL_CASES = [(job, sql, []) for job, sql in JOBS_WITH_SQL.values()]
# Jobs with columns whose exact values are unspecified. Other tests cover those columns.
PARTIAL_SQL_CASES = [
    (collector.publish_comments, collector_sql.PUBLISHED_VALUES, ["message"]),
    (enrichment.assign_comment_uuids, enrichment_sql.STABLE_COMMENT_IDS, ["uuid"]),
    (topics.submit_topics, topics_sql.VALIDATED_REQUESTS, ["dictionary_json"]),
    (
        ingest.ingest_comments_stream,
        ingest_sql.INGESTED_COMMENTS,
        ["uuid", "ingest_timestamp"],
    ),
]


@pytest.fixture(params=["medium", "awkward", "empty"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    ("job", "sql", "free_columns"),
    [
        pytest.param(*case, id=case[0].__name__)
        for case in FULL_SQL_CASES + PARTIAL_SQL_CASES
    ],
)
def test_job_matches_reference_sql(spark, folder, job, sql, free_columns):
    assert_matches_sql(job(spark, folder).drop(*free_columns), folder, sql)
