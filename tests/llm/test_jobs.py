"""Tests for the corpus jobs and pipeline on sample tables, empty tables and synthetic cases."""

import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from commentlens.jobs import collect_jobs
from commentlens.llm import jobs, jobs_sql
from commentlens.scratch import materialize
from tests.llm.support import (
    check_and_collect,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_matches_sql

TABLES = ("documents", "embeddings", "pages", "benchmark", "labels", "conversations")


@pytest.fixture(scope="module")
def no_rows(spark, small, tmp_path_factory) -> str:
    empty_dir = tmp_path_factory.mktemp("no-rows")
    for name in TABLES:
        spark.read.parquet(f"{small}/{name}.parquet").limit(0).write.parquet(
            f"{empty_dir}/{name}.parquet"
        )
    return str(empty_dir)


@pytest.mark.parametrize(
    "job",
    [
        jobs.line_dedup,
        jobs.warc_round_trip,
        jobs.benchmark_overlap,
        jobs.nearest_embeddings,
    ],
)
def test_job_matches_reference_sql(spark, medium, job):
    assert_matches_sql(
        job(spark, medium), medium, getattr(jobs_sql, job.__name__.upper())
    )


def test_url_rule_verdicts_match_reference_sql(spark, medium):
    rule_verdict = F.when(F.isnotnull("rule"), F.col("verdict")).alias("verdict")
    result = jobs.url_verdicts(spark, medium).select(
        "page_id", "host", "path", "rule", rule_verdict
    )
    assert_matches_sql(result, medium, jobs_sql.URL_RULINGS)


def test_sharding_preserves_documents_and_rebalances_only_to_new_shard(spark, small):
    texts = {
        row.doc_id: row.text.encode()
        for row in spark.read.parquet(f"{small}/documents.parquet").collect()
    }
    rows = jobs.document_shards(spark, small).collect()
    assert sorted(row[:3] for row in rows) == [
        (doc_id, len(texts[doc_id]) + 1, zlib.crc32(texts[doc_id]))
        for doc_id in sorted(texts)
    ]
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {8}


def test_toxicity_recall_and_precision_on_held_out_documents(spark, large):
    labels_df = spark.read.parquet(f"{large}/labels.parquet")
    labelled_rows = (
        jobs.toxicity_scores(spark, large).join(labels_df, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in labelled_rows
    )
    held_out = [row for row in labelled_rows if row.held_out]
    true_positives = sum(row.toxic & row.predicted for row in held_out)
    assert true_positives >= 0.9 * sum(row.toxic for row in held_out)
    assert true_positives >= 0.95 * sum(row.predicted for row in held_out)


@pytest.mark.parametrize("job", [*collect_jobs(jobs).values(), corpus_pipeline.run])
def test_empty_tables_produce_no_rows(spark, no_rows, job):
    assert job(spark, no_rows).collect() == []


def test_each_pipeline_stage_removes_expected_content(spark, tmp_path):
    # The toxic term, footer and benchmark question are synthetic test data.
    question = " ".join(f"q{i}" for i in range(10))
    footer = "All rights reserved here"
    training_rows = [
        (n, generate_text(n, 50) + " crank crank" * (n % 4 == 0), int(n % 4 == 0))
        for n in range(200)
    ]
    training_df = spark.createDataFrame(
        training_rows, "doc_id long, text string, toxic int"
    )
    training_df.drop("toxic").write.parquet(f"{tmp_path}/documents.parquet")
    training_df.drop("text").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    rows = [
        (0, f"cr@nk CRANK crank\n{footer}"),
        (1, f"{generate_text(1, 40)}\n{footer}"),
        (2, f"{generate_text(2, 40)}\n{footer}"),
        (3, generate_text(3, 100_000)),
        (4, generate_text(3, 100_001)),
        (5, f"{generate_text(5, 40)} {question.upper()}."),
        (6, None),
        (7, ""),
        (8, generate_text(8, 40)),
        (8, generate_text(8, 40)),
        (None, generate_text(9, 40)),
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string")
    )
    conflicting_exprs = [
        f"9 AS {name}"
        for name in ("toxicity", "n_dropped", "fingerprint", "contaminated")
    ]
    docs_df = docs_df.selectExpr(
        "*", "bigint(length(text)) AS n_chars", *conflicting_exprs
    )
    input_dtypes = docs_df.dtypes
    expected_ids = [doc_id for doc_id, _ in rows]
    results = {}
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [[0], [], [4, 7, 8], [5], []], strict=True
    ):
        assert docs_df.dtypes == input_dtypes
        results[name] = docs_df = materialize(
            stage(spark, docs_df, str(tmp_path)), name
        )
        for doc_id in dropped_ids:
            expected_ids.remove(doc_id)
        assert sort_rows(docs_df.select("doc_id").collect()) == sort_rows(
            [doc_id] for doc_id in expected_ids
        )

    retained_rows = check_and_collect(
        results["decontamination"].filter("doc_id < 3"),
        "doc_id",
        "text",
        "n_chars",
        "toxicity",
    )
    assert retained_rows == [
        (1, rows[1][1], len(rows[1][1]), 9),
        (2, generate_text(2, 40), len(generate_text(2, 40)), 9),
    ]
    assert all(row.round_trip for row in docs_df.collect())
