"""Tests for persisted batch job outputs, including idempotency and recovery from interrupted runs."""

from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from commentlens.plans import maintenance, reclassify, reclassify_sql, store, store_sql
from commentlens.sources.catalog import CURRENT_COMMENTS, KEYWORD_SUMMARY, QUARANTINE
from commentlens.sources.dataset import INGESTED_FILES, Dataset
from commentlens.sources.warehouse import Warehouse
from tests.support.compare import assert_matches_sql, assert_same_rows, run_sql
from tests.support.tables import at, stored


@pytest.mark.parametrize(
    ("job", "sql", "order"),
    [
        (
            store.compact_comment_store,
            store_sql.COMPACT_COMMENT_STORE,
            ["subreddit", "-api_timestamp"],
        ),
        (
            store.compact_rollup_writes,
            store_sql.COMPACT_ROLLUP_WRITES,
            ["country", "topic", "api_timestamp"],
        ),
    ],
    ids=["comments", "roll-up"],
)
def test_compaction_writes_sorted_date_partitions_and_overwrites_on_rerun(
    spark, awkward, output_dir, job, sql, order
):
    job(spark, awkward, output_dir=output_dir)
    assert_matches_sql(job(spark, awkward, output_dir=output_dir), awkward, sql)
    sort_keys = [
        (key.lstrip("-"), "descending" if key.startswith("-") else "ascending")
        for key in order
    ]
    files = [
        file
        for file in Path(output_dir).rglob("*.parquet")
        if INGESTED_FILES.name not in str(file)
    ]
    assert files
    for file in files:
        rows = pq.ParquetFile(file).read()
        assert rows == rows.sort_by(sort_keys)
        assert {
            f"event_date={ts.date()}" for ts in rows["api_timestamp"].to_pylist()
        } == {file.parent.name}


def test_merge_new_comments_is_idempotent(spark, awkward, output_dir):
    first_run_df = store.merge_new_comments(spark, awkward, output_dir=output_dir)
    assert {row.merge_action for row in first_run_df.collect()} == {
        "inserted",
        "updated",
        "kept",
    }
    tables = [
        Warehouse(spark, output_dir).table(spec)
        for spec in (CURRENT_COMMENTS, QUARANTINE)
    ]
    snapshots = [table.read().collect() for table in tables]

    second_run_df = store.merge_new_comments(spark, awkward, output_dir=output_dir)
    assert {row.merge_action for row in second_run_df.collect()} == {"kept"}
    assert dict(maintenance.compact_tables(spark, output_dir).collect()) == {
        "current_comments": 3,
        "quarantine": 2,
    }
    for table, expected_rows in zip(tables, snapshots):
        assert_same_rows(table.read().collect(), expected_rows)


def test_topic_expiry_reports_removed_rows_and_is_idempotent(
    spark, awkward, output_dir
):
    warehouse = Warehouse(spark, output_dir)
    retained_count = store.expire_old_topics(
        spark, awkward, output_dir=output_dir
    ).count()
    removed = dict(warehouse.report("expired_topics").collect())
    assert set(removed) == {"transit", "Transit,", "Transit,Rain", "Rain"}
    assert (
        retained_count + sum(removed.values())
        == Dataset(spark, awkward).current_rollup(KEYWORD_SUMMARY).count()
    )
    assert (
        store.expire_old_topics(spark, awkward, output_dir=output_dir).count()
        == retained_count
    )
    assert warehouse.report("expired_topics").isEmpty()


def test_live_topic_expiry_requires_valid_dictionary(spark, tables):
    with pytest.raises(ValueError, match="no valid dictionary"):
        maintenance.expire_live_topics(spark, tables.path)
    tables.add("stored_comments", [stored(1, "bus"), stored(2, "rain")])
    tables.add_dictionary({"Transit": ["bus"]})
    reclassify.reclassify_keyword_summary(spark, tables.path, output_dir=tables.path)
    tables.add_dictionary({"Weather": ["rain"]}, file_id=2)
    assert maintenance.expire_live_topics(spark, tables.path).collect() == [
        (KEYWORD_SUMMARY.name, "Transit", 1)
    ]
    assert [
        row.topic
        for row in Warehouse(spark, tables.path).table(KEYWORD_SUMMARY).read().collect()
    ] == ["other"]


def test_country_summary_repair_is_idempotent(spark, awkward, output_dir):
    assert not store.repair_country_summary(
        spark, awkward, output_dir=output_dir
    ).isEmpty()
    assert store.repair_country_summary(spark, awkward, output_dir=output_dir).isEmpty()


def test_rescoring_preserves_other_columns(spark, awkward, output_dir):
    store.rescore_history(spark, awkward, output_dir=output_dir)
    current_df = Dataset(spark, awkward).current_comments().drop("sentiment_score")
    rescored_df = Warehouse(spark, output_dir).report("rescored_comments")
    assert_same_rows(
        rescored_df.select(*current_df.columns).collect(), current_df.collect()
    )


def test_superseded_comment_can_be_looked_up_by_uuid(spark, tables):
    tables.add(
        "stored_comments",
        [
            stored(1, "old"),
            stored(1, "old"),
            stored(2, id="c1", ingest_timestamp=at(5)),
        ],
    )
    assert [
        row.body
        for row in store.comment_by_uuid(spark, tables.path, uuid="u000001").collect()
    ] == ["old"]
    assert store.comment_by_uuid(spark, tables.path, uuid="unknown").isEmpty()


def test_interrupted_rebuild_is_rerun_and_completed_rebuild_is_skipped(
    spark, awkward, output_dir, monkeypatch
):
    original_upsert = reclassify.RollupRebuild.upsert

    def failing_upsert(rebuild, table, df):
        if table.spec == KEYWORD_SUMMARY:
            raise OSError("made to fail")
        original_upsert(rebuild, table, df)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made to fail"):
        patch.setattr(reclassify.RollupRebuild, "upsert", failing_upsert)
        reclassify.reclassify_history(spark, awkward, output_dir=output_dir)

    def get_row_counts(rows: list) -> list[tuple]:
        return sorted(
            (table, topic, sum(counts), total) for table, topic, *counts, total in rows
        )

    retried = reclassify.reclassify_history(
        spark, awkward, output_dir=output_dir
    ).collect()
    assert get_row_counts(retried) == get_row_counts(
        run_sql(awkward, reclassify_sql.RECLASSIFY_HISTORY)
    )

    paths_before = set(Path(output_dir).rglob("*"))
    skipped = reclassify.reclassify_history(
        spark, awkward, output_dir=output_dir
    ).collect()
    assert get_row_counts(skipped) == get_row_counts(retried) and not any(
        row.rows_inserted or row.rows_replaced for row in skipped
    )
    assert set(Path(output_dir).rglob("*")) == paths_before


def test_rebuild_runs_only_when_first_topic_changes(
    spark, tables, output_dir, tmp_path
):
    tables.add("stored_comments", [stored(1, "bus")])
    dictionary = tmp_path / "dictionary.json"

    def rebuild_topics(dictionary_json: str) -> set[str]:
        dictionary.write_text(dictionary_json)
        df = reclassify.reclassify_history(
            spark, tables.path, dictionary_path=str(dictionary), output_dir=output_dir
        )
        return {
            row.topic
            for row in df.filter("rows_inserted + rows_replaced > 0").collect()
        }

    assert rebuild_topics("{}") == {"other"}
    assert rebuild_topics('{"Transit": ["bus"]}') == {"Transit"}
    assert rebuild_topics('{"Transit": ["tram"]}') == set()
    assert rebuild_topics('{"Travel": ["bus"') == set()


def test_each_topic_change_is_logged(spark, awkward, output_dir):
    reclassify.watch_topic_changes(spark, awkward, output_dir=output_dir)
    changes = sorted(Warehouse(spark, output_dir).report("topic_changes").collect())
    topics = [None, "Rain", "other", "Empty", "Rain", "Transit"]
    assert [(row.previous_topic, row.new_topic) for row in changes] == list(
        pairwise(topics)
    )
