"""Tests for streaming jobs across micro-batches: late data, restarts, failures and long-running queries."""

import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from commentlens.plans import dashboard, maintenance, reclassify
from commentlens.session import LARGE_STATE_SETTINGS
from commentlens.sources import table as table_module
from commentlens.sources.catalog import (
    COMMENTS,
    COUNTRY_SENTIMENT,
    DISTINCT_COMMENTS,
    QUARANTINE,
    TOPIC_SUMMARY,
)
from commentlens.sources.dataset import Dataset
from commentlens.sources.table import Table
from commentlens.sources.warehouse import Warehouse
from commentlens.streaming import (
    handover,
    handover_sql,
    ingest,
    ingest_sql,
    late,
    late_sql,
    processor,
    processor_sql,
    rollups,
    runner,
    views,
    views_sql,
)
from tests.support.compare import assert_matches_sql
from tests.support.tables import at, message, sighting

# Each case is (job, reference SQL, source table, last table written in each micro-batch).
BATCH_INVARIANT_JOBS = [
    (
        ingest.ingest_comments_stream,
        ingest_sql.INGESTED_COMMENTS,
        "comment_messages",
        "comments",
    ),
    (
        ingest.stream_dedupe_comments,
        ingest_sql.STREAM_DEDUPE_COMMENTS,
        "comment_messages",
        "distinct_comments",
    ),
    (
        ingest.stream_topic_switch,
        ingest_sql.STREAM_TOPIC_SWITCH,
        "comment_messages",
        "labelled_messages",
    ),
    (
        late.stream_late_side_output,
        late_sql.STREAM_LATE_SIDE_OUTPUT,
        "comment_messages",
        "late_messages",
    ),
    (
        handover.backfill_then_stream,
        handover_sql.BACKFILL_THEN_STREAM,
        "fetched_comments",
        "counted_comments",
    ),
    (
        views.stream_rollup_upsert,
        views_sql.STREAM_ROLLUP_UPSERT,
        "keyword_summary_writes",
        "keyword_frequencies",
    ),
    (
        views.stream_sliding_sentiment,
        views_sql.STREAM_SLIDING_SENTIMENT,
        "stored_comments",
        "sliding_sentiment",
    ),
    (
        views.stream_trending_phrases,
        views_sql.STREAM_TRENDING_PHRASES,
        "stored_comments",
        "trending_phrases",
    ),
]


def read_parquet_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_with_injected_failure(run_job, table_name: str, after_writing: bool) -> None:
    """Run a job with a failure injected just before or after its upsert into the given table."""
    original_upsert = Table.upsert

    def failing_upsert(table, df):
        if table.spec.name != table_name:
            return original_upsert(table, df)
        if after_writing:
            original_upsert(table, df)
        raise OSError("made to fail")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made to fail"
    ):
        patch.setattr(Table, "upsert", failing_upsert)
        run_job()


@pytest.mark.parametrize(
    ("job", "sql", "source", "last_table"),
    [pytest.param(*case, id=case[3]) for case in BATCH_INVARIANT_JOBS],
)
def test_results_match_sql_across_batches_failures_and_restarts(
    spark, awkward, tables, output_dir, monkeypatch, job, sql, source, last_table
):
    monkeypatch.setattr(table_module, "MAX_UPSERTS", 3)
    rows = read_parquet_rows(awkward, source)
    batch_size = len(rows) // 3
    batches = [rows[:batch_size], rows[batch_size:-batch_size], rows[-batch_size:]]
    if job is not late.stream_late_side_output:
        batches = [batches[1], batches[2], batches[0]]

    def run_job():
        return job(spark, tables.path, output_dir=output_dir).drop(
            "uuid", "ingest_timestamp"
        )

    tables.add("topic_files", read_parquet_rows(awkward, "topic_files"))
    tables.add(source, batches[0])
    run_job()
    tables.add(source, batches[1])
    run_with_injected_failure(run_job, last_table, after_writing=False)
    run_with_injected_failure(run_job, last_table, after_writing=True)
    tables.add(source, batches[2])
    assert_matches_sql(run_job(), tables.path, sql)


def test_deduplication_emits_each_comment_once(spark, tables, output_dir):
    tables.add(
        "comment_messages",
        [
            message(1, id="a", timestamp=0),
            message(3, id="a"),
            message(2, "first", id="a"),
        ],
    )
    ingest.stream_dedupe_comments(spark, tables.path, output_dir=output_dir)
    tables.add(
        "comment_messages", [message(4, id="a", time=9 * 86400), message(5, id="b")]
    )
    ingest.stream_dedupe_comments(spark, tables.path, output_dir=output_dir)
    all_writes_df = spark.read.parquet(f"{output_dir}/{DISTINCT_COMMENTS.name}").select(
        "id", "body"
    )
    assert sorted(all_writes_df.collect()) == [("a", "first"), ("b", "good")]
    assert all(spark.conf.get(key, None) is None for key in LARGE_STATE_SETTINGS)


@pytest.mark.parametrize(
    ("job", "count"),
    [
        (rollups.stream_country_sentiment, "positive_count"),
        (rollups.stream_country_summary, "total_positive"),
        (rollups.stream_topic_comment_summary, "comment_count"),
        (rollups.stream_keyword_summary, "comment_count"),
    ],
)
def test_restart_restores_aggregation_state_and_drops_late_data(
    spark, tables, output_dir, caplog, job, count
):
    def run_and_get_counts() -> list[int]:
        return [
            row[count]
            for row in job(spark, tables.path, output_dir=output_dir)
            .orderBy("api_timestamp")
            .collect()
        ]

    tables.add("comment_messages", [message(1, time=128), message(2, time=0)])
    assert run_and_get_counts() == [1]
    tables.add(
        "comment_messages",
        [message(3, time=0), message(4, time=128), message(5, time=256)],
    )
    assert run_and_get_counts() == [1, 2]
    assert "dropped late arrivals" in caplog.text


def test_processor_raises_on_sink_failure_and_recovers_on_restart(
    spark, awkward, tables, output_dir, tmp_path
):
    messages = read_parquet_rows(awkward, "comment_messages")
    tables.add("topic_files", read_parquet_rows(awkward, "topic_files"))
    tables.add("comment_messages", messages[:150])
    tables.add("comment_messages", messages[150:])

    def run_job():
        locations = {
            "output_dir": output_dir,
            "progress_dir": str(tmp_path / "progress"),
        }
        return processor.run_stream_processor(
            spark, tables.path, max_files=2, **locations
        )

    run_with_injected_failure(run_job, TOPIC_SUMMARY.name, after_writing=False)
    assert not spark.streams.active
    assert_matches_sql(run_job(), tables.path, processor_sql.RUN_STREAM_PROCESSOR)
    warehouse = Warehouse(spark, output_dir)
    statuses = {row.status for row in warehouse.table(QUARANTINE).read().collect()}
    assert statuses == {"malformed", "no_id", "no_subreddit", "bad_time"}
    comments = warehouse.table(COMMENTS).read().collect()
    assert len({row.uuid for row in comments}) == len(comments) and all(
        row.ingest_timestamp for row in comments
    )

    files_before = set(Path(output_dir).rglob("*.parquet"))
    run_job()
    assert set(Path(output_dir).rglob("*.parquet")) == files_before


def test_running_processor_feeds_dashboard_and_rebuild(
    spark, tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(runner, "REFRESH_SECONDS", 1)
    dictionary = tmp_path / "dictionary.json"
    dictionary.write_text('{"Transit": ["bus"]}')
    warehouse = Warehouse(spark, tables.path)
    streams = processor.StreamProcessor(
        Dataset(spark, tables.path), warehouse, dictionary_path=str(dictionary)
    ).start()
    try:
        tables.add(
            "comment_messages",
            [message(1, "bus, rain, good"), message(2, "rain, bad", time=128)],
        )
        deadline = time.monotonic() + 120
        while any(
            warehouse.table(spec).read().isEmpty()
            for spec in (COMMENTS, COUNTRY_SENTIMENT)
        ):
            assert time.monotonic() < deadline
            time.sleep(0.5)
    finally:
        streams.stop()
    assert dashboard.panel_sentiment_share(spark, tables.path).collect() == [
        ("Ostrevia", 100, 0, 0)
    ]

    dictionary.write_text('{"Weather": ["rain"]}')
    reclassify.reclassify_history(
        spark, tables.path, dictionary_path=str(dictionary), output_dir=tables.path
    )
    assert dashboard.panel_sentiment_share(
        spark, tables.path, topic="Weather"
    ).collect() == [("Ostrevia", 50, 50, 0)]


def test_rebuild_includes_comments_overwritten_in_live_table(spark, tables):
    tables.add_dictionary()
    tables.add(
        "comment_messages",
        [message(1, "bus"), message(2, "bus"), message(3, "bus", received=5, id="c1")],
    )
    processor.run_stream_processor(spark, tables.path, output_dir=tables.path)
    assert Warehouse(spark, tables.path).table(COMMENTS).read().count() == 1
    [summary_row] = reclassify.reclassify_topic_comment_summary(
        spark, tables.path
    ).collect()
    assert summary_row.comment_count == 2


def test_dictionary_is_reloaded_between_micro_batches(spark, tables, monkeypatch):
    tables.add_dictionary({"Transit": ["bus"]})
    tables.add("comment_messages", [message(1, "bus", received=10)])
    tables.add(
        "comment_messages",
        [message(2, "bus", received=19), message(3, "bus", received=20)],
    )
    original_upsert = Table.upsert

    def upsert_and_change_topic(table, df):
        monkeypatch.undo()
        original_upsert(table, df)
        tables.add_dictionary({"Travel": ["bus"]}, file_id=2, saved_at=at(20))

    monkeypatch.setattr(Table, "upsert", upsert_and_change_topic)
    labelled_rows = sorted(
        ingest.stream_topic_switch(spark, tables.path, max_files=2).collect()
    )
    assert [(row.file_id, row.topic) for row in labelled_rows] == [
        (1, "Transit"),
        (1, "Transit"),
        (2, "Travel"),
    ]


def test_cutoff_must_align_with_window_boundary(spark, tables):
    tables.add("fetched_comments", [sighting(1)])
    with pytest.raises(ValueError, match="boundary"):
        handover.backfill_then_stream(spark, tables.path, cutoff=at(60))


def corrupt_day_partition(
    spark, output_dir: str, table_name: str, event_date: str
) -> None:
    """Compact the tables, then corrupt one date partition of the given table so that any read of it fails."""
    maintenance.compact_tables(spark, output_dir)
    [file] = Path(output_dir, table_name).glob(f"*/event_date={event_date}/*.parquet")
    file.write_bytes(bytes(file.stat().st_size))


def test_new_fetches_read_only_affected_date_partitions(spark, tables, output_dir):
    day = 86400
    tables.add(
        "fetched_comments",
        [sighting(1), sighting(5, time=10 * day), sighting(6, time=11 * day)],
    )
    handover.backfill_then_stream(spark, tables.path, output_dir=output_dir)
    corrupt_day_partition(spark, output_dir, "counted_comments", "2024-11-10")
    moved = sighting(2, "bad", time=12 * day, id="c5")
    duplicate = sighting(7, "bad", time=12 * day, id="c6")
    tables.add("fetched_comments", [moved, duplicate])
    windows_df = handover.backfill_then_stream(
        spark, tables.path, output_dir=output_dir
    ).orderBy("window_start")
    assert windows_df.select("positive_count", "negative_count").collect() == [
        (1, 0),
        (1, 0),
        (0, 1),
    ]


def test_backfilled_comment_first_streamed_with_different_date_is_counted_once(
    spark, tables
):
    tables.add("fetched_comments", [sighting(2, "bad", time=10 * 86400, id="c1")])
    tables.add("fetched_comments", [sighting(1)])
    windows_df = handover.backfill_then_stream(spark, tables.path, max_files=2)
    assert windows_df.select(
        "loaded_by", "positive_count", "negative_count"
    ).collect() == [("batch", 1, 0)]


def test_new_keyword_writes_read_only_affected_date_partitions(
    spark, tables, output_dir
):
    def add_keyword_writes(*writes: tuple[int, int, int]) -> None:
        rows = [
            (n, "Transit", "Ostrevia", "bus", count, at(days=day), at(n))
            for n, day, count in writes
        ]
        tables.add("keyword_summary_writes", rows)

    add_keyword_writes((1, 0, 100), (3, 1, 20), (5, 2, 3))
    views.stream_rollup_upsert(spark, tables.path, output_dir=output_dir)
    corrupt_day_partition(spark, output_dir, "latest_keyword_writes", "2024-11-10")
    add_keyword_writes((2, 1, 90), (6, 2, 1), (7, 3, 4000))
    frequencies_df = views.stream_rollup_upsert(
        spark, tables.path, output_dir=output_dir
    )
    assert frequencies_df.select("frequency", "bucket_count").collect() == [(4121, 4)]


def test_late_data_detection_does_not_scan_earlier_arrival_slot_partitions(
    spark, tables, output_dir
):
    day = 86400
    tables.add("comment_messages", [message(1, time=3 * day, received=0)])
    late.stream_late_side_output(spark, tables.path, output_dir=output_dir)
    corrupt_day_partition(spark, output_dir, "arrival_slots", "2024-11-10")
    tables.add(
        "comment_messages", [message(n, time=n * day, received=2 * day) for n in (2, 4)]
    )
    counts_df = late.stream_late_side_output(
        spark, tables.path, output_dir=output_dir
    ).orderBy("api_timestamp")
    assert counts_df.select("comment_count", "late_count").collect() == [
        (0, 1),
        (1, 0),
        (1, 0),
    ]
