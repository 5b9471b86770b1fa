"""Streaming tests for dictionary changes, large dictionaries, arrival order and the request-to-dashboard pipeline."""

import json
import logging
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from commentlens.operators import joins, lookup
from commentlens.plans import collector, dashboard, requests, topics
from commentlens.sources.catalog import (
    COMMENTS,
    COUNTRY_SENTIMENT,
    KEYWORD_SUMMARY,
    LATE_MESSAGES,
    PROCESSOR_TALLIES,
    QUARANTINE,
    TOPIC_SUMMARY,
)
from commentlens.sources.table import Table
from commentlens.sources.warehouse import Warehouse
from commentlens.streaming import (
    ingest,
    late,
    processor,
    rebuilding,
    rebuilding_sql,
    rollups,
    runner,
)
from tests.support.compare import assert_matches_sql
from tests.support.tables import at, message, sighting, stored
from tests.test_streams import run_with_injected_failure

# The topic changes 1,000 seconds after the base time. Message 3 is late, and message 5 overwrites it in the store.
MESSAGES_BEFORE_CHANGE = [
    message(1, "bus, rain", time=128),
    message(2, "rain", time=256),
    message(3, "rain", time=0, received=300),
    message(4, "bus", time=384),
]
MESSAGES_AFTER_CHANGE = [
    message(5, "bus", time=0, received=1000),
    message(6, "bus, rain", time=1024),
    message(7, "rain", time=1152),
    (8, at(1200), b"made up, and no JSON"),
]
# Per topic: row, rebuilt row and comment counts in the topic summary. The latest time bucket is still open.
EXPECTED_FINAL_COUNTS = {"Transit": (2, 0, 2), "other": (1, 0, 1), "Weather": (4, 3, 4)}


def collect_topic_counts(summary) -> dict:
    return {
        row.topic: row[3:]
        for row in summary.collect()
        if row.table_name == TOPIC_SUMMARY.name
    }


def test_running_processor_picks_up_topic_change(
    spark, tables, output_dir, monkeypatch, caplog
):
    tables.add_dictionary({"Transit": ["bus"]})
    tables.add("comment_messages", [*MESSAGES_AFTER_CHANGE, *MESSAGES_BEFORE_CHANGE])
    original_upsert = Table.upsert

    def upsert_and_change_topic(table, df):
        if table.spec == COMMENTS:
            monkeypatch.setattr(Table, "upsert", original_upsert)
            tables.add_dictionary("{", file_id=2, saved_at=at(900))
            tables.add_dictionary({"Weather": ["rain"]}, file_id=3, saved_at=at(1000))
        return original_upsert(table, df)

    monkeypatch.setattr(Table, "upsert", upsert_and_change_topic)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    with caplog.at_level(logging.INFO, "commentlens"):
        summary = rebuilding.run_processor_with_rebuilds(
            spark, tables.path, backlog_batches=2, output_dir=output_dir
        )
    assert (
        collect_topic_counts(summary) == EXPECTED_FINAL_COUNTS
        and "'Transit' became 'Weather'" in caplog.text
    )
    assert [
        row.status
        for row in Warehouse(spark, output_dir).table(QUARANTINE).read().collect()
    ] == ["malformed"]


def test_continuous_run_propagates_submitted_topics_to_panels(
    spark, tables, output_dir, monkeypatch
):
    def submit_and_publish(request_id: int, topic: str) -> None:
        tables.add("topic_requests", [(request_id, at(request_id), topic, "bus")])
        topics.submit_topics(spark, tables.path, output_dir=output_dir)
        collector.publish_comments(spark, tables.path, output_dir=output_dir)

    def wait_for_sentiment_shares(topic: str) -> list:
        deadline = time.monotonic() + 120
        table = Warehouse(spark, output_dir).table(COUNTRY_SENTIMENT)
        while table.read().filter(F.col("topic") == topic).isEmpty():
            assert time.monotonic() < deadline and not (
                future.done() and future.result()
            )
            time.sleep(0.5)
        return dashboard.panel_sentiment_share(spark, output_dir, topic=topic).collect()

    monkeypatch.setattr(runner, "REFRESH_SECONDS", 1)
    tables.add("fetched_comments", [sighting(1, "bus, good"), sighting(2, time=128)])
    submit_and_publish(1, "Transit")
    inputs = {
        "source": f"{output_dir}/messages.jsonl",
        "dictionary_path": f"{output_dir}/dictionary.json",
    }
    with ThreadPoolExecutor() as pool:
        job = rebuilding.run_processor_with_rebuilds
        future = pool.submit(
            job, spark, tables.path, output_dir=output_dir, continuous=True, **inputs
        )
        try:
            assert wait_for_sentiment_shares("Transit") == [("Ostrevia", 100, 0, 0)]
            submit_and_publish(2, "Travel")
            assert wait_for_sentiment_shares("Travel") == [("Ostrevia", 100, 0, 0)]
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    future.result()


def test_rebuilds_survive_restarts_and_failures(spark, tables, output_dir):
    def run():
        return rebuilding.run_processor_with_rebuilds(
            spark, tables.path, backlog_batches=1, output_dir=output_dir
        )

    tables.add_dictionary({"Transit": ["bus"]})
    tables.add_dictionary({"Weather": ["rain"]}, file_id=2, saved_at=at(1000))
    tables.add("comment_messages", MESSAGES_BEFORE_CHANGE[:2])
    assert collect_topic_counts(run()) == {"Transit": (1, 0, 1), "Weather": (1, 1, 1)}
    tables.add(
        "comment_messages", [*MESSAGES_BEFORE_CHANGE[2:], *MESSAGES_AFTER_CHANGE]
    )
    run_with_injected_failure(run, COMMENTS.name, after_writing=True)
    assert collect_topic_counts(run()) == EXPECTED_FINAL_COUNTS


def test_multiple_rebuilds_in_one_batch_write_no_duplicate_tallies(
    spark, tables, output_dir
):
    dictionaries = [
        {"Transit": ["bus", "rain"]},
        {"Weather": ["rain"]},
        {"Transit": ["bus"]},
        {"other": ["unknown"]},
    ]
    for i, dictionary in enumerate(dictionaries):
        tables.add_dictionary(dictionary, file_id=i, saved_at=at(1000 + 100 * i))
    same_country = [
        message(1, "bus, good"),
        message(2, "rain", subreddit="AskOstrevia"),
    ]
    edge_cases = [
        message(3, None, time=128),
        message(4, "unknown", time=128, subreddit="AskOstrevia", id="c3"),
    ]
    between_changes = [
        message(5, "", time=256),
        message(6, "rain", time=256, received=1050),
        message(7, time=1152),
    ]
    tables.add(
        "comment_messages",
        [*same_country, *edge_cases, *between_changes, message(8, "bus", time=2048)],
    )
    summary = rebuilding.run_processor_with_rebuilds(
        spark, tables.path, backlog_batches=1, output_dir=output_dir
    )
    assert_matches_sql(summary, tables.path, rebuilding_sql.RUN_PROCESSOR_WITH_REBUILDS)
    tallies = Warehouse(spark, output_dir).table(PROCESSOR_TALLIES).read()
    keys = (
        tallies.filter(F.col("rebuild_id") != rebuilding.LIVE)
        .select(*KEYWORD_SUMMARY.key)
        .collect()
    )
    assert len(keys) == len(set(keys)) > 0


def test_retracted_rebuild_falls_back_to_previous_rebuild(spark, tables, output_dir):
    tables.add_dictionary({"Transit": ["bus"]}, saved_at=at(1000))
    tables.add_dictionary({"Weather": ["rain"]}, file_id=2, saved_at=at(2000))
    for messages in (
        [message(1, "good"), message(2, time=128)],
        [message(3, "rain", received=1500)],
    ):
        tables.add("comment_messages", messages)
        summary = rebuilding.run_processor_with_rebuilds(
            spark, tables.path, backlog_batches=1, output_dir=output_dir
        )
    assert collect_topic_counts(summary) == {"other": (1, 1, 1), "Weather": (1, 1, 1)}


def test_single_file_backlog_is_split_into_batches_to_detect_late_messages(
    spark, tables, output_dir
):
    every_tenth_late = [
        message(n, time=128 * n * (n % 10 > 0), received=128 * n)
        for n in range(199, 0, -1)
    ]
    tables.add("comment_messages", every_tenth_late)
    rows = late.stream_late_side_output(
        spark, tables.path, output_dir=output_dir
    ).collect()
    assert (
        len(
            list(Path(output_dir).glob(f"progress/{LATE_MESSAGES.name}/commits/[0-9]*"))
        )
        > 1
    )
    assert (
        sum(row.comment_count for row in rows),
        sum(row.late_count for row in rows),
    ) == (180, 19)


def test_messages_are_labelled_with_dictionary_version_active_on_arrival(
    spark, tables, output_dir
):
    for i, topic in enumerate(["Transit", "Travel"]):
        tables.add("topic_requests", [(i, at(i), topic, "bus")])
        topics.submit_topics(spark, tables.path, output_dir=output_dir)
        tables.add("comment_messages", [(i, datetime.now(UTC), message(i, "bus")[2])])
    labelled = ingest.stream_topic_switch(
        spark, tables.path, dictionary_path=f"{output_dir}/dictionary.json"
    )
    assert [row.topic for row in sorted(labelled.collect())] == ["Transit", "Travel"]


def test_file_source_upsert_keeps_last_line_per_key(
    spark, tables, output_dir, tmp_path
):
    source = tmp_path / "messages.jsonl"
    source.write_bytes(
        b"\n".join(
            message(n, body, time=128 * n)[2]
            for n in range(20)
            for body in ("old", "edited")
        )
    )
    processor.run_stream_processor(
        spark, tables.path, source=str(source), output_dir=output_dir
    )
    comments = Warehouse(spark, output_dir).table(COMMENTS).read().collect()
    assert (
        [row.body for row in comments]
        == ["edited"] * len({row.msg_offset for row in comments})
        == ["edited"] * 20
    )


@pytest.mark.parametrize("fits_a_broadcast", [True, False])
def test_stream_handles_large_word_lists_with_and_without_broadcast(
    spark, tables, monkeypatch, fits_a_broadcast
):
    if not fits_a_broadcast:
        monkeypatch.setattr(lookup, "MAX_INLINE_ENTRIES", 0)
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    tables.add_dictionary(json.dumps({"Many": [f"k{i}" for i in range(150_000)]}))
    tables.add(
        "comment_messages",
        [message(1, "k149999 and k7, good"), message(2, "bad"), message(3, time=128)],
    )
    df = rollups.stream_country_sentiment(spark, tables.path).select(
        "topic", "positive_count", "negative_count"
    )
    assert sorted(df.collect()) == [("Many,Many", 1, 0), ("other", 0, 1)]


def test_topic_request_populates_all_six_panels(spark, tables, output_dir):
    tables.add(
        "topic_requests",
        [(1, at(days=30), "Rain ", "wet, rain"), (2, at(days=31), "Unusable", " ")],
    )
    on_boundary = stored(1, "rain")
    in_range = [
        stored(n, "wet", score, api_timestamp=at(128))
        for n, score in enumerate([0.5, -0.25, None], start=2)
    ]
    tables.add("stored_comments", [on_boundary, *in_range])
    tables.add(
        "country_sentiment_writes",
        [(1, "Ostrevia", "Transit", at(128), at(), 1, 0, 0, 0.5)],
    )
    timestamp = "2024-11-10 00:02:08"
    expected = {
        ("panel_keyword_frequency", "wet", "frequency"): 3,
        ("panel_sentiment_share", "", "popularity"): 50,
        ("panel_sentiment_share", "", "disliked"): 50,
        ("panel_sentiment_share", "", "neutral"): 0,
        ("panel_positive_intensity", "", "size"): 1,
        ("panel_negative_intensity", "", "size"): 1,
        ("panel_status_series", timestamp, "positive"): 1,
        ("panel_status_series", timestamp, "negative"): 1,
        ("panel_status_series", timestamp, "neutral"): 0,
        ("panel_score_series", timestamp, "avg_score"): 0.125,
    }
    for _ in range(2):
        rows = requests.request_to_dashboard(
            spark, tables.path, output_dir=output_dir
        ).collect()
        assert {(row.topic, row.country) for row in rows} == {("Rain ", "Ostrevia")}
        assert {
            (row.panel, row.item, row.measure): row.value for row in rows
        } == expected
    assert Path(output_dir, "topic_list.txt").read_text() == "Rain,other"
