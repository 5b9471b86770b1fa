"""Tests that jobs rerun in the same directory pick up all new data and never overwrite newer rows with stale ones."""

from pathlib import Path

from commentlens.plans import collector, dashboard, reclassify, store
from commentlens.sources.catalog import COUNTRY_SUMMARY
from commentlens.sources.warehouse import Warehouse
from commentlens.streaming import processor
from tests.support.tables import at, message, stored


def test_counts_comments_stored_or_streamed_after_compaction(spark, tables):
    tables.add_dictionary()
    tables.add("stored_comments", [stored(1, "rain"), stored(2, "bus")])
    store.compact_comment_store(spark, tables.path, output_dir=tables.path)
    edited = stored(3, id="c1", ingest_timestamp=at(9))
    stale = stored(4, "rain", id="c2", ingest_timestamp=at(-9))
    tables.add("stored_comments", [edited, stale, stored(5)])
    tables.add("comment_messages", [message(6, "bus")])
    processor.run_stream_processor(spark, tables.path, output_dir=tables.path)

    recent = store.recent_comments(spark, tables.path).select("id", "body")
    assert sorted(recent.collect()) == [
        ("c1", "bus"),
        ("c2", "bus"),
        ("c5", "bus"),
        ("c6", "bus"),
    ]
    [rebuilt] = reclassify.reclassify_topic_comment_summary(
        spark, tables.path
    ).collect()
    assert (rebuilt.matched_keyword, rebuilt.comment_count) == ("bus", 4)


def test_merge_rerun_includes_newly_stored_comments(spark, tables, output_dir):
    tables.add("stored_comments", [stored(1, "old")])
    tables.add("comment_messages", [message(1, "merged", received=50)])
    store.merge_new_comments(spark, tables.path, output_dir=output_dir)
    tables.add(
        "stored_comments",
        [stored(2, "new"), stored(3, "outdated", id="c1", ingest_timestamp=at(9))],
    )
    merged = store.merge_new_comments(spark, tables.path, output_dir=output_dir).select(
        "id", "merge_action", "body"
    )
    assert sorted(merged.collect()) == [("c1", "kept", "merged"), ("c2", "kept", "new")]


def test_expiry_rerun_includes_new_writes(spark, tables, output_dir):
    def make_row(write_id, topic, keyword, ingest_seconds):
        return write_id, topic, "Ostrevia", keyword, 1, at(), at(ingest_seconds)

    tables.add_dictionary()
    tables.add(
        "keyword_summary_writes",
        [make_row(1, "Transit", "bus", 5), make_row(2, "Transit", "train", 5)],
    )
    store.expire_old_topics(spark, tables.path, output_dir=output_dir)
    new_writes = [
        make_row(3, "Transit", "bus", 6),
        make_row(4, "Transit", "train", 4),
        make_row(5, "other", "x", 0),
    ]
    tables.add("keyword_summary_writes", [*new_writes, make_row(6, "Rain", "wet", 9)])
    rows = store.expire_old_topics(spark, tables.path, output_dir=output_dir).collect()
    assert sorted(row.write_id for row in rows) == [2, 3, 5]


def test_panels_and_rebuild_rerun_include_writes_logged_after_first_rebuild(
    spark, tables
):
    def collect_sorted_values(df, column):
        return sorted(row[column] for row in df.collect())

    def rebuild():
        return reclassify.reclassify_country_sentiment(
            spark, tables.path, output_dir=tables.path
        )

    tables.add_dictionary()
    tables.add("stored_comments", [stored(1)])
    tables.add(
        "country_sentiment_writes",
        [(1, "Ostrevia", "Transit", at(128), at(), 20, 0, 0, 0.5)],
    )
    assert collect_sorted_values(rebuild(), "positive_count") == [1, 20]
    assert collect_sorted_values(
        dashboard.panel_status_series(spark, tables.path), "positive"
    ) == [1, 20]
    tables.add(
        "country_sentiment_writes",
        [(n, "Ostrevia", "Transit", at(n), at(), 30, 0, 0, 0.5) for n in (0, 256)],
    )
    assert collect_sorted_values(
        dashboard.panel_status_series(spark, tables.path), "positive"
    ) == [1, 20, 30]
    assert collect_sorted_values(rebuild(), "positive_count") == [1, 20, 30]


def test_repair_does_not_overwrite_newer_rows(spark, tables, output_dir):
    topics = ["lost", "stale", "other mean", "newer", "equal"]
    sentiment = [
        (n, "Ostrevia", topic, at(), at(5), 3, 0, 0, 0.5)
        for n, topic in enumerate(topics)
    ]
    tables.add("country_sentiment_writes", sentiment)
    summary = [
        ("stale", 4, 2, 0.5),
        ("other mean", 4, 3, 0.25),
        ("newer", 6, 9, 0.5),
        ("equal", 4, 3, 0.5),
    ]
    for n, (topic, ingest_seconds, count, mean) in enumerate(summary):
        tables.add(
            "country_summary_writes",
            [(n, "Ostrevia", topic, "OS", at(), at(ingest_seconds), count, 0, 0, mean)],
        )
    repairs = store.repair_country_summary(
        spark, tables.path, output_dir=output_dir
    ).select("topic", "repair")
    assert dict(repairs.collect()) == {
        "lost": "added",
        "stale": "corrected",
        "other mean": "corrected",
    }
    warehouse = Warehouse(spark, output_dir)
    assert [row.topic for row in warehouse.report("newer_summary_rows").collect()] == [
        "newer"
    ]
    totals = warehouse.table(COUNTRY_SUMMARY).read().select("topic", "total_positive")
    assert dict(totals.collect()) == dict.fromkeys(topics, 3) | {"newer": 9}


def test_recovery_rerun_does_not_republish_messages(spark, tables, output_dir):
    def recover_and_count_lines() -> int:
        collector.recover_rejected_messages(spark, tables.path, output_dir=output_dir)
        return sum(
            len(file.read_text().splitlines())
            for file in Path(output_dir).glob("messages.jsonl/part-*")
        )

    for offset in (1, 2):
        tables.add(
            "comment_messages", [message(offset, timestamp=at().timestamp() * 1000)]
        )
        assert recover_and_count_lines() == offset
