"""Tests for topic matching, panels, reclassification and audits on small inputs with hand-computed results."""

import json
from datetime import UTC, date, datetime, timedelta

import pytest

from commentlens.operators import lookup
from commentlens.plans import (
    audits,
    dashboard,
    discovery,
    enrichment,
    insights,
    reclassify,
    topics,
)
from tests.support.compare import collect_sorted_rows
from tests.support.tables import at, message, sighting, stored


@pytest.mark.parametrize(
    "literal_entries", [1_000, 0], ids=["as an expression", "as an Arrow table"]
)
def test_matches_all_first_and_distinct_topics(
    spark, tables, monkeypatch, literal_entries
):
    monkeypatch.setattr(lookup, "MAX_LITERAL_ENTRIES", literal_entries)
    tables.add_dictionary()
    phrases = ["rain, Derby ,bus,,bus", "tram", "ticket,train", "bus stop", None]
    tables.add(
        "stored_comments", [stored(i, keywords) for i, keywords in enumerate(phrases)]
    )

    def collect_labels(job):
        return [
            row[1:]
            for row in collect_sorted_rows(
                job(spark, tables.path), "uuid", "topic", "matched_keyword"
            )
        ]

    unmatched = ("other", None)
    all_matches = [
        ("Football,Transit,Transit", "derby,bus,bus"),
        unmatched,
        ("Football,Transit", "ticket,train"),
    ]
    assert collect_labels(topics.match_all_topics) == [
        *all_matches,
        unmatched,
        unmatched,
    ]
    assert collect_labels(topics.match_first_topic) == [
        ("Transit", "derby"),
        unmatched,
        ("Transit", "ticket"),
        unmatched,
        unmatched,
    ]
    assert collect_sorted_rows(
        topics.match_distinct_topics(spark, tables.path).filter("id < 'c2'")
    ) == [
        ("c0", "Football", ["derby"], 1),
        ("c0", "Transit", ["bus"], 2),
        ("c1", "Transit", ["tram"], 1),
    ]


def test_panels_use_latest_write_within_exclusive_time_range(spark, tables):
    # Fields: country, topic, event time, ingest time, positive/negative/neutral counts and mean score.
    writes = [
        ("Ostrevia", "Transit", at(), at(9), 3, 1, 0, 0.25),
        ("Ostrevia", "Transit", at(), at(5), 90, 90, 90, 0.9),
        ("Ostrevia", "Transit", at(128), at(9), 70, 70, 70, 0.7),
        ("Ostrevia", "Transit", at(128), at(9), 1, 1, 2, None),
        ("Ostrevia", "Transit", dashboard.START, at(), 50, 50, 50, 0.5),
        ("Ostrevia", "Transit", dashboard.END, at(), 50, 50, 50, 0.5),
        ("Ostrevia", "transit", at(), at(), 50, 50, 50, 0.5),
        ("Unknown", "Transit", at(), at(), 7, 0, 0, 0.5),
    ]
    tables.add("country_sentiment_writes", [(i, *row) for i, row in enumerate(writes)])
    tables.add(
        "country_summary_writes",
        [(i, *row[:2], None, *row[2:]) for i, row in enumerate(writes)],
    )
    keyword_writes = [
        (i, row[1], row[0], "bus", row[4], *row[2:4]) for i, row in enumerate(writes)
    ]
    tables.add("keyword_summary_writes", keyword_writes)

    assert collect_sorted_rows(
        dashboard.panel_keyword_frequency(spark, tables.path)
    ) == [("bus", 4)]
    assert collect_sorted_rows(dashboard.panel_sentiment_share(spark, tables.path)) == [
        ("Ostrevia", 50, 25, 25)
    ]
    assert collect_sorted_rows(
        dashboard.panel_positive_intensity(spark, tables.path)
    ) == [("Ostrevia", 4), ("Unknown", 7)]
    assert collect_sorted_rows(
        dashboard.panel_negative_intensity(spark, tables.path)
    ) == [("Ostrevia", 2), ("Unknown", 0)]
    counts = collect_sorted_rows(
        dashboard.panel_status_series(spark, tables.path),
        "positive",
        "negative",
        "neutral",
    )
    assert counts == [(1, 1, 2), (3, 1, 0)]
    assert collect_sorted_rows(
        dashboard.panel_score_series(spark, tables.path), "avg_score"
    ) == [(0.25,), (None,)]


def test_rolling_window_ends_at_current_time(spark, tables):
    now = datetime.now(UTC)
    writes = [
        (age, "Transit", "Ostrevia", f"{age} days", 1, now - timedelta(age), now)
        for age in (-1, 1, 29, 31)
    ]
    tables.add("keyword_summary_writes", writes)
    frequencies_df = dashboard.panel_keyword_frequency(spark, tables.path, last_days=30)
    assert collect_sorted_rows(frequencies_df) == [("1 days", 1), ("29 days", 1)]


def test_counts_latest_message_of_each_comment_once_per_topic(spark, tables):
    tables.add_dictionary()
    original = message(1, "bus, bad")
    edited = message(2, "bus, tram, derby, good", id="c1")
    tables.add(
        "comment_messages",
        [
            edited,
            original,
            message(3, "bus, bad"),
            message(4, None),
            message(5, "bus", id=""),
        ],
    )
    columns = ("topic", "iso_code", "comment_count", "popularity", "disliked")
    assert collect_sorted_rows(
        dashboard.messages_to_sentiment_share(spark, tables.path), *columns
    ) == [
        ("Football", "OS", 1, 100, 0),
        ("Transit", "OS", 2, 50, 50),
        ("other", "OS", 1, None, None),
    ]


def test_reclassify_replaces_rebuilt_groups_and_preserves_others(spark, tables):
    tables.add_dictionary()
    scores = [0.5, -0.25, 0.03125, None]
    tables.add(
        "stored_comments", [stored(i, "derby", score) for i, score in enumerate(scores)]
    )
    existing_writes = [
        (i, "Ostrevia", topic, at(), at(), 9, 9, 9, 0.5)
        for i, topic in enumerate(["Transit", "Rain"])
    ]
    tables.add("country_sentiment_writes", existing_writes)
    tables.add(
        "country_summary_writes",
        [(*row[:3], None, *row[3:]) for row in existing_writes],
    )
    rebuilt = (1, 1, 1, 0.09375, True)
    unchanged = (9, 9, 9, 0.5, False)
    sentiment_df = reclassify.reclassify_country_sentiment(spark, tables.path).drop(
        "country", "api_timestamp"
    )
    assert collect_sorted_rows(sentiment_df) == [
        ("Rain", *unchanged),
        ("Transit", *rebuilt),
    ]
    summary_df = reclassify.reclassify_country_summary(spark, tables.path).drop(
        "country", "api_timestamp"
    )
    assert collect_sorted_rows(summary_df) == [
        ("Rain", None, *unchanged),
        ("Transit", "OS", *rebuilt),
    ]


def test_lateness_is_measured_only_against_earlier_arrival_slots(spark, tables):
    event_and_arrival_times = [(256, 0), (0, 9), (0, 10), (128, 10), (256, 10)]
    tables.add(
        "comment_messages",
        [
            message(offset, "good", *times)
            for offset, times in enumerate(event_and_arrival_times)
        ],
    )
    assert collect_sorted_rows(audits.late_message_audit(spark, tables.path)) == [
        ("Ostrevia", date(2024, 11, 10), 5, 2, 196)
    ]


def test_event_time_buckets_round_half_to_even(spark, tables):
    even_bucket = -(at().timestamp() % 256)
    tables.add(
        "fetched_comments",
        [
            sighting(i, time=even_bucket + delta)
            for i, delta in enumerate([0, 63, 64, 65, 192])
        ],
    )
    shifts = collect_sorted_rows(
        enrichment.event_time_buckets(spark, tables.path), "fetch_id", "shift_seconds"
    )
    assert [shift for _, shift in shifts] == [0, -63, -64, 63, 64]


def test_type_mismatch_nulls_only_affected_field(spark, tables):
    # The payloads deliberately contain invalid values.
    values = ['{"k":1,"k":2}', "[1]", '"5"', "1.5", "true", "3000000000", "1e999", "7"]
    payloads = [
        f'{{"upvotes":{value},"id":"a","subreddit":"s","downvotes":2,"timestamp":1731196800}}'
        for value in values
    ]
    tables.add(
        "comment_messages",
        [(offset, at(), payload.encode()) for offset, payload in enumerate(payloads)],
    )
    parsed = collect_sorted_rows(
        enrichment.parse_comment_messages(spark, tables.path),
        "status",
        "upvotes",
        "downvotes",
    )
    assert parsed == [("ok", 7, 2), *[("ok", None, 2)] * 7]


def test_numeric_literal_in_string_field_is_preserved_verbatim(spark, tables):
    # The payloads deliberately contain type mismatches, and the last one is invalid JSON.
    values = [
        "1e3",
        "12345678901234567890.5",
        "-0",
        "1.50",
        "1E999",
        '[1e3,"2e3",{"id":-1.0e-2}]',
        "true",
        "01",
    ]
    body = 'a "quoted" 1e3, "id":2.0 \\' * 20_000
    payloads = [
        f'{{"body":{json.dumps(body)},"upvotes":1.5,"downvotes":2,"id" : {value}}}'
        for value in values
    ]
    tables.add(
        "comment_messages",
        [(offset, at(), payload.encode()) for offset, payload in enumerate(payloads)],
    )
    parsed = collect_sorted_rows(
        enrichment.parse_comment_messages(spark, tables.path),
        "msg_offset",
        "id",
        "downvotes",
        "body",
    )
    expected_valid = [(value, 2, True) for value in values[:-1]]
    assert [(*row[1:3], row[3] == body) for row in parsed] == [
        *expected_valid,
        (None, None, False),
    ]


def test_llm_keywords_accept_short_replies_and_ignore_refusals(spark, tables):
    replies = [
        ("bus", "a,b,c,d,e,f,g"),
        ("bus", "stop,fare"),
        ("bus", "No list, sorry."),
        ("rain", "I cannot say."),
    ]
    tables.add(
        "topic_requests", [(i, at(i), *reply) for i, reply in enumerate(replies)]
    )
    assert collect_sorted_rows(
        discovery.language_model_keywords(spark, tables.path), "keyword", "reply"
    ) == [
        ("bus", "recorded"),
        ("fare", "recorded"),
        ("rain", "absent"),
        ("stop", "recorded"),
    ]


def test_requested_topics_count_comments_once_and_track_single_keyword_matches(
    spark, tables
):
    tables.add(
        "topic_requests",
        [(1, at(), "Travel", "Bus, train,ship"), (2, at(), "roads", "bus")],
    )
    tables.add(
        "stored_comments",
        [stored(1, "bus,train"), stored(2, "bus", -0.5), stored(3, "rain")],
    )
    columns = ("topic", "comment_count", "positive_count", "negative_count")
    sentiment = collect_sorted_rows(
        insights.requested_topics_sentiment(spark, tables.path), *columns
    )
    assert sentiment == [("roads", 2, 1, 1), ("travel", 2, 1, 1)]
    coverage_df = insights.dictionary_coverage(spark, tables.path).filter(
        "topic = 'travel'"
    )
    counts = collect_sorted_rows(coverage_df, "keyword", "comment_count", "sole_count")
    assert counts == [("bus", 2, 1), ("ship", 0, 0), ("train", 1, 0)]


def test_dictionary_change_reassigns_comment_topics(spark, tables):
    tables.add_dictionary({"Transit": ["bus"]})
    tables.add_dictionary({"Weather": ["rain"]}, file_id=2)
    tables.add(
        "stored_comments",
        [
            stored(i, text)
            for i, text in enumerate(["bus", "bus,rain", "rain", "rain", "x"])
        ],
    )
    assert collect_sorted_rows(
        reclassify.topic_change_impact(spark, tables.path),
        "old_topic",
        "new_topic",
        "comment_count",
    ) == [
        ("Transit", "Weather", 1),
        ("Transit", "other", 1),
        ("other", "Weather", 2),
        ("other", "other", 1),
    ]


def test_sentiment_expressions_score_as_single_tokens_using_longest_match(
    spark, tables
):
    expressions = [
        ("bad apple", "idiom", 1.0),
        ("bad apple pie", "idiom", 3.0),
        ("a whole lot", "booster", 1.0),
    ]
    tables.add(
        "sentiment_expressions",
        [*expressions, ("x-D", "emoticon", 1.0), ("🎉", "emoji", 1.0)],
    )
    raw_scores = {
        "a bad\napple": 1,
        "Bad apple pie": 3,
        "bad, apple": -2,
        "a whole lot good": 3,
        "x-D": 1,
        "so🎉🎉": 2,
    }
    tables.add("informal_comments", list(enumerate(raw_scores)))
    scores = collect_sorted_rows(
        enrichment.informal_sentiment_scores(spark, tables.path),
        "fetch_id",
        "sentiment_score",
    )
    assert [score for _, score in scores] == pytest.approx(
        [s / (s * s + 15) ** 0.5 for s in raw_scores.values()], abs=1e-4
    )
