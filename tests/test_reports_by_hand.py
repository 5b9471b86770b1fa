"""Tests for audits, trends, drill-downs and phrase graphs, using small synthetic inputs and hand-computed results."""

import math
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from commentlens.plans import (
    audits,
    collector,
    dashboard,
    discovery,
    enrichment,
    insights,
    topics,
)
from commentlens.streaming import processor
from tests.support.compare import collect_sorted_rows
from tests.support.tables import at, sighting, stored


def write(
    write_id: int, counts=(1, 0, 0), avg_score: float | None = None, **overrides
) -> dict:
    """Build a row compatible with all three rollup write logs."""
    return (
        {
            "write_id": write_id,
            "country": "Ostrevia",
            "topic": "Transit",
            "matched_keyword": "bus",
        }
        | {
            "api_timestamp": at(),
            "ingest_timestamp": at(),
            "sentiment_score_avg": avg_score,
            "comment_count": sum(counts),
        }
        | dict(zip(("positive_count", "negative_count", "neutral_count"), counts))
        | dict(zip(("total_positive", "total_negative", "total_neutral"), counts))
        | overrides
    )


def add_comments(tables, comment_keywords: list[str | None]) -> None:
    tables.add(
        "stored_comments",
        [stored(i, keywords) for i, keywords in enumerate(comment_keywords)],
    )


def test_key_collisions_count_as_lost_comments_but_retries_do_not(spark, tables):
    writes = [
        stored(1, ingest_timestamp=at(5)),
        stored(2),
        stored(2),
        stored(3, id="c2"),
        stored(4, subreddit="x"),
    ]
    tables.add("stored_comments", writes)
    rows = collect_sorted_rows(
        audits.comments_by_declared_key(spark, tables.path),
        "id",
        "write_count",
        "comments_lost",
    )
    assert rows == [("c1", 3, 1), ("c4", 1, 0)]


def test_declared_rollup_keys_collide_across_topics_or_countries(spark, tables):
    writes = [
        write(1, (50, 0, 0)),
        write(2, (1, 2, 3)),
        write(3, (2, 0, 0), topic="Rain"),
        write(4, country="Velmira"),
    ]
    tables.add("country_summary_writes", writes)
    tables.add("keyword_summary_writes", writes)
    columns = (
        "table_name",
        "write_id",
        "comments_kept",
        "groups_lost",
        "comments_lost",
    )
    assert collect_sorted_rows(
        audits.rollups_by_declared_key(spark, tables.path), *columns
    ) == [
        ("country_sentiment_summary", 3, 2, 1, 6),
        ("country_sentiment_summary", 4, 1, 0, 0),
        ("topic_matched_keyword_summary", 3, 2, 0, 0),
        ("topic_matched_keyword_summary", 4, 1, 1, 6),
    ]


def test_reconciliation_reports_first_failed_check_per_mismatch(spark, tables):
    def make_writes(**counts_by_topic) -> list[dict]:
        return [
            write(i, counts, topic=topic)
            for i, (topic, counts) in enumerate(counts_by_topic.items())
        ]

    tables.add(
        "country_sentiment_writes",
        make_writes(a=(2, 1, 0), b=(2, 1, 0), c=(2, 1, 0), d=(2, 1, 0)),
    )
    tables.add(
        "country_summary_writes",
        make_writes(a=(2, 1, 0), b=(1, 2, 0), c=(2, 1, 0), d=(9, 0, 0)),
    )
    tables.add(
        "keyword_summary_writes", make_writes(a=(4, 0, 0), b=(1, 0, 0), c=(2, 0, 0))
    )
    assert collect_sorted_rows(
        audits.reconcile_rollups(spark, tables.path).drop("country", "api_timestamp")
    ) == [
        ("b", "counts_differ", 3, 3, 1),
        ("c", "keywords_short", 3, 3, 2),
        ("d", "missing", 3, 9, None),
    ]


def test_deduplication_keeps_latest_fetch_including_nulls(spark, tables):
    deleted = sighting(1, None, id="c2", author=None, fetched_at=at(9))
    tables.add(
        "fetched_comments",
        [deleted, sighting(2, feed="backfill"), sighting(3), sighting(4, id="c3")],
    )
    columns = ("fetch_id", "author", "body", "backfill_count", "live_count", "edited")
    merged = collect_sorted_rows(
        collector.fan_in_comments(spark, tables.path), *columns
    )
    assert merged == [(1, "deleted", None, 1, 1, True), (4, "ann", "good", 0, 2, False)]


def test_subreddit_lookup_ignores_case_but_not_whitespace(spark, tables):
    names = ["AskOSTREVIA", "Velmira", " ostrevia", None]
    tables.add(
        "fetched_comments",
        [sighting(i, subreddit=name) for i, name in enumerate(names)],
    )
    countries = [
        row[2:]
        for row in collect_sorted_rows(enrichment.comment_countries(spark, tables.path))
    ]
    assert countries == [
        ("Ostrevia", "OS"),
        ("São Velmira", None),
        ("Unknown", None),
        ("Unknown", None),
    ]


def test_tied_countries_share_rank_and_keyword_ties_break_alphabetically(spark, tables):
    counts = {"A": (3, 1, 0), "B": (3, 2, 5), "C": (0, 0, 0)}
    tables.add(
        "country_sentiment_writes",
        [write(n, counts[name], country=name) for n, name in enumerate(counts)],
    )
    tables.add(
        "keyword_summary_writes",
        [write(1, country="A"), write(2, country="A", matched_keyword="tram")],
    )
    columns = ("country", "popularity", "positive_rank", "negative_rank", "top_keyword")
    selections = collect_sorted_rows(
        dashboard.dashboard_all_selections(spark, tables.path), *columns
    )
    assert selections == [
        ("A", 75, 1, 2, "bus"),
        ("B", 30, 1, 1, None),
        ("C", None, 3, 3, None),
    ]


def test_weekly_rollup_starts_on_monday_and_weights_average_by_comment_count(
    spark, tables
):
    sunday_writes = [
        write(1, (3, 0, 0), 0.5),
        write(2, (0, 1, 0), -0.5, api_timestamp=at(3712)),
    ]
    tables.add(
        "country_sentiment_writes",
        [*sunday_writes, write(3, (0, 0, 0), 0.25, api_timestamp=at(days=1))],
    )
    rollups = dashboard.coarse_sentiment_rollups(spark, tables.path)
    rollups_with_hour = rollups.withColumn(
        "hour", (F.unix_seconds("period_start") - at().timestamp()) / 3600
    )
    assert collect_sorted_rows(
        rollups_with_hour, "grain", "hour", "weighted_avg", "plain_avg"
    ) == [
        ("day", 0, 0.25, 0),
        ("day", 24, None, 0.25),
        ("hour", 0, 0.5, 0.5),
        ("hour", 1, -0.5, -0.5),
        ("hour", 24, None, 0.25),
        ("week", -144, 0.25, 0),
        ("week", 24, None, 0.25),
    ]


def test_moving_average_fills_date_gaps_and_uses_seven_day_window(spark, tables):
    days = {0: ((3, 0, 0), 0.5), 6: ((0, 1, 0), -0.5), 7: ((9, 9, 9), None)}
    tables.add(
        "country_sentiment_writes",
        [write(day, *stats, api_timestamp=at(days=day)) for day, stats in days.items()],
    )
    series = dashboard.smoothed_score_series(spark, tables.path).drop(
        "country", "topic"
    )
    gap = [(0, None, 3, 0.5)] * 5
    assert [row[1:] for row in collect_sorted_rows(series)] == [
        (3, 0.5, 3, 0.5),
        *gap,
        (1, -0.5, 4, 0.25),
        (0, None, 1, -0.5),
    ]


def test_alert_requires_baseline_within_a_week_and_shift_of_three_standard_errors(
    spark, tables
):
    days = {
        0: (40, 10, 0),
        7: (10, 40, 0),
        8: (10, 40, 0),
        16: (0, 50, 0),
        17: (0, 50, 0),
    }
    tables.add(
        "country_sentiment_writes",
        [
            write(day, counts, api_timestamp=at(days=day))
            for day, counts in days.items()
        ],
    )
    alerts = collect_sorted_rows(
        dashboard.sentiment_shift_alerts(spark, tables.path),
        "event_date",
        "z_score",
        "is_alert",
    )
    expected = [(17, pytest.approx(6), True), (18, 0, False), (27, None, False)]
    assert [(event_date.day, *metrics) for event_date, *metrics in alerts] == expected


def test_unmatched_phrases_come_only_from_comments_without_a_topic(spark, tables):
    tables.add_dictionary()
    add_comments(tables, ["rain, Rain,fog", "rain,dew", "rain,TRAM", None, " "])
    unmatched = collect_sorted_rows(
        discovery.unmatched_phrases(spark, tables.path).drop("country")
    )
    assert unmatched == [(1, "rain", 2, 0.5), (2, "dew", 1, 0.25), (3, "fog", 1, 0.25)]


def test_distinctive_phrases_must_recur_and_be_rarer_in_other_countries(spark, tables):
    other_country_rows = [stored(i, "bus", country="Unknown") for i in (3, 4)]
    tables.add(
        "stored_comments",
        [stored(1, "bus,fog,dew"), stored(2, "bus,Fog"), *other_country_rows],
    )
    distinctive = collect_sorted_rows(
        discovery.country_distinctive_phrases(spark, tables.path)
    )
    assert distinctive == [("Ostrevia", 1, "fog", 2, pytest.approx(math.log(2)))]


def test_phrase_edges_require_minimum_cooccurrence_and_jaccard_similarity(
    spark, tables
):
    add_comments(
        tables, ["a,b", "B,c", "p,q", "x,y"] * 3 + ["c,d"] * 2 + ["q"] * 57 + ["y"] * 58
    )
    assert collect_sorted_rows(discovery.phrase_clusters(spark, tables.path)) == [
        ("a", "a", 3, 1, 3),
        ("b", "a", 3, 2, 6),
        ("c", "a", 3, 1, 5),
        ("p", "p", 2, 1, 3),
        ("q", "p", 2, 1, 60),
    ]


def test_keyword_hops_use_shortest_path_through_long_chain(spark, tables):
    tables.add_dictionary({"Letters": [" A", "z"]})
    add_comments(tables, [*map(",".join, pairwise("abcdefghi")), "a,c", "x,y"] * 3)
    hops = dict(
        collect_sorted_rows(
            discovery.keyword_hops(spark, tables.path), "phrase", "hops"
        )
    )
    assert hops == {
        "a": 0,
        "z": 0,
        "b": 1,
        "c": 1,
        "d": 2,
        "e": 3,
        "f": 4,
        "g": 5,
        "h": 6,
        "i": 7,
    }


def test_personalized_pagerank_distributes_score_by_edge_weight(spark, tables):
    tables.add_dictionary({"Letters": ["a", "z"]})
    add_comments(tables, ["a,b"] * 3 + ["a,c"] * 9)
    # Each iteration updates the keyword's score from s to 1 - 0.85 * s.
    neighbour_total = 0.85 * (1 - 0.85**20) / 1.85
    scores = dict(
        collect_sorted_rows(
            discovery.topic_phrase_rank(spark, tables.path), "phrase", "score"
        )
    )
    assert scores == pytest.approx(
        {
            "a": 1 - neighbour_total,
            "b": neighbour_total / 4,
            "c": 3 * neighbour_total / 4,
        }
    )


def test_keyword_sentiment_counts_each_comment_once_per_keyword(spark, tables):
    tables.add_dictionary()
    tables.add(
        "stored_comments",
        [stored(1, "bus,Bus,ticket"), stored(2, "bus", -0.25), stored(3, "bus", None)],
    )
    by_keyword = collect_sorted_rows(
        insights.keyword_sentiment(spark, tables.path).drop("country")
    )
    assert by_keyword == [
        ("Football", "ticket", 1, 1, 0, 0, 0.5),
        ("Transit", "bus", 3, 1, 1, 0, 0.125),
    ]


def test_extreme_comments_returns_top_five_and_breaks_ties_by_id(spark, tables):
    scores = [0.5, 0.5, 0.5, 0.5, 0.5, 0.75, -0.25, -0.5, 0.03125, None]
    tables.add(
        "stored_comments", [stored(i, score=score) for i, score in enumerate(scores)]
    )
    ranked = collect_sorted_rows(
        insights.extreme_comments(spark, tables.path), "direction", "comment_rank", "id"
    )
    assert [row[2] for row in ranked] == ["c7", "c6", "c5", "c0", "c1", "c2", "c3"]


def test_thread_sentiment_uses_minimum_vote_weight_of_one(spark, tables):
    link = {"permalink": "/r/a/comments/t1/title/"}
    upvoted = stored(1, upvotes=3, **link)
    downvoted = stored(2, score=-0.5, upvotes=1, downvotes=8, **link)
    unscored = stored(3, score=None, author="deleted", **link)
    no_thread = stored(4, permalink="/r/a/comments/t1")
    tables.add("stored_comments", [upvoted, downvoted, unscored, no_thread])
    threads = insights.thread_sentiment(spark, tables.path).drop(
        "first_time", "last_time"
    )
    assert collect_sorted_rows(threads) == [("t1", 3, 1, 1, 1, 0, 0, 0.25)]


def test_shared_keyword_maps_to_last_topic_for_live_data_and_first_for_historical(
    spark, tables
):
    tables.add_dictionary({"A": [" bus\n", "Tram", ""], "B": ["bus", "bus", "derby"]})
    inverted = collect_sorted_rows(
        topics.invert_topic_dictionaries(spark, tables.path).drop("file_id")
    )
    assert inverted == [
        ("Tram", "A", "A", 1, False),
        ("bus", "B", "A", 2, True),
        ("derby", "B", "A", 1, True),
    ]


def test_keywords_match_inside_phrases_as_consecutive_whole_words(spark, tables):
    tables.add_dictionary()
    add_comments(
        tables, ["late night\tbus,Bus,bus", "busy,night owl bus", "busy night"]
    )
    matches = collect_sorted_rows(
        topics.match_inside_phrases(spark, tables.path).drop("topic")
    )
    assert matches == [
        ("c0", "bus", 2, True),
        ("c0", "night bus", 1, False),
        ("c1", "bus", 1, False),
    ]


def test_fetched_comments_reach_dashboard_after_time_bucket_closes(spark, tables):
    tables.add_dictionary()
    closed_bucket_rows = [
        sighting(i, f"bus, {word}")
        for i, word in enumerate(["good", "good", "bad", "blue"])
    ]
    tables.add(
        "fetched_comments", [*closed_bucket_rows, sighting(9, "bus, bad", time=128)]
    )
    columns = (
        "topic",
        "country",
        "popularity",
        "disliked",
        "top_keyword",
        "top_frequency",
    )
    metrics = collect_sorted_rows(
        processor.collector_to_dashboard(spark, tables.path), *columns
    )
    assert metrics == [("Transit", "Ostrevia", 50, 25, "bus", 4)]
