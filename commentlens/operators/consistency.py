"""Consistency checks for stored tables: rows overwritten by key collisions, and mismatches between roll-ups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentlens.functions.measures import (
    CLASS_COUNTS,
    CLASS_TOTALS,
    added,
    sum_columns,
)
from commentlens.operators.dictionaries import OTHER_TOPIC
from commentlens.operators.frames import union_all
from commentlens.operators.lookup import WordList
from commentlens.operators.ranking import latest_per_key


def latest_writes(writes: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the latest comment write per key, with the key's number of distinct writes as ``write_count``.

    The count uses only the ids, so the comment text is shuffled only once.
    """
    counts = writes.groupBy(*key_columns).agg(
        F.count_distinct("uuid").alias("write_count")
    )
    return latest_per_key(writes, key_columns, "ingest_timestamp", "uuid").join(
        counts, list(key_columns)
    )


def overwritten_comments(writes: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the same rows as ``latest_writes``, with the number of other comments overwritten as ``comments_lost``."""
    per_comment = writes.groupBy(*key_columns, "id").agg(
        F.count_distinct("uuid").alias("write_count")
    )
    counts = per_comment.groupBy(*key_columns).agg(
        *sum_columns("write_count"), (F.count("*") - 1).alias("comments_lost")
    )
    return latest_per_key(writes, key_columns, "ingest_timestamp", "uuid").join(
        counts, list(key_columns)
    )


def overwritten_groups(
    rollup: DataFrame, key_columns: Sequence[str], count_columns: Sequence[str]
) -> DataFrame:
    """Return the latest roll-up row under a coarser key, with the number of groups and comments it overwrites."""
    with_totals = rollup.withColumn("comments_kept", added(count_columns))
    per_key = with_totals.groupBy(*key_columns).agg(
        F.max_by(
            F.struct(*with_totals.columns), F.struct("ingest_timestamp", "write_id")
        ).alias("survivor"),
        (F.count("*") - 1).alias("groups_lost"),
        F.sum("comments_kept").alias("comments"),
    )
    comments_lost = F.col("comments") - F.col("survivor.comments_kept")
    return per_key.select(
        "survivor.*", "groups_lost", comments_lost.alias("comments_lost")
    )


def find_rollup_mismatches(
    country_sentiment: DataFrame, country_summary: DataFrame, keyword_summary: DataFrame
) -> DataFrame:
    """Return the groups that are missing from a roll-up or have inconsistent counts.

    Uses a single aggregation instead of two outer joins.
    """
    group_columns = ("country", "topic", "api_timestamp")
    combined = (
        union_all([country_sentiment, country_summary, keyword_summary])
        .groupBy(*group_columns)
        .agg(*sum_columns(*CLASS_COUNTS, *CLASS_TOTALS, "comment_count"))
    )
    sentiment_total = added(CLASS_COUNTS)
    summary_total = added(CLASS_TOTALS)
    keyword_total = F.col("comment_count")
    mismatch_reason = (
        F.when(
            sentiment_total.isNull() | summary_total.isNull() | keyword_total.isNull(),
            "missing",
        )
        .when(F.array(*CLASS_COUNTS) != F.array(*CLASS_TOTALS), "counts_differ")
        .when(keyword_total < sentiment_total, "keywords_short")
    )
    return combined.select(
        *group_columns,
        mismatch_reason.alias("problem"),
        sentiment_total.alias("sentiment_total"),
        summary_total.alias("summary_total"),
        keyword_total.alias("keyword_total"),
    ).filter(F.col("problem").isNotNull())


def with_expired_flag(rollup: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add ``expired``: true unless the topic, or all its comma-separated parts, are ``other`` or in the dictionary."""
    topics = WordList(dictionary.select(F.explode("topics.topic").alias("topic")))
    full_topic = F.col("topic")
    topic_parts = F.split("topic", ",")
    active_topics = F.array_append("_listed.topic", OTHER_TOPIC)
    is_expired = ~F.array_contains(active_topics, full_topic) & (
        F.size(F.array_except(topic_parts, active_topics)) > 0
    )
    with_matches = topics.find(
        rollup, F.array_append(topic_parts, full_topic), "_listed"
    )
    return with_matches.select(*rollup.columns, is_expired.alias("expired"))
