"""Multi-label topic classification of comments. Each topic is matched independently.

Comments are pre-aggregated by the *combination* of dictionary keywords they contain.
A keyword shared by thousands of topics then fans out those aggregates instead of individual comments.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentlens.functions.measures import comment_count, sum_columns
from commentlens.functions.text import split_phrases
from commentlens.operators.dictionaries import OTHER_TOPIC, invert_dictionaries
from commentlens.operators.joins import join_salted, join_skewed
from commentlens.operators.lookup import WordList
from commentlens.operators.ranking import latest_per_key
from commentlens.operators.rollups import (
    SENTIMENT_MEASURE_COLUMNS,
    sentiment_agg_exprs,
    with_sentiment_counts,
)
from commentlens.scratch import materialize
from commentlens.session import get_shuffle_partitions


def sentiment_by_topic(comments: DataFrame, keywords: DataFrame) -> DataFrame:
    """Aggregate sentiment by topic and country, counting each comment once per topic.

    ``keywords`` is a materialized table of ``topic`` and ``keyword`` rows.
    """
    counts = with_sentiment_counts(
        _with_keyword_combination(comments, keywords, "country", "sentiment_score")
    )
    groups = counts.groupBy("combination", "country").agg(
        comment_count(), *sum_columns(*SENTIMENT_MEASURE_COLUMNS)
    )
    topic_groups = _expand_by_topic(groups, keywords)
    return topic_groups.groupBy("topic", "country").agg(
        *sum_columns("comment_count"), *sentiment_agg_exprs()
    )


def keyword_coverage(comments: DataFrame, keywords: DataFrame) -> DataFrame:
    """Return each topic keyword's matching comment count, exclusive match count and latest match time."""
    groups = (
        _with_keyword_combination(comments, keywords, "api_timestamp")
        .groupBy("combination")
        .agg(comment_count(), F.max("api_timestamp").alias("last_seen"))
    )
    coverage = (
        _with_topic_keywords(groups, keywords)
        .withColumn("keyword", F.explode("own_keywords"))
        .groupBy("topic", "keyword")
        .agg(
            *sum_columns("comment_count"),
            F.sum(F.when(F.size("own_keywords") == 1, F.col("comment_count"))).alias(
                "sole_count"
            ),
            F.max("last_seen").alias("last_seen"),
        )
    )
    topic_keywords = keywords.select("topic", "keyword")
    return topic_keywords.join(coverage, ["topic", "keyword"], "left").fillna(
        {"comment_count": 0, "sole_count": 0}
    )


def sentiment_after_changes(
    comments: DataFrame, versions: DataFrame, changes: DataFrame
) -> DataFrame:
    """Compute in a single pass the country sentiment that rebuilding after every topic change would produce.

    A rebuild assigns its topic to matching comments and ``other`` to the rest. Of the rebuilds that do not match
    a comment, only the last can affect the result, so each comment is counted for that rebuild and for every
    matching one. Each group keeps the row from its latest rebuild, including its ``file_id``.
    """
    last_change = changes.count()
    change_keywords = invert_dictionaries(versions).join(
        changes.filter(F.col("new_topic") != OTHER_TOPIC), "file_id"
    )
    lookup = WordList(
        change_keywords.groupBy("keyword").agg(
            F.collect_set("change_no").alias("changes")
        )
    )
    comments_with_hits = lookup.find(comments, split_phrases("keywords"), "hits")
    matched = comments_with_hits.withColumn(
        "matched_by", F.array_distinct(F.flatten("hits.changes"))
    )

    latest_changes = F.sequence(F.lit(last_change), last_change - F.size("matched_by"))
    last_unmatched_change = F.array_max(F.array_except(latest_changes, "matched_by"))
    exploded = matched.withColumn(
        "change_no", F.explode(F.array_append("matched_by", last_unmatched_change))
    )
    is_match = F.array_contains("matched_by", F.col("change_no")).alias("hit")
    metrics = (
        with_sentiment_counts(exploded)
        .groupBy("country", "api_timestamp", "change_no", is_match)
        .agg(*sentiment_agg_exprs())
    )
    topic = F.when(F.col("hit"), F.col("new_topic")).otherwise(OTHER_TOPIC)
    labelled = metrics.join(changes, "change_no").withColumn("topic", topic)
    return latest_per_key(labelled, ["country", "topic", "api_timestamp"], "change_no")


def _with_keyword_combination(
    comments: DataFrame, keywords: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Return comments that contain a dictionary keyword, with their sorted matches as ``combination``."""
    mentions = comments.select(
        "id", *passthrough_cols, F.explode_outer("phrases").alias("keyword")
    )
    matched = join_skewed(mentions, keywords.select("keyword").distinct(), "keyword")
    return matched.groupBy("id", *passthrough_cols).agg(
        F.sort_array(F.collect_list("keyword")).alias("combination")
    )


def _expand_by_topic(groups: DataFrame, keywords: DataFrame) -> DataFrame:
    """Return one row per group and ``topic`` that matches a keyword in the group's combination.

    Only group numbers go through the keyword join; metrics are replicated per topic after the shuffle. Its
    partition count is fixed because partitions coalesced by size would hold too many rows after the fan-out.
    """
    numbered = _assign_group_numbers(groups)
    mentions = numbered.select("group_no", F.explode("combination").alias("keyword"))
    matched = join_salted(
        mentions, keywords.select("topic", "keyword"), "keyword", spread_by="group_no"
    )
    repartitioned = matched.repartition(
        get_shuffle_partitions(groups.sparkSession), "group_no"
    )
    # Wrap the topic in a struct because collect_set drops nulls.
    group_topics = repartitioned.groupBy("group_no").agg(
        F.collect_set(F.struct("topic")).alias("topics")
    )
    joined = numbered.drop("combination").join(group_topics.hint("merge"), "group_no")
    return joined.select("*", F.inline("topics")).drop("topics")


def _with_topic_keywords(groups: DataFrame, keywords: DataFrame) -> DataFrame:
    """Return one row per group and matching ``topic``, with that topic's matched keywords as ``own_keywords``."""
    mentions = (
        _assign_group_numbers(groups)
        .withColumn("keyword", F.explode("combination"))
        .drop("combination")
    )
    matched = join_salted(
        mentions, keywords.select("topic", "keyword"), "keyword", spread_by="group_no"
    )
    by_topic = matched.groupBy("topic", *mentions.drop("keyword").columns)
    return by_topic.agg(F.collect_list("keyword").alias("own_keywords"))


def _assign_group_numbers(groups: DataFrame) -> DataFrame:
    """Add a unique ``group_no`` and materialize the result so that the IDs are stable across reads."""
    return materialize(
        groups.withColumn("group_no", F.monotonically_increasing_id()), "combinations"
    )
