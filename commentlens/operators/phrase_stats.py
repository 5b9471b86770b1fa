"""Phrase statistics across comments: common, distinctive, trending and topic-related phrases.

Input comments must have ``phrases``, an array of their distinct lowercase key phrases.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commentlens.functions.clock import timestamp_literal
from commentlens.functions.measures import comment_count
from commentlens.functions.text import capitalise_first, split_phrases
from commentlens.operators.frames import union_all
from commentlens.operators.joins import join_skewed
from commentlens.operators.ranking import top_n_per_group
from commentlens.scratch import materialize


def with_distinct_phrases(comments: DataFrame) -> DataFrame:
    """Set ``phrases`` to the distinct phrases of ``keywords``."""
    return comments.withColumn("phrases", F.array_distinct(split_phrases("keywords")))


def count_phrases(comments: DataFrame, *group_cols: str) -> tuple[DataFrame, DataFrame]:
    """Return each group's ``comment_count`` per ``phrase``, and its total comment count as ``all_comments``.

    An empty sentinel phrase is appended to every comment so that totals are computed in the same pass.
    """
    mentions = comments.select(
        *group_cols, F.explode(F.array_append("phrases", "")).alias("phrase")
    )
    counts = materialize(
        mentions.groupBy(*group_cols, "phrase").agg(comment_count()), "phrase-counts"
    )
    totals = counts.filter(F.col("phrase") == "").select(
        *group_cols, F.col("comment_count").alias("all_comments")
    )
    return counts.filter(F.col("phrase") != ""), totals


def get_most_common_phrases(comments: DataFrame, limit: int) -> DataFrame:
    """Return each country's ``limit`` most frequent phrases, with the share of its comments containing each."""
    counts, totals = count_phrases(comments, "country")
    top_phrases = top_n_per_group(
        counts, ["country"], [F.desc("comment_count"), "phrase"], limit, "phrase_rank"
    )
    share = (F.col("comment_count") / F.col("all_comments")).alias("comment_share")
    return top_phrases.join(totals, "country").select(
        "country", "phrase_rank", "phrase", "comment_count", share
    )


def get_distinctive_phrases(
    comments: DataFrame, limit: int, min_comments: int = 2
) -> DataFrame:
    """Return each country's top phrases by pointwise KL divergence from the overall phrase frequencies."""
    counts, totals = count_phrases(comments, "country")
    global_count = F.sum("comment_count").over(Window.partitionBy("phrase"))
    shares = counts.withColumn(
        "overall", global_count / _get_total_comment_count(totals)
    ).join(totals, "country")
    country_share = F.col("comment_count") / F.col("all_comments")
    global_share = F.col("overall")
    candidates = shares.filter(
        (F.col("comment_count") >= min_comments) & (country_share > global_share)
    )
    scored = candidates.withColumn(
        "score", country_share * F.log(country_share / global_share)
    )
    top_phrases = top_n_per_group(
        scored,
        ["country"],
        [F.round("score", 12).desc(), "phrase"],
        limit,
        "phrase_rank",
    )
    return top_phrases.select(
        "country", "phrase_rank", "phrase", "comment_count", "score"
    )


def get_trending_words(
    comments: DataFrame, recent_start: datetime, days: int, limit: int
) -> DataFrame:
    """Return the single-word phrases whose share of comments grew most between consecutive periods of ``days`` days."""
    event_time = F.col("api_timestamp")
    period = timedelta(days=days)
    in_range = (event_time >= timestamp_literal(recent_start - period)) & (
        event_time < timestamp_literal(recent_start + period)
    )
    words = comments.filter(in_range).select(
        (event_time >= timestamp_literal(recent_start)).alias("recent"),
        F.filter("phrases", lambda phrase: ~phrase.rlike(r"\P{L}")).alias("phrases"),
    )
    counts, totals = count_phrases(words, "recent")
    period_totals = {True: 1, False: 1} | dict(totals.collect())
    period_counts = counts.groupBy("phrase").agg(
        F.sum(F.when(F.col("recent"), F.col("comment_count")).otherwise(0)).alias(
            "recent_count"
        ),
        F.sum(F.when(F.col("recent"), 0).otherwise(F.col("comment_count"))).alias(
            "earlier_count"
        ),
    )
    growth = (
        F.col("recent_count") / period_totals[True]
        - F.col("earlier_count") / period_totals[False]
    )
    sort_order = [F.round("growth", 12).desc(), "phrase"]
    top_words = (
        period_counts.filter(F.col("recent_count") > 0)
        .withColumn("growth", growth)
        .orderBy(*sort_order)
        .limit(limit)
    )
    rank = F.row_number().over(Window.orderBy(*sort_order))
    return top_words.select(
        rank.alias("topic_rank"), capitalise_first("phrase").alias("topic"), "*"
    )


def get_related_keywords(
    comments: DataFrame, topics: DataFrame, limit: int, min_support: int = 3
) -> DataFrame:
    """Return each lowercase ``topic`` at rank 0, followed by its top ``limit`` co-occurring phrases.

    Phrases are ranked by ``lift * log(support)``. Pairs are generated only between the topics found in a
    comment and those of its phrases that meet ``min_support``. ``comments`` needs an ``id`` column and is
    read twice, so it should be materialized.
    """
    counts, totals = count_phrases(comments)
    topic_counts = topics.join(
        counts.toDF("topic", "topic_count"), "topic", "left"
    ).fillna({"topic_count": 0})
    topic_counts = materialize(topic_counts, "topic-counts")
    topic_phrases = topics.select(F.col("topic").alias("phrase"), "topic")
    frequent = (
        counts.toDF("phrase", "comments")
        .filter(F.col("comments") >= min_support)
        .join(topic_phrases, "phrase", "left")
    )

    exploded = comments.select("id", F.explode("phrases").alias("phrase"))
    frequent_mentions = join_skewed(
        exploded,
        materialize(frequent, "frequent-phrases"),
        "phrase",
        frequency="comments",
    )
    baskets = frequent_mentions.groupBy("id").agg(
        F.collect_list("topic").alias("topics"),
        F.collect_list("phrase").alias("phrases"),
    )
    mentions = baskets.select(F.explode("topics").alias("topic"), "phrases")
    pairs = mentions.select("topic", F.explode("phrases").alias("keyword")).filter(
        F.col("keyword") != F.col("topic")
    )
    pair_counts = pairs.groupBy("topic", "keyword").agg(F.count("*").alias("support"))
    candidates = (
        pair_counts.filter(F.col("support") >= min_support)
        .join(
            counts.toDF("keyword", "keyword_count").filter(
                F.col("keyword_count") >= min_support
            ),
            "keyword",
        )
        .join(topic_counts, "topic")
    )
    support = F.col("support").cast("double")
    lift = (
        support
        * _get_total_comment_count(totals)
        / (F.col("topic_count").cast("double") * F.col("keyword_count"))
    )
    scored = candidates.select(
        "topic", "keyword", "support", (lift * F.log(support)).alias("score")
    )
    top_keywords = top_n_per_group(
        scored,
        ["topic"],
        [F.round("score", 6).desc(), "keyword"],
        limit,
        "keyword_rank",
    )
    seed_keywords = topic_counts.select(
        "topic",
        F.lit(0).alias("keyword_rank"),
        F.col("topic").alias("keyword"),
        F.col("topic_count").alias("support"),
    )
    return union_all([seed_keywords, top_keywords])


def _get_total_comment_count(totals: DataFrame) -> int:
    return totals.agg(F.sum("all_comments")).first()[0] or 1
