"""Drill-down jobs that break dashboard metrics down by keyword, word, comment and thread."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlens.functions.measures import (
    class_counts,
    comment_count,
    mean_score,
    sentiment_class,
)
from commentlens.operators import many_topics
from commentlens.operators.dictionaries import requested_keywords
from commentlens.operators.enrich import sentiment_words, with_country
from commentlens.operators.feeds import known_author, latest_sightings
from commentlens.operators.matching import match_distinct, with_hits
from commentlens.operators.phrase_stats import with_distinct_phrases
from commentlens.operators.ranking import top_n_per_group
from commentlens.scratch import materialize
from commentlens.sources.dataset import Dataset

THREAD_IN_PERMALINK = r"^/r/[^/]+/comments/([^/]+)/"


def requested_topics_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify stored comments against every topic ever requested, and report sentiment by topic and country."""
    return many_topics.sentiment_by_topic(
        *_load_comments_and_requested_keywords(Dataset(spark, data_dir))
    )


def dictionary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matching comments per requested topic and keyword, including keywords with no matches."""
    return many_topics.keyword_coverage(
        *_load_comments_and_requested_keywords(Dataset(spark, data_dir))
    )


def keyword_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate by topic, keyword and country to show aspect-level sentiment."""
    dataset = Dataset(spark, data_dir)
    matched = with_hits(dataset.current_comments(), dataset.active_dictionary())
    mentions = matched.select(
        "country", "sentiment_score", F.inline(F.array_distinct("hits"))
    )
    return mentions.groupBy("topic", "keyword", "country").agg(
        comment_count(), *class_counts(), mean_score()
    )


def sentiment_drivers(
    spark: SparkSession, data_dir: str, *, limit: int = 10
) -> DataFrame:
    """Return the words with the largest positive and negative contributions to each country's sentiment."""
    dataset = Dataset(spark, data_dir)
    comments = with_country(
        latest_sightings(dataset.read("fetched_comments")),
        dataset.read("subreddit_countries"),
    )
    word_scores = sentiment_words(comments, dataset.read("lexicon"))
    contribution = F.col("contribution")
    totals = (
        word_scores.groupBy("country", "word")
        .agg(
            F.count("*").alias("occurrences"),
            F.round(F.sum("value"), 9).alias("contribution"),
        )
        .filter(contribution != 0)
        .withColumn(
            "direction", F.when(contribution > 0, "positive").otherwise("negative")
        )
    )
    ranked = top_n_per_group(
        totals,
        ["country", "direction"],
        [F.abs(contribution).desc(), "word"],
        limit,
        "word_rank",
    )
    return ranked.select(
        "country", "direction", "word_rank", "word", "occurrences", "contribution"
    )


def extreme_comments(
    spark: SparkSession, data_dir: str, *, limit: int = 5
) -> DataFrame:
    """Return the most positive and most negative comments per topic and country."""
    dataset = Dataset(spark, data_dir)
    non_neutral = dataset.current_comments(sentiment_class() != "neutral").withColumn(
        "direction", sentiment_class()
    )
    group_cols = ["topic", "country", "direction"]
    order_by = [F.abs("sentiment_score").desc(), "id"]
    ranked = top_n_per_group(
        match_distinct(non_neutral, dataset.active_dictionary()),
        group_cols,
        order_by,
        limit,
        "comment_rank",
    )
    return ranked.select(
        *group_cols, "comment_rank", "id", "sentiment_score", "body", "permalink"
    )


def thread_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute comment and author counts, time span, and unweighted and vote-weighted sentiment per thread."""
    comments = (
        Dataset(spark, data_dir)
        .current_comments()
        .fillna({"upvotes": 0, "downvotes": 0})
    )
    thread_comments = comments.withColumn(
        "thread_id", F.regexp_extract("permalink", THREAD_IN_PERMALINK, 1)
    )
    score = F.col("sentiment_score").cast("double")
    weight = F.when(
        score.isNotNull(),
        F.greatest(F.col("upvotes").cast("long") - F.col("downvotes"), F.lit(1)),
    )
    return (
        thread_comments.filter(F.col("thread_id") != "")
        .groupBy("thread_id")
        .agg(
            comment_count(),
            F.count_distinct(known_author()).alias("author_count"),
            F.min("api_timestamp").alias("first_time"),
            F.max("api_timestamp").alias("last_time"),
            *class_counts(),
            mean_score(),
            (F.sum(score * weight) / F.sum(weight)).alias("vote_weighted_avg"),
        )
    )


def _load_comments_and_requested_keywords(
    dataset: Dataset,
) -> tuple[DataFrame, DataFrame]:
    keywords = materialize(
        requested_keywords(dataset.read("topic_requests")), "requested-keywords"
    )
    return with_distinct_phrases(dataset.current_comments()), keywords
