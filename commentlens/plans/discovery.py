"""Topic discovery and keyword expansion jobs."""

from collections.abc import Callable
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlens.functions.clock import timestamp_literal
from commentlens.functions.measures import CLASS_COUNTS, class_shares
from commentlens.functions.text import is_blank, split_phrases
from commentlens.operators import graph, phrase_stats
from commentlens.operators.components import connected_components
from commentlens.operators.cooccurrence import LinkRule, phrase_links
from commentlens.operators.dictionaries import (
    latest_replies,
    listed_keywords,
    requested_topics,
)
from commentlens.operators.joins import join_salted
from commentlens.operators.keyword_model import REFUSAL_PATTERN, generate_keywords
from commentlens.operators.many_topics import sentiment_by_topic
from commentlens.operators.matching import with_hits
from commentlens.scratch import materialize
from commentlens.sources.dataset import Dataset
from commentlens.sources.table import TableSpec
from commentlens.sources.topic_files import export_dictionaries, write_dictionary
from commentlens.sources.warehouse import Warehouse

RECENT_START = datetime(2024, 11, 25, tzinfo=UTC)
KEYWORDS_PER_TOPIC = 20
HOT_TOPICS = 5

MODEL_REPLIES = TableSpec(
    "model_replies", "topic string, keywords_csv string, error string", ("topic",)
)


def hot_topics(
    spark: SparkSession,
    data_dir: str,
    *,
    recent_start: datetime = RECENT_START,
    days: int = 7,
    limit: int = HOT_TOPICS,
) -> DataFrame:
    """Return the single-word topics whose share of comments grew most in the recent period."""
    time_filter = F.col("api_timestamp") >= timestamp_literal(
        recent_start - timedelta(days=days)
    )
    comments = phrase_stats.with_distinct_phrases(
        Dataset(spark, data_dir).current_comments(time_filter)
    )
    return phrase_stats.get_trending_words(comments, recent_start, days, limit).drop(
        "phrase"
    )


def expand_topic_keywords(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = KEYWORDS_PER_TOPIC,
    output_dir: str | None = None,
) -> DataFrame:
    """Expand each requested topic with related keywords from the stored comments, ranking the topic itself first.

    Each topic's dictionary is exported as one JSON line in ``expanded_dictionaries``.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    comments = materialize(
        _load_comments_with_phrases(dataset).select("id", "phrases"), "phrases"
    )
    related = phrase_stats.get_related_keywords(
        comments, requested_topics(dataset.read("topic_requests")), limit
    )
    keywords = warehouse.publish("expanded_keywords", related)
    export_dictionaries(keywords, warehouse.new_edition("expanded_dictionaries"))
    return keywords


def language_model_keywords(
    spark: SparkSession,
    data_dir: str,
    *,
    model: Callable[[str], str] | None = None,
    limit: int = KEYWORDS_PER_TOPIC,
    connections: int = 8,
    output_dir: str | None = None,
) -> DataFrame:
    """Build a keyword dictionary for each requested topic from a language model response.

    Keyword lists recorded with a request, or cached in ``model_replies`` by an earlier run, are reused;
    ``model`` is called for the remaining topics. If there is no model or it refuses, the topic is its own only
    keyword and ``answered`` is false. ``reply`` holds the response source: ``recorded``, ``asked`` or ``absent``.
    The dictionaries are exported as JSON lines to ``model_dictionaries``.
    """
    requests = Dataset(spark, data_dir).read("topic_requests")
    warehouse = Warehouse(spark, output_dir)
    is_valid = (F.size(split_phrases("keywords_csv")) > 0) & ~F.col(
        "keywords_csv"
    ).rlike(REFUSAL_PATTERN)
    recorded_replies = latest_replies(requests.filter(is_valid)).select(
        "topic", "keywords_csv"
    )
    topics = requested_topics(requests).join(recorded_replies, "topic", "left")

    cache = warehouse.table(MODEL_REPLIES)
    if model is not None:
        cache_misses = topics.filter(is_blank("keywords_csv")).join(
            cache.read().filter(is_valid), "topic", "left_anti"
        )
        cache.upsert(generate_keywords(cache_misses, model, limit, connections))
    cached_replies = (
        cache.read()
        .filter(is_valid)
        .select("topic", F.col("keywords_csv").alias("answer"))
    )

    reply = F.coalesce("keywords_csv", "answer")
    keywords = F.slice(
        F.array_union(F.array("topic"), split_phrases(reply)), 1, limit + 1
    )
    source = (
        F.when(F.isnotnull("keywords_csv"), "recorded")
        .when(F.isnotnull("answer"), "asked")
        .otherwise("absent")
    )
    ranked_keywords = topics.join(cached_replies, "topic", "left").select(
        "topic",
        F.posexplode(keywords).alias("keyword_rank", "keyword"),
        reply.isNotNull().alias("answered"),
        source.alias("reply"),
    )
    published_keywords = warehouse.publish("model_keywords", ranked_keywords)
    export_dictionaries(published_keywords, warehouse.new_edition("model_dictionaries"))
    return published_keywords


def discover_and_classify(
    spark: SparkSession,
    data_dir: str,
    *,
    recent_start: datetime = RECENT_START,
    days: int = 7,
    output_dir: str | None = None,
) -> DataFrame:
    """Expand trending topics into keywords, classify stored comments, and report sentiment by topic and country.

    The topics and their keywords are written to the dictionary file ``hot_topics.json``.
    """
    source = _load_comments_with_phrases(Dataset(spark, data_dir))
    comments = materialize(
        source.select("id", "country", "api_timestamp", "sentiment_score", "phrases"),
        "phrases",
    )
    trending = phrase_stats.get_trending_words(comments, recent_start, days, HOT_TOPICS)
    topics = materialize(
        trending.select(F.col("phrase").alias("topic"), F.col("topic").alias("name")),
        "hot-topics",
    )
    related = phrase_stats.get_related_keywords(
        comments, topics.select("topic"), KEYWORDS_PER_TOPIC
    ).join(topics, "topic")
    keywords = materialize(
        related.select(F.col("name").alias("topic"), "keyword_rank", "keyword"),
        "hot-keywords",
    )
    write_dictionary(keywords, Warehouse(spark, output_dir).path("hot_topics.json"))
    metrics = sentiment_by_topic(comments, keywords)
    return metrics.select(
        "topic", "country", "comment_count", *CLASS_COUNTS, *class_shares()
    )


def unmatched_phrases(
    spark: SparkSession, data_dir: str, *, limit: int = 20
) -> DataFrame:
    """Return keyword candidates: each country's most frequent phrases in comments that match no topic."""
    dataset = Dataset(spark, data_dir)
    unmatched = with_hits(
        dataset.current_comments(), dataset.active_dictionary()
    ).filter(F.size("hits") == 0)
    return phrase_stats.get_most_common_phrases(
        unmatched.withColumn("phrases", F.array_distinct("phrases")), limit
    )


def country_distinctive_phrases(
    spark: SparkSession, data_dir: str, *, limit: int = 10
) -> DataFrame:
    """Return the phrases most overrepresented in each country's comments relative to all comments."""
    return phrase_stats.get_distinctive_phrases(
        _load_comments_with_phrases(Dataset(spark, data_dir)), limit
    )


def phrase_clusters(
    spark: SparkSession, data_dir: str, *, min_support: int = 3, min_percent: int = 5
) -> DataFrame:
    """Find candidate topics as connected components of the phrase co-occurrence graph.

    Each cluster's ID is its lexicographically smallest phrase.
    """
    edges = phrase_links(
        _load_comments_with_phrases(Dataset(spark, data_dir)),
        LinkRule(min_support, min_percent),
    )
    members = connected_components(
        edges.filter("phrase < neighbour").select("phrase", "neighbour")
    )
    members = members.withColumnRenamed("node", "phrase")
    clusters = members.groupBy("component").agg(
        F.min("phrase").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    degrees = edges.groupBy("phrase", "comment_count").agg(
        F.count("*").alias("link_count")
    )
    member_stats = join_salted(members, clusters, "component", spread_by="phrase").join(
        degrees, "phrase"
    )
    return member_stats.select(
        "phrase", "cluster_id", "cluster_size", "link_count", "comment_count"
    )


def keyword_hops(
    spark: SparkSession, data_dir: str, *, min_support: int = 3, min_percent: int = 5
) -> DataFrame:
    """Compute the minimum hops from each topic's keywords to every reachable phrase in the co-occurrence graph."""
    dataset = Dataset(spark, data_dir)
    edges = phrase_links(
        _load_comments_with_phrases(dataset), LinkRule(min_support, min_percent)
    )
    return graph.hop_counts(edges, listed_keywords(dataset.active_dictionary()))


def topic_phrase_rank(
    spark: SparkSession,
    data_dir: str,
    *,
    steps: int = 20,
    restart: float = 0.15,
    min_support: int = 3,
    min_percent: int = 5,
) -> DataFrame:
    """Rank candidate keywords using personalised PageRank seeded with each topic's existing keywords."""
    dataset = Dataset(spark, data_dir)
    edges = phrase_links(
        _load_comments_with_phrases(dataset), LinkRule(min_support, min_percent)
    )
    return graph.personalised_rank(
        edges, listed_keywords(dataset.active_dictionary()), steps, restart
    )


def _load_comments_with_phrases(dataset: Dataset) -> DataFrame:
    return phrase_stats.with_distinct_phrases(dataset.current_comments())
