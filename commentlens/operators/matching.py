"""Assign topics to comments by matching their ``keywords`` against one version of the dictionary."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commentlens.functions.text import split_phrases
from commentlens.operators.dictionaries import (
    OTHER_TOPIC,
    invert_dictionaries,
    with_effective_version,
)
from commentlens.operators.frames import with_column_once
from commentlens.operators.joins import join_skewed
from commentlens.operators.lookup import WordList


def with_hits(
    comments: DataFrame, dictionary: DataFrame, ignore_case: bool = True
) -> DataFrame:
    """Add each comment's ``phrases`` and ``hits``, an array of ``keyword`` and ``topic`` structs for matching phrases."""
    return _with_hits(comments, invert_dictionaries(dictionary, ignore_case))


def match_all(comments: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add streaming labels: ``topic`` and ``matched_keyword`` list every match, comma-separated, including duplicates."""
    return _concat_labels(
        with_hits(comments, dictionary, ignore_case=False), comments.columns
    )


def match_all_as_of(messages: DataFrame, versions: DataFrame) -> DataFrame:
    """Add streaming labels using the dictionary version (``file_id``) effective at each message's ``received_at``."""
    versioned = with_effective_version(messages, versions)
    return _concat_labels(
        _with_hits_by_version(versioned, invert_dictionaries(versions)),
        versioned.columns,
    )


def match_first(comments: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add rebuild labels: the first match as ``matched_keyword``, assigned to the dictionary's first ``topic``."""
    return _select_first_label(
        _with_hits(comments, _map_keywords_to_first_topic(dictionary)), comments.columns
    )


def match_first_by_version(comments: DataFrame, versions: DataFrame) -> DataFrame:
    """Add rebuild labels using the dictionary version identified by each row's ``file_id``."""
    return _select_first_label(
        _with_hits_by_version(comments, _map_keywords_to_first_topic(versions)),
        comments.columns,
    )


def match_distinct(comments: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return one row per comment and ``topic``, ignoring case, with its ``matched_keywords`` and ``match_count``."""
    per_topic = with_hits(comments, dictionary).withColumn(
        "_topic", F.explode_outer(F.array_distinct("hits.topic"))
    )
    topic_keywords = F.filter("hits", lambda hit: hit["topic"] == F.col("_topic"))[
        "keyword"
    ]
    return per_topic.select(
        *comments.columns,
        F.coalesce("_topic", F.lit(OTHER_TOPIC)).alias("topic"),
        F.array_distinct(topic_keywords).alias("matched_keywords"),
        F.size(topic_keywords).alias("match_count"),
    )


def sole_topic() -> Column:
    """Return the topic if all of a comment's ``hits`` belong to one topic, otherwise null."""
    return F.when(F.size(F.array_distinct("hits.topic")) == 1, F.get("hits.topic", 0))


def match_within_phrases(comments: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return one row per comment and ``keyword`` that appears as consecutive words in one of its phrases.

    Candidates are limited to keywords whose first word occurs in the comment. ``phrase_count`` counts the distinct
    phrases containing the keyword, and ``whole_match`` indicates whether one of them is an exact match.
    """
    entries = invert_dictionaries(dictionary, ignore_case=True).select(
        F.regexp_extract("keyword", r"^\S+", 0).alias("_word"),
        _pad_words("keyword").alias("_needle"),
        "keyword",
        "topic",
    )
    with_phrases = with_column_once(
        comments, "_phrases", F.array_distinct(split_phrases("keywords"))
    )
    comment_words = F.array_distinct(F.split(F.array_join("_phrases", " "), r"\s+"))
    candidates = join_skewed(
        with_phrases.withColumn("_word", F.explode(comment_words)), entries, "_word"
    )
    phrase_count = F.size(
        F.filter(
            "_phrases", lambda phrase: _pad_words(phrase).contains(F.col("_needle"))
        )
    )
    matched = with_column_once(candidates, "phrase_count", phrase_count).filter(
        F.col("phrase_count") > 0
    )
    is_exact_match = F.array_contains("_phrases", F.col("keyword"))
    return matched.select(
        *comments.columns,
        "keyword",
        "topic",
        "phrase_count",
        is_exact_match.alias("whole_match"),
    )


def _pad_words(text: Column | str) -> Column:
    """Collapse whitespace and pad both ends with a space for whole-word matching."""
    return F.concat(F.lit(" "), F.regexp_replace(text, r"\s+", " "), F.lit(" "))


def _with_hits(comments: DataFrame, keywords: DataFrame) -> DataFrame:
    with_phrases = comments.withColumn("phrases", split_phrases("keywords"))
    return WordList(keywords.select("keyword", "topic")).find(
        with_phrases, F.col("phrases"), "hits"
    )


def _with_hits_by_version(comments: DataFrame, keywords: DataFrame) -> DataFrame:
    def build_versioned_key(keyword: Column | str) -> Column:
        return F.concat(F.col("file_id").cast("string"), F.lit(":"), keyword)

    lookup = WordList(
        keywords.select(build_versioned_key("keyword").alias("key"), "keyword", "topic")
    )
    return lookup.find(
        comments, F.transform(split_phrases("keywords"), build_versioned_key), "hits"
    )


def _map_keywords_to_first_topic(versions: DataFrame) -> DataFrame:
    return invert_dictionaries(versions).withColumn("topic", F.col("first_topic"))


def _select_first_label(matched: DataFrame, columns: list[str]) -> DataFrame:
    first_hit = F.get("hits", 0)
    topic = F.coalesce(first_hit["topic"], F.lit(OTHER_TOPIC))
    return matched.select(
        *columns, topic.alias("topic"), first_hit["keyword"].alias("matched_keyword")
    )


def _concat_labels(matched: DataFrame, columns: list[str]) -> DataFrame:
    has_hits = F.size("hits") > 0
    topic = F.when(has_hits, F.array_join("hits.topic", ",")).otherwise(OTHER_TOPIC)
    keyword = F.when(has_hits, F.array_join("hits.keyword", ","))
    return matched.select(
        *columns, topic.alias("topic"), keyword.alias("matched_keyword")
    )
