"""Validate and flatten topic dictionary versions, and build dictionaries from user requests."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commentlens.functions.clock import utc_day
from commentlens.functions.text import folded, is_blank, split_phrases, trim_whitespace
from commentlens.operators.frames import with_column_once
from commentlens.operators.ranking import latest_per_key
from commentlens.operators.strict_json import with_parsed_json

OTHER_TOPIC = "other"

# A keyword that isn't a JSON string becomes null here, so its file fails validation below.
TOPICS_EXPR = """transform(map_entries(_members), member -> struct(
    member.key AS topic,
    transform(member.value, item -> IF(schema_of_variant(item) = 'STRING', CAST(item AS string), NULL)) AS keywords))"""
VALIDATION_ERROR_EXPR = """CASE
    WHEN topics IS NULL THEN 'not_an_object_of_arrays'
    WHEN size(topics) = 0 THEN 'no_topics'
    WHEN size(array_distinct(topics.topic)) < size(topics) THEN 'repeated_topic'
    WHEN exists(topics.keywords, items -> items IS NULL OR exists(items, item -> item IS NULL)) THEN 'keywords_not_text'
    END"""


def validate_dictionaries(topic_files: DataFrame) -> DataFrame:
    """Add ``topics`` (``topic`` and ``keywords`` structs in source order) and ``problem`` (null if valid)."""
    parsed = with_parsed_json(
        topic_files, "_members", F.col("dictionary_json"), "map<string, array<variant>>"
    )
    decoded = with_column_once(parsed, "topics", F.expr(TOPICS_EXPR))
    return decoded.withColumn("problem", F.expr(VALIDATION_ERROR_EXPR)).drop("_members")


def valid_dictionaries(topic_files: DataFrame) -> DataFrame:
    """Return the valid dictionary versions, with their ``topics`` and ``first_topic``."""
    valid = validate_dictionaries(topic_files).filter("problem IS NULL")
    return valid.selectExpr(
        "file_id",
        "saved_at",
        "topic_list",
        "topics",
        "get(topics.topic, 0) AS first_topic",
    )


def active_dictionary(versions: DataFrame) -> DataFrame:
    """Return the latest of the valid versions."""
    return versions.orderBy(F.desc("file_id")).limit(1)


def previous_dictionary(versions: DataFrame) -> DataFrame:
    """Return the valid version that precedes the active one."""
    return versions.orderBy(F.desc("file_id")).offset(1).limit(1)


def dictionary_entries(versions: DataFrame) -> DataFrame:
    """Flatten versions to one row per raw keyword, with its ``topic`` and the 1-based positions of both."""
    topics = versions.selectExpr(
        "file_id", "first_topic", "posexplode(topics) AS (topic_at, member)"
    )
    return topics.selectExpr(
        "*", "posexplode(member.keywords) AS (keyword_at, keyword)"
    ).selectExpr(
        "file_id",
        "topic_at + 1 AS topic_no",
        "keyword_at + 1 AS keyword_no",
        "member.topic",
        "keyword",
        "first_topic",
    )


def invert_dictionaries(versions: DataFrame, ignore_case: bool = False) -> DataFrame:
    """Return one row per version and trimmed ``keyword``, with the last ``topic`` that lists it."""
    keyword = folded("keyword") if ignore_case else trim_whitespace("keyword")
    entries = (
        dictionary_entries(versions)
        .withColumn("keyword", keyword)
        .filter(F.col("keyword") != "")
    )
    return entries.groupBy("file_id", "first_topic", "keyword").agg(
        F.max_by("topic", "topic_no").alias("topic"),
        F.count_distinct("topic_no").cast("int").alias("topic_count"),
    )


def listed_keywords(dictionary: DataFrame) -> DataFrame:
    """Return one version's distinct pairs of ``topic`` and lower-cased ``phrase``. Topics may share phrases."""
    topic_phrases = dictionary_entries(dictionary).select(
        "topic", folded("keyword").alias("phrase")
    )
    return topic_phrases.filter(F.col("phrase") != "").distinct()


def topic_changes(versions: DataFrame) -> DataFrame:
    """Return the versions whose first topic differs from the previous version's, numbered by ``change_no``.

    Versions are saved manually, so an unpartitioned window over their ids and first topics is cheap.
    """
    version_window = Window.orderBy("file_id")
    with_previous = versions.select(
        "file_id",
        F.lag("first_topic").over(version_window).alias("previous_topic"),
        F.col("first_topic").alias("new_topic"),
    )
    changes = with_previous.filter(
        ~F.col("new_topic").eqNullSafe(F.col("previous_topic"))
    )
    return changes.withColumn("change_no", F.row_number().over(version_window))


def with_effective_version(messages: DataFrame, versions: DataFrame) -> DataFrame:
    """Add the ``file_id`` of the latest version saved at or before ``received_at``, or null if there is none.

    Each version is exploded to one row per day it was in effect, which turns the as-of join into an equi-join.
    """
    replaced_at = F.lead("saved_at").over(Window.orderBy("saved_at", "file_id"))
    periods = versions.select("file_id", "saved_at", replaced_at.alias("replaced_at"))
    effective_days = F.sequence(
        utc_day("saved_at"), utc_day(F.coalesce("replaced_at", "saved_at"))
    )
    last_day = versions.agg(F.max(utc_day("saved_at"))).first()[0]
    join_condition = (
        (F.least(utc_day("received_at"), F.lit(last_day)) == F.col("day"))
        & (F.col("saved_at") <= F.col("received_at"))
        & (
            F.col("replaced_at").isNull()
            | (F.col("received_at") < F.col("replaced_at"))
        )
    )
    joined = messages.join(
        periods.withColumn("day", F.explode(effective_days)), join_condition, "left"
    )
    return joined.select(*messages.columns, "file_id")


def dictionary_json(topic: Column | str, keywords: Column | str) -> Column:
    """Serialise a single-topic dictionary to JSON."""
    return F.to_json(F.create_map(topic, keywords))


def topic_choices(topic_list: Column | str) -> Column:
    """Split the first line of a topic list into its comma-separated items."""
    return F.split(trim_whitespace(F.regexp_extract(topic_list, r"^[^\r\n]*", 0)), ",")


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add each request's ``status`` and, if it is ``ok``, its ``keywords``, dictionary and topic list."""
    status = (
        F.when(is_blank("topic"), "no_topic")
        .when(is_blank("keywords_csv"), "no_keywords")
        .otherwise("ok")
    )
    is_ok = F.col("status") == "ok"
    return (
        requests.withColumn("status", status)
        .withColumn(
            "keywords", F.when(is_ok, F.split(trim_whitespace("keywords_csv"), ","))
        )
        .withColumn(
            "dictionary_json", F.when(is_ok, dictionary_json("topic", "keywords"))
        )
        .withColumn(
            "topic_list",
            F.when(
                is_ok, F.concat_ws(",", trim_whitespace("topic"), F.lit(OTHER_TOPIC))
            ),
        )
    )


def requested_topics(requests: DataFrame) -> DataFrame:
    """Return every distinct requested ``topic``, trimmed and lower-cased."""
    return (
        requests.select(folded("topic").alias("topic"))
        .filter(F.col("topic") != "")
        .distinct()
    )


def latest_replies(requests: DataFrame) -> DataFrame:
    """Return the latest valid request for each trimmed, lower-cased ``topic``."""
    valid = (
        validate_requests(requests)
        .filter(F.col("status") == "ok")
        .withColumn("topic", folded("topic"))
    )
    return latest_per_key(valid, ["topic"], "requested_at", "request_id")


def requested_keywords(requests: DataFrame) -> DataFrame:
    """Return one row per requested ``topic`` and distinct lower-case ``keyword`` in its latest reply."""
    keywords = F.array_distinct(split_phrases("keywords_csv"))
    return latest_replies(requests).select(
        "topic", F.explode(keywords).alias("keyword")
    )
