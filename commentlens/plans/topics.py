"""Jobs that submit, load and invert topic dictionaries, and use them to label comments."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from commentlens.operators import dictionaries, matching
from commentlens.sources.dataset import Dataset
from commentlens.sources.topic_files import replace_dictionary
from commentlens.sources.warehouse import Warehouse


def submit_topics(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Validate topic requests, and convert each keyword response into a dictionary and a topic list.

    The output for the latest valid request is written to ``dictionary.json`` and ``topic_list.txt``.
    """
    requests = dictionaries.validate_requests(
        Dataset(spark, data_dir).read("topic_requests")
    )
    latest_request = submit_latest_request(requests, Warehouse(spark, output_dir))
    is_current = (
        F.col("request_id") == latest_request.request_id
        if latest_request
        else F.lit(False)
    )
    return requests.select(
        "request_id",
        "status",
        "keywords",
        "dictionary_json",
        "topic_list",
        is_current.alias("is_current"),
    )


def submit_latest_request(
    validated_requests: DataFrame, warehouse: Warehouse
) -> Row | None:
    """Write the latest valid request's dictionary, and return that request (if any) with ``requested_micros``."""
    valid_requests = validated_requests.filter("status = 'ok'").withColumn(
        "requested_micros", F.unix_micros("requested_at")
    )
    if latest_request := valid_requests.orderBy(
        F.desc("requested_at"), F.desc("request_id")
    ).first():
        replace_dictionary(
            warehouse, latest_request.dictionary_json, latest_request.topic_list
        )
    return latest_request


def load_topic_dictionaries(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Flatten the valid dictionary versions to ordered rows of topic and keyword.

    Invalid versions are published to the ``invalid_dictionaries`` report with their validation error.
    """
    data = Dataset(spark, data_dir)
    invalid = dictionaries.validate_dictionaries(data.read("topic_files")).filter(
        F.col("problem").isNotNull()
    )
    Warehouse(spark, output_dir).publish(
        "invalid_dictionaries", invalid.select("file_id", "saved_at", "problem")
    )
    is_active = F.col("file_id") == data.dictionaries().agg(F.max("file_id")).scalar()
    return (
        dictionaries.dictionary_entries(data.dictionaries())
        .drop("first_topic")
        .withColumn("is_active", is_active)
    )


def invert_topic_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invert each dictionary into a keyword-to-topic lookup, with the topics assigned by streaming and by a rebuild.

    Phrases are lowercased before lookup, so ``can_match`` is false for keywords containing uppercase letters.
    """
    return dictionaries.invert_dictionaries(
        Dataset(spark, data_dir).dictionaries()
    ).select(
        "file_id",
        "keyword",
        F.col("topic").alias("stream_topic"),
        F.col("first_topic").alias("history_topic"),
        "topic_count",
        (F.lower("keyword") == F.col("keyword")).alias("can_match"),
    )


def match_all_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each stored write with all matching phrases and their topics, comma-separated, as streaming does."""
    data = Dataset(spark, data_dir)
    return matching.match_all(
        _load_distinct_writes(data), data.active_dictionary()
    ).drop("keywords")


def match_first_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each stored write with its first matching phrase and the dictionary's first topic, as a rebuild does."""
    data = Dataset(spark, data_dir)
    return matching.match_first(
        _load_distinct_writes(data), data.active_dictionary()
    ).drop("keywords")


def match_distinct_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each comment with its distinct topics, matched case-insensitively, to support filtering by topic."""
    data = Dataset(spark, data_dir)
    comments = data.current_comments().select("id", "keywords")
    return matching.match_distinct(comments, data.active_dictionary()).drop("keywords")


def match_inside_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dictionary keywords inside longer key phrases, which whole-phrase matching misses."""
    data = Dataset(spark, data_dir)
    comments = data.current_comments().select("id", "keywords")
    return matching.match_within_phrases(comments, data.active_dictionary()).drop(
        "keywords"
    )


def _load_distinct_writes(data: Dataset) -> DataFrame:
    return data.comment_writes().select("uuid", "keywords").distinct()
