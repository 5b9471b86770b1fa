"""Read and write topic dictionaries as JSON files: ``{topic: [keyword, ...]}``."""

import posixpath
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlens.operators.dictionaries import dictionary_json
from commentlens.scratch import materialize
from commentlens.sources.catalog import DICTIONARY_VERSIONS
from commentlens.sources.files import Files
from commentlens.sources.schemas import INPUT_SCHEMAS
from commentlens.sources.warehouse import Warehouse

DICTIONARY_FILE = "dictionary.json"
TOPIC_LIST_FILE = "topic_list.txt"


def read_topic_files(spark: SparkSession, path: str) -> DataFrame:
    """Read dictionary versions from a ``topic_files`` table, or from the JSON files matching a ``.json`` path.

    For a JSON file, ``file_id`` and ``saved_at`` are derived from its modification time. ``topic_list`` is read from
    ``topic_list.txt`` and earlier versions from the history table, if they exist in the same directory.
    """
    if not path.endswith(".json"):
        return spark.read.schema(INPUT_SCHEMAS["topic_files"]).parquet(path)
    warehouse = Warehouse(spark, posixpath.dirname(path) or ".")
    list_path = warehouse.path(TOPIC_LIST_FILE)
    history = warehouse.table(DICTIONARY_VERSIONS)
    topic_list = (
        spark.read.text(list_path, wholetext=True).scalar()
        if Files(spark).exists(list_path)
        else F.lit(None)
    )
    saved_at = F.col("_metadata.file_modification_time")
    current = spark.read.text(path, wholetext=True).select(
        F.unix_millis(saved_at).alias("file_id"),
        saved_at.alias("saved_at"),
        F.col("value").alias("dictionary_json"),
        topic_list.cast("string").alias("topic_list"),
    )
    return (
        current.unionByName(history.read().join(current, "file_id", "left_anti"))
        if history.exists()
        else current
    )


def record_dictionary_versions(path: str, warehouse: Warehouse) -> DataFrame:
    """Return all known dictionary versions. JSON files have no history, so their versions are saved to the warehouse."""
    versions = read_topic_files(warehouse.spark, path)
    if not path.endswith(".json"):
        return versions
    table = warehouse.table(DICTIONARY_VERSIONS)
    table.upsert_if_any(
        versions.join(table.read(), ["file_id", "dictionary_json"], "left_anti")
    )
    return table.read()


def replace_dictionary(warehouse: Warehouse, dictionary: str, topic_list: str) -> None:
    """Write ``dictionary.json`` and ``topic_list.txt``, once the version that they replace has been stored."""
    files = Files(warehouse.spark)
    path = warehouse.path(DICTIONARY_FILE)
    if files.exists(path):
        record_dictionary_versions(path, warehouse)
    files.write_text(path, [dictionary])
    files.write_text(warehouse.path(TOPIC_LIST_FILE), [topic_list])


def write_dictionary(ranked_keywords: DataFrame, path: str) -> None:
    """Write rows of ``topic``, ``keyword_rank`` and ``keyword`` to a single dictionary file, one partition at a time."""
    rows = (
        materialize(_build_per_topic_dictionaries(ranked_keywords), "dictionaries")
        .orderBy("value")
        .toLocalIterator()
    )
    entries = (
        (",\n " if index else "") + row.value[1:-1] for index, row in enumerate(rows)
    )
    Files(ranked_keywords.sparkSession).write_text(path, chain(["{"], entries, ["}\n"]))


def export_dictionaries(ranked_keywords: DataFrame, output_dir: str) -> None:
    """Write topics in parallel as JSON Lines, with one topic's dictionary per line."""
    _build_per_topic_dictionaries(ranked_keywords).write.text(output_dir)


def _build_per_topic_dictionaries(ranked_keywords: DataFrame) -> DataFrame:
    sorted_keywords = F.sort_array(F.collect_list(F.struct("keyword_rank", "keyword")))[
        "keyword"
    ]
    keywords_by_topic = ranked_keywords.groupBy("topic").agg(
        sorted_keywords.alias("keywords")
    )
    return keywords_by_topic.select(dictionary_json("topic", "keywords").alias("value"))
