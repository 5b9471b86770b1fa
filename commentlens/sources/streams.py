"""Streaming sources for Parquet tables and for comment messages from Parquet, JSON Lines or Kafka."""

from collections.abc import Iterator
from itertools import groupby
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlens.functions.clock import MIN_VALID_EPOCH
from commentlens.sources.schemas import INPUT_SCHEMAS

KAFKA_SCHEME = "kafka://"
JSONL_SUFFIX = ".jsonl"
MAX_KAFKA_PARTITIONS = 2**16
MESSAGES_PER_TASK = 200_000


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, max_files: int | None = None
) -> DataFrame:
    """Read a Parquet file or directory as a stream, with at most ``max_files`` files per micro-batch."""
    return (
        _create_file_stream_reader(spark, max_files)
        .schema(schema)
        .parquet(_to_glob_pattern(path))
    )


def message_stream(
    spark: SparkSession, source: str, max_files: int | None = None
) -> DataFrame:
    """Read a message stream with columns ``msg_offset``, ``received_at`` and ``payload``.

    ``source`` is ``kafka://HOST:PORT/TOPIC``, a JSON Lines file or directory whose name ends in
    ``.jsonl``, or a Parquet table with those three columns.
    """
    if source.startswith(KAFKA_SCHEME):
        num_cores = spark.sparkContext.defaultParallelism
        batch_options = {
            "minPartitions": num_cores,
            "maxOffsetsPerTrigger": num_cores * MESSAGES_PER_TASK,
        }
        return from_kafka_records(
            spark.readStream.format("kafka")
            .options(**batch_options, **build_kafka_options(source))
            .load()
        )
    if is_jsonl_source(source):
        return _from_json_lines(
            _create_file_stream_reader(spark, max_files).text(_to_glob_pattern(source))
        )
    return read_parquet_stream(
        spark, source, INPUT_SCHEMAS["comment_messages"], max_files
    )


def is_jsonl_source(source: str) -> bool:
    """Return whether the source path has the JSON Lines suffix."""
    return source.rstrip("/").endswith(JSONL_SUFFIX)


def build_kafka_options(url: str) -> dict[str, str]:
    """Build Kafka source options that read a topic from the earliest offset."""
    parsed_url = urlsplit(url)
    topic = parsed_url.path.strip("/")
    if not parsed_url.netloc or not topic:
        raise ValueError(f"expected {KAFKA_SCHEME}HOST:PORT/TOPIC, got {url!r}")
    return {
        "kafka.bootstrap.servers": parsed_url.netloc,
        "subscribe": topic,
        "startingOffsets": "earliest",
    }


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to messages whose offsets are unique in the topic and increase within each partition."""
    return records_df.select(
        (F.col("offset") * MAX_KAFKA_PARTITIONS + F.col("partition")).alias(
            "msg_offset"
        ),
        F.col("timestamp").alias("received_at"),
        F.col("value").alias("payload"),
    )


def _from_json_lines(lines_df: DataFrame) -> DataFrame:
    """Convert lines to messages with offsets ordered by file mtime in seconds, then path hash, then file position."""

    def assign_line_numbers(split_id_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Number the lines within each file split. Relies on a task reading splits sequentially, each in line order."""
        current_split_id, line_count = None, 0
        for batch in split_id_batches:
            line_numbers = []
            for split_id, split_lines in groupby(batch.to_pylist()):
                start = line_count if split_id == current_split_id else 0
                current_split_id = split_id
                line_count = start + len(list(split_lines))
                line_numbers += range(start, line_count)
            yield pa.array(line_numbers, pa.int64())

    modified_at = F.col("_metadata.file_modification_time")
    path = F.col("_metadata.file_path")
    split_start = F.col("_metadata.file_block_start")
    file_offset = F.shiftleft(
        F.unix_seconds(modified_at) - MIN_VALID_EPOCH, 32
    ) + F.pmod(F.xxhash64(path), F.lit(2**31))
    line_number = F.arrow_udf(assign_line_numbers, "long").asNondeterministic()(
        F.xxhash64(path, split_start)
    )
    offset = file_offset + split_start + line_number
    payload = F.col("value").cast("binary")
    return lines_df.select(
        offset.alias("msg_offset"),
        modified_at.alias("received_at"),
        payload.alias("payload"),
    )


def _create_file_stream_reader(spark: SparkSession, max_files: int | None):
    return (
        spark.readStream.option("maxFilesPerTrigger", max_files)
        if max_files
        else spark.readStream
    )


def _to_glob_pattern(path: str) -> str:
    """Convert the path to a single-match glob, since file streams reject a plain file path but accept a glob."""
    parent, slash, name = path.rstrip("/").rpartition("/")
    return f"{parent}{slash}{{{name}}}"
