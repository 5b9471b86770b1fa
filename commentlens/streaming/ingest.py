"""Streaming ingestion jobs that write messages to tables as individual rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlens.concurrency import run_concurrently
from commentlens.functions.identity import message_uuid
from commentlens.operators.dictionaries import valid_dictionaries
from commentlens.operators.enrich import make_enricher, with_keywords
from commentlens.operators.frames import cached, union_all
from commentlens.operators.matching import match_all_as_of
from commentlens.operators.messages import (
    accepted,
    decode_messages,
    rejected,
    drop_accepted_payloads,
)
from commentlens.operators.ranking import first_per_key, latest_per_key
from commentlens.sources.catalog import (
    COMMENTS,
    DISTINCT_COMMENTS,
    LABELLED_MESSAGES,
    QUARANTINE,
)
from commentlens.sources.dataset import Dataset
from commentlens.sources.topic_files import record_dictionary_versions
from commentlens.sources.warehouse import Warehouse
from commentlens.streaming.runner import StreamRun


def ingest_comments_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    max_files: int | None = None,
    output_dir: str | None = None,
    continuous: bool = False,
) -> DataFrame:
    """Decode the message stream, enrich each comment, and upsert it into the ``comments`` table.

    Messages are deduplicated by subreddit and event time, keeping the highest offset. Each micro-batch is
    deduplicated before enrichment. Rejected messages are written to ``quarantine``.
    """
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    comments = warehouse.table(COMMENTS)
    quarantine = warehouse.table(QUARANTINE)
    enrich = make_enricher(data.read)

    def write_batch(batch: DataFrame, _: int) -> None:
        with cached(batch):
            latest_messages = latest_per_key(
                accepted(batch), COMMENTS.key, "msg_offset"
            )
            run_concurrently(
                spark,
                [
                    lambda: quarantine.upsert_if_any(rejected(batch)),
                    lambda: comments.upsert(
                        with_ingest_metadata(enrich(latest_messages))
                    ),
                ],
            )

    messages = drop_accepted_payloads(
        decode_messages(data.message_stream(max_files=max_files))
    )
    StreamRun(warehouse, continuous).on_new_rows(
        COMMENTS.name, messages, write_batch
    ).wait()
    return comments.read().select(
        *COMMENTS.key, *(name for name in comments.columns if name not in COMMENTS.key)
    )


def with_ingest_metadata(messages: DataFrame) -> DataFrame:
    """Add the ``uuid`` surrogate key and the processing time as ``ingest_timestamp``."""
    return messages.withColumns(
        {"uuid": message_uuid(), "ingest_timestamp": F.current_timestamp()}
    )


def stream_dedupe_comments(
    spark: SparkSession,
    data_dir: str,
    *,
    max_files: int | None = None,
    output_dir: str | None = None,
    continuous: bool = False,
) -> DataFrame:
    """Deduplicate the stream into ``distinct_comments``, keeping the first message for each comment ID.

    The streaming state holds only the minimum offset per ID. Each micro-batch contains its messages and the
    state rows for their IDs, and only messages whose offset equals that minimum are kept.
    """
    warehouse = Warehouse(spark, output_dir)
    table = warehouse.table(DISTINCT_COMMENTS)

    def write_batch(batch: DataFrame, _: int) -> None:
        earliest_rows = first_per_key(
            batch, ["id"], ["msg_offset", F.asc_nulls_first("is_state")]
        )
        table.upsert(earliest_rows.filter(F.col("is_state").isNull()))

    messages = accepted(
        decode_messages(Dataset(spark, data_dir).message_stream(max_files=max_files))
    )
    state = messages.groupBy("id").agg(
        F.min("msg_offset").alias("msg_offset"), F.lit(True).alias("is_state")
    )
    messages_with_state = union_all([messages.select(*table.columns), state])
    StreamRun(warehouse, continuous).on_updates(
        DISTINCT_COMMENTS.name, messages_with_state, write_batch
    ).wait()
    return table.read()


def stream_topic_switch(
    spark: SparkSession,
    data_dir: str,
    *,
    dictionary_path: str | None = None,
    max_files: int | None = None,
    output_dir: str | None = None,
    continuous: bool = False,
) -> DataFrame:
    """Label each message using the dictionary version as of its arrival time, and upsert into ``labelled_messages``.

    Dictionary versions are reloaded for every micro-batch, so topic changes do not require a restart.
    """
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    table = warehouse.table(LABELLED_MESSAGES)

    def write_batch(batch: DataFrame, _: int) -> None:
        versions = record_dictionary_versions(
            data.dictionary_source(dictionary_path), warehouse
        )
        table.upsert(match_all_as_of(batch, valid_dictionaries(versions)))

    messages = accepted(decode_messages(data.message_stream(max_files=max_files)))
    message_keywords = with_keywords(messages, data.read("stop_words")).select(
        "msg_offset", "id", "received_at", "keywords"
    )
    StreamRun(warehouse, continuous).on_new_rows(
        LABELLED_MESSAGES.name, message_keywords, write_batch
    ).wait()
    return table.read().drop("received_at", "event_date")
