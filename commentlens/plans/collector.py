"""Collector jobs that turn fetched comments into messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlens.concurrency import run_concurrently
from commentlens.operators import feeds
from commentlens.operators.messages import (
    accepted,
    decode_messages,
    repair_messages,
    build_message_json,
    rejected,
)
from commentlens.sources.catalog import RECOVERED_MESSAGES
from commentlens.sources.dataset import Dataset
from commentlens.sources.streams import JSONL_SUFFIX
from commentlens.sources.warehouse import Warehouse

MESSAGE_FOLDER = f"messages{JSONL_SUFFIX}"


def publish_comments(
    spark: SparkSession,
    data_dir: str,
    *,
    backfill_limit: int = feeds.BACKFILL_LIMIT,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge the backfill and live feeds of all subreddits into a single stream of JSON messages.

    Messages are appended as JSON Lines to ``messages.jsonl``, which the stream processor can use as its
    source. Records without a subreddit can't be published and are written to the ``unsendable`` report.
    """
    fetched_comments = Dataset(spark, data_dir).read("fetched_comments")
    warehouse = Warehouse(spark, output_dir)
    messages = feeds.encode_messages(
        feeds.sightings_to_send(fetched_comments, backfill_limit)
    )
    run_concurrently(
        spark,
        [
            lambda: messages.select("message")
            .write.mode("append")
            .text(warehouse.path(MESSAGE_FOLDER)),
            lambda: warehouse.publish(
                "unsendable", fetched_comments.filter(F.col("subreddit").isNull())
            ),
        ],
    )
    return messages


def recover_rejected_messages(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Repair and republish rejected messages that still contain a complete comment.

    A missing id or subreddit is parsed from the permalink, and millisecond timestamps are converted to seconds. The
    ``mended_messages`` report lists every rejected message with its ``fault`` and new ``status``. Those that are
    now ``ok`` are appended to ``messages.jsonl``, unless an earlier run recorded them in ``recovered_messages``.
    """
    warehouse = Warehouse(spark, output_dir)
    rejected_messages = rejected(
        decode_messages(Dataset(spark, data_dir).read_spread("comment_messages"))
    )
    repaired = warehouse.publish(
        "mended_messages",
        repair_messages(rejected_messages.withColumn("fault", F.col("status"))),
    )
    recovered_table = warehouse.table(RECOVERED_MESSAGES)
    newly_recovered = accepted(repaired).join(
        recovered_table.read(), "msg_offset", "left_anti"
    )
    newly_recovered.select(build_message_json()).write.mode("append").text(
        warehouse.path(MESSAGE_FOLDER)
    )
    recovered_table.upsert_if_any(newly_recovered)
    return repaired.select(
        "msg_offset", "fault", "status", "id", "subreddit", "api_timestamp"
    )


def backfill_newest_comments(
    spark: SparkSession, data_dir: str, *, limit: int = feeds.BACKFILL_LIMIT
) -> DataFrame:
    """Select the latest ``limit`` comments per subreddit for backfill, ranked by recency starting at 1."""
    fetched_comments = feeds.normalise_sightings(
        Dataset(spark, data_dir).read("fetched_comments")
    )
    latest_comments = feeds.latest_per_community(fetched_comments, limit)
    return latest_comments.select(
        "subreddit", "recency_rank", "id", "fetch_id", "created_utc", "author"
    )


def fan_in_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feeds of all collector runs into one current record per comment."""
    return feeds.merge_sightings(Dataset(spark, data_dir).read("fetched_comments"))
