"""The four live rollups, each maintained by its own streaming query.

A group stays in Spark's state store until the max event time is one minute past it. It is then written
once, and late rows for it are dropped. Any backlog at startup is read as a single batch, so none of it
is considered late. Each query uses the dictionary that is active at startup.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlens.operators import rollups
from commentlens.operators.enrich import enrich, with_country, with_keywords
from commentlens.operators.lateness import ALLOWED_LATENESS_SECONDS
from commentlens.operators.matching import match_all
from commentlens.operators.messages import accepted, decode_messages
from commentlens.sources.catalog import (
    COUNTRY_SENTIMENT,
    COUNTRY_SUMMARY,
    KEYWORD_SUMMARY,
    TOPIC_SUMMARY,
)
from commentlens.sources.dataset import Dataset
from commentlens.sources.table import Table, TableSpec
from commentlens.sources.warehouse import Warehouse
from commentlens.streaming.runner import StreamRun


def stream_country_sentiment(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    continuous: bool = False,
) -> DataFrame:
    """Maintain ``country_sentiment``: class counts and mean score by country, topic and event time."""
    groups = rollups.country_sentiment(
        _build_sentiment_count_stream(Dataset(spark, data_dir))
    )
    return _maintain_rollup(
        COUNTRY_SENTIMENT, groups, Warehouse(spark, output_dir), continuous
    )


def stream_country_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    continuous: bool = False,
) -> DataFrame:
    """Maintain ``country_sentiment_summary``: the sentiment rollup enriched with ISO country codes."""
    dataset = Dataset(spark, data_dir)
    groups = rollups.build_country_summary(
        _build_sentiment_count_stream(dataset), dataset.read("country_codes")
    )
    return _maintain_rollup(
        COUNTRY_SUMMARY, groups, Warehouse(spark, output_dir), continuous
    )


def stream_topic_comment_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    continuous: bool = False,
) -> DataFrame:
    """Maintain ``topic_comment_summary``: comment counts by topic, matched keywords and event time."""
    counts = with_lateness_watermark(
        rollups.with_keyword_counts(labelled_messages(Dataset(spark, data_dir)))
    )
    return _maintain_rollup(
        TOPIC_SUMMARY,
        rollups.build_topic_summary(counts),
        Warehouse(spark, output_dir),
        continuous,
    )


def stream_keyword_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    continuous: bool = False,
) -> DataFrame:
    """Maintain ``topic_matched_keyword_summary``: comment counts by topic, country, keywords and event time."""
    dataset = Dataset(spark, data_dir)
    enriched = with_country(
        labelled_messages(dataset), dataset.read("subreddit_countries")
    )
    groups = rollups.build_keyword_summary(
        with_lateness_watermark(rollups.with_keyword_counts(enriched))
    )
    return _maintain_rollup(
        KEYWORD_SUMMARY, groups, Warehouse(spark, output_dir), continuous
    )


def labelled_messages(dataset: Dataset, stream: DataFrame | None = None) -> DataFrame:
    """Return accepted messages with their live ``topic`` and ``matched_keyword``. Defaults to the dataset's stream."""
    messages = accepted(
        decode_messages(dataset.message_stream() if stream is None else stream)
    )
    return match_all(
        with_keywords(messages, dataset.read("stop_words")), dataset.active_dictionary()
    )


def with_lateness_watermark(messages: DataFrame) -> DataFrame:
    """Add a watermark on ``api_timestamp`` so that groups are finalized after the allowed lateness."""
    return messages.withWatermark(
        "api_timestamp", f"{ALLOWED_LATENESS_SECONDS} seconds"
    )


def store_closed_groups(table: Table, groups: DataFrame) -> None:
    """Upsert finalized groups into their rollup table, with the processing time as ``ingest_timestamp``."""
    table.upsert(groups.withColumn("ingest_timestamp", F.current_timestamp()))


def _build_sentiment_count_stream(dataset: Dataset) -> DataFrame:
    comments = enrich(accepted(decode_messages(dataset.message_stream())), dataset.read)
    return with_lateness_watermark(
        rollups.with_sentiment_counts(match_all(comments, dataset.active_dictionary()))
    )


def _maintain_rollup(
    rollup: TableSpec, groups: DataFrame, warehouse: Warehouse, continuous: bool
) -> DataFrame:
    table = warehouse.table(rollup)
    StreamRun(warehouse, continuous).on_closed_groups(
        rollup.name, groups, partial(store_closed_groups, table)
    ).wait()
    return table.read().drop("ingest_timestamp", "event_date")
