"""Audits of data loss in the live system caused by key collisions, lost writes and late data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlens.functions.clock import DAY, HOUR, WEEK, utc_date
from commentlens.operators import consistency, lateness
from commentlens.operators.enrich import with_country
from commentlens.operators.frames import union_all
from commentlens.operators.messages import accepted, decode_messages
from commentlens.operators.rollups import COUNT_COLUMNS
from commentlens.scratch import materialize
from commentlens.sources.catalog import (
    COUNTRY_SENTIMENT,
    COUNTRY_SUMMARY,
    DECLARED_COMMENT_KEY,
    KEYWORD_SUMMARY,
)
from commentlens.sources.dataset import Dataset

# Primary keys declared for these two rollups in a wide-column store: one omits the topic, the other the country.
DECLARED_ROLLUP_KEYS = {
    COUNTRY_SUMMARY: ("country", "api_timestamp"),
    KEYWORD_SUMMARY: ("topic", "matched_keyword", "api_timestamp"),
}
ALLOWANCES = (60, 300, 900, HOUR, 6 * HOUR, DAY, WEEK)


def comments_by_declared_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate comment writes by subreddit and time, and count the comments lost to key collisions."""
    deduplicated = consistency.overwritten_comments(
        Dataset(spark, data_dir).comment_writes(), DECLARED_COMMENT_KEY
    )
    record_columns = [
        "uuid",
        "id",
        "author",
        "body",
        "sentiment_score",
        "ingest_timestamp",
    ]
    return deduplicated.select(
        *DECLARED_COMMENT_KEY, *record_columns, "write_count", "comments_lost"
    )


def rollups_by_declared_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate two rollups by their declared keys, and report the loss from topic or country collisions."""
    dataset = Dataset(spark, data_dir)
    deduplicated = union_all(
        consistency.overwritten_groups(
            dataset.current_rollup(rollup), key, COUNT_COLUMNS[rollup]
        ).withColumn("table_name", F.lit(rollup.name))
        for rollup, key in DECLARED_ROLLUP_KEYS.items()
    )
    record_columns = [
        "write_id",
        "country",
        "topic",
        "matched_keyword",
        "api_timestamp",
        "comments_kept",
    ]
    return deduplicated.select(
        "table_name", *record_columns, "groups_lost", "comments_lost"
    )


def reconcile_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups that are inconsistent across the independently written rollups."""
    read_rollup = Dataset(spark, data_dir).current_rollup
    return consistency.find_rollup_mismatches(
        read_rollup(COUNTRY_SENTIMENT),
        read_rollup(COUNTRY_SUMMARY),
        read_rollup(KEYWORD_SUMMARY),
    )


def late_message_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    allowance_seconds: int = lateness.ALLOWED_LATENESS_SECONDS
) -> DataFrame:
    """Count the messages that the live rollups drop as late, by country and day."""
    arrivals = _count_arrivals_with_lateness(
        Dataset(spark, data_dir), allowance_seconds
    )
    return arrivals.groupBy("country", utc_date("slot").alias("received_date")).agg(
        F.sum("count").alias("message_count"),
        _late_count_expr(0).alias("late_count"),
        F.max("behind_seconds").alias("max_behind_seconds"),
    )


def lateness_by_allowance(
    spark: SparkSession, data_dir: str, *, allowances: Sequence[int] = ALLOWANCES
) -> DataFrame:
    """Count the messages each allowed-lateness setting would drop per country, to help tune the watermark delay."""
    late_counts = (
        F.struct(
            F.lit(seconds).alias("allowance_seconds"),
            _late_count_expr(seconds).alias("late_count"),
        )
        for seconds in allowances
    )
    arrivals = _count_arrivals_with_lateness(
        Dataset(spark, data_dir), allowance_seconds=0
    )
    country_totals = arrivals.groupBy("country").agg(
        F.sum("count").alias("message_count"), F.array(*late_counts).alias("losses")
    )
    exploded = country_totals.select("country", F.inline("losses"), "message_count")
    return exploded.withColumn(
        "late_pct", 100 * F.col("late_count") / F.col("message_count")
    )


def _count_arrivals_with_lateness(
    dataset: Dataset, allowance_seconds: int
) -> DataFrame:
    """Return the ``count`` of accepted messages per slot, country and event time, with their ``behind_seconds``."""
    messages = accepted(decode_messages(dataset.read_spread("comment_messages")))
    messages_with_country = with_country(
        lateness.with_slot(messages), dataset.read("subreddit_countries")
    )
    arrivals = materialize(
        messages_with_country.groupBy("slot", "country", "api_timestamp").count(),
        "arrivals",
    )
    return lateness.with_seconds_behind(
        arrivals, lateness.max_event_time_per_slot(arrivals), allowance_seconds
    )


def _late_count_expr(seconds: int) -> Column:
    return F.sum(
        F.when(F.col("behind_seconds") >= seconds, F.col("count")).otherwise(0)
    )
