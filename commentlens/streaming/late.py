"""Streaming keyword roll-up that routes late messages to a side output instead of dropping them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlens.concurrency import run_concurrently
from commentlens.functions.clock import DAY, floor_time, utc_date
from commentlens.functions.measures import sum_columns
from commentlens.operators import lateness, rollups
from commentlens.operators.enrich import with_country
from commentlens.operators.frames import cached, union_all
from commentlens.sources.catalog import (
    ARRIVAL_DAYS,
    ARRIVAL_SLOTS,
    KEYWORD_SUMMARY,
    LATE_MESSAGES,
    ON_TIME_COUNTS,
)
from commentlens.sources.dataset import Dataset
from commentlens.sources.table import Table, build_date_partition_filter
from commentlens.sources.warehouse import Warehouse
from commentlens.streaming.arrivals import BACKLOG_BATCHES, OrderedMessageSource
from commentlens.streaming.rollups import labelled_messages
from commentlens.streaming.runner import StreamRun

GROUP = KEYWORD_SUMMARY.key


def stream_late_side_output(
    spark: SparkSession,
    data_dir: str,
    *,
    allowance_seconds: int = lateness.ALLOWED_LATENESS_SECONDS,
    backlog_batches: int = BACKLOG_BATCHES,
    output_dir: str | None = None,
    continuous: bool = False,
) -> DataFrame:
    """Run the keyword roll-up on a rate-limited stream, and write late messages to ``late_messages``.

    Lateness is based on each message's arrival time, as in the lateness audit. Messages are read in arrival order,
    with a backlog split into at least ``backlog_batches`` batches, so rate limits and restarts don't affect lateness.
    Returns each group's on-time ``comment_count``, its ``late_count``, and their sum as ``repaired_count``.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    slots, days, on_time_table, late_table = map(
        warehouse.table, (ARRIVAL_SLOTS, ARRIVAL_DAYS, ON_TIME_COUNTS, LATE_MESSAGES)
    )
    if slots.has_writes() and not days.has_writes():
        days.replace(_aggregate_slots_by_day(slots.read()))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            batch_with_lateness = lateness.with_seconds_behind(
                batch, _record_arrivals(batch, slots, days), allowance_seconds
            )
            is_late = F.col("behind_seconds").isNotNull()
            counts = rollups.build_keyword_summary(
                batch_with_lateness.filter(~is_late)
            ).withColumn("batch_id", F.lit(batch_id))
            run_concurrently(
                spark,
                [
                    lambda: on_time_table.upsert(counts),
                    lambda: late_table.upsert(batch_with_lateness.filter(is_late)),
                ],
            )

    def configure_stream(run: StreamRun, messages: DataFrame) -> StreamRun:
        enriched = with_country(
            labelled_messages(dataset, messages), dataset.read("subreddit_countries")
        )
        keyword_counts = rollups.with_keyword_counts(enriched).select(
            "msg_offset", "id", "received_at", *GROUP, "comment_count"
        )
        return run.on_new_rows(
            LATE_MESSAGES.name, lateness.with_slot(keyword_counts), write_batch
        )

    OrderedMessageSource(warehouse, LATE_MESSAGES.name, backlog_batches).run(
        dataset.stream("comment_messages"), configure_stream, continuous
    )

    all_counts = union_all(
        [on_time_table.read(), late_table.read().withColumn("late_count", F.lit(1))]
    )
    totals = (
        all_counts.groupBy(*GROUP)
        .agg(*sum_columns("comment_count", "late_count"))
        .fillna(0)
    )
    return totals.withColumn(
        "repaired_count", F.col("comment_count") + F.col("late_count")
    )


def _record_arrivals(batch: DataFrame, slots: Table, days: Table) -> DataFrame:
    """Upsert the batch's arrival slots, and return the maximum event times needed to compute its watermarks.

    The result has one row per slot for days in the batch, and one aggregated row for each remaining day.
    """
    updated_days = days.upsert(
        _aggregate_slots_by_day(slots.upsert(lateness.max_event_time_per_slot(batch)))
    )
    is_batch_day = build_date_partition_filter(
        updated_days.withColumn("event_date", utc_date("slot"))
    )
    other_days = (
        days.read().withColumn("event_date", utc_date("slot")).filter(~is_batch_day)
    )
    return slots.read().filter(is_batch_day).unionByName(other_days)


def _aggregate_slots_by_day(slots: DataFrame) -> DataFrame:
    return slots.groupBy(floor_time("slot", DAY).alias("slot")).agg(
        F.max("newest").alias("newest")
    )
