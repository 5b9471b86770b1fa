"""Use arrival times to identify the messages that a streaming rollup treats as late.

Rollups run once per ten-second trigger interval, or *slot*. A slot's watermark is the maximum event time of all
earlier slots minus the allowed lateness. A message is late if its event time is at or before its slot's watermark.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commentlens.functions.clock import floor_time, utc_day

REFRESH_SECONDS = 10
ALLOWED_LATENESS_SECONDS = 60


def with_slot(messages: DataFrame) -> DataFrame:
    """Add the ``slot`` in which each message arrived."""
    return messages.withColumn("slot", floor_time("received_at", REFRESH_SECONDS))


def max_event_time_per_slot(messages: DataFrame) -> DataFrame:
    """Return the maximum event time in each slot as ``newest``."""
    return messages.groupBy("slot").agg(F.max("api_timestamp").alias("newest"))


def with_seconds_behind(
    messages: DataFrame,
    slots: DataFrame,
    allowed_lateness_seconds: int = ALLOWED_LATENESS_SECONDS,
) -> DataFrame:
    """Add ``behind_seconds``: how far a late message is behind its watermark, or null if it is on time."""
    watermark = F.unix_seconds("newest_before") - allowed_lateness_seconds
    lag_seconds = watermark - F.unix_seconds("api_timestamp")
    joined = messages.join(_prior_max_event_time(slots), "slot", "left")
    return joined.select(
        *messages.columns, F.when(lag_seconds >= 0, lag_seconds).alias("behind_seconds")
    )


def _prior_max_event_time(slots: DataFrame) -> DataFrame:
    """Compute the running maximum over earlier slots: in parallel within each day, and in one task over daily maxima."""
    preceding_rows = (Window.unboundedPreceding, -1)
    slots_with_day = slots.withColumn("day", utc_day("slot"))
    prior_days_window = Window.orderBy("day").rowsBetween(*preceding_rows)
    prior_days_max = slots_with_day.groupBy("day").agg(
        F.max(F.max("newest")).over(prior_days_window).alias("carried")
    )
    prior_slots_window = (
        Window.partitionBy("day").orderBy("slot").rowsBetween(*preceding_rows)
    )
    prior_max = F.greatest("carried", F.max("newest").over(prior_slots_window))
    return slots_with_day.join(prior_days_max, "day").select(
        "slot", prior_max.alias("newest_before")
    )
