"""Event-time helpers. All use epoch seconds, so results are independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 3600
DAY = 24 * HOUR
WEEK = 7 * DAY
FIRST_MONDAY_EPOCH = 4 * DAY

# Event times are stored as float32 epoch seconds, which have 128-second resolution between 2**30 and 2**31.
BUCKET_SECONDS = 128
MIN_VALID_EPOCH = 2**30
MAX_EPOCH_EXCLUSIVE = 2**31


def as_utc(dt: datetime) -> datetime:
    """Treat a naive datetime as UTC; return a timezone-aware one unchanged."""
    return dt if dt.tzinfo else dt.replace(tzinfo=UTC)


def timestamp_literal(dt: datetime) -> Column:
    """Convert a datetime to a timestamp literal."""
    return F.lit(as_utc(dt))


def round_to_bucket(epoch_seconds: Column) -> Column:
    """Round half to even to a multiple of 128 seconds and return the timestamp, or null if out of range."""
    in_range = (epoch_seconds >= MIN_VALID_EPOCH) & (
        epoch_seconds < MAX_EPOCH_EXCLUSIVE
    )
    bucket = F.rint(F.when(in_range, epoch_seconds) / BUCKET_SECONDS).cast("long")
    return F.timestamp_seconds(bucket * BUCKET_SECONDS)


def floor_time(timestamp: Column | str, window_seconds: int, origin: int = 0) -> Column:
    """Return the start of the timestamp's tumbling window, with windows aligned to epoch second ``origin``."""
    epoch = F.unix_seconds(timestamp)
    return F.timestamp_seconds(epoch - F.pmod(epoch - origin, F.lit(window_seconds)))


def week_start(timestamp: Column | str) -> Column:
    """Truncate the timestamp to Monday 00:00 UTC of its week."""
    return floor_time(timestamp, WEEK, FIRST_MONDAY_EPOCH)


def utc_day(timestamp: Column | str) -> Column:
    """Return the number of whole UTC days since 1970-01-01."""
    return F.floor(F.unix_seconds(timestamp) / DAY).cast("int")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of the timestamp."""
    return F.date_from_unix_date(utc_day(timestamp))


def format_utc(timestamp: Column | str) -> Column:
    """Format the timestamp in UTC with second precision, e.g. ``2024-11-07 17:21:04``."""
    return F.timestamp_add(
        "SECOND", F.unix_seconds(timestamp), F.expr("TIMESTAMP_NTZ '1970-01-01'")
    ).cast("string")
