"""Country sentiment trends over longer periods.

Window functions run only on daily aggregates, so each window partition has at most one row per calendar day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commentlens.functions.clock import DAY, HOUR, floor_time, utc_day, week_start
from commentlens.functions.measures import CLASS_COUNTS, added, sum_columns

SERIES_KEYS = ("country", "topic")
MEAN_SCORE_COLUMN = "sentiment_score_avg"


def build_coarse_rollups(country_sentiment: DataFrame) -> DataFrame:
    """Aggregate sentiment by hour, day and week in one scan, deriving days and weeks from the hourly totals."""
    hourly = country_sentiment.groupBy(
        *SERIES_KEYS, floor_time("api_timestamp", HOUR).alias("hour")
    ).agg(
        *sum_columns(*CLASS_COUNTS),
        *_weighted_sum_exprs(),
        F.sum(MEAN_SCORE_COLUMN).alias("mean_sum"),
        F.count(MEAN_SCORE_COLUMN).alias("mean_count"),
    )
    periods = hourly.withColumns(
        {"day": floor_time("hour", DAY), "week": week_start("hour")}
    )
    id_columns = [column for column in hourly.columns if column != "hour"]
    return (
        periods.unpivot(id_columns, ["hour", "day", "week"], "grain", "period_start")
        .groupBy("grain", *SERIES_KEYS, "period_start")
        .agg(
            *sum_columns(*CLASS_COUNTS),
            F.try_divide(F.sum("score_sum"), F.sum("scored_count")).alias(
                "weighted_avg"
            ),
            F.try_divide(F.sum("mean_sum"), F.sum("mean_count")).alias("plain_avg"),
        )
    )


def build_smoothed_series(country_sentiment: DataFrame, window_days: int) -> DataFrame:
    """Compute each series' daily mean score and trailing ``window_days`` average, adding rows for date gaps."""
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("day")
    daily = country_sentiment.groupBy(
        *SERIES_KEYS, utc_day("api_timestamp").alias("day")
    ).agg(*_weighted_sum_exprs())
    gaps = daily.withColumn(
        "empty_days",
        F.coalesce(F.lead("day").over(series_window) - F.col("day") - 1, F.lit(0)),
    )
    has_data = F.col("offset") == 0
    gap_filled = gaps.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), "empty_days"))
    ).select(
        *SERIES_KEYS,
        (F.col("day") + F.col("offset")).alias("day"),
        F.when(has_data, F.col("scored_count")).otherwise(0).alias("scored_count"),
        F.when(has_data, F.col("score_sum")).alias("score_sum"),
    )
    trailing_window = series_window.rangeBetween(1 - window_days, 0)
    return gap_filled.select(
        *SERIES_KEYS,
        F.date_from_unix_date("day").alias("event_date"),
        "scored_count",
        F.try_divide("score_sum", "scored_count").alias("day_avg"),
        F.sum("scored_count").over(trailing_window).alias("trailing_count"),
        F.try_divide(
            F.sum("score_sum").over(trailing_window),
            F.sum("scored_count").over(trailing_window),
        ).alias("trailing_avg"),
    )


def detect_negative_share_shifts(
    country_sentiment: DataFrame, baseline_days: int, min_z_score: float
) -> DataFrame:
    """Compare each day's negative share with that of the preceding ``baseline_days``, using a two-proportion z-test."""
    baseline_window = (
        Window.partitionBy(*SERIES_KEYS).orderBy("day").rangeBetween(-baseline_days, -1)
    )
    daily = country_sentiment.groupBy(
        *SERIES_KEYS, utc_day("api_timestamp").alias("day")
    ).agg(F.sum(added()).alias("scored_count"), *sum_columns("negative_count"))
    daily_with_baseline = daily.withColumns(
        {
            "baseline_count": F.sum("scored_count").over(baseline_window),
            "baseline_negative": F.sum("negative_count").over(baseline_window),
        }
    )
    count = F.col("scored_count")
    baseline_count = F.col("baseline_count")
    share = F.col("negative_count") / count
    baseline_share = F.col("baseline_negative") / baseline_count
    pooled_share = (F.col("negative_count") + F.col("baseline_negative")) / (
        count + baseline_count
    )
    z_score = F.try_divide(
        share - baseline_share,
        F.sqrt(pooled_share * (1 - pooled_share) * (1 / count + 1 / baseline_count)),
    )
    return daily_with_baseline.filter((count > 0) & (baseline_count > 0)).select(
        *SERIES_KEYS,
        F.date_from_unix_date("day").alias("event_date"),
        count,
        share.alias("negative_share"),
        baseline_count,
        baseline_share.alias("baseline_share"),
        z_score.alias("z_score"),
        F.coalesce(F.round(F.abs(z_score), 6) >= min_z_score, F.lit(False)).alias(
            "is_alert"
        ),
    )


def _weighted_sum_exprs() -> list[Column]:
    """Return aggregate expressions for the comment count and weighted score sum of rows with a non-null mean."""
    weight = F.when(F.col(MEAN_SCORE_COLUMN).isNotNull(), added()).otherwise(0)
    return [
        F.sum(weight).alias("scored_count"),
        F.sum(weight * F.col(MEAN_SCORE_COLUMN)).alias("score_sum"),
    ]
