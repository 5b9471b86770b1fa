"""Dashboard panels, computed from the current rows of the rollups.

All filters are on key columns, so they are pushed down through last-write-wins deduplication to the scan.
"""

from dataclasses import dataclass, replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commentlens.functions.clock import timestamp_literal, utc_date, format_utc
from commentlens.functions.measures import (
    CLASS_COUNTS,
    CLASSES,
    class_shares,
    sum_columns,
)
from commentlens.operators.frames import union_all
from commentlens.operators.ranking import first_per_key


@dataclass(frozen=True)
class Selection:
    """Dashboard filters: a time range with exclusive bounds, and an optional topic and country."""

    start: datetime
    end: datetime
    topic: str | None = None
    country: str | None = None

    def rolling(self, lookback_days: int | None) -> "Selection":
        """Return a copy covering the last ``lookback_days`` days, or this selection unchanged if None."""
        now = datetime.now(UTC)
        return (
            self
            if lookback_days is None
            else replace(self, start=now - timedelta(days=lookback_days), end=now)
        )

    def in_range(self) -> Column:
        """Return a predicate that checks whether ``api_timestamp`` is within the time range."""
        return (F.col("api_timestamp") > timestamp_literal(self.start)) & (
            F.col("api_timestamp") < timestamp_literal(self.end)
        )

    def of(self, df: DataFrame) -> DataFrame:
        """Filter the DataFrame to the rows matching this selection."""
        predicate = self.in_range()
        if "event_date" in df.columns:
            predicate &= F.col("event_date").between(
                utc_date(timestamp_literal(self.start)),
                utc_date(timestamp_literal(self.end)),
            )
        if self.topic is not None:
            predicate &= F.col("topic") == self.topic
        if self.country is not None:
            predicate &= F.col("country") == self.country
        return df.filter(predicate)


def keyword_frequency(keyword_summary: DataFrame, *group_cols: str) -> DataFrame:
    """Count the comments that matched each keyword."""
    return keyword_summary.groupBy(*group_cols, "matched_keyword").agg(
        F.sum("comment_count").alias("frequency")
    )


def sentiment_share(country_sentiment: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the percentages of positive, negative and neutral comments in each country."""
    counts = country_sentiment.groupBy(*group_cols, "country").agg(
        *sum_columns(*CLASS_COUNTS)
    )
    return counts.select(*group_cols, "country", *class_shares())


def positive_intensity(country_summary: DataFrame, *group_cols: str) -> DataFrame:
    """Return each country as ``label`` and its positive comment count as a 32-bit ``size`` (null on overflow)."""
    return _sum_by_country(country_summary, "total_positive", *group_cols).withColumn(
        "size", F.col("size").try_cast("int")
    )


def negative_intensity(country_summary: DataFrame, *group_cols: str) -> DataFrame:
    """Return each country as ``label`` and its negative comment count as ``size``."""
    return _sum_by_country(country_summary, "total_negative", *group_cols)


def status_series(country_sentiment: DataFrame) -> DataFrame:
    """Return the time series of counts for the three sentiment classes."""
    counts = [
        F.col(count_col).alias(name) for count_col, name in zip(CLASS_COUNTS, CLASSES)
    ]
    return country_sentiment.select(
        "country", "topic", F.col("api_timestamp").alias("time"), *counts
    )


def score_series(country_sentiment: DataFrame) -> DataFrame:
    """Return the time series of average sentiment scores."""
    avg_score = F.col("sentiment_score_avg").alias("avg_score")
    return country_sentiment.select(
        "country", "topic", F.col("api_timestamp").alias("time"), avg_score
    )


def build_panel_metrics(
    country_sentiment: DataFrame, country_summary: DataFrame, keyword_summary: DataFrame
) -> DataFrame:
    """Return every ``panel`` metric by topic and country in long format, with one row per value.

    ``item`` is the keyword or UTC time, or empty if neither applies. ``measure`` and ``value`` hold the name and value.
    """
    empty_item = F.lit("")
    time_item = format_utc("time")
    panels = [
        (
            "panel_keyword_frequency",
            keyword_frequency(keyword_summary, "topic", "country"),
            F.col("matched_keyword"),
        ),
        (
            "panel_sentiment_share",
            sentiment_share(country_sentiment, "topic"),
            empty_item,
        ),
        (
            "panel_positive_intensity",
            positive_intensity(country_summary, "topic"),
            empty_item,
        ),
        (
            "panel_negative_intensity",
            negative_intensity(country_summary, "topic"),
            empty_item,
        ),
        ("panel_status_series", status_series(country_sentiment), time_item),
        ("panel_score_series", score_series(country_sentiment), time_item),
    ]
    return union_all(_unpivot_metrics(*panel) for panel in panels)


def build_headline_metrics(
    country_sentiment: DataFrame, keyword_summary: DataFrame
) -> DataFrame:
    """Compute sentiment counts, shares, ranks within the topic and the top keyword for each topic and country."""
    key_cols = ["topic", "country"]
    topic_window = Window.partitionBy("topic")
    metrics = (
        country_sentiment.groupBy(*key_cols)
        .agg(*sum_columns(*CLASS_COUNTS))
        .select(
            "*",
            *class_shares(),
            F.rank()
            .over(topic_window.orderBy(F.desc("positive_count")))
            .alias("positive_rank"),
            F.rank()
            .over(topic_window.orderBy(F.desc("negative_count")))
            .alias("negative_rank"),
        )
    )
    frequencies = keyword_summary.groupBy(
        *key_cols, F.col("matched_keyword").alias("top_keyword")
    ).agg(F.sum("comment_count").alias("top_frequency"))
    return metrics.join(
        first_per_key(frequencies, key_cols, [F.desc("top_frequency"), "top_keyword"]),
        key_cols,
        "left",
    )


def _sum_by_country(
    country_summary: DataFrame, value_col: str, *group_cols: str
) -> DataFrame:
    return country_summary.groupBy(*group_cols, F.col("country").alias("label")).agg(
        F.sum(value_col).alias("size")
    )


def _unpivot_metrics(panel: str, df: DataFrame, item: Column) -> DataFrame:
    df = df.withColumnRenamed("label", "country")
    measures = [
        F.col(name).cast("double")
        for name in df.drop("topic", "country", "matched_keyword", "time").columns
    ]
    wide_metrics = df.select(
        F.lit(panel).alias("panel"), "topic", "country", item.alias("item"), *measures
    )
    return wide_metrics.unpivot(
        ["panel", "topic", "country", "item"], None, "measure", "value"
    )
