"""Dashboard queries. Topic and country filters use exact string matching, and both time bounds are exclusive.

If set, ``last_days`` overrides ``start`` and ``end`` with a rolling window of that many days ending now.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commentlens.functions.measures import (
    CLASS_COUNTS,
    class_counts,
    class_shares,
    comment_count,
)
from commentlens.operators import panels, trends
from commentlens.operators.dictionaries import topic_choices
from commentlens.operators.enrich import enrich, with_iso_code
from commentlens.operators.matching import match_distinct
from commentlens.operators.messages import (
    accepted,
    decode_messages,
    rejected,
    drop_accepted_payloads,
)
from commentlens.operators.panels import Selection
from commentlens.operators.ranking import latest_per_key
from commentlens.scratch import materialize
from commentlens.sources.catalog import (
    COUNTRY_SENTIMENT,
    COUNTRY_SUMMARY,
    KEYWORD_SUMMARY,
    QUARANTINE,
)
from commentlens.sources.dataset import Dataset
from commentlens.sources.warehouse import Warehouse

# Default dashboard filters.
TOPIC = "Transit"
COUNTRY = "Ostrevia"
START = datetime(2024, 11, 1, tzinfo=UTC)
END = datetime(2024, 12, 1, tzinfo=UTC)


def panel_keyword_frequency(
    spark: SparkSession,
    data_dir: str,
    *,
    topic: str = TOPIC,
    country: str = COUNTRY,
    start: datetime = START,
    end: datetime = END,
    last_days: int | None = None,
) -> DataFrame:
    """Count how often each keyword matched, for one topic, country and time range."""
    rollup = Dataset(spark, data_dir).current_rollup(KEYWORD_SUMMARY)
    return panels.keyword_frequency(
        Selection(start, end, topic, country).rolling(last_days).of(rollup)
    )


def panel_sentiment_share(
    spark: SparkSession,
    data_dir: str,
    *,
    topic: str = TOPIC,
    country: str = COUNTRY,
    start: datetime = START,
    end: datetime = END,
    last_days: int | None = None,
) -> DataFrame:
    """Return the percentages of positive, negative and neutral comments, for one topic, country and time range."""
    rollup = Dataset(spark, data_dir).current_rollup(COUNTRY_SENTIMENT)
    return panels.sentiment_share(
        Selection(start, end, topic, country).rolling(last_days).of(rollup)
    )


def panel_positive_intensity(
    spark: SparkSession,
    data_dir: str,
    *,
    topic: str = TOPIC,
    start: datetime = START,
    end: datetime = END,
    last_days: int | None = None,
) -> DataFrame:
    """Count positive comments per country, as a 32-bit ``size`` column that is null on overflow."""
    rollup = Dataset(spark, data_dir).current_rollup(COUNTRY_SUMMARY)
    return panels.positive_intensity(
        Selection(start, end, topic).rolling(last_days).of(rollup)
    )


def panel_negative_intensity(
    spark: SparkSession,
    data_dir: str,
    *,
    topic: str = TOPIC,
    start: datetime = START,
    end: datetime = END,
    last_days: int | None = None,
) -> DataFrame:
    """Count negative comments per country, for one topic and time range."""
    rollup = Dataset(spark, data_dir).current_rollup(COUNTRY_SUMMARY)
    return panels.negative_intensity(
        Selection(start, end, topic).rolling(last_days).of(rollup)
    )


def panel_status_series(
    spark: SparkSession,
    data_dir: str,
    *,
    topic: str = TOPIC,
    country: str = COUNTRY,
    start: datetime = START,
    end: datetime = END,
    last_days: int | None = None,
) -> DataFrame:
    """Return a time series of the three sentiment class counts, for one topic, country and time range."""
    rollup = Dataset(spark, data_dir).current_rollup(COUNTRY_SENTIMENT)
    return panels.status_series(
        Selection(start, end, topic, country).rolling(last_days).of(rollup)
    )


def panel_score_series(
    spark: SparkSession,
    data_dir: str,
    *,
    topic: str = TOPIC,
    country: str = COUNTRY,
    start: datetime = START,
    end: datetime = END,
    last_days: int | None = None,
) -> DataFrame:
    """Return a time series of the mean sentiment score, for one topic, country and time range."""
    rollup = Dataset(spark, data_dir).current_rollup(COUNTRY_SENTIMENT)
    return panels.score_series(
        Selection(start, end, topic, country).rolling(last_days).of(rollup)
    )


def dashboard_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dashboard's filter options: topics from the active topic list and countries from the lookup table."""
    dataset = Dataset(spark, data_dir)
    topics = dataset.active_dictionary().select(
        F.posexplode(topic_choices("topic_list")).alias("at", "choice")
    )
    topics = topics.select(
        F.lit("topic").alias("variable_name"),
        (F.col("at") + 1).alias("choice_no"),
        "choice",
    )
    countries = dataset.read("subreddit_countries").select("country").distinct()
    return topics.union(
        countries.select(
            F.lit("country"), F.row_number().over(Window.orderBy("country")), "country"
        )
    )


def dashboard_all_selections(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = START,
    end: datetime = END,
    last_days: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Precompute headline metrics per topic and country, and publish them as the ``dashboard_selections`` report."""
    dataset = Dataset(spark, data_dir)
    time_range = Selection(start, end).rolling(last_days)
    metrics = panels.build_headline_metrics(
        time_range.of(dataset.current_rollup(COUNTRY_SENTIMENT)),
        time_range.of(dataset.current_rollup(KEYWORD_SUMMARY)),
    )
    return Warehouse(spark, output_dir).publish("dashboard_selections", metrics)


def messages_to_sentiment_share(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = START,
    end: datetime = END,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute sentiment shares per topic and country from raw messages in a single batch run.

    Each comment is deduplicated to its latest message, regardless of lateness, and counted once per topic. Bodies
    are decoded and enriched in one scan and never shuffled. Rejected messages are upserted into ``quarantine``.
    """
    dataset = Dataset(spark, data_dir)
    time_range = Selection(start, end)
    decoded = drop_accepted_payloads(
        decode_messages(dataset.read_spread("comment_messages"))
    )
    # Keep out-of-range messages, which can supersede earlier ones for the same comment, but null their unused bodies.
    enriched = enrich(
        decoded.withColumn("body", F.when(time_range.in_range(), F.col("body"))),
        dataset.read,
    )
    required_columns = ["id", "api_timestamp", "country", "sentiment_score", "keywords"]
    quarantine = Warehouse(spark, output_dir).table(QUARANTINE)
    messages = materialize(
        enriched.select(*quarantine.columns, *required_columns), "enriched-messages"
    )
    quarantine.upsert(rejected(messages))

    comments = time_range.of(latest_per_key(accepted(messages), ["id"], "msg_offset"))
    labelled_comments = match_distinct(comments, dataset.active_dictionary())
    counts = labelled_comments.groupBy("topic", "country").agg(
        comment_count(), *class_counts()
    )
    counts_with_iso = with_iso_code(counts, dataset.read("country_codes"))
    return counts_with_iso.select(
        "topic", "country", "iso_code", "comment_count", *CLASS_COUNTS, *class_shares()
    )


def coarse_sentiment_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate country sentiment by hour, day and week, with comment-weighted and unweighted mean scores."""
    return trends.build_coarse_rollups(
        Dataset(spark, data_dir).current_rollup(COUNTRY_SENTIMENT)
    )


def smoothed_score_series(
    spark: SparkSession, data_dir: str, *, days: int = 7
) -> DataFrame:
    """Build a gap-filled daily score series with a trailing average for each country and topic."""
    return trends.build_smoothed_series(
        Dataset(spark, data_dir).current_rollup(COUNTRY_SENTIMENT), days
    )


def sentiment_shift_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    baseline_days: int = 7,
    min_z_score: float = 3.0,
) -> DataFrame:
    """Flag days when a topic's share of negative comments in a country deviates from the prior ``baseline_days``."""
    rollup = Dataset(spark, data_dir).current_rollup(COUNTRY_SENTIMENT)
    return trends.detect_negative_share_shifts(rollup, baseline_days, min_z_score)
