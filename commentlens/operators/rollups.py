"""Aggregations for the four rollup tables.

Rollups are built from additive measures, which apply to both a single comment and a group of comments. The
same definitions therefore work for streaming and batch, on raw or pre-aggregated input, and averages are
exact at every grain.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commentlens.functions.measures import (
    CLASS_COUNTS,
    CLASS_TOTALS,
    CLASSES,
    added,
    sentiment_class,
    sum_columns,
)
from commentlens.operators.enrich import with_iso_code
from commentlens.sources.catalog import (
    COUNTRY_SENTIMENT,
    COUNTRY_SUMMARY,
    KEYWORD_SUMMARY,
    TOPIC_SUMMARY,
)
from commentlens.sources.table import TableSpec

UNKNOWN_KEYWORD = "unknown"
SENTIMENT_MEASURE_COLUMNS = (*CLASS_COUNTS, "score_sum")

# For each rollup, the columns that sum to a row's comment count.
COUNT_COLUMNS = {
    COUNTRY_SENTIMENT: CLASS_COUNTS,
    COUNTRY_SUMMARY: CLASS_TOTALS,
    TOPIC_SUMMARY: ("comment_count",),
    KEYWORD_SUMMARY: ("comment_count",),
}


def with_sentiment_counts(comments: DataFrame) -> DataFrame:
    """Add a 0/1 count column for each of the three sentiment classes, and the score as ``score_sum``."""
    counts = {
        column: sentiment_class().eqNullSafe(label).cast("long")
        for label, column in zip(CLASSES, CLASS_COUNTS)
    }
    return comments.withColumns(
        counts | {"score_sum": F.col("sentiment_score").cast("double")}
    )


def with_keyword_counts(labelled_comments: DataFrame) -> DataFrame:
    """Add a ``comment_count`` of 1 and fill null ``matched_keyword`` values with ``unknown``."""
    return labelled_comments.withColumn("comment_count", F.lit(1)).fillna(
        {"matched_keyword": UNKNOWN_KEYWORD}
    )


def sentiment_agg_exprs() -> list[Column]:
    """Return expressions that aggregate additive measures into the three class counts and the mean score."""
    return [
        *sum_columns(*CLASS_COUNTS),
        F.try_divide(F.sum("score_sum"), F.sum(added())).alias("sentiment_score_avg"),
    ]


def build_base_aggregates(labelled_comments: DataFrame, *extra_keys: str) -> DataFrame:
    """Pre-aggregate measures by topic, country, keyword and time, in a single pass shared by all rollups."""
    measures = with_sentiment_counts(with_keyword_counts(labelled_comments))
    return measures.groupBy(*KEYWORD_SUMMARY.key, *extra_keys).agg(
        *sum_columns("comment_count", *SENTIMENT_MEASURE_COLUMNS)
    )


def country_sentiment(measures: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute sentiment class counts and the mean score per country, topic and time."""
    return measures.groupBy(*COUNTRY_SENTIMENT.key, *extra_keys).agg(
        *sentiment_agg_exprs()
    )


def build_country_summary(
    measures: DataFrame, country_codes: DataFrame, *extra_keys: str
) -> DataFrame:
    """Aggregate country sentiment and add ISO codes. Each country has one code, so the grain is unchanged."""
    return to_country_summary(
        country_sentiment(measures, *extra_keys), country_codes, *extra_keys
    )


def to_country_summary(
    sentiment: DataFrame, country_codes: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Convert country sentiment rows to the country summary schema, retaining ``passthrough_columns``."""
    totals = [
        F.col(count).cast("long").alias(total)
        for count, total in zip(CLASS_COUNTS, CLASS_TOTALS)
    ]
    sentiment_with_iso = with_iso_code(sentiment, country_codes)
    return sentiment_with_iso.select(
        *COUNTRY_SUMMARY.key,
        "iso_code",
        *totals,
        "sentiment_score_avg",
        *passthrough_columns
    )


def build_topic_summary(measures: DataFrame, *extra_keys: str) -> DataFrame:
    """Count comments per topic, matched keyword and time."""
    return measures.groupBy(*TOPIC_SUMMARY.key, *extra_keys).agg(
        *sum_columns("comment_count")
    )


def build_keyword_summary(measures: DataFrame, *extra_keys: str) -> DataFrame:
    """Count comments per topic, country, matched keyword and time."""
    return measures.groupBy(*KEYWORD_SUMMARY.key, *extra_keys).agg(
        *sum_columns("comment_count")
    )


def build_all_rollups(
    measures: DataFrame, country_codes: DataFrame, *extra_keys: str
) -> dict[TableSpec, DataFrame]:
    """Build a DataFrame for each rollup table, additionally grouped by ``extra_keys``."""
    return {
        COUNTRY_SENTIMENT: country_sentiment(measures, *extra_keys),
        COUNTRY_SUMMARY: build_country_summary(measures, country_codes, *extra_keys),
        TOPIC_SUMMARY: build_topic_summary(measures, *extra_keys),
        KEYWORD_SUMMARY: build_keyword_summary(measures, *extra_keys),
    }


def comment_count_expr(rollup: TableSpec) -> Column:
    """Return an expression for the number of comments aggregated into a row of the rollup."""
    return added(COUNT_COLUMNS[rollup])
