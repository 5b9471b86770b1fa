"""Sentiment classes and the report metrics derived from them."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Minimum absolute score for the positive and negative classes; anything smaller is neutral.
CLASS_THRESHOLD = 0.05
CLASSES = ("positive", "negative", "neutral")
CLASS_COUNTS = ("positive_count", "negative_count", "neutral_count")
CLASS_TOTALS = ("total_positive", "total_negative", "total_neutral")
CLASS_SHARES = ("popularity", "disliked", "neutral")


def sentiment_class(score_column: str = "sentiment_score") -> Column:
    """Return the sentiment class of a score, or null if the score is null."""
    score = F.col(score_column)
    return (
        F.when(score >= CLASS_THRESHOLD, "positive")
        .when(score <= -CLASS_THRESHOLD, "negative")
        .when(score.isNotNull(), "neutral")
    )


def class_counts() -> list[Column]:
    """Return aggregates that count the rows in each ``sentiment_score`` class."""
    return [
        F.count_if(sentiment_class() == label).alias(column)
        for label, column in zip(CLASSES, CLASS_COUNTS)
    ]


def comment_count() -> Column:
    """Return an aggregate that counts all rows, including those with a null score."""
    return F.count("*").alias("comment_count")


def mean_score() -> Column:
    """Return an aggregate that averages the non-null scores."""
    return F.avg("sentiment_score").alias("sentiment_score_avg")


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the original name."""
    return [F.sum(column).alias(column) for column in columns]


def added(columns: Sequence[str] = CLASS_COUNTS) -> Column:
    """Sum the count columns row-wise as longs. By default, this gives the number of scored comments."""
    return sum(
        (F.col(column).cast("long") for column in columns[1:]),
        F.col(columns[0]).cast("long"),
    )


def class_shares() -> list[Column]:
    """Return each class count as a percentage of the row's total, or null if the total is 0."""
    return [
        F.try_divide(F.col(count) * 100.0, added()).alias(share)
        for count, share in zip(CLASS_COUNTS, CLASS_SHARES)
    ]
