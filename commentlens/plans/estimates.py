"""Approximate aggregations computed from bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession

from commentlens.operators import sketches
from commentlens.operators.matching import match_distinct
from commentlens.sources.dataset import Dataset
from commentlens.sources.warehouse import Warehouse

PERCENTILES = (5, 25, 50, 75, 95)


def approx_distinct_authors(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct authors per country by day, week and month.

    The ``author_sketches`` report stores one sketch per country and day, which can be merged over any other period.
    """
    daily_sketches = sketches.build_daily_author_sketches(
        Dataset(spark, data_dir).comment_writes()
    )
    return sketches.estimate_distinct_authors(
        Warehouse(spark, output_dir).publish("author_sketches", daily_sketches)
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sentiment score quantiles per topic and country to show the spread that the mean does not capture."""
    dataset = Dataset(spark, data_dir)
    matched = match_distinct(dataset.current_comments(), dataset.active_dictionary())
    return sketches.estimate_score_quantiles(matched, ["topic", "country"], PERCENTILES)


def approx_frequent_phrases(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.002
) -> DataFrame:
    """Estimate each week's most frequent key phrases in fixed memory, regardless of vocabulary size."""
    dataset = Dataset(spark, data_dir)
    return sketches.estimate_weekly_frequent_phrases(
        dataset.spread(dataset.comment_writes(), "stored_comments"), min_share
    )
