"""Approximate aggregations using bounded-size sketches, which are built per task and then merged."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentlens.functions.clock import utc_date, week_start
from commentlens.functions.text import split_phrases
from commentlens.operators.feeds import known_author

# 2**14 registers: at most 16 KiB per sketch, with a standard error of 0.8%.
AUTHOR_SKETCH_BITS = 14
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def build_daily_author_sketches(comments: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of known authors per country and ``day``."""
    daily_groups = comments.groupBy("country", utc_date("api_timestamp").alias("day"))
    # Prefix names because HLL sketches ignore empty strings, which are valid author names here.
    return daily_groups.agg(
        F.hll_sketch_agg(
            F.concat(F.lit("@"), known_author()), AUTHOR_SKETCH_BITS
        ).alias("sketch")
    )


def estimate_distinct_authors(sketches: DataFrame) -> DataFrame:
    """Estimate distinct authors per country by day, week and month, using only the daily sketches."""
    periods = sketches.withColumns(
        {"week": F.trunc("day", "week"), "month": F.trunc("day", "month")}
    )
    merged = (
        periods.unpivot(
            ["country", "sketch"], ["day", "week", "month"], "grain", "period_start"
        )
        .groupBy("grain", "country", "period_start")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
    )
    # Self-union for determinism: an unmerged sketch's estimate depends on input order; a union's only on its registers.
    estimate = F.hll_sketch_estimate(F.hll_union("sketch", "sketch"))
    return merged.select(
        "grain", "country", "period_start", estimate.alias("author_estimate")
    )


def estimate_score_quantiles(
    comments: DataFrame, group_keys: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Compute each group's exact ``scored_count`` and approximate score percentiles, in columns such as ``p05``."""
    score = F.col("sentiment_score").cast("double")
    quantiles = F.percentile_approx(
        score, [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    quantile_columns = [
        quantiles[i].alias(f"p{percentile:02}")
        for i, percentile in enumerate(percentiles)
    ]
    return (
        comments.filter(score.isNotNull())
        .groupBy(*group_keys)
        .agg(F.count("*").alias("scored_count"), *quantile_columns)
    )


def estimate_weekly_frequent_phrases(
    comments: DataFrame, min_share: float
) -> DataFrame:
    """Return all phrases with at least ``min_share`` of a week's phrase occurrences, and none below half that share.

    A frequent-items sketch with m counters has an error below 3.5 / m of the total. Here that is less than
    ``0.25 * min_share``, so a threshold of ``0.75 * min_share`` satisfies both guarantees.
    """
    threshold = 0.75 * min_share
    occurrences = comments.select(
        utc_date(week_start("api_timestamp")).alias("week_start"),
        F.explode(split_phrases("keywords")).alias("phrase"),
    )
    k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(16 / min_share)
    top_phrases = F.expr(f"approx_top_k(phrase, {k}, {max_items_tracked})")
    weekly = occurrences.groupBy("week_start").agg(
        top_phrases.alias("top"), F.count("*").alias("total_occurrences")
    )
    estimates = weekly.select(
        "week_start",
        F.inline("top").alias("phrase", "count_estimate"),
        "total_occurrences",
    )
    return estimates.filter(
        F.col("count_estimate") >= threshold * F.col("total_occurrences")
    )
