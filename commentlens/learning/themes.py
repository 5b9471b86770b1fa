"""Unsupervised theme discovery: cluster phrase vectors, then assign comments to themes by their phrases."""

import json
import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentlens.learning.vectors import dot
from commentlens.operators.frames import cached
from commentlens.operators.joins import join_skewed
from commentlens.scratch import materialize

K_MEANS_STEPS = 10
PHRASES_PER_TASK = 10_000
MIN_TASKS = 8
INFERRED_AFFINITY = 1e-6


def cluster_phrases(vectors_df: DataFrame, theme_count: int, seed: int) -> DataFrame:
    """Cluster the non-zero vectors with k-means, returning each ``phrase``, its ``theme`` and affinity (``pull``)."""
    weighted_df = vectors_df.withColumn(
        "weight", F.col("comment_count") * dot("vector", "vector")
    ).filter("weight > 0")
    num_partitions = math.ceil(weighted_df.count() / PHRASES_PER_TASK)
    if not num_partitions:
        return weighted_df.select(
            "phrase", "comment_count", F.lit(0).alias("theme"), F.lit(0.0).alias("pull")
        )

    # K-means samples initial centroids by row position, so fix the partitioning and sort order for reproducibility.
    sorted_df = weighted_df.repartition(
        max(num_partitions, MIN_TASKS), "phrase"
    ).sortWithinPartitions("phrase")
    k_means = KMeans(
        k=theme_count,
        seed=seed,
        distanceMeasure="cosine",
        weightCol="weight",
        maxIter=K_MEANS_STEPS,
    )
    with cached(
        sorted_df.withColumn("features", array_to_vector(F.col("vector")))
    ) as features_df:
        model = k_means.fit(features_df).setPredictionCol("theme")
        centroids_json = json.dumps(
            [centroid.tolist() for centroid in model.clusterCenters()]
        )
        affinity = dot(
            "vector",
            F.get(F.from_json(F.lit(centroids_json), "array<array<double>>"), "theme"),
        ).alias("pull")
        return materialize(
            model.transform(features_df).select(
                "phrase", "comment_count", "theme", affinity
            ),
            "themes",
        )


def with_rare_phrases(comments_df: DataFrame, themes_df: DataFrame) -> DataFrame:
    """Add unclustered phrases to the themes, giving each the most common theme of the comments that contain it.

    These phrases get a very low affinity, so they only determine the theme of comments with no clustered phrase.
    """
    mentions_df = _assign_dominant_themes(comments_df, themes_df).select(
        F.explode("phrases").alias("phrase"), "theme"
    )
    votes_df = (
        mentions_df.groupBy("phrase", "theme")
        .count()
        .join(themes_df, "phrase", "left_anti")
    )
    ranking_key = F.when(F.isnotnull("theme"), F.struct("count", "theme"))
    rare_df = votes_df.groupBy("phrase").agg(
        F.sum("count").alias("comment_count"), F.max(ranking_key).alias("best")
    )
    affinity = (INFERRED_AFFINITY * F.col("best.count")).alias("pull")
    return themes_df.unionByName(
        rare_df.filter(F.isnotnull("best")).select(
            "phrase", "comment_count", "best.theme", affinity
        )
    )


def comment_themes(comments_df: DataFrame, themes_df: DataFrame) -> DataFrame:
    """Add the ``theme`` with the highest total affinity over each comment's ``phrases``; null only if it has none.

    If none of a comment's phrases has a theme, fall back to the theme with the most mentions.
    """
    largest_theme = (
        themes_df.groupBy("theme")
        .agg(F.sum("comment_count").alias("size"))
        .orderBy(F.desc("size"), "theme")
        .first()
    )
    fallback = F.when(
        F.size("phrases") > 0, largest_theme.theme if largest_theme else 0
    )
    return _assign_dominant_themes(comments_df, themes_df).withColumn(
        "theme", F.coalesce("theme", fallback)
    )


def _assign_dominant_themes(comments_df: DataFrame, themes_df: DataFrame) -> DataFrame:
    theme_ids = sorted(
        row.theme for row in themes_df.select("theme").distinct().collect()
    ) or [0]
    partitioned_df = comments_df.repartition("id")
    mentions_df = join_skewed(
        partitioned_df.select("id", F.explode("phrases").alias("phrase")),
        themes_df,
        "phrase",
        "comment_count",
    )
    affinities = F.array(
        *(
            F.expr(f"sum(pull) FILTER (WHERE theme = {theme_id})")
            for theme_id in theme_ids
        )
    )
    dominant_theme = F.element_at(
        F.lit(theme_ids),
        F.array_position(affinities, F.array_max(affinities)).cast("int"),
    )
    return partitioned_df.join(
        mentions_df.groupBy("id").agg(dominant_theme.alias("theme")), "id", "left"
    )
