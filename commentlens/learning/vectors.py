"""Phrase embeddings from co-occurrence, using iterated random projection (based on Chen et al., 2019).

Each phrase is initialised with a sign vector derived from its hash. Each iteration replaces it with the centred
mean vector of the phrases that occur in the same comments, so phrases with similar contexts end up with similar
vectors. Phrase pairs are never materialized.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commentlens.functions.measures import comment_count
from commentlens.learning.term_values import TermValues, term_values
from commentlens.operators.frames import union_all
from commentlens.operators.ranking import top_n_per_group

DIMENSIONS = tuple(f"dimension_{number}" for number in range(32))
# One pass leaves the vectors noisy; a third starts to oversmooth related topics.
PASSES = 2
# Shrink each phrase's mean as if it also occurred, with a neutral context, in this fraction of all comments.
# With a fixed prior, phrases from any heavily duplicated comment would look like a theme in a large dataset.
PRIOR_SHARE = 0.001
MIN_PRIOR = 30
SEEDS_PER_BLOCK = 1_000


def phrase_vectors(comments: DataFrame, min_comments: int) -> DataFrame:
    """Compute ``vector`` and ``comment_count`` per frequent ``phrase`` from materialized ``id``, ``phrases`` rows."""
    weighted = comments.selectExpr(
        "id", "phrases AS terms", "1 / greatest(size(phrases) - 1, 1) AS weight"
    )
    frequent_terms = (
        weighted.select("weight", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(comment_count(), F.sum("weight").alias("own_weight"))
        .filter(F.col("comment_count") >= min_comments)
    )
    prior = max(round(PRIOR_SHARE * comments.count()), MIN_PRIOR)
    # Frequent phrases carry little information about their context, so their sign vectors are downweighted.
    sign_exprs = [
        f"(2 * getbit(xxhash64(term), {bit}) - 1) / sqrt(comment_count + {prior}) AS {name}"
        for bit, name in enumerate(DIMENSIONS)
    ]
    with term_values(weighted, frequent_terms.selectExpr("*", *sign_exprs)) as phrases:
        [total_mentions] = phrases.totals(phrases["comment_count"])
        for _ in range(PASSES if total_mentions else 0):
            _centre_vectors(phrases, total_mentions)
            _smooth_vectors(phrases, prior)
        vectors = phrases.to_frame()
    return vectors.select(
        F.col("term").alias("phrase"),
        "comment_count",
        F.array(*DIMENSIONS).alias("vector"),
    )


def nearest_phrases(vectors: DataFrame, seeds: DataFrame, limit: int) -> DataFrame:
    """For each ``topic`` in one dictionary, find the nearest neighbours of its ``phrase`` by cosine similarity.

    Seeds are counted and hash-partitioned into blocks of bounded size. Each block is compared with every phrase
    during the scan, and each task keeps only its top matches.
    """
    seed_vectors = seeds.join(vectors, "phrase")
    num_blocks = seeds.count() // SEEDS_PER_BLOCK + 1
    blocks = (
        seed_vectors.filter(F.pmod(F.hash("topic"), F.lit(num_blocks)) == i)
        for i in range(num_blocks)
    )
    targets = (
        block.agg(F.collect_list(F.struct("topic", "phrase", "vector"))).scalar()
        for block in blocks
    )
    scans = union_all(vectors.withColumn("targets", block) for block in targets)
    pairs = scans.withColumn("target", F.explode("targets"))
    scored = pairs.filter(F.col("phrase") != F.col("target.phrase")).select(
        "target.topic",
        F.col("phrase").alias("keyword"),
        cosine("vector", "target.vector").alias("similarity"),
    )
    top_matches = top_n_per_group(
        scored, ["topic"], [F.desc("similarity"), "keyword"], limit, "keyword_rank"
    )
    return top_matches.select("topic", "keyword_rank", "keyword", "similarity")


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two vectors."""
    return F.aggregate(
        F.zip_with(left, right, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x
    )


def cosine(left: Column | str, right: Column | str) -> Column:
    """Return the cosine similarity of two vectors, in [-1, 1], or 0 if either has zero norm."""
    ratio = F.coalesce(
        F.try_divide(dot(left, right), F.sqrt(dot(left, left) * dot(right, right))),
        F.lit(0.0),
    )
    return F.greatest(F.least(ratio, F.lit(1.0)), F.lit(-1.0))


def _centre_vectors(phrases: TermValues, total_mentions: float) -> None:
    totals = phrases.totals(
        *(phrases[name] * phrases["comment_count"] for name in DIMENSIONS)
    )
    phrases.update(
        {
            name: phrases[name] - total / total_mentions
            for name, total in zip(DIMENSIONS, totals)
        }
    )


def _smooth_vectors(phrases: TermValues, prior: int) -> None:
    """Average co-occurring vectors with shrinkage, subtracting the self-contribution included in the product."""
    self_weight = phrases["own_weight"]
    shrinkage = phrases["comment_count"] + prior
    context_sums = zip(DIMENSIONS, phrases.multiply(DIMENSIONS))
    phrases.update(
        {
            name: (total - phrases[name] * self_weight) / shrinkage
            for name, total in context_sums
        }
    )
