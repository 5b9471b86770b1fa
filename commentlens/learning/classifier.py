"""Naive Bayes text classifier. The model is a count table, so it trains in one pass and scales to any vocabulary."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commentlens.functions.text import words
from commentlens.operators.joins import join_skewed

# Added to every text, so its counts are the class sizes used as priors.
BIAS_TERM = ""
# Log scores are summed as fixed-point integers at this scale, so results don't depend on summation order.
RESOLUTION = 1e9
# Matches an English negation and the next one or two words. The "t" covers contractions like "isn't".
NEGATED_WORDS = r"(?i)\b(cannot|never|no|nor|not|t|without)\s+(\p{L}+)(?:\s+(\p{L}+))?"


def tokenize_with_negation(text: Column | str) -> Column:
    """Tokenize the text, prefixing negated words with ``not_`` so that "not good" doesn't count as "good"."""
    return words(F.regexp_replace(text, NEGATED_WORDS, "$1 not_$2 not_$3"))


def train(examples_df: DataFrame) -> DataFrame:
    """Train a model to predict ``label`` from ``terms``. Return per-label example ``counts`` for each ``term``."""
    counts_df = _explode_terms(examples_df).groupBy("term", "label").count()
    counts_by_label = F.map_from_entries(F.collect_list(F.struct("label", "count")))
    return counts_df.groupBy("term").agg(
        counts_by_label.alias("counts"), F.sum("count").alias("examples")
    )


def predict(model_df: DataFrame, df: DataFrame) -> DataFrame:
    """Classify each row by its ``terms``, returning ``id``, ``label``, ``predicted`` and ``confidence``.

    The model must be materialized. If it is empty, ``predicted`` and ``confidence`` are null.
    """
    totals_by_label = dict(
        model_df.select(F.explode("counts")).groupBy("key").sum().collect()
    )
    if not totals_by_label:
        return df.selectExpr(
            "id",
            "label",
            "CAST(NULL AS string) AS predicted",
            "CAST(NULL AS double) AS confidence",
        )
    labels = sorted(totals_by_label)
    vocabulary_size = model_df.count()

    def compute_log_score(label: str) -> Column:
        count = F.coalesce(F.col("counts")[label], F.lit(0))
        smoothed = (count + 1) / (totals_by_label[label] + vocabulary_size)
        return (
            F.log(F.when(F.col("term") == BIAS_TERM, count).otherwise(smoothed))
            * RESOLUTION
        ).cast("long")

    log_scores = {
        f"evidence_{index}": compute_log_score(label)
        for index, label in enumerate(labels)
    }
    weights_df = model_df.withColumns(log_scores).select(
        "term", "examples", *log_scores
    )
    scored_terms_df = join_skewed(
        _explode_terms(df), weights_df, "term", frequency="examples"
    )
    totals_df = scored_terms_df.groupBy("id", "label").agg(
        F.array(*map(F.sum, log_scores)).alias("totals")
    )
    max_score = F.array_max("totals")
    predicted = F.element_at(
        F.lit(labels), F.array_position("totals", max_score).cast("int")
    )
    normaliser = F.aggregate(
        "totals",
        F.lit(0.0),
        lambda acc, score: acc + F.exp((score - max_score) / RESOLUTION),
    )
    return totals_df.select(
        "id",
        "label",
        predicted.alias("predicted"),
        (1 / normaliser).alias("confidence"),
    )


def _explode_terms(df: DataFrame) -> DataFrame:
    distinct_terms = F.array_union("terms", F.array(F.lit(BIAS_TERM)))
    return df.select("id", "label", F.explode(distinct_terms).alias("term"))
