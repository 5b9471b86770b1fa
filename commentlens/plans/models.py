"""Jobs that train models on the stored comments."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlens.functions.clock import timestamp_literal
from commentlens.functions.measures import CLASSES, sentiment_class
from commentlens.functions.text import folded, words
from commentlens.learning import classifier
from commentlens.learning.ridge import fit_term_weights
from commentlens.learning.themes import (
    comment_themes,
    cluster_phrases,
    with_rare_phrases,
)
from commentlens.learning.vectors import nearest_phrases, phrase_vectors
from commentlens.operators.matching import sole_topic, with_hits
from commentlens.operators.phrase_stats import with_distinct_phrases
from commentlens.operators.ranking import top_n_per_group
from commentlens.scratch import materialize
from commentlens.sources.dataset import Dataset
from commentlens.sources.topic_files import write_dictionary
from commentlens.sources.warehouse import Warehouse

HOLD_OUT_FROM = datetime(2024, 11, 25, tzinfo=UTC)
MIN_PHRASE_COMMENTS = 5


def learned_sentiment_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    hold_out_from: datetime = HOLD_OUT_FROM,
    output_dir: str | None = None,
) -> DataFrame:
    """Train a text classifier on older scored comments and predict sentiment classes for the newer holdout set.

    The model is saved as ``sentiment_model`` and its accuracy is reported in ``sentiment_accuracy``.
    """
    comments = Dataset(spark, data_dir).current_comments()
    examples = comments.withColumns(
        {"label": sentiment_class(), "terms": classifier.tokenize_with_negation("body")}
    )
    predictions = _train_and_predict(
        examples, hold_out_from, Warehouse(spark, output_dir), "sentiment"
    )
    # With no training data, fall back to neutral and treat the three classes as equally likely.
    filled_predictions = predictions.fillna(
        {"predicted": "neutral", "confidence": 1 / len(CLASSES)}
    )
    return filled_predictions.withColumnsRenamed(
        {"label": "stored_class", "predicted": "predicted_class"}
    )


def learned_topic_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    hold_out_from: datetime = HOLD_OUT_FROM,
    output_dir: str | None = None,
) -> DataFrame:
    """Train a classifier on older dictionary-labelled comments and predict topics for the newer holdout set.

    Features come only from phrases that match no keyword, so the model also works on unmatched comments. It is
    saved as ``topic_model`` and its accuracy is reported in ``topic_accuracy``.
    """
    dataset = Dataset(spark, data_dir)
    matched = with_hits(dataset.current_comments(), dataset.active_dictionary())
    unmatched_text = F.array_join(F.array_except("phrases", "hits.keyword"), ",")
    examples = matched.withColumns(
        {"label": sole_topic(), "terms": words(unmatched_text)}
    )
    predictions = _train_and_predict(
        examples, hold_out_from, Warehouse(spark, output_dir), "topic"
    )
    return predictions.withColumnsRenamed(
        {"label": "dictionary_topic", "predicted": "predicted_topic"}
    )


def learned_lexicon(
    spark: SparkSession,
    data_dir: str,
    *,
    min_comments: int = 10,
    penalty: float = 10.0,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit weights for frequent words by ridge regression on the stored scores, to validate and extend the lexicon.

    The ``learned_weights`` report compares them with the lexicon weights, which are not used in training.
    """
    dataset = Dataset(spark, data_dir)
    scored = dataset.current_comments().filter(F.col("sentiment_score").isNotNull())
    examples = scored.select(
        "id",
        F.array_distinct(words("body")).alias("terms"),
        F.col("sentiment_score").cast("double").alias("score"),
    )
    term_weights = fit_term_weights(
        materialize(examples, "examples"), min_comments, penalty
    )
    weights = term_weights.withColumnRenamed("term", "word")
    lexicon = (
        dataset.read("lexicon")
        .filter(F.col("kind") == "valence")
        .withColumnRenamed("weight", "lexicon_weight")
    )
    report = weights.join(lexicon, "word", "left").select(
        "word", "comment_count", "lexicon_weight", "learned_weight"
    )
    return Warehouse(spark, output_dir).publish("learned_weights", report)


def learned_related_keywords(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = 20,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish embeddings as ``phrase_vectors`` and suggest each topic name's nearest neighbours as keywords."""
    dataset = Dataset(spark, data_dir)
    comments = materialize(
        with_distinct_phrases(dataset.current_comments()).select("id", "phrases"),
        "phrases",
    )
    vectors = Warehouse(spark, output_dir).publish(
        "phrase_vectors", phrase_vectors(comments, MIN_PHRASE_COMMENTS)
    )
    topics = dataset.active_dictionary().select(
        F.explode("topics.topic").alias("topic")
    )
    return nearest_phrases(vectors, topics.withColumn("phrase", folded("topic")), limit)


def learned_topic_model(
    spark: SparkSession,
    data_dir: str,
    *,
    theme_count: int = 20,
    phrases_per_theme: int = 20,
    seed: int = 0,
    output_dir: str | None = None,
) -> DataFrame:
    """Group comments into themes by unsupervised clustering, and write a draft dictionary to ``themes.json``.

    Frequent phrases are clustered by their embeddings; rare ones are assigned a theme from co-occurring phrases.
    The ``theme_purity`` report measures cluster purity against the topics of the active dictionary.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    matched = with_hits(dataset.current_comments(), dataset.active_dictionary())
    examples = matched.select(
        "id",
        F.array_distinct("phrases").alias("phrases"),
        sole_topic().alias("dictionary_topic"),
    )
    comments = materialize(examples, "phrases")
    themes = cluster_phrases(
        materialize(phrase_vectors(comments, MIN_PHRASE_COMMENTS), "vectors"),
        theme_count,
        seed,
    )

    order_by = [(F.col("pull") * F.sqrt("comment_count")).desc(), "phrase"]
    top_phrases = top_n_per_group(
        themes, ["theme"], order_by, phrases_per_theme, "keyword_rank"
    )
    dictionary_cols = {
        "topic": F.format_string("Theme %02d", "theme"),
        "keyword": F.col("phrase"),
    }
    write_dictionary(
        top_phrases.withColumns(dictionary_cols), warehouse.path("themes.json")
    )

    all_themes = materialize(with_rare_phrases(comments, themes), "all-themes")
    assignments = comment_themes(comments, all_themes).select(
        "id", "theme", "dictionary_topic"
    )
    published = warehouse.publish("comment_themes", assignments)
    topic_counts = (
        published.filter(F.col("dictionary_topic").isNotNull())
        .groupBy("theme", "dictionary_topic")
        .count()
    )
    theme_stats = topic_counts.groupBy("theme").agg(
        F.max("count").alias("commonest"), F.sum("count").alias("labelled")
    )
    warehouse.publish(
        "theme_purity",
        theme_stats.agg((F.sum("commonest") / F.sum("labelled")).alias("purity")),
    )
    return published


def _train_and_predict(
    comments: DataFrame, hold_out_from: datetime, warehouse: Warehouse, name: str
) -> DataFrame:
    """Train on labelled comments before ``hold_out_from``, save the model, and run the saved copy on the rest."""
    comments = materialize(
        comments.select("id", "api_timestamp", "label", "terms"), "examples"
    )
    is_held_out = F.col("api_timestamp") >= timestamp_literal(hold_out_from)
    training_set = comments.filter(~is_held_out & F.col("label").isNotNull())
    model = warehouse.publish(f"{name}_model", classifier.train(training_set))
    predictions = warehouse.publish(
        f"{name}_predictions", classifier.predict(model, comments.filter(is_held_out))
    )
    is_correct = (F.col("predicted") == F.col("label")).cast("double")
    accuracy = predictions.agg(
        F.count("label").alias("labelled_count"), F.avg(is_correct).alias("accuracy")
    )
    warehouse.publish(f"{name}_accuracy", accuracy)
    return predictions
