"""Tests for the learned models, evaluated against a holdout set, the topic dictionary, or an exact solution."""

import json
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark import RDD
from pyspark.sql import functions as F

from commentlens.learning import term_values
from commentlens.learning.vectors import phrase_vectors
from commentlens.operators import joins
from commentlens.operators.dictionaries import listed_keywords
from commentlens.operators.phrase_stats import with_distinct_phrases
from commentlens.plans import models, models_sql
from commentlens.scratch import materialize
from commentlens.sources.dataset import Dataset
from commentlens.sources.warehouse import Warehouse
from tests.support.compare import assert_same_rows, run_sql
from tests.support.tables import at, stored

HOLDOUT_START = at(days=20)


@pytest.fixture
def product_bytes(monkeypatch) -> list[int]:
    """Record the size in bytes of each dense result aggregated by `RDD.treeReduce`."""
    sizes, tree_reduce = [], RDD.treeReduce

    def tree_reduce_spy(*args):
        result = tree_reduce(*args)
        sizes.append(result.nbytes)
        return result

    monkeypatch.setattr(RDD, "treeReduce", tree_reduce_spy)
    return sizes


@pytest.mark.parametrize(
    ("job", "name", "sql"),
    [
        (models.learned_sentiment_classifier, "sentiment", models_sql.SENTIMENT_LABELS),
        (models.learned_topic_classifier, "topic", models_sql.TOPIC_LABELS),
    ],
    ids=["sentiment", "topic"],
)
def test_classifiers_beat_majority_class_baseline_on_holdout(
    spark, large, output_dir, job, name, sql
):
    rows = job(spark, large, output_dir=output_dir).collect()
    labels = run_sql(large, sql)
    assert_same_rows(
        [row[:2] for row in rows],
        [(comment, label) for comment, label, held_out in labels if held_out],
    )
    labelled = [(label, predicted) for _, label, predicted, _ in rows if label]
    accuracy = sum(label == predicted for label, predicted in labelled) / len(labelled)

    # Topics drift over time, so the training and holdout sets may have different majority classes.
    train = Counter(label for _, label, held_out in labels if label and not held_out)
    holdout = Counter(label for label, _ in labelled)
    assert accuracy > holdout[max(train, key=train.get)] / len(labelled) + 0.3
    assert accuracy > max(holdout.values()) / len(labelled) + 0.2
    assert Warehouse(spark, output_dir).report(f"{name}_accuracy").first() == (
        len(labelled),
        pytest.approx(accuracy),
    )
    assert all(0 < row.confidence <= 1 for row in rows)


def test_holdout_comments_do_not_leak_into_training(spark, tables, monkeypatch):
    examples = [("good", 0.8), ("bad", -0.8), ("not good", -0.5), ("bus", 0.0)] * 5
    tables.add(
        "stored_comments",
        [stored(i, body, score) for i, (body, score) in enumerate(examples)],
    )
    bodies = ["So GOOD!", "It's not good", "So GOOD!", None, "unheard of"]
    holdout = [
        stored(100 + i, body, None, api_timestamp=HOLDOUT_START)
        for i, body in enumerate(bodies)
    ]
    tables.add("stored_comments", holdout)
    rows = sorted(models.learned_sentiment_classifier(spark, tables.path).collect())
    assert [row.predicted_class for row in rows] == [
        "positive",
        "negative",
        "positive",
        "negative",
        "negative",
    ]
    assert rows[0].confidence == rows[2].confidence and rows[
        3
    ].confidence == pytest.approx(0.5)

    tables.add(
        "stored_comments",
        [stored(200 + i, "good", -1.0, api_timestamp=HOLDOUT_START) for i in range(50)],
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    assert (
        sorted(models.learned_sentiment_classifier(spark, tables.path).collect())[:5]
        == rows
    )


def test_topic_classifier_excludes_dictionary_keywords_from_features(
    spark, tables, output_dir
):
    tables.add_dictionary()
    examples = ["Bus,late", "derby,goal", "bus,derby,rain"] * 3
    tables.add(
        "stored_comments", [stored(i, keywords) for i, keywords in enumerate(examples)]
    )
    tables.add(
        "stored_comments", [stored(100, "bus,goal", api_timestamp=HOLDOUT_START)]
    )
    [row] = models.learned_topic_classifier(
        spark, tables.path, output_dir=output_dir
    ).collect()
    assert (row.dictionary_topic, row.predicted_topic) == ("Transit", "Football")
    assert {
        row.term for row in Warehouse(spark, output_dir).report("topic_model").collect()
    } == {"", "late", "goal"}


@pytest.mark.parametrize("broadcast", [True, False])
def test_learned_weights_minimize_ridge_loss(spark, tables, monkeypatch, broadcast):
    if not broadcast:
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    rng = np.random.default_rng(2)
    words = np.array(["good", "very", *(f"w{i}" for i in range(60))])
    has_word = rng.random((900, len(words))) < 0.7 / np.arange(1, len(words) + 1)
    has_word[:300] = rng.random(len(words)) < 0.3
    scores = np.tanh(
        has_word @ rng.normal(0, 0.4, len(words)) + rng.normal(0, 0.1, 900)
    ).astype(np.float32)
    bodies = [" ".join(words[mask]).title() or None for mask in has_word]
    tables.add(
        "stored_comments",
        [stored(i, *example) for i, example in enumerate(zip(bodies, scores))],
    )

    rows = {
        row.word: row for row in models.learned_lexicon(spark, tables.path).collect()
    }
    is_common = has_word.sum(axis=0) >= 10
    features = has_word[:, is_common].astype(float)
    assert {word: row.comment_count for word, row in rows.items()} == dict(
        zip(words[is_common], features.sum(axis=0))
    )
    assert (rows["good"].lexicon_weight, rows["very"].lexicon_weight) == (2.0, None)

    def loss(weights: np.ndarray) -> float:
        return ((scores - features @ weights) ** 2).sum() + 10 * weights @ weights

    optimal_weights = np.linalg.solve(
        features.T @ features + 10 * np.eye(is_common.sum()), features.T @ scores
    )
    assert loss(
        np.array([rows[word].learned_weight for word in words[is_common]])
    ) <= 1.002 * loss(optimal_weights)


def test_phrase_vectors_match_with_and_without_broadcast(spark, monkeypatch):
    rng = random.Random(4)
    vocabulary = [f"p{i}" for i in range(40)]
    rows = [(f"c{i}", rng.sample(vocabulary, rng.randrange(6))) for i in range(120)]
    comments = materialize(
        spark.createDataFrame(rows, "id string, phrases array<string>"), "phrases"
    )
    broadcast_vectors = sorted(phrase_vectors(comments, 5).collect())
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 7_000)
    join_vectors = sorted(phrase_vectors(comments, 5).collect())
    assert join_vectors == [
        (phrase, count, pytest.approx(vector))
        for phrase, count, vector in broadcast_vectors
    ]


def test_sample_data_phrase_vectors_match_with_and_without_broadcast(
    spark, medium, monkeypatch
):
    phrases_df = with_distinct_phrases(Dataset(spark, medium).current_comments())
    comments = materialize(phrases_df.select("id", "phrases"), "phrases")
    expected = {
        row.phrase: pytest.approx(row.vector, abs=1e-9)
        for row in phrase_vectors(comments, 2).collect()
    }
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 50_000)
    assert len(expected) > 500
    assert {
        row.phrase: row.vector for row in phrase_vectors(comments, 2).collect()
    } == expected


def test_large_vocabulary_vectors_are_computed_in_column_blocks(
    spark, monkeypatch, product_bytes
):
    phrases_expr = (
        "transform(array(0, 1, 7), step -> string((id + step) % 40000)) AS phrases"
    )
    comments = materialize(
        spark.range(40_000, numPartitions=2).selectExpr("id", phrases_expr), "phrases"
    )
    multi_pass_vectors = sorted(phrase_vectors(comments, 3).collect())
    assert len(multi_pass_vectors) == 40_000 and max(product_bytes) <= 8 * 2**20
    monkeypatch.setattr(term_values, "NUMBERS_PER_PASS", 2**30)
    assert sorted(phrase_vectors(comments, 3).collect()) == multi_pass_vectors


def test_topic_nearest_neighbours_overlap_dictionary_keywords(spark, large, output_dir):
    rows = sorted(
        models.learned_related_keywords(spark, large, output_dir=output_dir).collect()
    )
    topic_keywords = set(
        listed_keywords(Dataset(spark, large).active_dictionary()).collect()
    )
    assert (
        sum((row.topic, row.keyword) in topic_keywords for row in rows)
        > 0.4 * len(rows)
        > 0
    )

    vectors = Warehouse(spark, output_dir).report("phrase_vectors").collect()
    normalized = {
        row.phrase: np.array(row.vector) / (np.linalg.norm(row.vector) or 1)
        for row in vectors
    }
    seed = normalized.pop(rows[0].topic.lower())
    nearest = sorted(normalized, key=lambda phrase: -normalized[phrase] @ seed)[:20]
    assert [row[2:] for row in rows[:20]] == [
        (phrase, pytest.approx(normalized[phrase] @ seed)) for phrase in nearest
    ]


def test_related_keywords_use_bounded_memory_for_large_vocabulary(
    spark, tables, output_dir, product_bytes
):
    groups = [
        "transit,bus,tram",
        *(
            ",".join(f"p{group}x{position}" for position in range(50))
            for group in range(800)
        ),
    ]
    tables.add_dictionary({"Transit": ["bus"]})
    tables.add(
        "stored_comments",
        [stored(i, keywords) for i, keywords in enumerate(groups * 5)],
    )
    rows = models.learned_related_keywords(
        spark, tables.path, output_dir=output_dir
    ).collect()
    assert sorted(row[:2] for row in rows) == [
        ("Transit", rank) for rank in range(1, 21)
    ]
    assert (
        Warehouse(spark, output_dir)
        .report("phrase_vectors")
        .filter("size(vector) = 32")
        .count()
        == 40_003
    )
    assert max(product_bytes) <= 8 * 2**20


def test_topic_model_separates_dictionary_topics_and_is_deterministic(
    spark, large, output_dir
):
    rows = sorted(
        models.learned_topic_model(spark, large, output_dir=output_dir).collect()
    )
    topic_counts = Counter(row.dictionary_topic for row in rows if row.dictionary_topic)
    contingency_table = Counter(row[1:] for row in rows if row.dictionary_topic)
    majority_counts = {
        theme: count for (theme, _), count in reversed(contingency_table.most_common())
    }
    purity = sum(majority_counts.values()) / topic_counts.total()
    assert purity > max(topic_counts.values()) / topic_counts.total() + 0.4
    assert Warehouse(spark, output_dir).report(
        "theme_purity"
    ).first().purity == pytest.approx(purity)
    draft_dictionary = json.loads(Path(output_dir, "themes.json").read_bytes())
    assert len(draft_dictionary) == 20 and all(
        0 < len(phrases) <= 20 for phrases in draft_dictionary.values()
    )
    assert sorted(models.learned_topic_model(spark, large).collect()) == rows


def test_topic_model_is_robust_to_duplicate_comments(spark, large, tables, output_dir):
    dataset = Dataset(spark, large)
    duplicates = (
        dataset.current_comments()
        .drop("body")
        .withColumn("copy", F.explode(F.lit(list(range(20)))))
    )
    duplicates = duplicates.withColumns(
        {column: F.concat_ws("-", column, "copy") for column in ("id", "uuid")}
    )
    duplicates.write.mode("append").parquet(f"{tables.path}/stored_comments.parquet")
    dataset.read("topic_files").write.mode("append").parquet(
        f"{tables.path}/topic_files.parquet"
    )

    assignments = models.learned_topic_model(spark, tables.path, output_dir=output_dir)
    sizes = [
        row["count"]
        for row in assignments.groupBy("dictionary_topic").count().dropna().collect()
    ]
    assert (
        Warehouse(spark, output_dir).report("theme_purity").first().purity
        > max(sizes) / sum(sizes) + 0.4
    )


def test_models_handle_insufficient_training_data(spark, tables):
    tables.add_dictionary()
    tables.add(
        "stored_comments",
        [stored(1, "bus", api_timestamp=HOLDOUT_START), stored(2, " , ", None)],
    )
    assignments = models.learned_topic_model(spark, tables.path)
    assert sorted(assignments.collect()) == [("c1", 0, "Transit"), ("c2", None, None)]
    assert models.learned_topic_classifier(spark, tables.path).collect() == [
        ("c1", "Transit", None, None)
    ]
    assert models.learned_sentiment_classifier(spark, tables.path).collect() == [
        ("c1", "positive", "neutral", 1 / 3)
    ]
    assert models.learned_related_keywords(spark, tables.path).collect() == []
    assert models.learned_lexicon(spark, tables.path).collect() == []


def test_topic_model_assigns_themes_with_few_distinct_comments(spark, tables):
    tables.add(
        "stored_comments", [stored(i, ["bus,tram", "rain"][i % 2]) for i in range(12)]
    )
    themes = [
        row.theme for row in models.learned_topic_model(spark, tables.path).collect()
    ]
    assert len(themes) == 12 and None not in themes and len(set(themes)) <= 2
