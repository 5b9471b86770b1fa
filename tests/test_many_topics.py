"""Tests for multi-topic sentiment aggregation: shuffled columns and handling of duplicates and nulls."""

import re

import pytest

from commentlens.operators.many_topics import sentiment_by_topic
from tests.support.compare import assert_same_rows

# All comments and topics are synthetic test data.
COMMENTS = [
    ("c1", "Ostrevia", 0.5, ["bus", "ticket"]),
    ("c1", "Ostrevia", 0.5, ["bus", "ticket"]),
    ("c2", "Ostrevia", -0.25, ["ticket", "unlisted"]),
    ("c3", None, None, ["bus"]),
    ("c4", "Ostrevia", 0.5, []),
    ("c5", "Ostrevia", 0.5, None),
    (None, "Ostrevia", 0.0, ["rain", None]),
]
KEYWORDS = [
    ("transit", "bus"),
    ("transit", "bus"),
    ("transit", "ticket"),
    ("football", "ticket"),
    ("football", None),
    (None, "rain"),
]


@pytest.fixture
def figures(spark):
    schema = "id string, country string, sentiment_score float, phrases array<string>"
    comments = spark.createDataFrame(COMMENTS, schema)
    return sentiment_by_topic(
        comments, spark.createDataFrame(KEYWORDS, "topic string, keyword string")
    )


def test_group_metrics_are_shuffled_once_regardless_of_topic_count(figures, capsys):
    figures.explain("formatted")
    exchanges = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    [metrics_exchange] = [
        columns
        for columns in exchanges
        if "group_no" in columns and "score_sum" in columns
    ]
    assert "topic" not in metrics_exchange and "keyword" not in metrics_exchange


def test_counts_each_comment_once_per_topic_despite_nulls_and_duplicates(figures):
    expected = [
        ("transit", "Ostrevia", 2, 1, 1, 0, 0.125),
        ("football", "Ostrevia", 2, 1, 1, 0, 0.125),
        ("transit", None, 1, 0, 0, 0, None),
        (None, "Ostrevia", 1, 0, 0, 1, 0.0),
    ]
    assert_same_rows(figures.collect(), expected)
