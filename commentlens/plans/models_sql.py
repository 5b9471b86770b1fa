"""DuckDB reference queries for the labels used to train and evaluate the classifiers."""

from commentlens.plans.shared_sql import COMMENT_TOPICS, COMMENTS, sentiment_class_sql

_HELD_OUT = "api_timestamp >= TIMESTAMPTZ '2024-11-25 00:00:00+00' AS held_out"

SENTIMENT_LABELS = f"WITH {COMMENTS} SELECT id, {sentiment_class_sql('sentiment_score')} AS label, {_HELD_OUT} FROM comments"

TOPIC_LABELS = f"""
WITH {COMMENT_TOPICS},
sole_topics AS (SELECT id, min(topic) AS label FROM hits GROUP BY id HAVING count(DISTINCT topic) = 1)
SELECT id, label, {_HELD_OUT} FROM comments LEFT JOIN sole_topics USING (id)
"""
