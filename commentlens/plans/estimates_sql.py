"""DuckDB reference queries that compute exact baselines for the approximate aggregations."""

from commentlens.plans.shared_sql import COMMENT_TOPICS, phrases_cte, utc_date_sql

DISTINCT_AUTHORS = f"""
SELECT grain, country, date_trunc(grain, {utc_date_sql("api_timestamp")})::DATE AS period_start,
    count(DISTINCT nullif(author, 'deleted')) AS author_count
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM stored_comments) GROUP BY ALL
"""

SORTED_SCORES = f"""
WITH {COMMENT_TOPICS}
SELECT topic, country, list(sentiment_score::DOUBLE ORDER BY sentiment_score) AS scores
FROM comment_topics WHERE sentiment_score IS NOT NULL GROUP BY ALL
"""

WEEKLY_PHRASE_COUNTS = f"""
WITH {phrases_cte("stored_comments", "api_timestamp")}
SELECT *, sum(occurrences) OVER (PARTITION BY week_start)::BIGINT AS total_occurrences
FROM (SELECT date_trunc('week', {utc_date_sql("api_timestamp")})::DATE AS week_start, phrase, count(*) AS occurrences
      FROM phrases GROUP BY ALL)
"""
