"""DuckDB reference queries for the reclassification jobs."""

from commentlens.plans.shared_sql import (
    CLASS_COUNTS,
    COMMENT_PHRASES,
    DICTIONARIES,
    KEYWORD_ROWS,
    MEAN_SCORE,
    SCORED_COUNT,
    SENTIMENT_ROWS,
    SUMMARY_ROWS,
    first_topic_cte,
)

_LABELLED = f"""{COMMENT_PHRASES}, {DICTIONARIES}, {first_topic_cte("active")}"""


def _upsert_cte(cte_name: str, source: str, target: str, key: str) -> str:
    return f"""{cte_name} AS (
    SELECT {source}.*, true AS rebuilt, write_id IS NOT NULL AS existed FROM {source} LEFT JOIN {target} USING ({key})
    UNION ALL BY NAME
    SELECT * EXCLUDE (write_id, ingest_timestamp), false AS rebuilt, true AS existed
    FROM {target} ANTI JOIN {source} USING ({key}))"""


REBUILT_TABLES = f"""{_LABELLED}, {SENTIMENT_ROWS}, {SUMMARY_ROWS}, {KEYWORD_ROWS},
new_sentiment AS (SELECT country, topic, api_timestamp, {CLASS_COUNTS}, {MEAN_SCORE} FROM labelled GROUP BY ALL),
new_summary AS (
    SELECT country, topic, api_timestamp, iso_code, positive_count AS total_positive, negative_count AS total_negative,
        neutral_count AS total_neutral, sentiment_score_avg
    FROM new_sentiment LEFT JOIN country_codes USING (country)),
new_keywords AS (
    SELECT topic, country, coalesce(matched_keyword, 'unknown') AS matched_keyword, api_timestamp,
        count(*) AS comment_count
    FROM labelled GROUP BY 1, 2, 3, 4),
final_topics AS (
    SELECT topic, matched_keyword, api_timestamp, sum(comment_count)::BIGINT AS comment_count
    FROM new_keywords GROUP BY ALL),
{_upsert_cte("final_sentiment", "new_sentiment", "sentiment_rows", "country, topic, api_timestamp")},
{_upsert_cte("final_summary", "new_summary", "summary_rows", "country, topic, api_timestamp")},
{_upsert_cte("final_keywords", "new_keywords", "keyword_rows", "topic, country, matched_keyword, api_timestamp")}"""

RECLASSIFY_COUNTRY_SENTIMENT = (
    f"WITH {REBUILT_TABLES} SELECT * EXCLUDE (existed) FROM final_sentiment"
)
RECLASSIFY_COUNTRY_SUMMARY = (
    f"WITH {REBUILT_TABLES} SELECT * EXCLUDE (existed) FROM final_summary"
)
RECLASSIFY_TOPIC_COMMENT_SUMMARY = f"WITH {REBUILT_TABLES} SELECT * FROM final_topics"
RECLASSIFY_KEYWORD_SUMMARY = (
    f"WITH {REBUILT_TABLES} SELECT * EXCLUDE (existed) FROM final_keywords"
)

RECLASSIFY_HISTORY = f"""
WITH {REBUILT_TABLES}
SELECT table_name, topic, count(*) FILTER (NOT existed) AS rows_inserted,
    count(*) FILTER (rebuilt AND existed) AS rows_replaced, count(*) FILTER (NOT rebuilt) AS rows_kept,
    sum(size)::BIGINT AS comment_total
FROM (SELECT 'country_sentiment' AS table_name, topic, rebuilt, existed, {SCORED_COUNT} AS size FROM final_sentiment
      UNION ALL SELECT 'country_sentiment_summary', topic, rebuilt, existed,
          total_positive::BIGINT + total_negative + total_neutral FROM final_summary
      UNION ALL SELECT 'topic_comment_summary', topic, true, false, comment_count FROM final_topics
      UNION ALL SELECT 'topic_matched_keyword_summary', topic, rebuilt, existed, comment_count FROM final_keywords)
GROUP BY ALL
"""

WATCH_TOPIC_CHANGES = f"""
WITH {COMMENT_PHRASES}, {DICTIONARIES},
runs AS (FROM versions QUALIFY first_topic IS DISTINCT FROM lag(first_topic) OVER (ORDER BY file_id)),
matches AS (SELECT DISTINCT file_id, id, true AS matched FROM mentions JOIN exact_keywords ON keyword = phrase),
written AS (
    SELECT country, if(matched, first_topic, 'other') AS topic, api_timestamp, {CLASS_COUNTS}, {MEAN_SCORE}, file_id
    FROM (SELECT *, unnest((SELECT list(file_id) FROM runs)) AS file_id FROM comments)
    JOIN runs USING (file_id) LEFT JOIN matches USING (file_id, id) GROUP BY ALL)
SELECT * FROM written QUALIFY file_id = max(file_id) OVER (PARTITION BY country, topic, api_timestamp)
"""

TOPIC_CHANGE_IMPACT = f"""
WITH {_LABELLED}, replaced AS (FROM versions ORDER BY file_id DESC LIMIT 1 OFFSET 1),
{first_topic_cte("replaced", "formerly")}
SELECT country, old_topic, topic AS new_topic, count(*) AS comment_count, {MEAN_SCORE}
FROM labelled JOIN (SELECT id, topic AS old_topic FROM formerly) USING (id) GROUP BY ALL
"""

# Exact metrics over all comments, which the sampled preview approximates.
MATCHED_SHARES = f"""
WITH {_LABELLED}
SELECT country, count(*) AS comment_count, 100 * count(matched_keyword) / count(*) AS matched_pct,
    100 * count(matched_keyword) FILTER (sentiment_score::DOUBLE >= 0.05) / count(*) AS positive_pct,
    100 * count(matched_keyword) FILTER (sentiment_score::DOUBLE <= -0.05) / count(*) AS negative_pct
FROM labelled GROUP BY ALL
"""
