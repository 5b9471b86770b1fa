"""DuckDB reference queries for the jobs that maintain and query the stored tables."""

from commentlens.plans.shared_sql import (
    COMMENTS,
    DICTIONARIES,
    KEYWORD_ROWS,
    MESSAGES,
    SENTIMENT_ROWS,
    SUMMARY_ROWS,
    sentiment_class_sql,
    key_phrase_ctes,
    sentiment_score_ctes,
    utc_date_sql,
)

COMPACT_COMMENT_STORE = f"""
WITH {COMMENTS}
SELECT comments.*, {utc_date_sql("api_timestamp")} AS event_date, version_count
FROM comments JOIN (SELECT id, count(DISTINCT uuid) AS version_count FROM stored_comments GROUP BY id) USING (id)
"""

MERGE_NEW_COMMENTS = f"""
WITH {COMMENTS}, {MESSAGES},
arrived AS (FROM messages QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY id)),
{sentiment_score_ctes("arrived", "id")}, {key_phrase_ctes("arrived", "id")},
changed AS (
    SELECT id, if(stored_at IS NULL, 'inserted', 'updated') AS merge_action, subreddit, body, upvotes, api_timestamp,
        received_at AS ingest_timestamp, sentiment_score, keywords, country
    FROM arrived JOIN scores USING (id) LEFT JOIN key_phrases USING (id)
    LEFT JOIN (SELECT id, ingest_timestamp AS stored_at FROM comments) USING (id)
    WHERE stored_at IS NULL OR received_at > stored_at)
SELECT * FROM changed
UNION ALL
SELECT id, 'kept', subreddit, body, upvotes, api_timestamp, ingest_timestamp, sentiment_score, keywords, country
FROM comments ANTI JOIN changed USING (id)
"""

RESCORE_HISTORY = f"""
WITH {COMMENTS}, {sentiment_score_ctes("comments", "id")}
SELECT country, coalesce({sentiment_class_sql("c.sentiment_score")}, 'unscored') AS old_class,
    coalesce({sentiment_class_sql("s.sentiment_score")}, 'unscored') AS new_class, count(*) AS comment_count,
    avg(c.sentiment_score::DOUBLE) AS old_score_avg, avg(s.sentiment_score::DOUBLE) AS new_score_avg
FROM comments c JOIN scores s USING (id) GROUP BY ALL
"""

COMPACT_ROLLUP_WRITES = f"""
WITH {SENTIMENT_ROWS}
SELECT country, topic, api_timestamp, write_id, ingest_timestamp, positive_count, negative_count, neutral_count,
    sentiment_score_avg, write_count
FROM sentiment_rows
NATURAL JOIN (SELECT country, topic, api_timestamp, count(*) AS write_count FROM country_sentiment_writes GROUP BY ALL)
"""

REPAIR_COUNTRY_SUMMARY = f"""
WITH {SENTIMENT_ROWS}, {SUMMARY_ROWS}
SELECT country, topic, api_timestamp, codes.iso_code, positive_count::BIGINT AS total_positive,
    negative_count::BIGINT AS total_negative, neutral_count::BIGINT AS total_neutral, wanted.sentiment_score_avg,
    if(found.write_id IS NULL, 'added', 'corrected') AS repair
FROM sentiment_rows wanted LEFT JOIN summary_rows found USING (country, topic, api_timestamp)
LEFT JOIN country_codes codes USING (country)
WHERE found.write_id IS NULL OR found.ingest_timestamp <= wanted.ingest_timestamp AND (
    positive_count <> found.total_positive OR negative_count <> found.total_negative
    OR neutral_count <> found.total_neutral
    OR round(wanted.sentiment_score_avg, 9) IS DISTINCT FROM round(found.sentiment_score_avg, 9))
"""

EXPIRE_OLD_TOPICS = f"""
WITH {KEYWORD_ROWS}, {DICTIONARIES},
current_topics AS (SELECT topic FROM members JOIN active USING (file_id) UNION SELECT 'other')
SELECT topic, country, matched_keyword, api_timestamp, write_id, comment_count
FROM keyword_rows
WHERE topic IN (FROM current_topics) OR list_has_all((SELECT list(topic) FROM current_topics), string_split(topic, ','))
"""

COMMENT_BY_UUID = (
    "SELECT * FROM stored_comments ORDER BY ingest_timestamp DESC, uuid DESC LIMIT 1"
)

RECENT_COMMENTS = f"""
WITH {COMMENTS}
SELECT subreddit, row_number() OVER (PARTITION BY subreddit ORDER BY api_timestamp DESC, id)::INT AS recency_rank,
    id, author, body, api_timestamp, sentiment_score
FROM comments QUALIFY recency_rank <= 100
"""
