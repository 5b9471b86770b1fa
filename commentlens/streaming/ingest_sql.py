"""DuckDB reference queries for the tables written by the streaming ingestion jobs."""

from commentlens.plans.shared_sql import (
    DICTIONARIES,
    MESSAGES,
    key_phrase_ctes,
    phrases_cte,
    sentiment_score_ctes,
)

ENRICHED = f"""{MESSAGES}, {DICTIONARIES}, {sentiment_score_ctes("messages", "msg_offset")},
{key_phrase_ctes("messages", "msg_offset")}, {phrases_cte("key_phrases", "msg_offset")}"""

# Excludes the surrogate key and the processing time.
INGESTED_COMMENTS = f"""
WITH {ENRICHED}
SELECT subreddit, api_timestamp, msg_offset, id, name, author, body, upvotes, downvotes, over_18, permalink,
    sentiment_score, keywords, country
FROM messages JOIN scores USING (msg_offset) LEFT JOIN key_phrases USING (msg_offset)
QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY subreddit, api_timestamp)
"""

STREAM_DEDUPE_COMMENTS = f"""
WITH {MESSAGES}
SELECT id, msg_offset, subreddit, author, body, upvotes, api_timestamp
FROM messages QUALIFY msg_offset = min(msg_offset) OVER (PARTITION BY id)
"""

STREAM_TOPIC_SWITCH = f"""
WITH {ENRICHED},
dated AS (
    SELECT msg_offset, id, file_id
    FROM messages ASOF LEFT JOIN (SELECT saved_at, max(file_id) AS file_id FROM versions GROUP BY ALL)
        ON received_at >= saved_at)
SELECT msg_offset, id, file_id, coalesce(string_agg(topic, ',' ORDER BY pos), 'other') AS topic,
    string_agg(keyword, ',' ORDER BY pos) AS matched_keyword
FROM dated LEFT JOIN (FROM phrases JOIN exact_keywords ON keyword = phrase) USING (msg_offset, file_id)
GROUP BY msg_offset, id, file_id
"""
