"""DuckDB reference queries for the topic dictionary and topic matching jobs."""

from commentlens.plans.shared_sql import (
    COMMENT_PHRASES,
    COMMENT_TOPICS,
    DICTIONARIES,
    WHITESPACE_PATTERN,
    first_topic_cte,
    phrases_cte,
    trim_sql,
)

_WRITES = f"""comments AS (SELECT DISTINCT * FROM stored_comments), {phrases_cte("comments", "uuid")}, {DICTIONARIES}"""

# Omits the JSON column because its whitespace and escaping may vary; the tests parse it instead.
VALIDATED_REQUESTS = f"""
WITH checked AS (
    SELECT *, CASE WHEN coalesce({trim_sql("topic")}, '') = '' THEN 'no_topic'
        WHEN coalesce({trim_sql("keywords_csv")}, '') = '' THEN 'no_keywords' ELSE 'ok' END AS status
    FROM topic_requests)
SELECT request_id, status, if(status = 'ok', string_split({trim_sql("keywords_csv")}, ','), NULL) AS keywords,
    if(status = 'ok', {trim_sql("topic")} || ',other', NULL) AS topic_list,
    status = 'ok' AND row_number() OVER (PARTITION BY status ORDER BY requested_at DESC, request_id DESC) = 1
        AS is_current
FROM checked
"""

LOAD_TOPIC_DICTIONARIES = f"""
WITH {DICTIONARIES} SELECT *, file_id = (SELECT file_id FROM active) AS is_active FROM entries
"""

INVERT_TOPIC_DICTIONARIES = f"""
WITH {DICTIONARIES}
SELECT file_id, keyword, arg_max(topic, topic_no) AS stream_topic, first_topic AS history_topic,
    count(DISTINCT topic)::INT AS topic_count, lower(keyword) = keyword AS can_match
FROM listed JOIN versions USING (file_id) GROUP BY ALL
"""

MATCH_ALL_TOPICS = f"""
WITH {_WRITES}
SELECT uuid, coalesce(string_agg(topic, ',' ORDER BY pos), 'other') AS topic,
    string_agg(keyword, ',' ORDER BY pos) AS matched_keyword
FROM comments LEFT JOIN (FROM phrases JOIN exact_keywords ON keyword = phrase JOIN active USING (file_id)) USING (uuid)
GROUP BY uuid
"""

MATCH_FIRST_TOPIC = f"""
WITH {_WRITES}, {first_topic_cte("active", key="uuid")} SELECT uuid, topic, matched_keyword FROM labelled
"""

MATCH_DISTINCT_TOPICS = f"""
WITH {COMMENT_TOPICS}
SELECT id, topic, list(keyword ORDER BY pos) AS matched_keywords, sum(n)::INT AS match_count
FROM (SELECT id, topic, keyword, min(pos) AS pos, count(*) AS n FROM hits GROUP BY ALL) GROUP BY ALL
UNION ALL SELECT id, 'other', [], 0 FROM comments ANTI JOIN hits USING (id)
"""

MATCH_INSIDE_PHRASES = f"""
WITH {COMMENT_PHRASES}, {DICTIONARIES}
SELECT id, keyword, topic, count(*)::INT AS phrase_count, bool_or(phrase = keyword) AS whole_match
FROM (SELECT *, ' ' || regexp_replace(phrase, '{WHITESPACE_PATTERN}+', ' ', 'g') || ' ' AS haystack FROM mentions)
JOIN (SELECT *, ' ' || regexp_replace(keyword, '{WHITESPACE_PATTERN}+', ' ', 'g') || ' ' AS needle FROM folded_keywords)
    ON contains(haystack, needle)
GROUP BY ALL
"""
