"""DuckDB reference SQL for the live rollups after a backlog has been processed."""

from commentlens.plans.shared_sql import CLASS_COUNTS, MEAN_SCORE
from commentlens.streaming.ingest_sql import ENRICHED

LABELLED = f"""{ENRICHED},
labelled AS (
    SELECT msg_offset, country, api_timestamp, coalesce(string_agg(topic, ',' ORDER BY pos), 'other') AS topic,
        coalesce(string_agg(keyword, ',' ORDER BY pos), 'unknown') AS matched_keyword
    FROM messages
    LEFT JOIN (FROM phrases JOIN exact_keywords ON keyword = phrase JOIN active USING (file_id)) USING (msg_offset)
    GROUP BY msg_offset, country, api_timestamp),
closed AS (FROM labelled WHERE epoch(api_timestamp) <= (SELECT epoch(max(api_timestamp)) - 60 FROM messages))"""

STREAM_COUNTRY_SENTIMENT = f"""
WITH {LABELLED}
SELECT country, topic, api_timestamp, {CLASS_COUNTS}, {MEAN_SCORE}
FROM closed JOIN scores USING (msg_offset) GROUP BY ALL
"""

STREAM_COUNTRY_SUMMARY = f"""
SELECT country, topic, api_timestamp, iso_code, sum(positive_count)::BIGINT AS total_positive,
    sum(negative_count)::BIGINT AS total_negative, sum(neutral_count)::BIGINT AS total_neutral,
    avg(sentiment_score_avg) AS sentiment_score_avg
FROM ({STREAM_COUNTRY_SENTIMENT}) LEFT JOIN country_codes USING (country) GROUP BY ALL
"""

STREAM_TOPIC_COMMENT_SUMMARY = f"""
WITH {LABELLED} SELECT topic, matched_keyword, api_timestamp, count(*) AS comment_count FROM closed GROUP BY ALL
"""

STREAM_KEYWORD_SUMMARY = f"""
WITH {LABELLED}
SELECT topic, country, matched_keyword, api_timestamp, count(*) AS comment_count FROM closed GROUP BY ALL
"""
