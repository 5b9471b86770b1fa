"""DuckDB reference SQL for the rollups written by the rebuilding processor."""

from commentlens.plans.audits_sql import MESSAGES_WITH_LATENESS
from commentlens.plans.shared_sql import utc_date_sql
from commentlens.streaming.ingest_sql import ENRICHED, STREAM_TOPIC_SWITCH


def _latest_rows_sql(table_name: str, key_cols: str, count_expr: str) -> str:
    return f"""SELECT '{table_name}' AS table_name, topic, api_timestamp, saved_at, count({count_expr}) AS size
    FROM counted GROUP BY {key_cols}, api_timestamp, saved_at
    QUALIFY row_number() OVER (PARTITION BY {key_cols}, api_timestamp ORDER BY saved_at DESC NULLS LAST) = 1"""


RUN_PROCESSOR_WITH_REBUILDS = f"""
WITH switched AS ({STREAM_TOPIC_SWITCH}), {ENRICHED}, {MESSAGES_WITH_LATENESS},
changes AS (
    FROM (FROM versions QUALIFY file_id = max(file_id) OVER (PARTITION BY saved_at))
    QUALIFY first_topic IS DISTINCT FROM lag(first_topic) OVER (ORDER BY saved_at)),
stored AS (
    SELECT file_id, saved_at, first_topic, msg_offset FROM changes JOIN messages ON received_at < saved_at
    QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY file_id, subreddit, api_timestamp)
        AND epoch(api_timestamp) <= max(epoch(api_timestamp)) OVER (PARTITION BY file_id) - 60),
first_matches AS (
    SELECT file_id, msg_offset, arg_min(keyword, pos) AS matched_keyword
    FROM phrases JOIN exact_keywords ON keyword = phrase GROUP BY ALL),
labelled AS (
    SELECT msg_offset, saved_at, if(matched_keyword IS NULL, 'other', first_topic) AS topic, matched_keyword
    FROM stored LEFT JOIN first_matches USING (file_id, msg_offset)
    UNION ALL
    SELECT msg_offset, NULL, topic, matched_keyword
    FROM switched JOIN judged USING (msg_offset) JOIN messages USING (msg_offset)
    WHERE coalesce(behind, -1) < 0 AND epoch(api_timestamp) <= (SELECT max(epoch(api_timestamp)) - 60 FROM messages)),
counted AS (
    SELECT saved_at, topic, coalesce(matched_keyword, 'unknown') AS keyword, country, api_timestamp, sentiment_score
    FROM labelled JOIN messages USING (msg_offset) JOIN scores USING (msg_offset))
SELECT table_name, topic, {utc_date_sql("api_timestamp")} AS event_date, count(*) AS row_count,
    count(saved_at) AS rebuilt_count, sum(size)::BIGINT AS comment_total
FROM ({_latest_rows_sql("country_sentiment", "country, topic", "sentiment_score")}
    UNION ALL {_latest_rows_sql("country_sentiment_summary", "country, topic", "sentiment_score")}
    UNION ALL {_latest_rows_sql("topic_comment_summary", "topic, keyword", "*")}
    UNION ALL {_latest_rows_sql("topic_matched_keyword_summary", "topic, country, keyword", "*")})
GROUP BY ALL
"""
