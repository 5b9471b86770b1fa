"""DuckDB reference queries for the results of the stream processor jobs after processing a backlog."""

from commentlens.plans.collector_sql import PUBLISHED_VALUES
from commentlens.plans.dashboard_sql import DASHBOARD_ALL_SELECTIONS
from commentlens.plans.shared_sql import SCORED_COUNT, utc_date_sql
from commentlens.streaming import rollups_sql
from commentlens.streaming.ingest_sql import INGESTED_COMMENTS

RUN_STREAM_PROCESSOR = f"""
SELECT table_name, {utc_date_sql("api_timestamp")} AS event_date, count(*) AS row_count, sum(size)::BIGINT AS comment_total,
    max(api_timestamp) AS last_time
FROM (SELECT 'comments' AS table_name, api_timestamp, 1 AS size FROM ({INGESTED_COMMENTS})
      UNION ALL SELECT 'country_sentiment', api_timestamp, {SCORED_COUNT} FROM ({rollups_sql.STREAM_COUNTRY_SENTIMENT})
      UNION ALL SELECT 'country_sentiment_summary', api_timestamp, total_positive + total_negative + total_neutral
          FROM ({rollups_sql.STREAM_COUNTRY_SUMMARY})
      UNION ALL SELECT 'topic_comment_summary', api_timestamp, comment_count
          FROM ({rollups_sql.STREAM_TOPIC_COMMENT_SUMMARY})
      UNION ALL SELECT 'topic_matched_keyword_summary', api_timestamp, comment_count
          FROM ({rollups_sql.STREAM_KEYWORD_SUMMARY}))
GROUP BY ALL
"""

# Each CTE shadows the input table of the same name that the next stage reads.
COLLECTOR_TO_DASHBOARD = f"""
WITH comment_messages AS (
    SELECT fetch_id AS msg_offset, NULL::TIMESTAMPTZ AS received_at,
        encode(json_object('id', id, 'body', body, 'subreddit', subreddit, 'timestamp', created_utc)) AS payload
    FROM ({PUBLISHED_VALUES})),
country_sentiment_writes AS (
    SELECT *, 0 AS write_id, 0 AS ingest_timestamp FROM ({rollups_sql.STREAM_COUNTRY_SENTIMENT})),
keyword_summary_writes AS (SELECT *, 0 AS write_id, 0 AS ingest_timestamp FROM ({rollups_sql.STREAM_KEYWORD_SUMMARY}))
FROM ({DASHBOARD_ALL_SELECTIONS})
"""
