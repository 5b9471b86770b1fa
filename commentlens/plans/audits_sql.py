"""DuckDB reference queries for the audit jobs."""

from commentlens.plans.shared_sql import (
    KEYWORD_ROWS,
    MESSAGES,
    SCORED_COUNT,
    SENTIMENT_ROWS,
    SUMMARY_ROWS,
    utc_date_sql,
)

MESSAGES_WITH_LATENESS = """judged AS (
    SELECT msg_offset, max(epoch(api_timestamp)::BIGINT) OVER (
        ORDER BY epoch_us(received_at) // 10000000 RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) - 60 - epoch(api_timestamp)::BIGINT AS behind
    FROM messages)"""

COMMENTS_BY_DECLARED_KEY = """
SELECT subreddit, api_timestamp, uuid, id, author, body, sentiment_score, ingest_timestamp,
    count(DISTINCT uuid) OVER w AS write_count, count(DISTINCT id) OVER w - 1 AS comments_lost
FROM stored_comments WINDOW w AS (PARTITION BY subreddit, api_timestamp)
QUALIFY row_number() OVER (w ORDER BY ingest_timestamp DESC, uuid DESC) = 1
"""

ROLLUPS_BY_DECLARED_KEY = f"""
WITH {SUMMARY_ROWS}, {KEYWORD_ROWS}
SELECT * EXCLUDE (ingest_timestamp, declared), count(*) OVER w - 1 AS groups_lost,
    (sum(comments_kept) OVER w - comments_kept)::BIGINT AS comments_lost
FROM (SELECT 'country_sentiment_summary' AS table_name, write_id, country, topic, NULL::VARCHAR AS matched_keyword,
          api_timestamp, total_positive::BIGINT + total_negative + total_neutral AS comments_kept, ingest_timestamp,
          [country] AS declared
      FROM summary_rows
      UNION ALL
      SELECT 'topic_matched_keyword_summary', write_id, country, topic, matched_keyword, api_timestamp, comment_count,
          ingest_timestamp, [topic, matched_keyword]
      FROM keyword_rows)
WINDOW w AS (PARTITION BY table_name, declared, api_timestamp)
QUALIFY row_number() OVER (w ORDER BY ingest_timestamp DESC, write_id DESC) = 1
"""

RECONCILE_ROLLUPS = f"""
WITH {SENTIMENT_ROWS}, {SUMMARY_ROWS}, {KEYWORD_ROWS},
totals AS (
    SELECT country, topic, api_timestamp, {SCORED_COUNT} AS sentiment_total,
        total_positive::BIGINT + total_negative + total_neutral AS summary_total, keyword_total,
        [positive_count, negative_count, neutral_count] <> [total_positive, total_negative, total_neutral] AS differ
    FROM sentiment_rows FULL JOIN summary_rows USING (country, topic, api_timestamp)
    FULL JOIN (SELECT country, topic, api_timestamp, sum(comment_count)::BIGINT AS keyword_total
               FROM keyword_rows GROUP BY ALL) USING (country, topic, api_timestamp))
SELECT country, topic, api_timestamp,
    CASE WHEN sentiment_total + summary_total + keyword_total IS NULL THEN 'missing' WHEN differ THEN 'counts_differ'
        WHEN keyword_total < sentiment_total THEN 'keywords_short' END AS problem,
    sentiment_total, summary_total, keyword_total
FROM totals WHERE problem IS NOT NULL
"""

LATE_MESSAGE_AUDIT = f"""
WITH {MESSAGES}, {MESSAGES_WITH_LATENESS}
SELECT country, {utc_date_sql("received_at")} AS received_date, count(*) AS message_count,
    count(*) FILTER (behind >= 0) AS late_count, max(behind) FILTER (behind >= 0) AS max_behind_seconds
FROM messages JOIN judged USING (msg_offset) GROUP BY ALL
"""

LATENESS_BY_ALLOWANCE = f"""
WITH {MESSAGES}, {MESSAGES_WITH_LATENESS}
SELECT country, allowance_seconds, count(*) FILTER (behind + 60 >= allowance_seconds) AS late_count,
    count(*) AS message_count, 100 * late_count / message_count AS late_pct
FROM (SELECT *, unnest([60, 300, 900, 3600, 21600, 86400, 604800]) AS allowance_seconds
      FROM messages JOIN judged USING (msg_offset))
GROUP BY country, allowance_seconds
"""
