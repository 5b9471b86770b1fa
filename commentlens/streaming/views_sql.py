"""DuckDB reference SQL for the incremental views after all input has been processed."""

from commentlens.plans.shared_sql import (
    CLASS_COUNTS,
    KEYWORD_ROWS,
    MEAN_SCORE,
    phrases_cte,
    utc_date_sql,
)

STREAM_ROLLUP_UPSERT = f"""
WITH {KEYWORD_ROWS}
SELECT topic, country, matched_keyword, sum(comment_count)::BIGINT AS frequency, count(*) AS bucket_count,
    max(api_timestamp) AS last_time
FROM keyword_rows GROUP BY ALL
"""

STREAM_SLIDING_SENTIMENT = f"""
SELECT country, to_timestamp(opens) AS window_start, to_timestamp(opens + 3600) AS window_end,
    count(*) AS comment_count, {CLASS_COUNTS}, {MEAN_SCORE}
FROM (SELECT *, (floor(epoch(api_timestamp) / 900) - unnest([0, 1, 2, 3])) * 900 AS opens
      FROM (SELECT DISTINCT * FROM stored_comments))
GROUP BY ALL
"""

STREAM_TRENDING_PHRASES = f"""
WITH {phrases_cte("stored_comments", "id, country, api_timestamp")}
SELECT country, event_date,
    row_number() OVER (PARTITION BY country, event_date ORDER BY comment_count DESC, phrase)::INT AS phrase_rank,
    phrase, comment_count
FROM (SELECT country, {utc_date_sql("api_timestamp")} AS event_date, phrase, count(DISTINCT id) AS comment_count
      FROM phrases GROUP BY ALL)
QUALIFY phrase_rank <= 10
"""
