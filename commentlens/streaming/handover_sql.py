"""DuckDB reference query for the rollup written by the backfill and the stream."""

from commentlens.plans.shared_sql import (
    CLASS_COUNTS,
    MEAN_SCORE,
    SIGHTINGS,
    sentiment_score_ctes,
)

BACKFILL_THEN_STREAM = f"""
WITH {SIGHTINGS}, firsts AS (FROM sightings QUALIFY fetch_id = min(fetch_id) OVER (PARTITION BY id)),
{sentiment_score_ctes("firsts", "id")}
SELECT country, to_timestamp(floor(created_utc / 128) * 128) AS window_start,
    if(created_utc < epoch(TIMESTAMP '2024-11-18'), 'batch', 'stream') AS loaded_by, {CLASS_COUNTS},
    count(*) FILTER (sentiment_score IS NULL) AS unscored_count, {MEAN_SCORE}
FROM firsts JOIN scores USING (id) GROUP BY ALL
"""
