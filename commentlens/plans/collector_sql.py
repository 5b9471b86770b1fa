"""DuckDB reference queries for the collector jobs."""

from commentlens.plans.shared_sql import MESSAGES

# Omits the JSON payload because its whitespace and escaping may vary; the tests decode it instead.
PUBLISHED_VALUES = """
SELECT fetch_id, id, coalesce(author, 'deleted') AS author, body, subreddit, ups AS upvotes, downs AS downvotes,
    over_18, created_utc, permalink
FROM fetched_comments WHERE subreddit IS NOT NULL
QUALIFY (feed = 'live' AND created_utc > epoch(run_started_at))
    OR (feed = 'backfill' AND 20000 >= row_number() OVER (
        PARTITION BY feed, run_started_at, lower(subreddit) ORDER BY created_utc DESC, fetch_id DESC))
"""

RECOVER_REJECTED_MESSAGES = f"""
WITH {MESSAGES},
faulty AS (
    SELECT fields.*, status AS fault,
        if(regexp_matches(fields.permalink, '^/r/[^/]+/comments/[^/]+/[^/]*/[^/]+/'), fields.permalink, NULL) AS link,
        if(created >= 2 ** 31, created / 1000, created) AS seconds
    FROM fields JOIN decoded USING (msg_offset) WHERE status <> 'ok'),
mended AS (
    SELECT msg_offset, fault, coalesce(nullif(id, ''), string_split(link, '/')[7]) AS id,
        coalesce(nullif(subreddit, ''), string_split(link, '/')[3]) AS subreddit,
        to_timestamp(if(seconds >= 2 ** 30 AND seconds < 2 ** 31, seconds, NULL)::FLOAT::BIGINT) AS api_timestamp
    FROM faulty)
SELECT msg_offset, fault,
    CASE WHEN fault = 'malformed' THEN fault WHEN id IS NULL THEN 'no_id' WHEN subreddit IS NULL THEN 'no_subreddit'
        WHEN api_timestamp IS NULL THEN 'bad_time' ELSE 'ok' END AS status,
    id, subreddit, api_timestamp
FROM mended
"""

BACKFILL_NEWEST_COMMENTS = """
WITH latest AS (
    SELECT * REPLACE (lower(subreddit) AS subreddit) FROM fetched_comments WHERE subreddit IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, fetch_id DESC) = 1)
SELECT subreddit, row_number() OVER (PARTITION BY subreddit ORDER BY created_utc DESC, id)::INT AS recency_rank,
    id, fetch_id, created_utc, coalesce(author, 'deleted') AS author
FROM latest QUALIFY recency_rank <= 20000
"""

FAN_IN_COMMENTS = """
SELECT id, fetch_id, subreddit, coalesce(author, 'deleted') AS author, body, ups AS upvotes, downs AS downvotes,
    count(*) FILTER (feed = 'backfill') OVER w AS backfill_count, count(*) FILTER (feed = 'live') OVER w AS live_count,
    min(fetched_at) OVER w AS first_fetched_at, count(DISTINCT [body]) OVER w > 1 AS edited
FROM fetched_comments WINDOW w AS (PARTITION BY id)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, fetch_id DESC) = 1
"""
