"""DuckDB reference queries for the enrichment jobs."""

from commentlens.plans.shared_sql import (
    MESSAGES,
    SIGHTINGS,
    sentiment_class_sql,
    key_phrase_ctes,
    sentiment_score_ctes,
)

PARSE_COMMENT_MESSAGES = f"WITH {MESSAGES} SELECT * EXCLUDE (received_at) FROM decoded"

EVENT_TIME_BUCKETS = """
SELECT fetch_id, to_timestamp(created_utc) AS exact_time, to_timestamp(snapped) AS api_timestamp,
    strftime(make_timestamp(snapped * 1000000), '%Y-%m-%d %H:%M:%S') AS api_time_text,
    to_timestamp(floor(created_utc / 128) * 128) AS window_start, (snapped - created_utc)::INT AS shift_seconds
FROM (SELECT *, created_utc::FLOAT::BIGINT AS snapped FROM fetched_comments)
"""

STABLE_COMMENT_IDS = """
SELECT fetch_id, id, sha256(id || coalesce('|' || permalink, '')) AS stable_id FROM fetched_comments
"""

COMMENT_COUNTRIES = f"""
WITH {SIGHTINGS} SELECT fetch_id, subreddit, country, iso_code FROM sightings LEFT JOIN country_codes USING (country)
"""

SENTIMENT_SCORES = f"""
WITH {sentiment_score_ctes("fetched_comments", "fetch_id")}
SELECT fetch_id, sentiment_score, {sentiment_class_sql("sentiment_score")} AS sentiment_class FROM scores
"""

KEY_PHRASES = f"""
WITH {key_phrase_ctes("fetched_comments", "fetch_id")}
SELECT fetch_id, keywords, coalesce(phrase_count, 0)::INT AS phrase_count, top_score
FROM fetched_comments LEFT JOIN key_phrases USING (fetch_id)
"""

DOCUMENT_KEY_PHRASES = f"""
WITH {key_phrase_ctes("documents", "doc_id", "text")}
SELECT doc_id, row_number() OVER (PARTITION BY doc_id ORDER BY round(score, 9) DESC, phrase DESC)::INT AS phrase_rank,
    phrase, score, word_count::INT AS word_count, occurrences
FROM (SELECT doc_id, phrase, word_count, max(score) AS score, count(*)::INT AS occurrences
      FROM scored_phrases GROUP BY ALL)
QUALIFY phrase_rank <= 10
"""
