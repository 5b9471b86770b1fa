"""DuckDB reference queries for the drill-down jobs."""

from commentlens.plans.shared_sql import (
    CLASS_COUNTS,
    COMMENT_PHRASES,
    COMMENT_TOPICS,
    COMMENTS,
    MEAN_SCORE,
    SIGHTINGS,
    sentiment_class_sql,
    phrases_cte,
    sentiment_score_ctes,
    trim_sql,
)

_REQUESTED_KEYWORDS = f"""replies AS (
    FROM (SELECT * REPLACE (lower({trim_sql("topic")}) AS topic) FROM topic_requests)
    WHERE topic <> '' AND {trim_sql("keywords_csv")} <> ''
    QUALIFY row_number() OVER (PARTITION BY topic ORDER BY requested_at DESC, request_id DESC) = 1),
{phrases_cte("replies", "topic", "keywords_csv", "reply_items")},
requested AS (SELECT DISTINCT topic, phrase FROM reply_items)"""

REQUESTED_TOPICS_SENTIMENT = f"""
WITH {COMMENT_PHRASES}, {_REQUESTED_KEYWORDS}
SELECT topic, country, count(*) AS comment_count, {CLASS_COUNTS}, {MEAN_SCORE}
FROM (SELECT DISTINCT topic, id FROM requested JOIN mentions USING (phrase)) JOIN comments USING (id) GROUP BY ALL
"""

DICTIONARY_COVERAGE = f"""
WITH {COMMENT_PHRASES}, {_REQUESTED_KEYWORDS}
SELECT topic, phrase AS keyword, count(id) AS comment_count, count(id) FILTER (own_keywords = 1) AS sole_count,
    max(api_timestamp) AS last_seen
FROM (SELECT topic, phrase, id, api_timestamp, count(*) OVER (PARTITION BY topic, id) AS own_keywords
      FROM requested LEFT JOIN mentions USING (phrase) LEFT JOIN comments USING (id))
GROUP BY ALL
"""

KEYWORD_SENTIMENT = f"""
WITH {COMMENT_TOPICS}
SELECT topic, keyword, country, count(*) AS comment_count, {CLASS_COUNTS}, {MEAN_SCORE}
FROM (SELECT DISTINCT id, topic, keyword FROM hits) JOIN comments USING (id) GROUP BY ALL
"""

SENTIMENT_DRIVERS = f"""
WITH {SIGHTINGS},
latest AS (FROM sightings QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, fetch_id DESC) = 1),
{sentiment_score_ctes("latest", "id")}
SELECT country, if(contribution > 0, 'positive', 'negative') AS direction,
    row_number() OVER (PARTITION BY country, contribution > 0 ORDER BY abs(contribution) DESC, word)::INT AS word_rank,
    word, occurrences, contribution
FROM (SELECT country, word, count(*) AS occurrences, round(sum(word_value), 9) AS contribution
      FROM word_values JOIN latest USING (id) GROUP BY ALL)
WHERE contribution <> 0 QUALIFY word_rank <= 10
"""

EXTREME_COMMENTS = f"""
WITH {COMMENT_TOPICS}
SELECT topic, country, direction,
    row_number() OVER (PARTITION BY topic, country, direction ORDER BY abs(sentiment_score) DESC, id)::INT
        AS comment_rank,
    id, sentiment_score, body, permalink
FROM (SELECT *, {sentiment_class_sql("sentiment_score")} AS direction FROM comment_topics)
WHERE direction <> 'neutral' QUALIFY comment_rank <= 5
"""

THREAD_SENTIMENT = f"""
WITH {COMMENTS},
threaded AS (
    SELECT *, string_split(permalink, '/') AS parts,
        greatest(coalesce(upvotes, 0)::BIGINT - coalesce(downvotes, 0), 1) AS votes
    FROM comments)
SELECT parts[5] AS thread_id, count(*) AS comment_count, count(DISTINCT nullif(author, 'deleted')) AS author_count,
    min(api_timestamp) AS first_time, max(api_timestamp) AS last_time, {CLASS_COUNTS}, {MEAN_SCORE},
    sum(sentiment_score::DOUBLE * votes) / sum(votes) FILTER (sentiment_score IS NOT NULL) AS vote_weighted_avg
FROM threaded
WHERE len(parts) > 5 AND parts[1:2] = ['', 'r'] AND parts[3] <> '' AND parts[4] = 'comments' AND parts[5] <> ''
GROUP BY ALL
"""
