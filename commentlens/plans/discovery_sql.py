"""DuckDB reference queries for the discovery jobs."""

from commentlens.plans.shared_sql import (
    CLASS_COUNTS,
    COMMENT_PHRASES,
    COMMENT_TOPICS,
    DICTIONARIES,
    SHARES,
    trim_sql,
)

_PHRASE_COUNTS = f"{COMMENT_PHRASES}, counts AS (SELECT phrase, count(*) AS n FROM mentions GROUP BY ALL)"

_TRENDING_WORDS = r"""periods AS (
    SELECT id, floor((epoch(api_timestamp) - epoch(TIMESTAMP '2024-11-25')) / (7 * 86400)) AS week_no FROM comments),
growing AS (
    SELECT phrase, upper(phrase[1]) || phrase[2:] AS spelled, count(*) FILTER (week_no = 0) AS recent_count,
        count(*) FILTER (week_no = -1) AS earlier_count,
        recent_count / (SELECT count(*) FROM periods WHERE week_no = 0)
            - earlier_count / (SELECT greatest(count(*), 1) FROM periods WHERE week_no = -1) AS growth
    FROM mentions JOIN periods USING (id) WHERE regexp_full_match(phrase, '\pL+')
    GROUP BY phrase HAVING recent_count > 0),
hot AS (FROM growing ORDER BY round(growth, 12) DESC, phrase LIMIT 5)"""

_EXPANDED_KEYWORDS = """together AS (
    SELECT topic, b.phrase AS keyword, count(*) AS support
    FROM seeds JOIN mentions a ON a.phrase = topic JOIN mentions b ON b.id = a.id AND b.phrase <> topic
    GROUP BY ALL HAVING support >= 3),
expanded AS (
    SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY round(score, 6) DESC, keyword)::INT AS keyword_rank,
        keyword, support, score
    FROM (SELECT together.*, support * (SELECT count(*) FROM comments) / (a.n * b.n) * ln(support) AS score
          FROM together JOIN counts a ON a.phrase = topic JOIN counts b ON b.phrase = keyword)
    QUALIFY keyword_rank <= 20
    UNION ALL SELECT topic, 0, topic, coalesce(n, 0), NULL FROM seeds LEFT JOIN counts ON phrase = topic)"""

_PHRASE_EDGES = f"""{_PHRASE_COUNTS},
links AS MATERIALIZED (
    SELECT pairs.*
    FROM (SELECT a.phrase, b.phrase AS neighbour, count(*) AS weight
          FROM mentions a JOIN mentions b ON a.id = b.id AND a.phrase <> b.phrase GROUP BY ALL) pairs
    JOIN counts a ON a.phrase = pairs.phrase JOIN counts b ON b.phrase = neighbour
    WHERE weight >= 3 AND 20 * weight >= a.n + b.n - weight)"""

_SEED_PHRASES = f"""{DICTIONARIES},
starts AS (SELECT DISTINCT topic, lower(keyword) AS phrase FROM listed JOIN active USING (file_id))"""

HOT_TOPICS = f"""
WITH {COMMENT_PHRASES}, {_TRENDING_WORDS}
SELECT row_number() OVER (ORDER BY round(growth, 12) DESC, phrase)::INT AS topic_rank, spelled AS topic,
    recent_count, earlier_count, growth
FROM hot
"""

EXPAND_TOPIC_KEYWORDS = f"""
WITH {_PHRASE_COUNTS},
seeds AS (FROM (SELECT DISTINCT lower({trim_sql("topic")}) AS topic FROM topic_requests) WHERE topic <> ''), {_EXPANDED_KEYWORDS}
SELECT * FROM expanded
"""

DISCOVER_AND_CLASSIFY = f"""
WITH {_PHRASE_COUNTS}, {_TRENDING_WORDS}, seeds AS (SELECT phrase AS topic, spelled FROM hot), {_EXPANDED_KEYWORDS}
SELECT *, {SHARES} FROM (
    SELECT spelled AS topic, country, count(*) AS comment_count, {CLASS_COUNTS}
    FROM (SELECT DISTINCT spelled, id FROM expanded JOIN seeds USING (topic) JOIN mentions ON phrase = keyword)
    JOIN comments USING (id) GROUP BY ALL)
"""

UNMATCHED_PHRASES = f"""
WITH {COMMENT_TOPICS},
kept AS (SELECT id, country, count(*) OVER (PARTITION BY country) AS total FROM comments ANTI JOIN hits USING (id))
SELECT country, row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, phrase)::INT AS phrase_rank, phrase,
    count(*) AS comment_count, count(*) / total AS comment_share
FROM kept JOIN mentions USING (id) GROUP BY country, phrase, total QUALIFY phrase_rank <= 20
"""

COUNTRY_DISTINCTIVE_PHRASES = f"""
WITH {_PHRASE_COUNTS},
shares AS (
    SELECT country, phrase, count(*) AS comment_count, count(*) / total AS p, n / (SELECT count(*) FROM comments) AS q
    FROM (SELECT id, country, count(*) OVER (PARTITION BY country) AS total FROM comments)
    JOIN mentions USING (id) JOIN counts USING (phrase) GROUP BY country, phrase, total, n)
SELECT country,
    row_number() OVER (PARTITION BY country ORDER BY round(p * ln(p / q), 12) DESC, phrase)::INT AS phrase_rank,
    phrase, comment_count, p * ln(p / q) AS score
FROM shares WHERE comment_count >= 2 AND p > q QUALIFY phrase_rank <= 10
"""

PHRASE_CLUSTERS = f"""
WITH RECURSIVE {_PHRASE_EDGES},
reach(origin, phrase) AS (
    SELECT phrase, phrase FROM links UNION SELECT origin, neighbour FROM reach JOIN links USING (phrase))
SELECT phrase, min(origin) AS cluster_id, count(*) AS cluster_size, link_count, n AS comment_count
FROM reach JOIN counts USING (phrase)
JOIN (SELECT phrase, count(*) AS link_count FROM links GROUP BY ALL) USING (phrase)
GROUP BY ALL
"""

KEYWORD_HOPS = f"""
WITH RECURSIVE {_PHRASE_EDGES}, {_SEED_PHRASES},
reach(topic, phrase) AS (FROM starts UNION SELECT topic, neighbour FROM reach JOIN links USING (phrase)),
walks(topic, phrase, hops, longest) AS (
    SELECT topic, phrase, 0, (SELECT count(*) FROM reach) FROM starts
    UNION SELECT topic, neighbour, hops + 1, longest FROM walks JOIN links USING (phrase) WHERE hops < longest)
SELECT topic, phrase, min(hops) AS hops FROM walks GROUP BY ALL
"""

TOPIC_PHRASE_RANK = f"""
WITH RECURSIVE {_PHRASE_EDGES}, {_SEED_PHRASES},
moves AS (SELECT phrase, neighbour, weight / sum(weight) OVER (PARTITION BY phrase) AS share FROM links),
base AS (
    SELECT topic, phrase, 1 / count(*) OVER (PARTITION BY topic) AS score FROM starts SEMI JOIN links USING (phrase)),
walk(step, topic, phrase, score) AS (
    SELECT 0, * FROM base
    UNION ALL
    SELECT step + 1, topic, phrase, sum(score)
    FROM (SELECT step, topic, neighbour AS phrase, 0.85 * score * share AS score FROM walk JOIN moves USING (phrase)
          UNION ALL
          SELECT step, topic, phrase, 0.15 * score FROM base JOIN (SELECT DISTINCT step, topic FROM walk) USING (topic))
    WHERE step < 20 GROUP BY step, topic, phrase)
SELECT topic, phrase, walk.score, base.score IS NOT NULL AS is_keyword
FROM walk LEFT JOIN base USING (topic, phrase) WHERE step = 20
"""
