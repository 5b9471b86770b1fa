"""DuckDB reference queries for the dashboard jobs, using the default filters."""

from commentlens.plans.shared_sql import (
    CLASS_COUNTS,
    CLASS_SUMS,
    DICTIONARIES,
    IN_NOVEMBER,
    KEYWORD_ROWS,
    MESSAGES,
    SCORED_COUNT,
    SENTIMENT_ROWS,
    SHARES,
    SUMMARY_ROWS,
    distinct_topic_ctes,
    key_phrase_ctes,
    phrases_cte,
    sentiment_score_ctes,
    trim_sql,
    utc_date_sql,
)

_TOPIC = f"topic = 'Transit' AND {IN_NOVEMBER}"
_TOPIC_AND_COUNTRY = f"{_TOPIC} AND country = 'Ostrevia'"

PANEL_KEYWORD_FREQUENCY = f"""
WITH {KEYWORD_ROWS}
SELECT matched_keyword, sum(comment_count)::BIGINT AS frequency
FROM keyword_rows WHERE {_TOPIC_AND_COUNTRY} GROUP BY ALL
"""

PANEL_SENTIMENT_SHARE = f"""
WITH {SENTIMENT_ROWS}
SELECT country, {SHARES} FROM (SELECT country, {CLASS_SUMS} FROM sentiment_rows WHERE {_TOPIC_AND_COUNTRY} GROUP BY ALL)
"""

PANEL_POSITIVE_INTENSITY = f"""
WITH {SUMMARY_ROWS}
SELECT country AS label, try_cast(sum(total_positive) AS INT) AS size FROM summary_rows WHERE {_TOPIC} GROUP BY ALL
"""

PANEL_NEGATIVE_INTENSITY = f"""
WITH {SUMMARY_ROWS}
SELECT country AS label, sum(total_negative)::BIGINT AS size FROM summary_rows WHERE {_TOPIC} GROUP BY ALL
"""

PANEL_STATUS_SERIES = f"""
WITH {SENTIMENT_ROWS}
SELECT country, topic, api_timestamp AS time, positive_count AS positive, negative_count AS negative,
    neutral_count AS neutral
FROM sentiment_rows WHERE {_TOPIC_AND_COUNTRY}
"""

PANEL_SCORE_SERIES = f"""
WITH {SENTIMENT_ROWS}
SELECT country, topic, api_timestamp AS time, sentiment_score_avg AS avg_score
FROM sentiment_rows WHERE {_TOPIC_AND_COUNTRY}
"""

DASHBOARD_VARIABLES = f"""
WITH {DICTIONARIES},
first_line AS (SELECT split_part(replace(topic_list, chr(13), chr(10)), chr(10), 1) AS line FROM active
               WHERE topic_list IS NOT NULL)
SELECT 'topic' AS variable_name, generate_subscripts(choices, 1)::INT AS choice_no, unnest(choices) AS choice
FROM (SELECT string_split({trim_sql("line")}, ',') AS choices FROM first_line)
UNION ALL
SELECT 'country', row_number() OVER (ORDER BY country)::INT, country
FROM (SELECT DISTINCT country FROM subreddit_countries)
"""

DASHBOARD_ALL_SELECTIONS = f"""
WITH {SENTIMENT_ROWS}, {KEYWORD_ROWS},
pairs AS (SELECT topic, country, {CLASS_SUMS} FROM sentiment_rows WHERE {IN_NOVEMBER} GROUP BY ALL),
tops AS (
    SELECT topic, country, matched_keyword AS top_keyword, sum(comment_count)::BIGINT AS top_frequency
    FROM keyword_rows WHERE {IN_NOVEMBER} GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY topic, country ORDER BY top_frequency DESC, top_keyword) = 1)
SELECT pairs.*, {SHARES}, rank() OVER (PARTITION BY topic ORDER BY positive_count DESC)::INT AS positive_rank,
    rank() OVER (PARTITION BY topic ORDER BY negative_count DESC)::INT AS negative_rank, top_keyword, top_frequency
FROM pairs LEFT JOIN tops USING (topic, country)
"""

MESSAGES_TO_SENTIMENT_SHARE = f"""
WITH {MESSAGES}, {DICTIONARIES},
kept AS (FROM (FROM messages QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY id)) WHERE {IN_NOVEMBER}),
{sentiment_score_ctes("kept", "id")}, {key_phrase_ctes("kept", "id")}, {phrases_cte("key_phrases", "id")},
{distinct_topic_ctes("kept")}
SELECT *, {SHARES} FROM (
    SELECT topic, country, iso_code, count(*) AS comment_count, {CLASS_COUNTS}
    FROM comment_topics JOIN scores USING (id) LEFT JOIN country_codes USING (country) GROUP BY ALL)
"""

COARSE_SENTIMENT_ROLLUPS = f"""
WITH {SENTIMENT_ROWS},
weighted AS (SELECT *, {SCORED_COUNT} AS weight, unnest(['hour', 'day', 'week']) AS grain FROM sentiment_rows)
SELECT grain, country, topic,
    to_timestamp(epoch(date_trunc(grain, make_timestamp(epoch_us(api_timestamp))))) AS period_start, {CLASS_SUMS},
    sum(weight * sentiment_score_avg) / nullif(sum(weight) FILTER (sentiment_score_avg IS NOT NULL), 0) AS weighted_avg,
    avg(sentiment_score_avg) AS plain_avg
FROM weighted GROUP BY ALL
"""

SMOOTHED_SCORE_SERIES = f"""
WITH {SENTIMENT_ROWS},
weighted AS (
    SELECT country, topic, {utc_date_sql("api_timestamp")} AS written_for, sentiment_score_avg AS score,
        if(sentiment_score_avg IS NULL, 0, {SCORED_COUNT}) AS weight
    FROM sentiment_rows),
calendar AS (
    SELECT country, topic,
        unnest(generate_series(min(written_for), max(written_for), INTERVAL 1 DAY))::DATE AS event_date
    FROM weighted GROUP BY country, topic)
SELECT c.*, coalesce(sum(weight) FILTER (written_for = event_date), 0)::BIGINT AS scored_count,
    sum(weight * score) FILTER (written_for = event_date) / nullif(scored_count, 0) AS day_avg,
    coalesce(sum(weight), 0)::BIGINT AS trailing_count, sum(weight * score) / nullif(trailing_count, 0) AS trailing_avg
FROM calendar c LEFT JOIN weighted w
    ON c.country = w.country AND c.topic = w.topic AND written_for BETWEEN event_date - 6 AND event_date
GROUP BY c.country, c.topic, event_date
"""

SENTIMENT_SHIFT_ALERTS = f"""
WITH {SENTIMENT_ROWS},
daily AS (
    SELECT country, topic, {utc_date_sql("api_timestamp")} AS event_date, sum({SCORED_COUNT})::BIGINT AS n,
        sum(negative_count) AS negatives
    FROM sentiment_rows GROUP BY ALL),
compared AS (
    SELECT d.country, d.topic, d.event_date, d.n, d.negatives / d.n AS x, sum(b.n)::BIGINT AS m,
        sum(b.negatives) / sum(b.n) AS y
    FROM daily d JOIN daily b
        ON d.country = b.country AND d.topic = b.topic AND b.event_date BETWEEN d.event_date - 7 AND d.event_date - 1
    WHERE d.n > 0 GROUP BY ALL HAVING m > 0)
SELECT country, topic, event_date, n AS scored_count, x AS negative_share, m AS baseline_count, y AS baseline_share,
    if(p IN (0, 1), NULL, (x - y) / sqrt(p * (1 - p) * (1 / n + 1 / m))) AS z_score,
    coalesce(round(abs(z_score), 6) >= 3, false) AS is_alert
FROM (SELECT *, (n * x + m * y) / (n + m) AS p FROM compared)
"""
