"""Shared DuckDB expressions and CTEs used to build the jobs' reference queries.

The queries define each job's expected output in simple relational form and are not optimized for scale. They
share no logic with the Spark implementation, which is tested against them.
"""

WHITESPACE_PATTERN = r"[ \t\n\x0b\f\r]"


def trim_sql(expr: str) -> str:
    """Return SQL that trims leading and trailing ASCII whitespace from an expression."""
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def utc_date_sql(timestamp: str) -> str:
    """Return SQL for the UTC date of a timestamp expression."""
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def sentiment_class_sql(score: str) -> str:
    """Return SQL that maps a score expression to its sentiment class."""
    return f"""CASE WHEN {score}::DOUBLE >= 0.05 THEN 'positive' WHEN {score}::DOUBLE <= -0.05 THEN 'negative'
        WHEN {score} IS NOT NULL THEN 'neutral' END"""


def phrases_cte(
    source: str, key: str, text_col: str = "keywords", cte_name: str = "phrases"
) -> str:
    """Build a CTE that explodes a comma-separated column into trimmed, lowercase, non-empty phrases with positions."""
    return f"""{cte_name} AS (
    SELECT {key}, pos, lower({trim_sql("item")}) AS phrase
    FROM (SELECT {key}, unnest(string_split({text_col}, ',')) AS item,
            generate_subscripts(string_split({text_col}, ','), 1) AS pos FROM {source})
    WHERE {trim_sql("item")} <> '')"""


def sentiment_score_ctes(source: str, key: str) -> str:
    """Build the ``word_values`` and ``scores`` CTEs, which score the sentiment of each row's ``body``."""

    def apply_modifier(valence: str, distance: int, damping: float) -> str:
        return f"""CASE kind{distance} WHEN 'negator' THEN {valence} * -0.74
            WHEN 'booster' THEN {valence} + coalesce(weight{distance}, 0) * {damping} * if({valence} < 0, -1, 1)
            ELSE {valence} END"""

    return rf"""stripped AS (
    SELECT {key}, body, pos, regexp_replace(piece, '^[[:punct:]]+|[[:punct:]]+$', '', 'g') AS token
    FROM (SELECT {key}, body, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS pos
          FROM (SELECT {key}, body, string_split_regex(body, '{WHITESPACE_PATTERN}+') AS pieces FROM {source}))),
tokens AS (
    SELECT {key}, pos, word, kind, weight,
        regexp_matches(body, '\p{{Ll}}') AND NOT regexp_matches(token, '\p{{Ll}}') AS shouted,
        min(pos) FILTER (lower(token) = 'but') OVER (PARTITION BY {key}) AS but_pos,
        lag(kind, 1) OVER w AS kind1, lag(kind, 2) OVER w AS kind2, lag(kind, 3) OVER w AS kind3,
        lag(weight, 1) OVER w AS weight1, lag(weight, 2) OVER w AS weight2, lag(weight, 3) OVER w AS weight3
    FROM stripped LEFT JOIN lexicon ON word = lower(token)
    WHERE token <> '' WINDOW w AS (PARTITION BY {key} ORDER BY pos)),
word_values AS (
    SELECT {key}, pos, word, weight + if(shouted, sign(weight) * 0.733, 0) AS v0,
        {apply_modifier("v0", 1, 1.0)} AS v1, {apply_modifier("v1", 2, 0.95)} AS v2, {apply_modifier("v2", 3, 0.9)} AS v3,
        v3 * CASE WHEN pos < but_pos THEN 0.5 WHEN pos > but_pos THEN 1.5 ELSE 1 END AS word_value
    FROM tokens WHERE kind = 'valence'),
scores AS (
    SELECT {key}, if(body <> '', round(s / sqrt(s * s + 15), 4)::FLOAT, NULL) AS sentiment_score
    FROM (SELECT {key}, body, coalesce(total, 0) + if(abs(total) > 1e-9, sign(total), 0)
                * least(length(body) - length(replace(body, '!', '')), 4) * 0.292::DOUBLE AS s
          FROM {source}
          LEFT JOIN (SELECT {key}, sum(word_value ORDER BY pos) AS total FROM word_values GROUP BY ALL)
          USING ({key})))"""


def key_phrase_ctes(source: str, key: str, text_col: str = "body") -> str:
    """Build the ``scored_phrases`` and ``key_phrases`` CTEs, which extract and rank phrases from a text column."""
    return rf"""pieces AS (
    SELECT {key}, pos, word, NOT regexp_matches(word, '^[\pL\pN_]') OR word IN (SELECT word FROM stop_words) AS breaks
    FROM (SELECT {key}, unnest(found) AS word, generate_subscripts(found, 1) AS pos
          FROM (SELECT {key}, regexp_extract_all(lower({text_col}), '[\pL\pN_]+|[^\pL\pN_ \t\n\x0b\f\r]') AS found
                FROM {source}))),
phrase_words AS (
    SELECT *, count(*) OVER (PARTITION BY {key}, run) AS word_count
    FROM (SELECT *, sum(breaks::INT) OVER (PARTITION BY {key} ORDER BY pos) AS run FROM pieces) WHERE NOT breaks),
scored_phrases AS (
    SELECT {key}, run, word_count, string_agg(word, ' ' ORDER BY pos) AS phrase, sum(ratio ORDER BY pos) AS score
    FROM (SELECT *, avg(word_count) OVER (PARTITION BY {key}, word) AS ratio FROM phrase_words) GROUP BY ALL),
key_phrases AS (
    SELECT {key}, string_agg(phrase, ',' ORDER BY round(score, 9) DESC, phrase DESC) AS keywords,
        count(*) AS phrase_count, max(score) AS top_score
    FROM scored_phrases GROUP BY ALL)"""


def distinct_topic_ctes(source: str) -> str:
    """Build the ``hits`` (case-insensitive phrase matches) and ``comment_topics`` (one row per comment and topic) CTEs."""
    return f"""hits AS (SELECT id, pos, keyword, topic FROM phrases JOIN folded_keywords ON keyword = phrase),
comment_topics AS (
    SELECT {source}.*, coalesce(topic, 'other') AS topic
    FROM {source} LEFT JOIN (SELECT DISTINCT id, topic FROM hits) USING (id))"""


def first_topic_cte(
    version_cte: str, cte_name: str = "labelled", key: str = "id"
) -> str:
    """Build a CTE that labels ``comments`` with their first keyword match in the given dictionary version."""
    return f"""{cte_name} AS (
    SELECT comments.*, coalesce(first_topic, 'other') AS topic, matched_keyword
    FROM comments LEFT JOIN (
        SELECT {key}, first_topic, arg_min(phrase, pos) AS matched_keyword
        FROM phrases JOIN exact_keywords ON keyword = phrase JOIN {version_cte} USING (file_id) GROUP BY ALL
    ) USING ({key}))"""


def _latest_writes_cte(cte_name: str, write_log: str, key: str) -> str:
    return f"""{cte_name} AS (
    FROM {write_log}
    QUALIFY row_number() OVER (PARTITION BY {key}, api_timestamp ORDER BY ingest_timestamp DESC, write_id DESC) = 1)"""


SENTIMENT_ROWS = _latest_writes_cte(
    "sentiment_rows", "country_sentiment_writes", "country, topic"
)
SUMMARY_ROWS = _latest_writes_cte(
    "summary_rows", "country_summary_writes", "country, topic"
)
KEYWORD_ROWS = _latest_writes_cte(
    "keyword_rows", "keyword_summary_writes", "topic, country, matched_keyword"
)

IN_NOVEMBER = """api_timestamp > TIMESTAMPTZ '2024-11-01 00:00:00+00'
    AND api_timestamp < TIMESTAMPTZ '2024-12-01 00:00:00+00'"""

CLASS_COUNTS = """count(*) FILTER (sentiment_score::DOUBLE >= 0.05) AS positive_count,
    count(*) FILTER (sentiment_score::DOUBLE <= -0.05) AS negative_count,
    count(*) FILTER (abs(sentiment_score::DOUBLE) < 0.05) AS neutral_count"""
CLASS_SUMS = """sum(positive_count)::BIGINT AS positive_count, sum(negative_count)::BIGINT AS negative_count,
    sum(neutral_count)::BIGINT AS neutral_count"""
MEAN_SCORE = "avg(sentiment_score::DOUBLE) AS sentiment_score_avg"
SCORED_COUNT = "(positive_count::BIGINT + negative_count + neutral_count)"
SHARES = f"""100 * positive_count / nullif({SCORED_COUNT}, 0) AS popularity,
    100 * negative_count / nullif({SCORED_COUNT}, 0) AS disliked, 100 * neutral_count / nullif({SCORED_COUNT}, 0) AS neutral"""

COMMENTS = """comments AS (
    FROM stored_comments QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingest_timestamp DESC, uuid DESC) = 1)"""
COMMENT_PHRASES = f"""{COMMENTS}, {phrases_cte("comments", "id")},
mentions AS (SELECT DISTINCT id, phrase FROM phrases)"""

SIGHTINGS = """sightings AS (
    SELECT f.*, coalesce(country, 'Unknown') AS country
    FROM fetched_comments f LEFT JOIN subreddit_countries c ON c.subreddit = lower(f.subreddit))"""

MESSAGES = """objects AS (
    SELECT msg_offset, received_at, if(try(json_type(text)) = 'OBJECT', text, NULL) AS doc
    FROM (SELECT *, try(decode(payload)) AS text FROM comment_messages)),
fields AS (
    SELECT msg_offset, received_at, doc, doc ->> 'id' AS id, doc ->> 'name' AS name, doc ->> 'author' AS author,
        doc ->> 'body' AS body, doc ->> 'subreddit' AS subreddit,
        if(json_type(doc, 'upvotes') LIKE '%BIGINT', try_cast(doc ->> 'upvotes' AS INT), NULL) AS upvotes,
        if(json_type(doc, 'downvotes') LIKE '%BIGINT', try_cast(doc ->> 'downvotes' AS INT), NULL) AS downvotes,
        if(json_type(doc, 'over_18') = 'BOOLEAN', (doc ->> 'over_18') = 'true', NULL) AS over_18,
        doc ->> 'permalink' AS permalink,
        if(json_type(doc, 'timestamp') <> 'VARCHAR', try_cast(doc ->> 'timestamp' AS DOUBLE), NULL) AS created
    FROM objects),
decoded AS (
    SELECT msg_offset,
        CASE WHEN doc IS NULL THEN 'malformed' WHEN coalesce(id, '') = '' THEN 'no_id'
            WHEN coalesce(subreddit, '') = '' THEN 'no_subreddit'
            WHEN created >= 2 ** 30 AND created < 2 ** 31 THEN 'ok' ELSE 'bad_time' END AS status,
        * EXCLUDE (msg_offset, doc, created),
        to_timestamp(if(created >= 2 ** 30 AND created < 2 ** 31, created, NULL)::FLOAT::BIGINT) AS api_timestamp
    FROM fields),
messages AS (
    SELECT d.*, coalesce(country, 'Unknown') AS country
    FROM decoded d LEFT JOIN subreddit_countries c ON c.subreddit = lower(d.subreddit) WHERE status = 'ok')"""

DICTIONARIES = f"""members AS (
    SELECT file_id, unnest(json_keys(doc)) AS topic, unnest(json_extract(doc, '$.*')) AS items,
        generate_subscripts(json_keys(doc), 1)::INT AS topic_no
    FROM (SELECT file_id, if(try(json_type(dictionary_json)) = 'OBJECT', dictionary_json, NULL) AS doc
          FROM topic_files)),
versions AS (
    SELECT file_id, saved_at, topic_list, arg_min(topic, topic_no) AS first_topic
    FROM members JOIN topic_files USING (file_id) GROUP BY ALL
    HAVING count(*) = count(DISTINCT topic)
        AND bool_and(json_type(items) = 'ARRAY' AND list_has_all(['VARCHAR'], json_type(items, '$[*]')))),
active AS (FROM versions ORDER BY file_id DESC LIMIT 1),
entries AS (
    SELECT file_id, topic_no, generate_subscripts(items ->> '$[*]', 1)::INT AS keyword_no, topic,
        unnest(items ->> '$[*]') AS keyword
    FROM members SEMI JOIN versions USING (file_id)),
listed AS (SELECT * REPLACE ({trim_sql("keyword")} AS keyword) FROM entries WHERE {trim_sql("keyword")} <> ''),
exact_keywords AS (SELECT file_id, keyword, arg_max(topic, topic_no) AS topic FROM listed GROUP BY ALL),
folded_keywords AS (
    SELECT lower(keyword) AS keyword, arg_max(topic, topic_no) AS topic
    FROM listed JOIN active USING (file_id) GROUP BY 1)"""

COMMENT_TOPICS = (
    f"""{COMMENT_PHRASES}, {DICTIONARIES}, {distinct_topic_ctes("comments")}"""
)
