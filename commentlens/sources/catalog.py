"""Specs for all keyed tables maintained by the jobs."""

from commentlens.sources.schemas import INPUT_SCHEMAS, STORED_COMMENT
from commentlens.sources.table import TableSpec

SENTIMENT_FIGURES = "positive_count bigint, negative_count bigint, neutral_count bigint, sentiment_score_avg double"
KEYWORD_SERIES = ("topic", "country", "matched_keyword")
KEYWORD_SERIES_COLUMNS = "topic string, country string, matched_keyword string"
NEWEST_FIRST = ("subreddit", "-api_timestamp")


def _rollup_spec(
    name: str,
    dimensions: tuple[str, ...],
    metrics_ddl: str,
    precedence: tuple[str, ...] = (),
) -> TableSpec:
    """Build a rollup spec keyed by its full grain, so topics and countries never overwrite each other."""
    dimensions_ddl = ", ".join(f"{dimension} string" for dimension in dimensions)
    key = (*dimensions, "api_timestamp")
    schema = f"{dimensions_ddl}, api_timestamp timestamp, {metrics_ddl}, ingest_timestamp timestamp"
    return TableSpec(
        name, schema, key, precedence, daily=True, sort=key, self_compacting=True
    )


def _stream_table_spec(
    name: str, schema: str, key: tuple[str, ...], precedence: tuple[str, ...] = ()
) -> TableSpec:
    """Build a spec partitioned by the date of its last key column, so compaction rewrites only recent partitions."""
    return TableSpec(
        name, schema, key, precedence, daily=True, self_compacting=True, time=key[-1]
    )


def _batch_log_spec(name: str, dimensions: tuple[str, ...]) -> TableSpec:
    """Build a spec for a log of each micro-batch's results per ``api_timestamp``."""
    dimensions_ddl = ", ".join(f"{dimension} string" for dimension in dimensions)
    schema = f"{dimensions_ddl}, api_timestamp timestamp, batch_id bigint"
    return TableSpec(
        name,
        schema,
        (*dimensions, "api_timestamp", "batch_id"),
        daily=True,
        self_compacting=True,
    )


# The four rollups that back the dashboard.
COUNTRY_SENTIMENT = _rollup_spec(
    "country_sentiment", ("country", "topic"), SENTIMENT_FIGURES
)
COUNTRY_SUMMARY = _rollup_spec(
    "country_sentiment_summary",
    ("country", "topic"),
    "iso_code string, total_positive bigint, total_negative bigint, total_neutral bigint, sentiment_score_avg double",
)
TOPIC_SUMMARY = _rollup_spec(
    "topic_comment_summary", ("topic", "matched_keyword"), "comment_count bigint"
)
KEYWORD_SUMMARY = _rollup_spec(
    "topic_matched_keyword_summary", KEYWORD_SERIES, "comment_count bigint"
)
ROLLUPS = (COUNTRY_SENTIMENT, COUNTRY_SUMMARY, TOPIC_SUMMARY, KEYWORD_SUMMARY)

# Maps a rollup to the input table that holds its historical writes.
WRITE_LOGS = {
    COUNTRY_SENTIMENT: "country_sentiment_writes",
    COUNTRY_SUMMARY: "country_summary_writes",
    KEYWORD_SUMMARY: "keyword_summary_writes",
}

# Comments and messages. The live table's declared key retains only one comment per subreddit and time bucket.
DECLARED_COMMENT_KEY = ("subreddit", "api_timestamp")
COMMENTS = TableSpec(
    "comments",
    f"msg_offset bigint, {STORED_COMMENT}",
    DECLARED_COMMENT_KEY,
    precedence=("-msg_offset",),
    daily=True,
    sort=NEWEST_FIRST,
    self_compacting=True,
)
# The stream processor's log of all enriched messages. This is a Parquet streaming sink, not a keyed table.
ENRICHED_MESSAGES = "enriched_messages"
CURRENT_COMMENTS = TableSpec(
    "current_comments", STORED_COMMENT, ("id",), daily=True, sort=NEWEST_FIRST
)
QUARANTINE = _stream_table_spec(
    "quarantine",
    "msg_offset bigint, received_at timestamp, payload binary, status string",
    ("msg_offset", "payload", "received_at"),
)
RECOVERED_MESSAGES = TableSpec(
    "recovered_messages", "msg_offset bigint", ("msg_offset",), self_compacting=True
)
DISTINCT_COMMENTS = TableSpec(
    "distinct_comments",
    "id string, msg_offset bigint, subreddit string, author string, body string, upvotes int, api_timestamp timestamp",
    ("id",),
    precedence=("msg_offset",),
    self_compacting=True,
)
LABELLED_MESSAGES = _stream_table_spec(
    "labelled_messages",
    "msg_offset bigint, id string, file_id bigint, topic string, matched_keyword string, received_at timestamp",
    ("msg_offset", "received_at"),
)

# Version history of the dictionary file.
DICTIONARY_VERSIONS = TableSpec(
    "dictionary_versions",
    INPUT_SCHEMAS["topic_files"],
    ("file_id",),
    self_compacting=True,
)

# Rollup write logs, deduplicated by key.
COMPACTED_SENTIMENT = _rollup_spec(
    "compacted_country_sentiment",
    ("country", "topic"),
    "write_id bigint, positive_count int, negative_count int, neutral_count int, sentiment_score_avg double, "
    "write_count bigint",
)
CURRENT_KEYWORDS = TableSpec(
    "current_keyword_summary",
    INPUT_SCHEMAS["keyword_summary_writes"],
    KEYWORD_SUMMARY.key,
)
LATEST_KEYWORD_WRITES = _rollup_spec(
    "latest_keyword_writes",
    KEYWORD_SERIES,
    "write_id bigint, comment_count int",
    ("-ingest_timestamp", "-write_id"),
)

# Live views.
KEYWORD_FREQUENCIES = TableSpec(
    "keyword_frequencies",
    f"{KEYWORD_SERIES_COLUMNS}, frequency bigint, bucket_count bigint, last_time timestamp, batch_id bigint",
    KEYWORD_SERIES,
    self_compacting=True,
)
SLIDING_SENTIMENT = _stream_table_spec(
    "sliding_sentiment",
    f"country string, window_start timestamp, window_end timestamp, comment_count bigint, {SENTIMENT_FIGURES}",
    ("country", "window_start"),
)
SEEN_KEYWORDS = _batch_log_spec("seen_keywords", ("country", "id", "keywords"))
PHRASE_GAINS = _batch_log_spec("phrase_gains", ("country", "phrase")).with_columns(
    "comment_count bigint"
)
TRENDING_PHRASES = TableSpec(
    "trending_phrases",
    "country string, event_date date, phrase_rank int, phrase string, comment_count bigint",
    ("country", "event_date", "phrase_rank"),
    self_compacting=True,
)

# Backfill-to-streaming cutover. A comment retracted from a window has a null fetch_id for that window.
COUNTED_COMMENTS = _stream_table_spec(
    "counted_comments",
    "id string, fetch_id bigint, country string, window_start timestamp, sentiment_score float",
    ("id", "window_start"),
)
COUNTRY_WINDOWS = _stream_table_spec(
    "country_windows",
    "country string, window_start timestamp, loaded_by string, positive_count bigint, negative_count bigint, "
    "neutral_count bigint, unscored_count bigint, sentiment_score_avg double",
    ("country", "window_start"),
)

# Keyword rollup with a side output for late messages. In ARRIVAL_DAYS, each slot spans a full day.
ARRIVAL_SLOTS = _stream_table_spec(
    "arrival_slots",
    "slot timestamp, newest timestamp",
    ("slot",),
    precedence=("-newest",),
)
ARRIVAL_DAYS = TableSpec(
    "arrival_days",
    "slot timestamp, newest timestamp",
    ("slot",),
    precedence=("-newest",),
    self_compacting=True,
)
ON_TIME_COUNTS = _batch_log_spec("on_time_keyword_counts", KEYWORD_SERIES).with_columns(
    "comment_count bigint"
)
LATE_MESSAGES = _stream_table_spec(
    "late_messages",
    f"msg_offset bigint, id string, received_at timestamp, {KEYWORD_SERIES_COLUMNS}, api_timestamp timestamp, "
    "behind_seconds bigint",
    ("msg_offset", "api_timestamp"),
)

# Processor with automatic rebuilds. Live aggregates have rebuild_id 0; rebuilt aggregates have batch_id 0.
PROCESSOR_TALLIES = _stream_table_spec(
    "processor_tallies",
    f"rebuild_id bigint, batch_id bigint, {KEYWORD_SERIES_COLUMNS}, api_timestamp timestamp, comment_count bigint, "
    "positive_count bigint, negative_count bigint, neutral_count bigint, score_sum double",
    ("rebuild_id", "batch_id", *KEYWORD_SUMMARY.key),
)
TOPIC_REBUILDS = TableSpec(
    "topic_rebuilds",
    "file_id bigint, saved_micros bigint, previous_topic string, new_topic string, rebuild_id bigint, is_final boolean",
)


def get_all_table_specs() -> list[TableSpec]:
    """Return every table spec defined in this module."""
    return [spec for spec in globals().values() if isinstance(spec, TableSpec)]
