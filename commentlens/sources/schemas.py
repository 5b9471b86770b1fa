"""Explicit schemas for the input tables. Schema inference is never used."""

COMMENT_FIELDS = (
    "id string, name string, author string, body string, subreddit string, "
    "upvotes int, downvotes int, over_18 boolean, permalink string"
)
STORED_COMMENT = (
    f"uuid string, {COMMENT_FIELDS}, api_timestamp timestamp, ingest_timestamp timestamp, "
    "sentiment_score float, keywords string, country string"
)

INPUT_SCHEMAS = {
    "fetched_comments": (
        "fetch_id bigint, id string, author string, body string, subreddit string, ups int, downs int, "
        "over_18 boolean, created_utc double, permalink string, feed string, run_started_at timestamp, "
        "fetched_at timestamp"
    ),
    "comment_messages": "msg_offset bigint, received_at timestamp, payload binary",
    "stored_comments": STORED_COMMENT,
    "country_sentiment_writes": (
        "write_id bigint, country string, topic string, api_timestamp timestamp, ingest_timestamp timestamp, "
        "positive_count int, negative_count int, neutral_count int, sentiment_score_avg double"
    ),
    "country_summary_writes": (
        "write_id bigint, country string, topic string, iso_code string, api_timestamp timestamp, "
        "ingest_timestamp timestamp, total_positive int, total_negative int, total_neutral int, "
        "sentiment_score_avg double"
    ),
    "keyword_summary_writes": (
        "write_id bigint, topic string, country string, matched_keyword string, comment_count int, "
        "api_timestamp timestamp, ingest_timestamp timestamp"
    ),
    "topic_requests": "request_id bigint, requested_at timestamp, topic string, keywords_csv string",
    "topic_files": "file_id bigint, saved_at timestamp, dictionary_json string, topic_list string",
    "subreddit_countries": "subreddit string, country string",
    "country_codes": "country string, iso_code string",
    "lexicon": "word string, kind string, weight double",
    "stop_words": "word string",
    "informal_comments": "fetch_id bigint, body string",
    "sentiment_expressions": "expression string, kind string, weight double",
    "documents": "doc_id bigint, text string",
}
