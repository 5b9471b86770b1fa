"""Standalone jobs for each enrichment step."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlens.functions.clock import (
    BUCKET_SECONDS,
    floor_time,
    round_to_bucket,
    format_utc,
)
from commentlens.functions.full_rules import FullSentimentRules
from commentlens.functions.identity import record_uuid, stable_comment_id
from commentlens.functions.measures import sentiment_class
from commentlens.functions.sentiment import SentimentRules
from commentlens.operators import enrich
from commentlens.operators.joins import fits_broadcast
from commentlens.operators.messages import (
    decode_messages,
    rejected,
    drop_accepted_payloads,
)
from commentlens.scratch import materialize
from commentlens.sources.catalog import QUARANTINE
from commentlens.sources.dataset import Dataset
from commentlens.sources.warehouse import Warehouse


def parse_comment_messages(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Decode messages, assign each an event time and status, and upsert rejected ones into ``quarantine``."""
    messages = Dataset(spark, data_dir).read_spread("comment_messages")
    decoded = materialize(
        drop_accepted_payloads(decode_messages(messages)), "decoded-messages"
    )
    Warehouse(spark, output_dir).table(QUARANTINE).upsert(rejected(decoded))
    fields = [
        "id",
        "name",
        "author",
        "body",
        "subreddit",
        "upvotes",
        "downvotes",
        "over_18",
        "permalink",
    ]
    return decoded.select("msg_offset", "status", *fields, "api_timestamp")


def event_time_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fetched comment's creation time: exact, rounded as stored, and floored to a 128-second window."""
    exact_time = F.timestamp_seconds("created_utc")
    rounded_time = round_to_bucket(F.col("created_utc"))
    fetched_comments = Dataset(spark, data_dir).read("fetched_comments")
    return fetched_comments.select(
        "fetch_id",
        exact_time.alias("exact_time"),
        rounded_time.alias("api_timestamp"),
        format_utc(rounded_time).alias("api_time_text"),
        floor_time(exact_time, BUCKET_SECONDS).alias("window_start"),
        (F.unix_seconds(rounded_time) - F.unix_seconds(exact_time))
        .cast("int")
        .alias("shift_seconds"),
    )


def assign_comment_uuids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each fetched record a UUID, plus a stable ID shared by all fetches of the same comment."""
    fetched_comments = Dataset(spark, data_dir).read("fetched_comments")
    return fetched_comments.select(
        "fetch_id",
        "id",
        record_uuid(F.lit("sighting"), "fetch_id", "id").alias("uuid"),
        stable_comment_id("id", "permalink").alias("stable_id"),
    )


def comment_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each fetched comment's country by subreddit and add the ISO country code."""
    dataset = Dataset(spark, data_dir)
    fetched_comments = dataset.read("fetched_comments").select("fetch_id", "subreddit")
    comments_with_country = enrich.with_country(
        fetched_comments, dataset.read("subreddit_countries")
    )
    return enrich.with_iso_code(comments_with_country, dataset.read("country_codes"))


def sentiment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and classify each fetched comment using the lexicon and the emphasis, negation and contrast rules."""
    return _scores(Dataset(spark, data_dir), SentimentRules())


def sentiment_scores_all_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score fetched comments, also handling idioms, emoticons, question marks, multi-word dampeners and special negations."""
    return _scores(Dataset(spark, data_dir), FullSentimentRules())


def informal_sentiment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score ``informal_comments`` with all rules plus the idioms, emoticons and emoji in ``sentiment_expressions``."""
    dataset = Dataset(spark, data_dir)
    expressions = dataset.read("sentiment_expressions")
    if not fits_broadcast(expressions):
        raise ValueError(
            "sentiment_expressions is too large to be compiled into one pattern"
        )
    return _scores(
        dataset,
        FullSentimentRules(expressions=tuple(sorted(expressions.collect()))),
        "informal_comments",
    )


def key_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each fetched comment's key phrases, highest score first, in the comma-separated storage format."""
    dataset = Dataset(spark, data_dir)
    summaries = enrich.with_phrase_summary(
        dataset.read_spread("fetched_comments"), dataset.read("stop_words")
    )
    return summaries.select("fetch_id", "keywords", "phrase_count", "top_score")


def document_key_phrases(
    spark: SparkSession, data_dir: str, *, limit: int = 10
) -> DataFrame:
    """Return the top-ranked distinct key phrases from the full text of each long document."""
    dataset = Dataset(spark, data_dir)
    top_phrases = enrich.top_phrases(
        dataset.read_spread("documents"), dataset.read("stop_words"), limit
    )
    return top_phrases.select(
        "doc_id", "phrase_rank", "phrase", "score", "word_count", "occurrences"
    )


def _scores(
    dataset: Dataset, rules: SentimentRules, table_name: str = "fetched_comments"
) -> DataFrame:
    scored = enrich.with_sentiment(
        dataset.read_spread(table_name), dataset.read("lexicon"), rules
    )
    return scored.select(
        "fetch_id", "sentiment_score", sentiment_class().alias("sentiment_class")
    )
