"""Encode, decode and validate JSON comment messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commentlens.functions.clock import MAX_EPOCH_EXCLUSIVE, round_to_bucket
from commentlens.operators.frames import with_column_once
from commentlens.operators.strict_json import with_parsed_json, restore_number_literals

ACCEPTED = "ok"
# Fields sent by the collector. created_utc is serialized as timestamp.
SENT_VALUES = (
    "id",
    "author",
    "body",
    "subreddit",
    "upvotes",
    "downvotes",
    "over_18",
    "created_utc",
    "permalink",
)
MESSAGE_SCHEMA = (
    "struct<id string, name string, author string, body string, subreddit string, "
    "upvotes {integer}, downvotes {integer}, over_18 {boolean}, permalink string, timestamp {number}>"
)
TEXT_FIELDS = ("id", "name", "author", "body", "subreddit", "permalink")
SCALAR_FIELDS = "upvotes int, downvotes int, over_18 boolean, timestamp double"
NULLIFY_INVALID_TYPES_EXPR = """IF(_loose IS NULL, NULL, struct(
    _loose.id, _loose.name, _loose.author, _loose.body, _loose.subreddit,
    _scalars.upvotes, _scalars.downvotes, _scalars.over_18, _loose.permalink, _scalars.timestamp))"""
STATUS_EXPR = f"""CASE
    WHEN _malformed THEN 'malformed'
    WHEN coalesce(id, '') = '' THEN 'no_id'
    WHEN coalesce(subreddit, '') = '' THEN 'no_subreddit'
    WHEN api_timestamp IS NULL THEN 'bad_time'
    ELSE '{ACCEPTED}' END"""
PERMALINK_PATTERN = r"^/r/([^/]+)/comments/[^/]+/[^/]*/([^/]+)/"


def build_message_json() -> Column:
    """Serialize a row's collector fields as a single-line JSON message."""
    fields = (
        F.col(name).alias("timestamp" if name == "created_utc" else name)
        for name in SENT_VALUES
    )
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def decode_messages(messages: DataFrame) -> DataFrame:
    """Parse each payload into comment fields, ``created_utc``, ``api_timestamp`` and a validation ``status``.

    The status is ``ok`` or the first failed check: ``malformed``, ``no_id``, ``no_subreddit``, ``bad_time``.
    Spark's parser does not distinguish type mismatches from malformed JSON, so the few payloads it rejects are
    reparsed: with an all-string schema to check that they are well formed, and leniently for numbers and booleans.
    """
    text = F.expr("try_validate_utf8(CAST(payload AS string))")
    typed_schema = MESSAGE_SCHEMA.format(
        integer="int", boolean="boolean", number="double"
    )
    string_schema = MESSAGE_SCHEMA.format(
        integer="string", boolean="string", number="string"
    )
    parsed = with_parsed_json(
        with_parsed_json(messages, "_typed", text, typed_schema),
        "_loose",
        F.when(F.isnull("_typed"), text),
        string_schema,
    )
    scalars = F.from_json(
        F.when(F.isnotnull("_loose"), text),
        SCALAR_FIELDS,
        {"allowNonNumericNumbers": "false"},
    )
    parsed = with_column_once(parsed, "_scalars", scalars)
    comments = with_column_once(
        parsed, "_comment", F.coalesce("_typed", F.expr(NULLIFY_INVALID_TYPES_EXPR))
    )
    flattened = comments.select(
        *messages.columns, "_comment.*", F.isnull("_comment").alias("_malformed")
    )
    flattened = restore_number_literals(
        flattened, F.when(~F.col("_malformed"), text), TEXT_FIELDS
    )
    return _with_time_and_status(
        flattened.withColumnRenamed("timestamp", "created_utc")
    )


def repair_messages(decoded: DataFrame) -> DataFrame:
    """Fill a missing ID or subreddit from the permalink, convert millisecond timestamps to seconds, and revalidate."""

    def fill_from_permalink(column: str, group_index: int) -> Column:
        extracted = F.regexp_extract("permalink", PERMALINK_PATTERN, group_index)
        return F.when(F.col(column) != "", F.col(column)).when(
            extracted != "", extracted
        )

    epoch = F.col("created_utc")
    repaired_cols = {
        "id": fill_from_permalink("id", 2),
        "subreddit": fill_from_permalink("subreddit", 1),
        "created_utc": F.when(epoch >= MAX_EPOCH_EXCLUSIVE, epoch / 1000).otherwise(
            epoch
        ),
        "_malformed": F.col("status") == "malformed",
    }
    return _with_time_and_status(decoded.withColumns(repaired_cols))


def accepted(decoded: DataFrame) -> DataFrame:
    """Return the decoded messages that passed validation."""
    return decoded.filter(F.col("status") == ACCEPTED).drop("status", "payload")


def rejected(decoded: DataFrame) -> DataFrame:
    """Return the decoded messages that failed validation."""
    return decoded.filter(F.col("status") != ACCEPTED)


def drop_accepted_payloads(decoded: DataFrame) -> DataFrame:
    """Null out accepted payloads to halve the data size before persisting. Only rejected messages need theirs."""
    return decoded.withColumn(
        "payload", F.when(F.col("status") != ACCEPTED, F.col("payload"))
    )


def _with_time_and_status(parsed: DataFrame) -> DataFrame:
    timestamped = parsed.withColumn(
        "api_timestamp", round_to_bucket(F.col("created_utc"))
    )
    return timestamped.withColumn("status", F.expr(STATUS_EXPR)).drop("_malformed")
