"""Convert sightings (comment snapshots fetched by the collector's backfill and live feeds) into messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commentlens.operators.messages import SENT_VALUES, build_message_json
from commentlens.operators.ranking import latest_per_key, salted_top_n_per_group
from commentlens.scratch import materialize

BACKFILL_LIMIT = 20_000
DELETED_AUTHOR = "deleted"


def normalise_sightings(sightings: DataFrame) -> DataFrame:
    """Rename the vote columns to match the message schema, and fill null authors with ``deleted``."""
    return sightings.withColumnsRenamed(
        {"ups": "upvotes", "downs": "downvotes"}
    ).fillna({"author": DELETED_AUTHOR})


def known_author() -> Column:
    """Return a comment's ``author``, or null if the account was deleted."""
    return F.nullif(F.col("author"), F.lit(DELETED_AUTHOR))


def latest_sightings(sightings: DataFrame) -> DataFrame:
    """Return the latest sighting of each comment."""
    return latest_per_key(sightings, ["id"], "fetched_at", "fetch_id")


def latest_per_community(
    sightings: DataFrame, limit: int = BACKFILL_LIMIT
) -> DataFrame:
    """Return the ``limit`` newest comments per subreddit (case-insensitive), with ``recency_rank``."""
    comments = latest_sightings(sightings.filter(F.col("subreddit").isNotNull()))
    comments = comments.withColumn("subreddit", F.lower("subreddit"))
    return salted_top_n_per_group(
        comments,
        ["subreddit"],
        [F.desc("created_utc"), "id"],
        limit,
        "recency_rank",
        unique="id",
    )


def sightings_to_send(
    sightings: DataFrame, backfill_limit: int = BACKFILL_LIMIT
) -> DataFrame:
    """Select the newest backfill sightings per run and subreddit, plus live ones created after the run started.

    Only the sort keys are ranked, to find the cutoff for each backfill that reaches the limit.
    This avoids shuffling the comment text.
    """
    if backfill_limit < 1:
        raise ValueError("the backfill limit must be at least 1")
    backfill_keys = ["run_started_at", "_community"]
    recency = F.struct("created_utc", "fetch_id")
    with_community = sightings.filter(F.col("subreddit").isNotNull()).withColumn(
        "_community", F.lower("subreddit")
    )
    is_backfill = F.col("feed") == "backfill"

    newest_first = [F.desc("created_utc"), F.desc("fetch_id")]
    ranked = salted_top_n_per_group(
        with_community.filter(is_backfill),
        backfill_keys,
        newest_first,
        backfill_limit,
        "_rank",
        "fetch_id",
    )
    cutoffs = ranked.filter(F.col("_rank") == backfill_limit).select(
        *backfill_keys, recency.alias("_oldest")
    )

    in_backfill = is_backfill & (
        F.col("_oldest").isNull() | (recency >= F.col("_oldest"))
    )
    in_live_tail = (F.col("feed") == "live") & (
        F.timestamp_seconds("created_utc") > F.col("run_started_at")
    )
    with_cutoff = with_community.join(
        materialize(cutoffs, "backfill-ends"), backfill_keys, "left"
    )
    return with_cutoff.filter(in_backfill | in_live_tail).select(*sightings.columns)


def encode_messages(sightings: DataFrame) -> DataFrame:
    """Encode each sighting as a single-line JSON ``message``, alongside ``fetch_id`` and the nine message fields."""
    return normalise_sightings(sightings).select(
        "fetch_id", build_message_json().alias("message"), *SENT_VALUES
    )


def merge_sightings(sightings: DataFrame) -> DataFrame:
    """Return one row per comment with its latest values, sighting counts per feed, and whether its body changed."""
    values = F.struct("fetch_id", "subreddit", "author", "body", "upvotes", "downvotes")
    bodies_differ = ~F.min("body").eqNullSafe(F.max("body"))
    body_sometimes_null = F.count("body").between(1, F.count("*") - 1)
    merged = (
        normalise_sightings(sightings)
        .groupBy("id")
        .agg(
            F.max_by(values, F.struct("fetched_at", "fetch_id")).alias("latest"),
            F.count_if(F.col("feed") == "backfill").alias("backfill_count"),
            F.count_if(F.col("feed") == "live").alias("live_count"),
            F.min("fetched_at").alias("first_fetched_at"),
            (bodies_differ | body_sometimes_null).alias("edited"),
        )
    )
    return merged.select(
        "id", "latest.*", "backfill_count", "live_count", "first_fetched_at", "edited"
    )
