"""Jobs that maintain and query the stored comments and rollups."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlens.concurrency import run_concurrently
from commentlens.functions.identity import message_uuid
from commentlens.functions.measures import (
    CLASS_COUNTS,
    CLASS_TOTALS,
    comment_count,
    sentiment_class,
)
from commentlens.operators.consistency import latest_writes, with_expired_flag
from commentlens.operators.enrich import enrich, with_sentiment
from commentlens.operators.frames import cached, union_all
from commentlens.operators.messages import (
    accepted,
    decode_messages,
    rejected,
    drop_accepted_payloads,
)
from commentlens.operators.ranking import latest_per_key, top_n_per_group
from commentlens.operators.rollups import to_country_summary
from commentlens.scratch import materialize
from commentlens.sources.catalog import (
    COMPACTED_SENTIMENT,
    COUNTRY_SENTIMENT,
    COUNTRY_SUMMARY,
    CURRENT_COMMENTS,
    CURRENT_KEYWORDS,
    KEYWORD_SUMMARY,
    QUARANTINE,
)
from commentlens.sources.dataset import Dataset, IncrementalSource, latest_comments
from commentlens.sources.table import Table
from commentlens.sources.warehouse import Warehouse


def compact_comment_store(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Compact the comment write log into ``current_comments``, deduplicated by id and partitioned by date."""
    table = Warehouse(spark, output_dir).table(
        CURRENT_COMMENTS.with_columns("version_count bigint")
    )
    source = IncrementalSource(Dataset(spark, data_dir), table, from_scratch=True)
    table.replace(
        latest_writes(source.comment_writes(), ["id"]).withColumnRenamed(
            "write_count", "version_count"
        )
    )
    source.record()
    return table.read().select(*table.columns[:-1], "event_date", "version_count")


def merge_new_comments(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert new messages into ``current_comments`` by id, and return each comment with its ``merge_action``.

    Stored comments missing from the table are ingested first. A message is enriched and written only if its comment
    is new or it was received after the stored row, so the merge is idempotent.
    """
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    table = warehouse.table(CURRENT_COMMENTS)
    quarantine = warehouse.table(QUARANTINE)
    ingest_writes = partial(
        data.feed,
        table,
        lambda source: latest_comments(source.comment_writes()),
        "ingest_timestamp",
        "uuid",
    )
    with cached(
        drop_accepted_payloads(decode_messages(data.read_spread("comment_messages")))
    ) as decoded:
        run_concurrently(
            spark, [ingest_writes, lambda: quarantine.upsert(rejected(decoded))]
        )
        existing = table.read()
        stored_timestamps = existing.select(
            "id", F.col("ingest_timestamp").alias("stored_at")
        )
        latest_messages = latest_per_key(accepted(decoded), ["id"], "msg_offset").join(
            stored_timestamps, "id", "left"
        )
        changed = enrich(
            latest_messages.filter("stored_at IS NULL OR received_at > stored_at"),
            data.read,
        )
        upserted = table.upsert(
            changed.withColumns(
                {"uuid": message_uuid(), "ingest_timestamp": F.col("received_at")}
            )
        )

    merge_action = F.when(F.isnull("stored_at"), "inserted").otherwise("updated")
    merged = upserted.join(stored_timestamps, "id", "left").withColumn(
        "merge_action", merge_action
    )
    unchanged = existing.join(upserted, "id", "left_anti").withColumn(
        "merge_action", F.lit("kept")
    )
    output_cols = [
        "subreddit",
        "body",
        "upvotes",
        "api_timestamp",
        "ingest_timestamp",
        "sentiment_score",
        "keywords",
    ]
    return union_all([merged, unchanged]).select(
        "id", "merge_action", *output_cols, "country"
    )


def rescore_history(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Rescore all stored comments with the current lexicon, and summarize the changes in sentiment class.

    The ``rescored_comments`` report contains each comment with its new score, and the previous one as ``old_score``.
    """
    data = Dataset(spark, data_dir)
    comments = data.current_comments().withColumn("old_score", F.col("sentiment_score"))
    rescored = Warehouse(spark, output_dir).publish(
        "rescored_comments", with_sentiment(comments, data.read("lexicon"))
    )
    class_cols = {
        "old_class": sentiment_class("old_score"),
        "new_class": sentiment_class(),
    }
    mean_scores = [
        F.avg("old_score").alias("old_score_avg"),
        F.avg("sentiment_score").alias("new_score_avg"),
    ]
    classified = rescored.withColumns(class_cols).fillna(
        "unscored", subset=list(class_cols)
    )
    return classified.groupBy("country", *class_cols).agg(comment_count(), *mean_scores)


def compact_rollup_writes(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Compact the country sentiment write log to the latest row per key, partitioned by date."""
    table = Warehouse(spark, output_dir).table(COMPACTED_SENTIMENT)
    writes = Dataset(spark, data_dir).read("country_sentiment_writes")
    value_struct = F.struct(
        *(column for column in writes.columns if column not in table.spec.key)
    )
    compacted = writes.groupBy(*table.spec.key).agg(
        F.max_by(value_struct, F.struct("ingest_timestamp", "write_id")).alias(
            "latest"
        ),
        F.count("*").alias("write_count"),
    )
    table.replace(compacted.select("*", "latest.*"))
    output_cols = [
        "write_id",
        "ingest_timestamp",
        *CLASS_COUNTS,
        "sentiment_score_avg",
        "write_count",
    ]
    return table.read().select(*table.spec.key, *output_cols)


def repair_country_summary(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Repair lost writes in ``country_sentiment_summary`` by reconciling it against ``country_sentiment``.

    Returns the ``added`` or ``corrected`` rows and publishes them to the ``summary_repairs`` report. Each is stored
    with the ``ingest_timestamp`` of its source write. If a mismatched summary row is newer, ``country_sentiment``
    lost the write instead: the row is left unchanged and its key is published to the ``newer_summary_rows`` report.
    """
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    table = warehouse.table(COUNTRY_SUMMARY)
    key_cols = list(COUNTRY_SUMMARY.key)
    data.feed(
        table, lambda source: source.latest_writes(COUNTRY_SUMMARY), "ingest_timestamp"
    )
    expected = to_country_summary(
        data.current_rollup(COUNTRY_SENTIMENT),
        data.read("country_codes"),
        "ingest_timestamp",
    )
    metrics = F.struct(*CLASS_TOTALS, F.round("sentiment_score_avg", 9).alias("mean"))
    stored = table.read().select(
        *key_cols, metrics.alias("stored"), F.col("ingest_timestamp").alias("stored_at")
    )
    mismatches = materialize(
        expected.join(stored, key_cols, "left").filter(
            ~metrics.eqNullSafe(F.col("stored"))
        ),
        "differing",
    )

    is_newer = F.coalesce(F.col("stored_at") > F.col("ingest_timestamp"), F.lit(False))
    warehouse.publish(
        "newer_summary_rows", mismatches.filter(is_newer).select(*key_cols)
    )
    updates = mismatches.filter(~is_newer).withColumn(
        "repair", F.when(F.isnull("stored"), "added").otherwise("corrected")
    )
    repairs = warehouse.publish(
        "summary_repairs", updates.drop("ingest_timestamp", "stored", "stored_at")
    )
    table.upsert_if_any(updates)
    table.compact()
    return repairs


def expire_old_topics(
    spark: SparkSession,
    data_dir: str,
    *,
    dictionary_path: str | None = None,
    output_dir: str | None = None
) -> DataFrame:
    """Delete rows for expired topics from ``current_keyword_summary``.

    New write log records are ingested first. The ``expired_topics`` report counts the rows deleted per topic.
    """
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    table = warehouse.table(CURRENT_KEYWORDS)
    data.feed(
        table,
        lambda source: source.latest_writes(KEYWORD_SUMMARY),
        "ingest_timestamp",
        "write_id",
    )
    warehouse.publish(
        "expired_topics", expire_topics(table, data.active_dictionary(dictionary_path))
    )
    return table.read().select(*table.spec.key, "write_id", "comment_count")


def expire_topics(table: Table, dictionary: DataFrame) -> DataFrame:
    """Delete a rollup's rows for topics that are no longer current, and return ``rows_removed`` per expired topic."""
    flagged = with_expired_flag(table.read(), dictionary)
    table.replace(flagged.filter(~F.col("expired")))
    return (
        flagged.filter("expired")
        .groupBy("topic")
        .agg(F.count("*").alias("rows_removed"))
    )


def comment_by_uuid(
    spark: SparkSession, data_dir: str, *, uuid: str | None = None
) -> DataFrame:
    """Look up a stored comment write by its surrogate key, defaulting to the latest write."""
    writes = Dataset(spark, data_dir).comment_writes()
    if uuid is None:
        uuid = writes.agg(F.max(F.struct("ingest_timestamp", "uuid"))["uuid"]).first()[
            0
        ]
    return writes.filter(F.col("uuid") == uuid).distinct()


def recent_comments(
    spark: SparkSession, data_dir: str, *, limit: int = 100
) -> DataFrame:
    """Return the most recent stored comments per subreddit, ranked from 1."""
    comments = Dataset(spark, data_dir).current_comments()
    ranked = top_n_per_group(
        comments, ["subreddit"], [F.desc("api_timestamp"), "id"], limit, "recency_rank"
    )
    return ranked.select(
        "subreddit",
        "recency_rank",
        "id",
        "author",
        "body",
        "api_timestamp",
        "sentiment_score",
    )
