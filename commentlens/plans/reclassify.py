"""Jobs that reclassify stored comments and rebuild the rollups after a topic change."""

import logging
from datetime import UTC, datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlens.concurrency import run_concurrently
from commentlens.functions.clock import timestamp_literal
from commentlens.functions.measures import comment_count, mean_score, sentiment_class
from commentlens.operators import rollups
from commentlens.operators.dictionaries import previous_dictionary, topic_changes
from commentlens.operators.frames import union_all
from commentlens.operators.many_topics import sentiment_after_changes
from commentlens.operators.matching import match_first
from commentlens.operators.ranking import salted_top_n_per_group
from commentlens.scratch import materialize
from commentlens.sources.catalog import (
    COUNTRY_SENTIMENT,
    COUNTRY_SUMMARY,
    KEYWORD_SUMMARY,
    ROLLUPS,
    TOPIC_SUMMARY,
)
from commentlens.sources.dataset import Dataset
from commentlens.sources.table import Table, TableSpec
from commentlens.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

PROCESSED_TOPIC = TableSpec(
    "processed_topic", "first_topic string, file_id bigint, processed_at timestamp"
)


class RollupRebuild:
    """A single run that labels stored comments using the active dictionary and upserts the resulting rollups."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        dictionary_path: str | None,
        output_dir: str | None,
    ):
        self.data = Dataset(spark, data_dir)
        self.warehouse = Warehouse(spark, output_dir)
        self.dictionary = materialize(
            self.data.active_dictionary(dictionary_path), "dictionary"
        )
        self.started_at = timestamp_literal(datetime.now(UTC))

    @cached_property
    def labelled(self) -> DataFrame:
        """The latest version of each comment, with its ``topic`` and ``matched_keyword``."""
        return match_first(self.data.current_comments(), self.dictionary)

    def open(self, rollup: TableSpec) -> Table:
        """Return the rollup's table after ingesting any new records from its write log."""
        table = self.warehouse.table(rollup)
        if self.data.has_write_log(rollup):
            self.data.feed(
                table, lambda source: source.latest_writes(rollup), "ingest_timestamp"
            )
        return table

    def upsert(self, table: Table, rows: DataFrame) -> None:
        """Upsert rebuilt rows, setting ``ingest_timestamp`` to this run's start time.

        Compacts immediately so that panel queries scan a single sorted copy of only the date partitions they need.
        """
        table.upsert(rows.withColumn("ingest_timestamp", self.started_at))
        table.compact()

    def open_all(self) -> list[Table]:
        """Open all four rollup tables concurrently."""
        return run_concurrently(
            self.data.spark, [partial(self.open, rollup) for rollup in ROLLUPS]
        )

    def is_due(self) -> bool:
        """Return True on the first run or if the first topic changed. An invalid dictionary is not a change."""
        processed_table = self.warehouse.table(PROCESSED_TOPIC)
        if not processed_table.has_writes():
            return True
        return not self.dictionary.join(
            processed_table.read(), "first_topic", "left_anti"
        ).isEmpty()

    def upsert_all(self, tables: list[Table]) -> None:
        """Rebuild all rollups in one pass over the comments, and mark the topic as processed only on success."""
        base_aggregates = materialize(
            rollups.build_base_aggregates(self.labelled), "tallies"
        )
        rows = rollups.build_all_rollups(
            base_aggregates, self.data.read("country_codes")
        )
        run_concurrently(
            self.data.spark,
            [partial(self.upsert, table, rows[table.spec]) for table in tables],
        )
        active_version = self.dictionary.agg(
            F.max("first_topic").alias("first_topic"), F.max("file_id").alias("file_id")
        )
        self.warehouse.table(PROCESSED_TOPIC).replace(
            active_version.withColumn("processed_at", self.started_at)
        )

    def read_back(self, table: Table) -> DataFrame:
        """Read the table's keys and metrics, with a ``rebuilt`` flag marking the rows written by this run."""
        is_rebuilt = F.col("ingest_timestamp") == self.started_at
        return (
            table.read()
            .withColumn("rebuilt", is_rebuilt)
            .drop("ingest_timestamp", "event_date")
        )

    def apply(self, rollup: TableSpec, rows: DataFrame) -> DataFrame:
        """Upsert the rows into the rollup's table and return its updated contents."""
        table = self.open(rollup)
        self.upsert(table, rows)
        return self.read_back(table)


def reclassify_history(
    spark: SparkSession,
    data_dir: str,
    *,
    dictionary_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Rebuild all four rollups in one pass over the comments if the dictionary's first topic has changed.

    The topic is marked as processed only after all tables are written, so an interrupted run is safe to
    retry. Returns the number of rows inserted, replaced and kept per table and topic.
    """
    rebuild = RollupRebuild(spark, data_dir, dictionary_path, output_dir)
    tables, before = rebuild.open_all(), None
    if rebuild.is_due():
        log.info("the first topic has changed; rebuilding the roll-ups")
        before = [
            table.read().select(F.lit(table.spec.name).alias("table_name"), "topic")
            for table in tables
        ]
        rebuild.upsert_all(tables)
    else:
        log.info("there is no new first topic; the roll-ups stay as they are")
    return _summarize_changes(rebuild, tables, before)


def reclassify_country_sentiment(
    spark: SparkSession,
    data_dir: str,
    *,
    dictionary_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Rebuild ``country_sentiment`` using the active dictionary, preserving rows for earlier topics."""
    rebuild = RollupRebuild(spark, data_dir, dictionary_path, output_dir)
    return rebuild.apply(
        COUNTRY_SENTIMENT,
        rollups.country_sentiment(rollups.with_sentiment_counts(rebuild.labelled)),
    )


def reclassify_country_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    dictionary_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Rebuild ``country_sentiment_summary``, including ISO codes, using the active dictionary."""
    rebuild = RollupRebuild(spark, data_dir, dictionary_path, output_dir)
    counts = rollups.with_sentiment_counts(rebuild.labelled)
    return rebuild.apply(
        COUNTRY_SUMMARY,
        rollups.build_country_summary(counts, rebuild.data.read("country_codes")),
    )


def reclassify_topic_comment_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    dictionary_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Rebuild ``topic_comment_summary`` (comment counts per topic, keyword and time) using the active dictionary."""
    rebuild = RollupRebuild(spark, data_dir, dictionary_path, output_dir)
    rows = rollups.build_topic_summary(rollups.with_keyword_counts(rebuild.labelled))
    return rebuild.apply(TOPIC_SUMMARY, rows).drop("rebuilt")


def reclassify_keyword_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    dictionary_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Rebuild ``topic_matched_keyword_summary`` (keyword counts per country) using the active dictionary."""
    rebuild = RollupRebuild(spark, data_dir, dictionary_path, output_dir)
    return rebuild.apply(
        KEYWORD_SUMMARY,
        rollups.build_keyword_summary(rollups.with_keyword_counts(rebuild.labelled)),
    )


def watch_topic_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    dictionary_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Replay all dictionary versions, rebuilding country sentiment each time the first topic changes.

    Changes are logged and published to the ``topic_changes`` report. In the result, ``file_id`` identifies the
    version whose rebuild last wrote the row.
    """
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    versions = data.dictionaries(dictionary_path)
    changes = warehouse.publish("topic_changes", topic_changes(versions))
    for file_id, previous_topic, new_topic, _ in sorted(changes.collect()):
        log.info(
            "version %d changes the topic from %r to %r",
            file_id,
            previous_topic,
            new_topic,
        )
    rows = sentiment_after_changes(data.current_comments(), versions, changes)
    table = warehouse.table(COUNTRY_SENTIMENT.with_columns("file_id bigint"))
    table.upsert(rows.withColumn("ingest_timestamp", F.current_timestamp()))
    return table.read().drop("ingest_timestamp", "event_date")


def topic_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how comments move between topics when the active dictionary replaces the previous one."""
    data = Dataset(spark, data_dir)
    before = match_first(
        data.current_comments(), previous_dictionary(data.dictionaries())
    )
    before = before.withColumnRenamed("topic", "old_topic").drop("matched_keyword")
    after = match_first(before, data.active_dictionary()).withColumnRenamed(
        "topic", "new_topic"
    )
    return after.groupBy("country", "old_topic", "new_topic").agg(
        comment_count(), mean_score()
    )


def sampled_sentiment_share(
    spark: SparkSession,
    data_dir: str,
    *,
    sample_size: int = 2_000,
    seed: int = 0,
    dictionary_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Preview a dictionary on a random sample of each country's comments, without the cost of a full rebuild.

    Samples the comments with the lowest hash of id and seed, so the result is independent of partitioning.
    The labelled sample is published to the ``sampled_comments`` report.
    """
    data = Dataset(spark, data_dir)
    required_cols = ["id", "country", "keywords", "sentiment_score", "permalink"]
    comments = materialize(data.current_comments().select(required_cols), "comments")
    sample = salted_top_n_per_group(
        comments,
        ["country"],
        [F.xxhash64("id", F.lit(seed)), "id"],
        sample_size,
        "draw_no",
        "id",
    )
    labelled = match_first(sample, data.active_dictionary(dictionary_path))
    published_sample = Warehouse(spark, output_dir).publish(
        "sampled_comments", labelled
    )

    is_matched = F.col("matched_keyword").isNotNull()
    conditions = {
        "matched_pct": is_matched,
        "positive_pct": is_matched & (sentiment_class() == "positive"),
        "negative_pct": is_matched & (sentiment_class() == "negative"),
    }
    percentages = [
        (100.0 * F.count_if(condition) / F.count("*")).alias(name)
        for name, condition in conditions.items()
    ]
    sample_metrics = published_sample.groupBy("country").agg(
        F.count("*").alias("sample_size"), *percentages
    )
    return (
        comments.groupBy("country").agg(comment_count()).join(sample_metrics, "country")
    )


def _summarize_changes(
    rebuild: RollupRebuild, tables: list[Table], before: list[DataFrame] | None
) -> DataFrame:
    """Summarize the rebuild's changes, if any, per rollup and topic. Rows are never deleted, so row counts suffice."""
    after = [
        rebuild.read_back(table)
        .withColumns(
            {
                "table_name": F.lit(table.spec.name),
                "size": rollups.comment_count_expr(table.spec),
            }
        )
        .select("table_name", "topic", "rebuilt", "size")
        for table in tables
    ]
    rows_kept = F.count_if(~F.col("rebuilt"))
    rows_before = F.count_if(F.isnull("rebuilt")) if before else rows_kept
    combined = union_all([*after, *(before or [])])
    return combined.groupBy("table_name", "topic").agg(
        (F.count("rebuilt") - rows_before).alias("rows_inserted"),
        (rows_before - rows_kept).alias("rows_replaced"),
        rows_kept.alias("rows_kept"),
        F.sum("size").alias("comment_total"),
    )
