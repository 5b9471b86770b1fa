"""Stream processor that tracks the topic dictionary and automatically rebuilds the rollups when the topic changes.

A single query processes messages in arrival order, so a rebuild sees exactly those received before its dictionary
version was saved. Live counts and rebuilds are both stored as base aggregates in ``PROCESSOR_TALLIES``. Each rollup
row is recomputed from the aggregates of the latest rebuild containing its key, falling back to the live aggregates.
Batch retries are therefore idempotent, and a regular batch reads and writes only the last few minutes of event time.
"""

import logging
import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commentlens.concurrency import run_concurrently
from commentlens.functions.clock import utc_date
from commentlens.operators import lateness, rollups
from commentlens.operators.dictionaries import valid_dictionaries
from commentlens.operators.enrich import enrich
from commentlens.operators.frames import cached, union_all
from commentlens.operators.matching import match_all_as_of, match_first_by_version
from commentlens.operators.messages import (
    accepted,
    decode_messages,
    rejected,
    drop_accepted_payloads,
)
from commentlens.operators.ranking import latest_per_key
from commentlens.scratch import materialize
from commentlens.sources.catalog import (
    ARRIVAL_SLOTS,
    COMMENTS,
    KEYWORD_SUMMARY,
    PROCESSOR_TALLIES,
    QUARANTINE,
    ROLLUPS,
    TOPIC_REBUILDS,
)
from commentlens.sources.dataset import Dataset
from commentlens.sources.table import TableSpec
from commentlens.sources.topic_files import record_dictionary_versions
from commentlens.sources.warehouse import Warehouse
from commentlens.streaming.arrivals import BACKLOG_BATCHES, OrderedMessageSource
from commentlens.streaming.ingest import with_ingest_metadata
from commentlens.streaming.runner import StreamRun

log = logging.getLogger(__name__)

QUERY = "rebuilding-processor"
LIVE = 0


class TopicChange(NamedTuple):
    """A dictionary version that changed the first topic, and the rebuild it triggered.

    ``is_final`` is true if a later message had already arrived. A rebuild that ran after the last message is
    provisional: it is rerun if a later batch contains messages received before its version was saved.
    """

    file_id: int
    saved_micros: int
    previous_topic: str | None
    new_topic: str
    rebuild_id: int
    is_final: bool


class RebuildingProcessor:
    """Maintains the comments table, the four rollups and the ``topic_rebuilds`` log."""

    def __init__(
        self, dataset: Dataset, warehouse: Warehouse, dictionary_path: str | None = None
    ):
        self._data = dataset
        self._warehouse = warehouse
        self._dictionary_path = dataset.dictionary_source(dictionary_path)
        table_specs = (
            COMMENTS,
            QUARANTINE,
            ARRIVAL_SLOTS,
            PROCESSOR_TALLIES,
            TOPIC_REBUILDS,
        )
        self._tables = {spec: warehouse.table(spec) for spec in table_specs}
        self._tables |= {
            rollup: warehouse.table(rollup.with_columns("rebuilt boolean"))
            for rollup in ROLLUPS
        }
        for table in self._tables.values():
            table.create()

    def follow(self, run: StreamRun, messages: DataFrame) -> StreamRun:
        """Start the streaming query. ``messages`` must be in arrival order."""
        enriched = enrich(
            drop_accepted_payloads(decode_messages(messages)), self._data.read
        )
        return run.on_new_rows(QUERY, lateness.with_slot(enriched), self._process)

    def finish(self) -> None:
        """Run the rebuilds for topic changes after the last message, then compact the rollups by day."""
        completed = self._recorded()
        with self._versions() as versions:
            if pending := _get_pending_changes(versions, completed, until_micros=None):
                self._publish(
                    _repartition_by_topic_and_time(
                        self._tally_rebuilds(versions, pending)
                    )
                )
                self._record(completed, pending)
        run_concurrently(
            self._data.spark, [self._tables[rollup].compact for rollup in ROLLUPS]
        )

    def summary(self) -> DataFrame:
        """Return the row, rebuilt row and comment counts per rollup, topic and day."""
        rollup_rows = union_all(
            self._tables[spec]
            .read()
            .withColumns(
                {
                    "table_name": F.lit(spec.name),
                    "size": rollups.comment_count_expr(spec),
                }
            )
            for spec in ROLLUPS
        )
        return rollup_rows.groupBy("table_name", "topic", "event_date").agg(
            F.count("*").alias("row_count"),
            F.count_if("rebuilt").alias("rebuilt_count"),
            F.sum("size").alias("comment_total"),
        )

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch. Comments are upserted last so that a retry rebuilds from the same table state."""
        with cached(batch_df):
            received_micros = F.unix_micros("received_at")
            comments = accepted(batch_df)
            min_micros, max_micros = batch_df.agg(
                F.min(received_micros), F.max(received_micros)
            ).first()
            if min_micros is None:
                return
            recorded, *_ = run_concurrently(
                self._data.spark,
                [
                    self._recorded,
                    lambda: self._tables[QUARANTINE].upsert_if_any(rejected(batch_df)),
                    lambda: self._tables[ARRIVAL_SLOTS].upsert(
                        lateness.max_event_time_per_slot(comments)
                    ),
                ],
            )
            completed = [
                change
                for change in recorded
                if change.is_final or change.saved_micros <= min_micros
            ]
            first_slot = (
                min_micros
                // 10**6
                // lateness.REFRESH_SECONDS
                * lateness.REFRESH_SECONDS
            )
            with self._versions() as versions, cached(
                self._slots_from(first_slot)
            ) as slots:
                pending = _get_pending_changes(
                    versions, completed, until_micros=max_micros
                )
                is_recent, is_closed = self._time_filters(slots, first_slot)
                self._tally_live(comments, slots, versions, batch_id)
                is_valid = (
                    _matches_rebuild_ids(completed)
                    | (F.col("rebuild_id") == LIVE) & is_closed
                )
                existing = self._tables[PROCESSOR_TALLIES].read().filter(is_valid)
                rebuilt = (
                    [self._tally_rebuilds(versions, pending, comments)]
                    if pending
                    else []
                )

            if completed != recorded:
                self._publish(
                    self._tallies_of_history(existing, *rebuilt), replace=True
                )
            elif pending:
                self._publish(
                    self._tallies_of_history(existing.filter(is_recent), *rebuilt)
                )
            else:
                self._publish(existing.filter(is_recent))
            if pending or completed != recorded:
                self._record(completed, pending)
            self._tables[COMMENTS].upsert(
                with_ingest_metadata(
                    latest_per_key(comments, COMMENTS.key, "msg_offset")
                )
            )

    def _slots_from(self, slot_seconds: int) -> DataFrame:
        """Return the arrival slots, merging those before ``slot_seconds`` as only their max event time matters."""
        previous_slot = F.timestamp_seconds(
            F.lit(slot_seconds - lateness.REFRESH_SECONDS)
        )
        slot = F.when(F.col("slot") < previous_slot, previous_slot).otherwise(
            F.col("slot")
        )
        slots = (
            self._tables[ARRIVAL_SLOTS]
            .read()
            .groupBy(slot.alias("slot"))
            .agg(F.max("newest").alias("newest"))
        )
        # One partition per core is enough: a batch has one file per core and no more slots than messages.
        return slots.coalesce(self._data.spark.sparkContext.defaultParallelism)

    def _time_filters(
        self, slots: DataFrame, slot_seconds: int
    ) -> tuple[Column, Column]:
        """Return filters for event times after the batch's starting watermark, and at or before its ending one."""
        watermark = F.unix_seconds("newest") - lateness.ALLOWED_LATENESS_SECONDS
        prior_watermark = F.when(F.unix_seconds("slot") < slot_seconds, watermark)
        watermark_seconds = slots.agg(F.max(prior_watermark), F.max(watermark)).first()
        start_time, end_time = (
            F.timestamp_seconds(F.lit(value or 0)) for value in watermark_seconds
        )
        event_time = F.col("api_timestamp")
        return (F.col("event_date") >= utc_date(start_time)) & (
            event_time > start_time
        ), event_time <= end_time

    def _tally_live(
        self, comments: DataFrame, slots: DataFrame, versions: DataFrame, batch_id: int
    ) -> None:
        lag_df = lateness.with_seconds_behind(comments, slots)
        agg_df = rollups.build_base_aggregates(
            match_all_as_of(lag_df.filter(F.isnull("behind_seconds")), versions)
        )
        self._tables[PROCESSOR_TALLIES].upsert(
            agg_df.selectExpr("*", f"{LIVE} rebuild_id", f"{batch_id} batch_id")
        )

    def _tally_rebuilds(
        self, versions: DataFrame, pending: Sequence[TopicChange], *incoming: DataFrame
    ) -> DataFrame:
        """Compute the base aggregates for all pending rebuilds in one pass, upsert them and return the written rows.

        Stored comments have no arrival time and are included in every rebuild. If any rebuild is provisional, all
        aggregates are retained, because rolling it back would expose those of an earlier rebuild again.
        """
        stored = (
            self._tables[COMMENTS]
            .read()
            .withColumn("received_at", F.lit(None).cast("timestamp"))
        )
        comments = union_all([stored, *incoming])
        exploded = comments.select(
            "*", F.inline(_changes_with_max_event_times(pending, comments))
        )
        is_closed = (
            F.unix_seconds("api_timestamp")
            <= F.col("newest") - lateness.ALLOWED_LATENESS_SECONDS
        )
        closed = exploded.filter(_arrived_before(F.col("saved_micros")) & is_closed)
        deduplicated = latest_per_key(
            closed, ["rebuild_id", *COMMENTS.key], "msg_offset"
        )
        labelled = match_first_by_version(deduplicated, versions)
        if len(pending) > 1 and all(change.is_final for change in pending):
            labelled = _filter_to_latest_rebuilds(labelled)
        agg_df = rollups.build_base_aggregates(labelled, "rebuild_id")
        return self._tables[PROCESSOR_TALLIES].upsert(
            agg_df.withColumn("batch_id", F.lit(0))
        )

    def _tallies_of_history(
        self, existing: DataFrame, *rebuilt: DataFrame
    ) -> DataFrame:
        """Materialize existing aggregates once for all rollups and union the rebuilt ones, whose keys are all new."""
        return _repartition_by_topic_and_time(
            union_all([materialize(existing, "tallies"), *rebuilt])
        )

    def _publish(self, agg_df: DataFrame, replace: bool = False) -> None:
        """Build and write the rollups from the base aggregates, using the latest rebuild for each key."""
        rollup_dfs = rollups.build_all_rollups(
            agg_df, self._data.read("country_codes"), "rebuild_id"
        )

        def write_rollup(rollup: TableSpec) -> None:
            metadata_cols = {
                "rebuilt": F.col("rebuild_id") != LIVE,
                "ingest_timestamp": F.current_timestamp(),
            }
            latest_df = latest_per_key(
                rollup_dfs[rollup], rollup.key, "rebuild_id"
            ).withColumns(metadata_cols)
            (self._tables[rollup].replace if replace else self._tables[rollup].upsert)(
                latest_df
            )

        run_concurrently(
            self._data.spark, [partial(write_rollup, rollup) for rollup in ROLLUPS]
        )

    @contextmanager
    def _versions(self) -> Iterator[DataFrame]:
        """Yield a snapshot of the valid dictionary versions, parsed once and pinned for one batch."""
        with cached(
            valid_dictionaries(
                record_dictionary_versions(self._dictionary_path, self._warehouse)
            )
        ) as versions:
            yield versions.filter(
                F.col("file_id").isin(
                    [row.file_id for row in versions.select("file_id").collect()]
                )
            )

    def _recorded(self) -> list[TopicChange]:
        return [
            TopicChange(*row) for row in self._tables[TOPIC_REBUILDS].read().collect()
        ]

    def _record(
        self, completed: Sequence[TopicChange], pending: Sequence[TopicChange]
    ) -> None:
        """Commit the rebuilds to the log. Aggregates left by an interrupted rebuild have an ID that is never used."""
        changes = self._data.spark.createDataFrame(
            [*completed, *pending], TOPIC_REBUILDS.schema
        )
        self._tables[TOPIC_REBUILDS].replace(changes.repartition(1))
        for change in pending:
            log.info(
                "rebuilt for version %d: %r became %r",
                change.file_id,
                change.previous_topic,
                change.new_topic,
            )


def run_processor_with_rebuilds(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    dictionary_path: str | None = None,
    backlog_batches: int = BACKLOG_BATCHES,
    output_dir: str | None = None,
    progress_dir: str | None = None,
    continuous: bool = False,
) -> DataFrame:
    """Populate the comments and rollups from one stream, rebuilding the rollups whenever the first topic changes.

    Messages are labelled with the dictionary version active when they arrived; the dictionary is reloaded for every
    batch. Late messages are excluded from the live aggregates but stored as comments, so the next rebuild counts
    them. Returns the row, rebuilt row and comment counts per rollup, topic and day.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    processor = RebuildingProcessor(dataset, warehouse, dictionary_path)
    ordered_source = OrderedMessageSource(warehouse, QUERY, backlog_batches)
    ordered_source.run(
        dataset.message_stream(source), processor.follow, continuous, progress_dir
    )
    processor.finish()
    return processor.summary()


def _get_pending_changes(
    versions: DataFrame, completed: Sequence[TopicChange], until_micros: int | None
) -> list[TopicChange]:
    """Return topic changes with no rebuild, up to ``until_micros`` if set. Manual saves keep the collect small."""
    version_rows = sorted(
        versions.select(
            F.unix_micros("saved_at").alias("saved"), "file_id", "first_topic"
        ).collect()
    )
    effective_versions = list(
        {version.saved: version for version in version_rows}.values()
    )
    rebuilt = {change.file_id for change in completed}
    first_id = max([time.time_ns(), *(change.rebuild_id + 1 for change in completed)])
    return [
        TopicChange(
            new.file_id,
            new.saved,
            old and old.first_topic,
            new.first_topic,
            first_id + i,
            bool(until_micros),
        )
        for i, (old, new) in enumerate(pairwise([None, *effective_versions]))
        if (old is None or old.first_topic != new.first_topic)
        and new.file_id not in rebuilt
        and (until_micros is None or new.saved <= until_micros)
    ]


def _arrived_before(saved_micros: Column | int) -> Column:
    return F.isnull("received_at") | (F.unix_micros("received_at") < saved_micros)


def _changes_with_max_event_times(
    pending: Sequence[TopicChange], comments: DataFrame
) -> Column:
    """Return an array of change structs, each with its rebuild's max event time in seconds as ``newest``."""
    times = [
        F.when(_arrived_before(change.saved_micros), F.unix_seconds("api_timestamp"))
        for change in pending
    ]
    max_times = [
        F.lit(seconds).cast("long").alias("newest")
        for seconds in comments.agg(*map(F.max, times)).first()
    ]
    fields = ("file_id", "saved_micros", "rebuild_id")
    change_cols = [
        [F.lit(getattr(change, name)).alias(name) for name in fields]
        for change in pending
    ]
    return F.array(
        *(F.struct(*cols, max_time) for cols, max_time in zip(change_cols, max_times))
    )


def _filter_to_latest_rebuilds(labelled: DataFrame) -> DataFrame:
    """Keep only the comments from the latest rebuild present for each topic, country, keyword and event time.

    That rebuild also supersedes earlier ones at the coarser grain of the other rollups. A rebuild has at most one
    comment per community and event time, so the window partitions stay small regardless of volume.
    """
    is_latest = F.col("rebuild_id") == F.max("rebuild_id").over(
        Window.partitionBy(*KEYWORD_SUMMARY.key)
    )
    return (
        rollups.with_keyword_counts(labelled)
        .withColumn("is_last", is_latest)
        .filter("is_last")
    )


def _repartition_by_topic_and_time(agg_df: DataFrame) -> DataFrame:
    """Repartition by topic and event time. Every rollup key includes both, so each rollup shuffles only once."""
    return agg_df.repartition("topic", "api_timestamp")


def _matches_rebuild_ids(changes: Sequence[TopicChange]) -> Column:
    return (
        F.col("rebuild_id").isin([change.rebuild_id for change in changes])
        if changes
        else F.lit(False)
    )
