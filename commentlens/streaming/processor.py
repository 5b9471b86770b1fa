"""Stream processor that builds the comments table and all four rollups from one message stream.

The pipeline consists of three queries::

    messages --> enrich --> enriched_messages --+--> store ----> comments, quarantine
                                                +--> roll up --> the four rollups

Each message is decoded, scored and labelled once, then staged in a Parquet streaming sink with exactly-once
delivery. A single stateful aggregation at the finest grain feeds all four rollups, since all groups
with the same event time are finalized together.
"""

from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlens.concurrency import run_concurrently
from commentlens.operators import rollups
from commentlens.operators.enrich import enrich
from commentlens.operators.frames import union_all
from commentlens.operators.matching import match_all
from commentlens.operators.messages import (
    accepted,
    decode_messages,
    rejected,
    drop_accepted_payloads,
)
from commentlens.operators.ranking import latest_per_key
from commentlens.plans import collector, dashboard
from commentlens.sources.catalog import COMMENTS, ENRICHED_MESSAGES, QUARANTINE, ROLLUPS
from commentlens.sources.dataset import Dataset
from commentlens.sources.warehouse import Warehouse
from commentlens.streaming.ingest import with_ingest_metadata
from commentlens.streaming.rollups import store_closed_groups, with_lateness_watermark
from commentlens.streaming.runner import StreamRun


class StreamProcessor:
    """Runs the streaming queries for a given source, dictionary, output directory and checkpoint directory."""

    def __init__(
        self,
        data: Dataset,
        warehouse: Warehouse,
        source: str | None = None,
        dictionary_path: str | None = None,
        progress_dir: str | None = None,
        max_files: int | None = None,
    ):
        self._data = data
        self._warehouse = warehouse
        self._source = source
        self._dictionary_path = dictionary_path
        self._progress_dir = progress_dir
        self._max_files = max_files
        self._tables = {
            spec: warehouse.table(spec) for spec in (COMMENTS, QUARANTINE, *ROLLUPS)
        }
        for table in self._tables.values():
            table.create()

    def catch_up(self) -> None:
        """Process all available messages, then stop.

        The rollups start only after the whole backlog is enriched, and read it as one micro-batch. No backlog
        message is therefore treated as late, regardless of rate limits or where a previous run stopped.
        """
        self._start_enriching(self._new_run(continuous=False)).wait()
        self._start_outputs(self._new_run(continuous=False)).wait()

    def start(self) -> StreamRun:
        """Start consuming the source continuously and return the running queries."""
        return self._start_outputs(
            self._start_enriching(self._new_run(continuous=True))
        )

    def summary(self) -> DataFrame:
        """Return the row count, comment count and latest event time per table and date."""
        count_exprs = {COMMENTS: F.lit(1)} | {
            rollup: rollups.comment_count_expr(rollup) for rollup in ROLLUPS
        }
        all_rows = union_all(
            self._tables[spec]
            .read()
            .withColumns({"table_name": F.lit(spec.name), "size": count_expr})
            for spec, count_expr in count_exprs.items()
        )
        return all_rows.groupBy("table_name", "event_date").agg(
            F.count("*").alias("row_count"),
            F.sum("size").alias("comment_total"),
            F.max("api_timestamp").alias("last_time"),
        )

    @cached_property
    def _enriched(self) -> DataFrame:
        decoded = drop_accepted_payloads(
            decode_messages(self._data.message_stream(self._source, self._max_files))
        )
        return match_all(
            enrich(decoded, self._data.read),
            self._data.active_dictionary(self._dictionary_path),
        )

    def _new_run(self, continuous: bool) -> StreamRun:
        return StreamRun(self._warehouse, continuous, self._progress_dir)

    def _start_enriching(self, run: StreamRun) -> StreamRun:
        writer = self._enriched.writeStream.format("parquet").option(
            "path", self._warehouse.path(ENRICHED_MESSAGES)
        )
        return run.start("processor-enrich", writer)

    def _start_outputs(self, run: StreamRun) -> StreamRun:
        reader = self._data.spark.readStream.schema(self._enriched.schema)
        messages = reader.parquet(self._warehouse.path(ENRICHED_MESSAGES))
        base_aggregates = rollups.build_base_aggregates(
            with_lateness_watermark(accepted(messages))
        )
        run.on_closed_groups("processor-roll-up", base_aggregates, self._store_rollups)
        return run.on_new_rows("processor-store", messages, self._store_comments)

    def _store_comments(self, batch: DataFrame, _: int) -> None:
        self._tables[QUARANTINE].upsert_if_any(rejected(batch))
        self._tables[COMMENTS].upsert(
            with_ingest_metadata(
                latest_per_key(accepted(batch), COMMENTS.key, "msg_offset")
            )
        )

    def _store_rollups(self, closed_groups: DataFrame) -> None:
        rollup_dfs = rollups.build_all_rollups(
            closed_groups, self._data.read("country_codes")
        )
        write_tasks = [
            partial(store_closed_groups, self._tables[rollup], df)
            for rollup, df in rollup_dfs.items()
        ]
        run_concurrently(self._data.spark, write_tasks)


def run_stream_processor(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    dictionary_path: str | None = None,
    max_files: int | None = None,
    output_dir: str | None = None,
    progress_dir: str | None = None,
    continuous: bool = False,
) -> DataFrame:
    """Populate the comments table and all four rollups from one message stream, and return a daily summary.

    The processor drains the backlog, stops, and restarts from its checkpoint. It then runs indefinitely if
    ``continuous`` is set, and otherwise processes only the messages that arrived in the meantime. ``source`` is a
    Parquet message log, a ``.jsonl`` directory or ``kafka://HOST:PORT/TOPIC``.
    """
    warehouse = Warehouse(spark, output_dir)
    processor = StreamProcessor(
        Dataset(spark, data_dir),
        warehouse,
        source,
        dictionary_path,
        progress_dir,
        max_files,
    )
    processor.catch_up()
    if continuous:
        processor.start().wait()
    else:
        processor.catch_up()
    return processor.summary()


def collector_to_dashboard(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = dashboard.START,
    end: datetime = dashboard.END,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the streaming pipeline end to end, from the collector's fetched comments to the dashboard's summary metrics.

    The comments are published as JSON Lines and consumed by the processor, and the metrics are computed from its tables.
    Rerunning with the same output directory republishes all fetched comments, as a collector restart would.
    """
    warehouse = Warehouse(spark, output_dir)
    warehouse_dir = warehouse.folder
    collector.publish_comments(spark, data_dir, output_dir=warehouse_dir)
    StreamProcessor(
        Dataset(spark, data_dir),
        warehouse,
        source=warehouse.path(collector.MESSAGE_FOLDER),
    ).catch_up()
    return dashboard.dashboard_all_selections(
        spark, warehouse_dir, start=start, end=end, output_dir=warehouse_dir
    )
