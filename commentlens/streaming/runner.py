"""Start a job's streaming queries and await their termination."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from commentlens.operators.frames import cached
from commentlens.operators.lateness import REFRESH_SECONDS
from commentlens.session import (
    LARGE_STATE_SETTINGS,
    apply_missing_settings,
    get_settings_for_master,
)
from commentlens.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

POLL_SECONDS = 1

BatchWriter = Callable[[DataFrame, int], None]


class StreamRun:
    """Manages the streaming queries of one job. Each query checkpoints under its own name and resumes from there.

    A continuous run triggers every ten seconds until stopped; otherwise the run processes available data and exits.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        continuous: bool = False,
        progress_dir: str | None = None,
    ):
        self._spark = warehouse.spark
        self._progress_dir = progress_dir or warehouse.path("progress")
        self._trigger = (
            {"processingTime": f"{REFRESH_SECONDS} seconds"}
            if continuous
            else {"availableNow": True}
        )
        self.queries: dict[str, StreamingQuery] = {}

    def start(
        self,
        name: str,
        writer: DataStreamWriter,
        settings: dict[str, str] | None = None,
    ) -> "StreamRun":
        """Start a query, using ``settings`` for configs the session hasn't set. Stop all queries if startup fails."""
        applied_keys = apply_missing_settings(
            self._spark, get_settings_for_master(self._spark) | (settings or {})
        )
        try:
            writer = writer.option(
                "checkpointLocation", f"{self._progress_dir}/{name}"
            ).trigger(**self._trigger)
            self.queries[name] = writer.start()
        except BaseException:
            self.stop()
            raise
        finally:
            # A query copies the session config at startup, so it is safe to restore the caller's settings.
            for key in applied_keys:
                self._spark.conf.unset(key)
        return self

    def on_new_rows(
        self, name: str, rows: DataFrame, write_fn: BatchWriter
    ) -> "StreamRun":
        """Start an append-mode query that passes each micro-batch of new rows to ``write_fn``."""
        return self.start(
            name, rows.writeStream.outputMode("append").foreachBatch(write_fn)
        )

    def on_closed_groups(
        self, name: str, agg_df: DataFrame, write_fn: Callable[[DataFrame], None]
    ) -> "StreamRun":
        """Start a query that passes groups finalized by the watermark to ``write_fn``. Most batches emit none."""

        def write_if_not_empty(batch_df: DataFrame, _: int) -> None:
            with cached(batch_df):
                # Use count() rather than isEmpty(): every partition must be consumed for its state to be committed.
                if batch_df.count():
                    write_fn(batch_df)

        return self.on_new_rows(name, agg_df, write_if_not_empty)

    def on_updates(
        self, name: str, agg_df: DataFrame, write_fn: BatchWriter
    ) -> "StreamRun":
        """Start an update-mode query that passes the groups changed by each micro-batch to ``write_fn``.

        No watermark evicts these groups, so state is kept on disk unless the session configures its own state store.
        """
        return self.start(
            name,
            agg_df.writeStream.outputMode("update").foreachBatch(write_fn),
            LARGE_STATE_SETTINGS,
        )

    def wait(self) -> None:
        """Block until all queries terminate. On the first failure, stop the others and raise the error."""
        try:
            running = list(self.queries.values())
            while running:
                running = [
                    query
                    for query in running
                    if not query.awaitTermination(POLL_SECONDS)
                ]
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop all queries and log any late data dropped by the watermark in their recent batches."""
        for name, query in self.queries.items():
            query.stop()
            operators = [
                operator
                for progress in query.recentProgress
                for operator in progress.stateOperators
            ]
            if num_dropped := sum(
                operator.numRowsDroppedByWatermark for operator in operators
            ):
                log.warning(
                    "%s dropped late arrivals for %d groups that were already closed",
                    name,
                    num_dropped,
                )
