"""A rate-limited message stream ordered by arrival time, built from a source whose files may be unordered.

A staging query range-partitions each source micro-batch by ``received_at`` into files of bounded size and moves them
to the ``ready`` directory one at a time. The downstream query reads one file per core in each micro-batch.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from commentlens.operators.frames import cached
from commentlens.sources.files import Files
from commentlens.sources.schemas import INPUT_SCHEMAS
from commentlens.sources.streams import MESSAGES_PER_TASK, read_parquet_stream
from commentlens.sources.table import COMPLETE
from commentlens.sources.warehouse import EDITION_PREFIX, Warehouse
from commentlens.streaming.runner import StreamRun

BACKLOG_BATCHES = 3


class OrderedMessageSource:
    """Ordered input for the query ``name``. The initial backlog spans at least ``backlog_batches`` micro-batches."""

    def __init__(
        self, warehouse: Warehouse, name: str, backlog_batches: int = BACKLOG_BATCHES
    ):
        self._warehouse = warehouse
        self._files = Files(warehouse.spark)
        self._name = f"{name}-arrivals"
        self._files_per_batch = warehouse.spark.sparkContext.defaultParallelism
        self._backlog_files = backlog_batches * self._files_per_batch
        self._ready = warehouse.path(f"{self._name}/ready")
        self._files.make_folder(self._ready)

    def run(
        self,
        source: DataFrame,
        start_downstream: Callable[[StreamRun, DataFrame], StreamRun],
        continuous: bool,
        checkpoint_dir: str | None = None,
    ) -> None:
        """Start the staging query, call ``start_downstream`` on the ordered stream, and wait for both queries."""
        run = StreamRun(self._warehouse, continuous, checkpoint_dir).on_new_rows(
            self._name, source, self._feed
        )
        if not continuous:
            run.wait()
        spark = self._warehouse.spark
        schema = INPUT_SCHEMAS["comment_messages"]
        try:
            start_downstream(
                run,
                read_parquet_stream(spark, self._ready, schema, self._files_per_batch),
            ).wait()
        finally:
            run.stop()

    def _feed(self, batch: DataFrame, batch_id: int) -> None:
        """Stage a micro-batch as ordered files. A retry reuses a completed write and moves only the remaining files."""
        name = f"{self._name}/batch-{batch_id}"
        path = self._warehouse.path(name)
        if not any(
            self._files.exists(f"{path}/{version}/{COMPLETE}")
            for version in self._files.names(path, EDITION_PREFIX)
        ):
            with cached(batch):
                num_files = max(
                    batch.count() // MESSAGES_PER_TASK + 1,
                    0 if batch_id else self._backlog_files,
                )
                self._warehouse.publish(
                    name,
                    batch.repartitionByRange(num_files, "received_at", "msg_offset"),
                )
        self._files.hand_over(self._warehouse.latest_edition(name), self._ready)
