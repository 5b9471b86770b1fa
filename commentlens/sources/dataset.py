"""Readers for a job's input directory."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from commentlens.functions.identity import message_uuid
from commentlens.operators.dictionaries import active_dictionary, valid_dictionaries
from commentlens.operators.frames import union_all
from commentlens.operators.messages import accepted
from commentlens.operators.ranking import latest_per_key, merge_changes
from commentlens.sources.catalog import (
    COMMENTS,
    CURRENT_COMMENTS,
    ENRICHED_MESSAGES,
    WRITE_LOGS,
)
from commentlens.sources.files import Files
from commentlens.sources.schemas import INPUT_SCHEMAS
from commentlens.sources.streams import (
    KAFKA_SCHEME,
    is_jsonl_source,
    message_stream,
    read_parquet_stream,
)
from commentlens.sources.table import Table, TableSpec
from commentlens.sources.topic_files import DICTIONARY_FILE, read_topic_files
from commentlens.sources.warehouse import Warehouse

# Spark's minimum file split size, and the maximum row group size. Parquet splits only at row group boundaries.
MIN_SPLIT_BYTES = 4 * 2**20
ROW_GROUP_BYTES = 128 * 2**20

FILE_VERSION_COLUMNS = ["path", "length", "modificationTime"]
INGESTED_FILES = TableSpec(
    "taken_files",
    "path string, length bigint, modificationTime timestamp",
    ("path",),
    self_compacting=True,
)


class Dataset:
    """A directory of input tables, each a Parquet file or directory named ``NAME.parquet``.

    Comments and rollups are read from its write logs, from the stream processor's output in the same
    directory, or from the union of both.
    """

    def __init__(self, spark: SparkSession, input_dir: str):
        self.spark = spark
        self.folder = str(input_dir).rstrip("/")
        self._files = Files(spark)
        self._kept = Warehouse(spark, self.folder)

    def path(self, name: str) -> str:
        """Return the path of an input table."""
        return f"{self.folder}/{name}.parquet"

    def has(self, name: str) -> bool:
        """Return whether the input table exists."""
        return self._files.exists(self.path(name))

    def read(self, name: str) -> DataFrame:
        """Read an input table with its declared schema."""
        return self._parquet(self.path(name), INPUT_SCHEMAS[name])

    def read_spread(self, name: str) -> DataFrame:
        """Read an input table for expensive per-row processing, repartitioning across all cores if needed."""
        return self.spread(self.read(name), name)

    def spread(self, df: DataFrame, name: str) -> DataFrame:
        """Repartition ``df`` across all cores if the input table it was read from has too few splits."""
        return self._spread(df, self.path(name)) if self.has(name) else df

    def stream(self, name: str, max_files: int | None = None) -> DataFrame:
        """Read an input table as a stream."""
        return read_parquet_stream(
            self.spark, self.path(name), INPUT_SCHEMAS[name], max_files
        )

    def message_stream(
        self, source: str | None = None, max_files: int | None = None
    ) -> DataFrame:
        """Stream messages from ``source`` (default ``comment_messages``), repartitioning across all cores if needed."""
        source = source or self.path("comment_messages")
        return self._spread(message_stream(self.spark, source, max_files), source)

    def comment_writes(self) -> DataFrame:
        """Return all writes to the comment store."""
        return self._with_log(COMMENTS, self._streamed_comments(), "stored_comments")

    def current_comments(self, predicate: Column | None = None) -> DataFrame:
        """Return the latest stored row for each comment, optionally filtered by ``predicate``.

        A non-matching write can still supersede a matching one, so it is shuffled too, with its text columns nulled.
        If the ``current_comments`` table is populated, only the writes it has not yet ingested are shuffled.
        """
        predicate = F.lit(True) if predicate is None else predicate
        if (table := self._kept.table(CURRENT_COMMENTS)).has_writes():
            source = IncrementalSource(self, table)
            compacted_df = table.read().drop("event_date")
            changes_df = source.comment_writes()
            return (
                merge_changes(compacted_df, changes_df, ["id"], latest_comments)
                if source.found_any
                else compacted_df
            ).filter(predicate)
        writes = self.comment_writes().withColumns(
            {
                column: F.when(predicate, F.col(column))
                for column in ("body", "keywords")
            }
        )
        return latest_comments(writes).filter(predicate)

    def latest_writes(self, rollup: TableSpec) -> DataFrame:
        """Return the latest write per key across the rollup's write log and table."""
        writes = self._with_log(
            rollup, self._table_rows(rollup), WRITE_LOGS.get(rollup)
        )
        if not self.has_write_log(rollup):
            return writes
        return latest_per_key(
            writes.drop("event_date"), rollup.key, "ingest_timestamp", "write_id"
        )

    def current_rollup(self, rollup: TableSpec) -> DataFrame:
        """Return the current row per rollup key, skipping log files that the table has already ingested."""
        table = self._kept.table(rollup)
        if not (self.has_write_log(rollup) and table.has_writes()):
            return self.latest_writes(rollup)
        source = IncrementalSource(self, table)
        writes = union_all([source.read(WRITE_LOGS[rollup]), table.read()])
        if not source.found_any:
            return writes
        return latest_per_key(
            writes.drop("event_date"), rollup.key, "ingest_timestamp", "write_id"
        )

    def feed(
        self,
        table: Table,
        read_latest: Callable[["Dataset"], DataFrame],
        *version_columns: str,
    ) -> None:
        """Incrementally upsert the rows from ``read_latest``, skipping keys whose stored version is newer."""
        source = IncrementalSource(self, table)
        changes_df = read_latest(source)
        if not source.found_any:
            return
        if table.has_writes():
            stored_df = table.read().select(
                *table.spec.key, F.struct(*version_columns).alias("_stored")
            )
            is_current = F.isnull("_stored") | (
                F.struct(*version_columns) >= F.col("_stored")
            )
            changes_df = changes_df.join(
                stored_df, list(table.spec.key), "left"
            ).filter(is_current)
        table.upsert(changes_df)
        source.record()

    def has_write_log(self, rollup: TableSpec) -> bool:
        """Return whether the directory contains a write log for the rollup."""
        return rollup in WRITE_LOGS and self.has(WRITE_LOGS[rollup])

    def dictionary_source(self, path: str | None = None) -> str:
        """The path; by default that of ``topic_files``, or else of ``dictionary.json``."""
        return path or (
            self.path("topic_files")
            if self.has("topic_files")
            else self._kept.path(DICTIONARY_FILE)
        )

    def dictionaries(self, path: str | None = None) -> DataFrame:
        """Return the valid dictionary versions."""
        return valid_dictionaries(
            read_topic_files(self.spark, self.dictionary_source(path))
        )

    def active_dictionary(self, path: str | None = None) -> DataFrame:
        """Return the latest valid dictionary version, or an empty DataFrame if there is none."""
        return active_dictionary(self.dictionaries(path))

    def _streamed_comments(self) -> DataFrame | None:
        """Read streamed comments, preferring the processor's log because ``comments`` keeps only one per time bucket."""
        if self._files.exists(log_path := self._kept.path(ENRICHED_MESSAGES)):
            messages_df = self._parquet(
                log_path, f"{COMMENTS.schema}, status string, received_at timestamp"
            )
            writes = accepted(messages_df).withColumns(
                {"uuid": message_uuid(), "ingest_timestamp": F.col("received_at")}
            )
            return writes.drop("msg_offset", "received_at")
        stored_df = self._table_rows(COMMENTS)
        return None if stored_df is None else stored_df.drop("msg_offset", "event_date")

    def _parquet(self, path: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(path)

    def _table_rows(self, spec: TableSpec) -> DataFrame | None:
        table = self._kept.table(spec)
        return table.read() if table.exists() else None

    def _with_log(
        self, spec: TableSpec, stored_df: DataFrame | None, log_name: str | None
    ) -> DataFrame:
        if log_name and self.has(log_name):
            return (
                self.read(log_name)
                if stored_df is None
                else union_all([self.read(log_name), stored_df])
            )
        if stored_df is None:
            raise FileNotFoundError(
                f"{self.folder} holds neither the table {spec.name} nor a log of writes to it"
            )
        return stored_df

    def _spread(self, df: DataFrame, source: str) -> DataFrame:
        """Repartition only if the source has too few splits for the available cores; large tables are never shuffled."""
        num_cores = self.spark.sparkContext.defaultParallelism
        return (
            df
            if source.startswith(KAFKA_SCHEME) or self._keeps_busy(source, num_cores)
            else df.repartition(num_cores)
        )

    def _keeps_busy(self, source: str, num_cores: int) -> bool:
        """Return whether a scan uses more than half the cores. Runs a trial scan only if file sizes are inconclusive."""
        file_count, total_bytes = self._files.count_and_size(source)
        max_splits = max(file_count, total_bytes // MIN_SPLIT_BYTES)
        min_splits = (
            max_splits
            if is_jsonl_source(source)
            else max(file_count, total_bytes // ROW_GROUP_BYTES)
        )
        if min_splits <= num_cores / 2 < max_splits:
            probe_df = self.spark.read.schema(StructType()).parquet(source)
            min_splits = probe_df.select(F.spark_partition_id()).distinct().count()
        return min_splits > num_cores / 2


class IncrementalSource(Dataset):
    """A dataset that skips files already ingested into a target table, unless ``from_scratch`` is set.

    A manifest next to the table tracks each file's size and modification time, so a replaced file counts as new. Other
    keyed tables have no stable files and are read in full. ``found_any`` indicates whether any read found new data.
    """

    def __init__(self, dataset: Dataset, table: Table, from_scratch: bool = False):
        super().__init__(dataset.spark, dataset.folder)
        self.found_any = False
        self._target = table
        self._taken = Table(
            dataset.spark, f"{table.path}.{INGESTED_FILES.name}", INGESTED_FILES
        )
        self._resumes = not from_scratch and table.has_writes()
        self._new_files: list[pa.Table] = []

    def record(self) -> None:
        """Mark the files read so far as ingested. Call this only after the write to the target table succeeds."""
        if self._new_files:
            files_df = self.spark.createDataFrame(
                pa.concat_tables(self._new_files)
            ).coalesce(1)
            (self._taken.upsert if self._resumes else self._taken.replace)(files_df)

    def _parquet(self, path: str, schema: str) -> DataFrame:
        files_df = (
            self.spark.read.format("binaryFile").load(path).select(FILE_VERSION_COLUMNS)
        )
        new_files = (
            files_df.join(self._taken.read(), FILE_VERSION_COLUMNS, "left_anti")
            if self._resumes
            else files_df
        ).toArrow()
        if not len(new_files):
            return self.spark.createDataFrame([], schema).limit(0)
        self.found_any = True
        self._new_files.append(new_files)
        reader = self.spark.read.schema(schema)
        if self._files.is_folder(path):
            reader = reader.option("basePath", path)
        return reader.parquet(*new_files["path"].to_pylist())

    def _table_rows(self, spec: TableSpec) -> DataFrame | None:
        df = (
            None
            if self._kept.path(spec.name) == self._target.path
            else super()._table_rows(spec)
        )
        self.found_any |= df is not None
        return df

    def _with_log(
        self, spec: TableSpec, stored_df: DataFrame | None, log_name: str | None
    ) -> DataFrame:
        if (
            self._resumes
            and stored_df is None
            and not (log_name and self.has(log_name))
        ):
            return self._target.read().limit(0)
        return super()._with_log(spec, stored_df, log_name)


def latest_comments(writes: DataFrame) -> DataFrame:
    """Return the latest write for each comment."""
    return latest_per_key(writes, ["id"], "ingest_timestamp", "uuid")
