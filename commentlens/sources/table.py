"""Merge-on-read keyed tables on plain Parquet, with overwrite and upsert support."""

import time
from dataclasses import dataclass, replace
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from commentlens.functions.clock import utc_date
from commentlens.operators.ranking import first_per_key, merge_changes
from commentlens.sources.files import Files

WRITE = "write"
# Write kinds: a full table snapshot, a snapshot of some date partitions, or new and updated rows.
SNAPSHOT = "snapshot"
DAYS = "days"
UPSERT = "upsert"
COMPLETE = "_SUCCESS"
MAX_UPSERTS = 32
# Retain superseded writes for this long so that in-flight reads can finish.
RETENTION_SECONDS = 3600
# Each broadcast key takes about 250 bytes, regardless of file compression.
MAX_BROADCAST_KEYS = 200_000
# Skip the row count when the upsert files total no more than this size.
UNCOUNTED_BYTES = 128 * 2**10


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, key and layout. In ``precedence`` and ``sort``, a leading minus means descending.

    Rows are deduplicated by ``key``, keeping the first by ``precedence`` and breaking ties by the latest
    write. A ``daily`` table also has ``event_date``, the UTC date of its ``time`` column, and is compacted into
    one partition per date, ordered by ``sort``. A ``self_compacting`` table compacts after ``MAX_UPSERTS`` upserts.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    precedence: tuple[str, ...] = ()
    daily: bool = False
    sort: tuple[str, ...] = ()
    self_compacting: bool = False
    time: str = "api_timestamp"

    @property
    def has_separate_days(self) -> bool:
        """Whether a row can only replace rows in its own date partition."""
        return self.daily and self.time in self.key

    def with_columns(self, schema: str) -> "TableSpec":
        """Return a copy of the spec with additional columns, which are null in rows written without them."""
        return replace(self, schema=f"{self.schema}, {schema}")


class Table:
    """A table stored as a directory of immutable writes, each named ``write=TIME-KIND``.

    A write is visible only once committed, so a job that fails mid-write changes nothing, and upserts are
    idempotent. Any number of jobs may upsert and compact concurrently; ``replace`` requires exclusive access.

    A DataFrame from ``read`` is a consistent snapshot for at least the retention period. After that, compaction
    deletes the superseded writes made by this instance, so they don't accumulate in a long-running stream.
    """

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.path = path
        self.spec = spec
        self._spark = spark
        self._files = Files(spark)
        self._schema = StructType.fromDDL(spec.schema)
        self._own_writes: set[str] = set()

    @property
    def columns(self) -> list[str]:
        """The column names in the declared schema."""
        return self._schema.fieldNames()

    def exists(self) -> bool:
        """Return whether the table directory exists."""
        return self._files.exists(self.path)

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        self._files.make_folder(self.path)

    def has_writes(self) -> bool:
        """Return whether the table has any committed writes."""
        return any(self._live_writes())

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._resolved(*self._live_writes())

    def upsert(self, rows: DataFrame) -> DataFrame:
        """Upsert ``rows``, which must be unique by key, and return them as read back from storage."""
        name = self._new_name(UPSERT)
        self._write(name, rows)
        written_df = self._read_upserts([name]).drop(WRITE)
        uncompacted_upserts = list(
            takewhile(
                lambda write_name: write_name.endswith(UPSERT),
                reversed(self._all_writes()),
            )
        )
        if name not in uncompacted_upserts:
            # Retry: a concurrent compaction supersedes this write and may not have included it.
            return self.upsert(written_df)
        if self.spec.self_compacting and len(uncompacted_upserts) >= MAX_UPSERTS:
            self.compact()
        return written_df

    def upsert_if_any(self, rows: DataFrame) -> None:
        """Upsert ``rows`` if non-empty. They are evaluated twice, so they should be cached or materialized."""
        if not rows.isEmpty():
            self.upsert(rows)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which must be unique by key."""
        self._write(self._new_name(SNAPSHOT), rows)

    def compact(self) -> int:
        """Compact pending upserts and return their count. With independent date partitions, rewrite only changed ones."""
        if not self._live_writes()[1]:
            return 0
        for expired_write in self._own_writes.intersection(
            self.superseded_writes(RETENTION_SECONDS)
        ):
            self._files.remove_folder(f"{self.path}/{expired_write}")
            self._own_writes.remove(expired_write)
        name = self._new_name(DAYS if self.spec.has_separate_days else SNAPSHOT)
        # Create the directory before listing writes, so an upsert that commits later detects this compaction.
        self._files.make_folder(f"{self.path}/{name}")
        snapshots, upserts = self._live_writes(before=name)
        rows = self._resolved(snapshots, upserts)
        self._write(
            name,
            (
                rows.filter(build_date_partition_filter(self._read_upserts(upserts)))
                if self.spec.has_separate_days
                else rows
            ),
        )
        return len(upserts)

    def superseded_writes(self, retention_seconds: float) -> list[str]:
        """Return the committed writes that were superseded at least ``retention_seconds`` ago."""
        cutoff = f"{WRITE}={time.time_ns() - int(retention_seconds * 1e9)}"
        snapshots, _ = self._live_writes(before=cutoff)
        if not snapshots:
            return []
        referenced_writes = {
            name for name in snapshots if name.endswith(SNAPSHOT)
        } | set(self._newest_by_day(snapshots).values())
        older_writes = [name for name in self._all_writes() if name < snapshots[-1]]
        return [
            name
            for name in older_writes
            if name not in referenced_writes and self._is_done(name)
        ]

    def _resolved(self, snapshots: list[str], upserts: list[str]) -> DataFrame:
        """Merge later upserts into the base data. Small change sets are applied without shuffling the base."""
        if snapshots:
            base_df, pending_upserts = self._read_snapshots(snapshots), upserts
        else:
            base_df, pending_upserts = self._read_upserts(upserts[:1]), upserts[1:]
        if not pending_upserts:
            return base_df.drop(WRITE)
        changes_df = self._read_upserts(pending_upserts)
        exceeds_broadcast_limit = self._hold_many_rows(pending_upserts)
        if self.spec.precedence:
            return merge_changes(
                base_df,
                changes_df,
                self.spec.key,
                self._winners,
                exceeds_broadcast_limit,
            ).drop(WRITE)
        hinted_changes_df = (
            changes_df.hint("merge") if exceeds_broadcast_limit else changes_df
        )
        unchanged_df = base_df.join(
            hinted_changes_df,
            [base_df[key].eqNullSafe(hinted_changes_df[key]) for key in self.spec.key],
            "left_anti",
        )
        return unchanged_df.unionByName(
            self._winners(changes_df) if len(pending_upserts) > 1 else changes_df
        ).drop(WRITE)

    def _hold_many_rows(self, upserts: list[str]) -> bool:
        """Return whether there are too many keys to broadcast. Spark estimates by file size, which can hide millions."""
        total_bytes = sum(
            self._files.count_and_size(f"{self.path}/{name}")[1] for name in upserts
        )
        return (
            total_bytes > UNCOUNTED_BYTES
            and self._read_upserts(upserts).count() > MAX_BROADCAST_KEYS
        )

    def _winners(self, rows: DataFrame) -> DataFrame:
        """Deduplicate by key, adding ``event_date`` to the key where possible to preserve partition pruning."""
        key = (
            [*self.spec.key, "event_date"]
            if self.spec.has_separate_days
            else self.spec.key
        )
        return first_per_key(
            rows, key, [*_to_sort_columns(self.spec.precedence), F.desc(WRITE)]
        )

    def _read_upserts(self, upserts: list[str]) -> DataFrame:
        return self._dated(self._read_folders(upserts, f"{WRITE} string"))

    def _read_snapshots(self, snapshots: list[str]) -> DataFrame:
        if not self.spec.daily:
            return self._read_folders(snapshots, f"{WRITE} string")
        partition_dirs = [
            f"{name}/{partition}"
            for partition, name in self._newest_by_day(snapshots).items()
        ]
        return self._read_folders(partition_dirs, f"{WRITE} string, event_date date")

    def _newest_by_day(self, snapshots: list[str]) -> dict[str, str]:
        return {
            partition: name
            for name in snapshots
            for partition in self._files.names(f"{self.path}/{name}", "event_date=")
        }

    def _read_folders(
        self, partition_dirs: list[str], partition_schema: str
    ) -> DataFrame:
        schema = f"{self.spec.schema}, {partition_schema}"
        if not partition_dirs:
            return self._spark.createDataFrame([], schema).limit(0)
        reader = self._spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(
            *(f"{self.path}/{partition_dir}" for partition_dir in partition_dirs)
        )

    def _write(self, name: str, rows: DataFrame) -> None:
        rows = rows.select(*self.columns).to(self._schema)
        writer = rows.write
        if self.spec.daily and not name.endswith(UPSERT):
            # Unlike repartitioning by date, rebalancing splits a skewed date across several tasks.
            rebalanced_df = self._dated(rows).hint("rebalance", "event_date")
            sorted_df = rebalanced_df.sortWithinPartitions(
                "event_date", *_to_sort_columns(self.spec.sort)
            )
            writer = sorted_df.write.partitionBy("event_date")
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.mode("append").parquet(f"{self.path}/{name}")
        self._own_writes.add(name)

    def _is_done(self, name: str) -> bool:
        return self._files.exists(f"{self.path}/{name}/{COMPLETE}")

    def _all_writes(self) -> list[str]:
        return self._files.names(self.path, f"{WRITE}=")

    def _live_writes(self, before: str | None = None) -> tuple[list[str], list[str]]:
        """Return the latest full snapshot plus later partition snapshots, and the upserts after them, oldest first."""
        snapshots, upserts = [], []
        for name in reversed(
            [name for name in self._all_writes() if before is None or name < before]
        ):
            is_upsert = name.endswith(UPSERT)
            if (is_upsert and snapshots) or not self._is_done(name):
                continue
            (upserts if is_upsert else snapshots).insert(0, name)
            if name.endswith(SNAPSHOT):
                break
        return snapshots, upserts

    def _new_name(self, kind: str) -> str:
        """Generate a write name that sorts after all existing ones, even with clock skew between writers."""
        existing_timestamps = [
            int(name.removeprefix(f"{WRITE}=").partition("-")[0])
            for name in self._all_writes()
        ]
        return f"{WRITE}={max([time.time_ns(), *existing_timestamps]) + 1}-{kind}"

    def _dated(self, rows: DataFrame) -> DataFrame:
        return (
            rows.withColumn("event_date", utc_date(self.spec.time))
            if self.spec.daily
            else rows
        )


def build_date_partition_filter(rows: DataFrame) -> Column:
    """Build a partition-pruning filter from the distinct ``event_date`` values in ``rows``."""
    return F.col("event_date").isin(
        [row.event_date for row in rows.select("event_date").distinct().collect()]
    )


def _to_sort_columns(columns: tuple[str, ...]) -> list[Column]:
    return [
        F.desc(column[1:]) if column.startswith("-") else F.asc(column)
        for column in columns
    ]
