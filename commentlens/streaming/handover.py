"""A rollup that is backfilled in batch up to a cutoff and then maintained by a stream."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commentlens.functions.clock import (
    BUCKET_SECONDS,
    as_utc,
    floor_time,
    timestamp_literal,
    utc_date,
)
from commentlens.functions.measures import CLASS_COUNTS, added, class_counts, mean_score
from commentlens.operators.enrich import make_scorer, with_country
from commentlens.operators.frames import cached, union_all
from commentlens.operators.ranking import first_per_key, latest_per_key
from commentlens.sources.catalog import COUNTED_COMMENTS, COUNTRY_WINDOWS
from commentlens.sources.dataset import Dataset
from commentlens.sources.table import build_date_partition_filter
from commentlens.sources.warehouse import Warehouse
from commentlens.streaming.runner import StreamRun

CUTOFF = datetime(2024, 11, 18, tzinfo=UTC)
WINDOW = list(COUNTRY_WINDOWS.key)


class BackfillHandover:
    """Maintains ``country_windows`` and ``counted_comments``, which records the fetch counted for each comment."""

    def __init__(self, data: Dataset, warehouse: Warehouse, cutoff: datetime):
        if as_utc(cutoff).timestamp() % BUCKET_SECONDS:
            raise ValueError(
                f"the cut-off {cutoff} doesn't lie on the boundary of a {BUCKET_SECONDS}-second window"
            )
        self._data = data
        self._cutoff = timestamp_literal(cutoff)
        self._with_sentiment = make_scorer(data.read("lexicon"))
        self._counted = warehouse.table(COUNTED_COMMENTS)
        self._windows = warehouse.table(COUNTRY_WINDOWS)

    def load_backfill(self) -> None:
        """Aggregate comments created before the cutoff, unless the backfill has already run."""
        if not self._windows.has_writes():
            fetches = self._data.read("fetched_comments")
            is_before_cutoff = F.timestamp_seconds("created_utc") < self._cutoff
            scored = self._scored(
                fetches.withColumn("body", F.when(is_before_cutoff, F.col("body")))
            )
            counted = self._counted.upsert(
                first_per_key(scored, ["id"], ["fetch_id"]).filter(is_before_cutoff)
            )
            self._windows.upsert(self._figures(counted))

    def add_sightings(self, batch: DataFrame, _: int) -> None:
        """Count comments that are new or now have an earlier fetch, and recompute the affected windows.

        The batch comes from ``with_creation_date_range``, so the history scan is pruned to its comments' date
        partitions. Deduplication compares IDs only, and only the retained records are scored.
        """
        counted = self._counted.read().filter(F.isnotnull("fetch_id"))
        with cached(batch):
            date_ranges = (
                batch.filter(F.isnull("fetch_id"))
                .select("first_date", "last_date")
                .distinct()
            )
            date_filter = build_date_partition_filter(
                date_ranges.select(
                    F.explode(F.sequence("first_date", "last_date")).alias("event_date")
                )
            )
            first_fetches = batch.groupBy("id").agg(F.min("fetch_id").alias("fetch_id"))
            existing = (
                counted.filter(date_filter)
                .select("id", "fetch_id", *WINDOW)
                .join(first_fetches, "id", "left_semi")
            )
            with cached(_compute_sighting_changes(existing, first_fetches)) as changes:
                additions = batch.join(
                    changes.filter("wins").select("fetch_id"), "fetch_id"
                )
                retractions = changes.filter("NOT wins").select("id", *WINDOW)
                self._recount(
                    counted,
                    self._scored(additions).select(*self._counted.columns),
                    retractions,
                )

    def windows(self) -> DataFrame:
        """Return the windows that contain at least one comment."""
        return (
            self._windows.read()
            .drop("event_date")
            .filter(added([*CLASS_COUNTS, "unscored_count"]) > 0)
        )

    def _recount(
        self, counted: DataFrame, additions: DataFrame, retractions: DataFrame
    ) -> None:
        """Upsert the affected windows before ``counted_comments``, so a retry reapplies the batch after a failure in between."""
        with cached(additions):
            affected_windows = (
                additions.select(*WINDOW).union(retractions.select(*WINDOW)).distinct()
            )
            date_filter = build_date_partition_filter(
                affected_windows.withColumn("event_date", utc_date("window_start"))
            )
            existing = counted.filter(date_filter).join(
                affected_windows, WINDOW, "left_semi"
            )
            unchanged = existing.join(
                retractions, list(COUNTED_COMMENTS.key), "left_anti"
            )
            self._windows.upsert(
                self._figures(union_all([unchanged, additions, retractions.drop("id")]))
            )
            self._counted.upsert(
                latest_per_key(
                    union_all([additions, retractions]),
                    COUNTED_COMMENTS.key,
                    "fetch_id",
                )
            )

    def _scored(self, fetches: DataFrame) -> DataFrame:
        fetches_with_country = with_country(
            fetches, self._data.read("subreddit_countries")
        )
        window_start = floor_time(F.timestamp_seconds("created_utc"), BUCKET_SECONDS)
        return self._with_sentiment(fetches_with_country).withColumn(
            "window_start", window_start
        )

    def _figures(self, comments: DataFrame) -> DataFrame:
        """Aggregate metrics per window. Rows with a null ``id`` are not counted but force their window to be written."""
        unscored_count = F.count_if(
            F.col("id").isNotNull() & F.col("sentiment_score").isNull()
        ).alias("unscored_count")
        loaded_by = F.when(F.col("window_start") < self._cutoff, "batch").otherwise(
            "stream"
        )
        return (
            comments.groupBy(*WINDOW)
            .agg(*class_counts(), unscored_count, mean_score())
            .withColumn("loaded_by", loaded_by)
        )


def with_creation_date_range(fetches: DataFrame) -> DataFrame:
    """Add one row per ``id`` to each micro-batch, holding the ``first_date`` and ``last_date`` of creation seen so far.

    These two dates are the only streaming state kept per comment.
    """
    created_date = utc_date(F.timestamp_seconds("created_utc"))
    date_ranges = fetches.groupBy("id").agg(
        F.min(created_date).alias("first_date"), F.max(created_date).alias("last_date")
    )
    return union_all([fetches, date_ranges])


def backfill_then_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = CUTOFF,
    max_files: int | None = None,
    output_dir: str | None = None,
    continuous: bool = False,
) -> DataFrame:
    """Backfill historical comments in batch, then switch to streaming without data loss or double counting.

    Each comment is counted once, using its earliest fetch. The stream counts anything the backfill missed, including
    pre-cutoff comments fetched after the switch. If fetches disagree on a comment's creation date, it may be counted
    on both dates until the stream reaches the fetch that the backfill counted.
    """
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    handover = BackfillHandover(data, warehouse, cutoff)
    handover.load_backfill()
    fetches = data.stream("fetched_comments", max_files).select(
        "id", "fetch_id", "subreddit", "body", "created_utc"
    )
    run = StreamRun(warehouse, continuous)
    run.on_updates(
        COUNTED_COMMENTS.name, with_creation_date_range(fetches), handover.add_sightings
    ).wait()
    return handover.windows()


def _compute_sighting_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return incoming fetches that are now their comment's earliest (``wins`` is true) and superseded existing ones."""
    is_incoming = F.isnull("window_start")
    row_num = F.row_number().over(
        Window.partitionBy("id").orderBy("fetch_id", is_incoming)
    )
    return (
        union_all([existing, incoming])
        .withColumn("wins", row_num == 1)
        .filter(F.col("wins") == is_incoming)
    )
