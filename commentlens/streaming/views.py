"""Incremental views over writes to the comment store and the rollups. Late data is never dropped."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlens.functions.clock import DAY, floor_time, utc_date
from commentlens.functions.measures import (
    class_counts,
    comment_count,
    mean_score,
    sum_columns,
)
from commentlens.functions.text import split_phrases
from commentlens.operators.frames import cached, union_all
from commentlens.operators.ranking import first_per_key, latest_per_key, top_n_per_group
from commentlens.session import get_shuffle_partitions
from commentlens.sources.catalog import (
    KEYWORD_FREQUENCIES,
    LATEST_KEYWORD_WRITES,
    PHRASE_GAINS,
    SEEN_KEYWORDS,
    SLIDING_SENTIMENT,
    TRENDING_PHRASES,
)
from commentlens.sources.dataset import Dataset
from commentlens.sources.table import build_date_partition_filter
from commentlens.sources.warehouse import Warehouse
from commentlens.streaming.runner import StreamRun


def stream_rollup_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    max_files: int | None = None,
    output_dir: str | None = None,
    continuous: bool = False,
) -> DataFrame:
    """Maintain ``keyword_frequencies`` from rollup writes, with last-write-wins semantics.

    Each batch applies the delta between its latest writes and those they replace, so it reads only its own date
    partitions and arrival order doesn't matter. Frequencies are written first and tagged with the batch ID, so a
    retried batch is not double-counted.
    """
    warehouse = Warehouse(spark, output_dir)
    latest_writes = warehouse.table(LATEST_KEYWORD_WRITES)
    frequencies = warehouse.table(KEYWORD_FREQUENCIES)
    bucket_key = list(latest_writes.spec.key)
    series_key = list(frequencies.spec.key)
    aggs = [
        *sum_columns("frequency", "bucket_count"),
        *(F.max(name).alias(name) for name in ("last_time", "batch_id")),
    ]

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        dated_df = batch_df.withColumn("event_date", utc_date("api_timestamp"))
        with cached(
            latest_per_key(dated_df, bucket_key, "ingest_timestamp", "write_id")
        ) as updates:
            existing = (
                latest_writes.read()
                .filter(build_date_partition_filter(updates))
                .join(updates, bucket_key, "left_semi")
            )
            old_totals = frequencies.read().join(
                updates.select(*series_key).distinct(), series_key, "left_semi"
            )
            new_totals = (
                union_all([old_totals, _compute_bucket_deltas(existing, updates)])
                .groupBy(*series_key)
                .agg(*aggs)
            )
            already_applied = F.col("batch_id").eqNullSafe(batch_id)
            frequencies.upsert(
                new_totals.filter(~already_applied).withColumn(
                    "batch_id", F.lit(batch_id)
                )
            )
            latest_writes.upsert(updates)

    source = Dataset(spark, data_dir).stream("keyword_summary_writes", max_files)
    StreamRun(warehouse, continuous).on_new_rows(
        KEYWORD_FREQUENCIES.name, source, write_batch
    ).wait()
    return frequencies.read().drop("batch_id")


def stream_sliding_sentiment(
    spark: SparkSession,
    data_dir: str,
    *,
    length: str = "1 hour",
    slide: str = "15 minutes",
    max_files: int | None = None,
    output_dir: str | None = None,
    continuous: bool = False,
) -> DataFrame:
    """Maintain ``sliding_sentiment``: sentiment per country and sliding window, with retried writes deduplicated."""
    warehouse = Warehouse(spark, output_dir)
    table = warehouse.table(SLIDING_SENTIMENT)
    writes = Dataset(spark, data_dir).stream("stored_comments", max_files)
    windowed_df = (
        _deduplicate_writes(
            writes.select("uuid", "country", "api_timestamp", "sentiment_score")
        )
        .groupBy("country", F.window("api_timestamp", length, slide))
        .agg(comment_count(), *class_counts(), mean_score())
        .withColumns(
            {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
        )
    )
    StreamRun(warehouse, continuous).on_updates(
        table.spec.name, windowed_df, lambda df, _: table.upsert(df)
    ).wait()
    return table.read().drop("event_date")


def stream_trending_phrases(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = 10,
    max_files: int | None = None,
    output_dir: str | None = None,
    continuous: bool = False,
) -> DataFrame:
    """Maintain ``trending_phrases``: the most frequent key phrases per country and day.

    Counts only increase, so the candidates for a day's top N are its previous top N and the phrases incremented by
    the batch. Deduplication state lives in date-partitioned tables, because the state store would have to retain
    every phrase of every comment indefinitely. A batch reads only its own dates, filtered by its own IDs and phrases.
    Dates with no ranking yet skip the lookup, as their deltas are already their totals.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    seen, delta_log, ranking = (
        warehouse.table(spec)
        for spec in (SEEN_KEYWORDS, PHRASE_GAINS, TRENDING_PHRASES)
    )
    day_key = ["country", "event_date"]
    comment_key = [*day_key, "id"]
    phrase_key = [*day_key, "phrase"]

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming = seen.upsert(
            batch_df.distinct().withColumn("batch_id", F.lit(batch_id))
        )
        top_phrases = ranking.read().filter(build_date_partition_filter(incoming))
        is_ranked_date = build_date_partition_filter(top_phrases)
        history = seen.read().filter(is_ranked_date & (F.col("batch_id") < batch_id))
        existing = history.join(
            incoming.select(*comment_key).distinct(), comment_key, "left_semi"
        )
        deltas = delta_log.upsert(
            _count_first_mentions(incoming.unionByName(existing)).filter(
                F.col("batch_id") == batch_id
            )
        )

        candidates = (
            deltas.filter(is_ranked_date)
            .select(*phrase_key)
            .union(top_phrases.select(*phrase_key))
        )
        counts = (
            delta_log.read()
            .filter(is_ranked_date)
            .join(candidates, phrase_key, "left_semi")
        )
        new_date_counts = (
            deltas.filter(~is_ranked_date)
            .dropna(subset=day_key)
            .select(*phrase_key, "comment_count")
        )
        totals = (
            counts.groupBy(*phrase_key)
            .agg(*sum_columns("comment_count"))
            .unionByName(new_date_counts)
        )
        ranking.upsert(
            top_n_per_group(
                totals,
                day_key,
                [F.desc("comment_count"), "phrase"],
                limit,
                "phrase_rank",
            )
        )

    writes = dataset.stream("stored_comments", max_files)
    daily_writes = writes.select(
        "country",
        floor_time("api_timestamp", DAY).alias("api_timestamp"),
        "id",
        "keywords",
    )
    StreamRun(warehouse, continuous).on_new_rows(
        TRENDING_PHRASES.name, daily_writes, write_batch
    ).wait()
    return ranking.read()


def _compute_bucket_deltas(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute each time bucket's change in keyword frequency and bucket count relative to its existing write."""
    candidates = union_all(
        [existing.withColumn("held_count", F.col("comment_count")), updates]
    )
    latest_count = F.max_by(
        "comment_count", F.struct("ingest_timestamp", "write_id")
    ).cast("long")
    return candidates.groupBy(*LATEST_KEYWORD_WRITES.key).agg(
        (latest_count - F.zeroifnull(F.max("held_count"))).alias("frequency"),
        (1 - F.count("held_count")).alias("bucket_count"),
        F.col("api_timestamp").alias("last_time"),
    )


def _count_first_mentions(df: DataFrame) -> DataFrame:
    """Count the comments that mention a phrase for the first time, per country, day, ``phrase`` and ``batch_id``.

    A comment's distinct texts are co-located before the explode, which avoids shuffling its ID once per phrase.
    Range partitioning co-locates each country and day for partial aggregation, while splitting skewed ones by ID.
    """
    group_cols = ["country", "api_timestamp", "phrase"]
    partitioned = df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), "country", "api_timestamp", "id"
    )
    mentions = partitioned.withColumn("phrase", F.explode(split_phrases("keywords")))
    first_mentions = first_per_key(mentions, ["id", *group_cols], ["batch_id"])
    return first_mentions.groupBy(*group_cols, "batch_id").agg(comment_count())


def _deduplicate_writes(stream: DataFrame) -> DataFrame:
    """Deduplicate the stream by ``uuid``, which is the only column kept in state.

    Unlike its batch equivalent, streaming ``dropDuplicates`` does no map-side deduplication before the shuffle.
    Each Arrow batch is deduplicated first, so that a heavily duplicated row doesn't skew a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            yield from rows.group_by(rows.column_names, use_threads=False).aggregate(
                []
            ).cast(rows.schema).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        ["uuid"]
    )
