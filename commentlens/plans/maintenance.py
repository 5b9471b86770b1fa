"""Jobs for data directory setup and output table maintenance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlens.operators.frames import union_all
from commentlens.plans.store import expire_topics
from commentlens.sources import word_lists
from commentlens.sources.catalog import ROLLUPS, get_all_table_specs
from commentlens.sources.dataset import Dataset
from commentlens.sources.table import RETENTION_SECONDS
from commentlens.sources.warehouse import Warehouse


def create_word_lists(
    spark: SparkSession,
    data_dir: str,
    *,
    valence_path: str | None = None,
    language: str = "english",
) -> DataFrame:
    """Create missing country lookup tables and word lists in the data directory, leaving existing ones unchanged.

    The lexicon is only created if ``valence_path``, a tab-separated file of words and their valences, is provided.
    """
    dataset = Dataset(spark, data_dir)
    defaults = {
        "subreddit_countries": word_lists.default_countries(spark),
        "country_codes": word_lists.default_country_codes(spark),
        "stop_words": word_lists.default_stop_words(spark, language),
    }
    if valence_path:
        defaults["lexicon"] = word_lists.load_valence_lexicon(spark, valence_path)
    missing = [name for name in defaults if not dataset.has(name)]
    for name in missing:
        defaults[name].coalesce(1).write.parquet(dataset.path(name))
    return spark.createDataFrame(
        [(name, name in missing) for name in defaults],
        "table_name string, created boolean",
    )


def expire_live_topics(
    spark: SparkSession, data_dir: str, *, dictionary_path: str | None = None
) -> DataFrame:
    """Delete inactive topics from the processor's four rollup tables and return deleted row counts per topic.

    Stop the processor first: this job overwrites its tables.
    """
    dictionary = Dataset(spark, data_dir).active_dictionary(dictionary_path)
    if dictionary.isEmpty():
        raise ValueError("there is no valid dictionary, so every topic would expire")
    tables = map(Warehouse(spark, data_dir).table, ROLLUPS)
    return union_all(
        expire_topics(table, dictionary).select(
            F.lit(table.spec.name).alias("table_name"), "*"
        )
        for table in tables
    )


def compact_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the upserts of every keyed table in a job's output directory to keep reads fast."""
    tables = map(Warehouse(spark, data_dir).table, get_all_table_specs())
    compacted_counts = [
        (table.spec.name, table.compact()) for table in tables if table.exists()
    ]
    return spark.createDataFrame(
        compacted_counts, "table_name string, upserts_folded int"
    )


def superseded_writes(
    spark: SparkSession, data_dir: str, *, retention_seconds: float = RETENTION_SECONDS
) -> DataFrame:
    """List the keyed tables' superseded directories that are past the retention period, for storage cleanup.

    Jobs only delete their own writes, so directories left by earlier runs are reported but not deleted.
    """
    tables = map(Warehouse(spark, data_dir).table, get_all_table_specs())
    superseded_dirs = [
        (table.spec.name, f"{table.path}/{name}")
        for table in tables
        for name in table.superseded_writes(retention_seconds)
    ]
    return spark.createDataFrame(superseded_dirs, "table_name string, folder string")
