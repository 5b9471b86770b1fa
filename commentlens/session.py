"""SparkSession setup for the CLI. The jobs also run on any user-provided session."""

import re

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has min/max statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Capturing the Python call site of every expression doubles plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# For streaming state that may exceed memory: RocksDB keeps it on disk, and each batch checkpoints only its changes.
STATE_STORE = "spark.sql.streaming.stateStore"
LARGE_STATE_SETTINGS = {
    f"{STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Build a session with ``settings`` overriding the defaults. ``master`` defaults to the spark-submit master."""
    builder = SparkSession.builder.appName("commentlens").config(
        map=DEFAULT_SETTINGS | (settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_missing_settings(spark, get_settings_for_master(spark))
    return spark


def get_settings_for_master(spark: SparkSession) -> dict[str, str]:
    """Return settings for one shuffle partition per core in local mode, or the RocksDB state store on a cluster."""
    if is_local(spark):
        return {
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
        }
    return LARGE_STATE_SETTINGS


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, with all tasks in a single JVM."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(
    spark: SparkSession, total_work: int, work_per_task: int
) -> int:
    """Return the number of tasks needed for the workload, with a minimum of one per core."""
    return max(-(-total_work // work_per_task), spark.sparkContext.defaultParallelism)


def apply_missing_settings(spark: SparkSession, settings: dict[str, str]) -> list[str]:
    """Apply the settings that are not already set on the session and return their keys."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    return missing_keys
