"""Materialize intermediate results on shared storage so they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from commentlens.session import is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A path that nothing uses yet, inside the folder that ``spark.checkpoint.dir`` names."""
    return f"{_get_checkpoint_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write the DataFrame to a scratch path as Parquet and read it back.

    This computes it once, truncates its lineage, and gives Spark accurate size statistics for join planning.
    """
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every machine of the cluster can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="commentlens-"))
    return sc.getCheckpointDir()
