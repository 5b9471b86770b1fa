"""Access to a job's output directory."""

import time

from pyspark.sql import DataFrame, SparkSession

from commentlens.scratch import new_scratch_path
from commentlens.sources.files import Files
from commentlens.sources.table import COMPLETE, Table, TableSpec

EDITION_PREFIX = "edition="


class Warehouse:
    """Tables, reports and exports under one root directory, which defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (folder or new_scratch_path(spark, "output")).rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder}/{name}"

    def table(self, spec: TableSpec) -> Table:
        """Return a handle to the table defined by ``spec``. The table need not exist yet."""
        return Table(self.spark, self.path(spec.name), spec)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as a new version of a report and return a DataFrame over the written files."""
        version_path = self.new_edition(name)
        df.write.parquet(version_path)
        return self.spark.read.schema(df.schema).parquet(version_path)

    def new_edition(self, name: str) -> str:
        """Return the path for a new version of an output: a full snapshot that supersedes earlier versions."""
        return f"{self.path(name)}/{EDITION_PREFIX}{time.time_ns()}"

    def latest_edition(self, name: str) -> str:
        """Return the path of the latest complete version of a report or export."""
        files = Files(self.spark)
        output_dir = self.path(name)
        for version in reversed(files.names(output_dir, EDITION_PREFIX)):
            if files.exists(f"{output_dir}/{version}/{COMPLETE}"):
                return f"{output_dir}/{version}"
        raise FileNotFoundError(f"nothing has been published at {output_dir}")

    def report(self, name: str) -> DataFrame:
        """Read the latest complete version of a report."""
        return self.spark.read.parquet(self.latest_edition(name))
