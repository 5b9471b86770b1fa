"""File operations that Spark has no API for, on any Hadoop-compatible file system."""

import re
import time
from collections.abc import Iterable

from pyspark.sql import SparkSession


class Files:
    """Hadoop FileSystem wrapper for listing directories, moving files and writing small configuration files."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark._jsc.hadoopConfiguration()

    def exists(self, location: str) -> bool:
        """Return whether a file or directory exists at the location."""
        fs, path = self._resolve(location)
        return fs.exists(path)

    def is_folder(self, location: str) -> bool:
        """Return whether the location is a directory. The location must exist."""
        fs, path = self._resolve(location)
        return fs.getFileStatus(path).isDirectory()

    def uri(self, location: str) -> str:
        """Return the fully qualified URI, as required by non-Hadoop clients."""
        fs, path = self._resolve(location)
        return fs.makeQualified(path).toUri().toASCIIString()

    def make_folder(self, location: str) -> None:
        """Create the directory and its parents if they do not exist."""
        fs, path = self._resolve(location)
        fs.mkdirs(path)

    def names(self, location: str, prefix: str) -> list[str]:
        """List sorted entry names made of ``prefix`` plus word characters or hyphens; empty if the directory is missing."""
        fs, path = self._resolve(location)
        if not fs.exists(path):
            return []
        # Fetch the listing as one string: Py4J calls are slow and a directory can hold thousands of entries.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            fs.listStatus(path)
        )
        listing = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        return sorted(re.findall(rf"/({re.escape(prefix)}[\w-]*)[,}}]", listing))

    def count_and_size(self, location: str) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes for the location."""
        fs, path = self._resolve(location)
        summary = fs.getContentSummary(path)
        return summary.getFileCount(), summary.getLength()

    def hand_over(self, source: str, target: str) -> None:
        """Move Parquet files from ``source`` to ``target`` one at a time, so a file stream reads them in name order."""
        fs, source_dir = self._resolve(source)
        _, target_dir = self._resolve(target)
        paths = {
            status.getPath().getName(): status.getPath()
            for status in fs.listStatus(source_dir)
        }
        for name in sorted(name for name in paths if name.endswith(".parquet")):
            # File streams order files by modification time, which has millisecond resolution.
            time.sleep(0.001)
            fs.setTimes(paths[name], time.time_ns() // 10**6, -1)
            if not fs.rename(paths[name], self._path_class(target_dir, name)):
                raise OSError(f"can't move {name} from {source} to {target}")

    def remove_folder(self, location: str) -> None:
        """Recursively delete a directory. Intended only for directories created by this run."""
        fs, path = self._resolve(location)
        fs.delete(path, True)

    def write_text(self, location: str, chunks: Iterable[str]) -> None:
        """Write the text chunks to a single UTF-8 file, overwriting it if it exists."""
        fs, path = self._resolve(location)
        if fs.getScheme() == "file":
            # Skip Hadoop's local checksum file, which would make reads fail after a manual edit.
            fs = fs.getRawFileSystem()
        stream = fs.create(path, True)
        try:
            for chunk in chunks:
                stream.write(chunk.encode())
        finally:
            stream.close()

    def _resolve(self, location: str):
        path = self._path_class(location)
        return path.getFileSystem(self._configuration), path
