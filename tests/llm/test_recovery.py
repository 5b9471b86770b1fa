"""Task retry tests for jobs that write files. Each write task fails once, just after finishing its work."""

import gzip
import re
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

import corpus_pipeline
from commentlens.llm import jobs
from commentlens.llm.members import move_files
from commentlens.session import build_session
from tests.llm.support import sort_rows


def collect_job_results(
    spark: SparkSession, data_dir: str, folder: Path
) -> dict[str, list[tuple]]:
    return {
        "archive": sort_rows(
            jobs.warc_round_trip(
                spark, data_dir, output_dir=f"{folder}/archive"
            ).collect()
        ),
        "shards": sort_rows(
            jobs.document_shards(
                spark, data_dir, output_dir=f"{folder}/shards"
            ).collect()
        ),
        "pipeline": sort_rows(corpus_pipeline.run(spark, data_dir).collect()),
    }


def failing_writer(rows: DataFrame) -> DataFrameWriter:
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made to fail")

    return DataFrameWriter(rows.mapInArrow(fail_first_attempt, rows.schema))


def results_despite_failures(data_dir: str, folder: Path) -> dict[str, list[tuple]]:
    """Run the jobs with injected failures. Needs its own process because the test session never retries tasks."""
    with build_session(
        "local[4,2]", {"spark.checkpoint.dir": f"{folder}/scratch"}
    ) as spark:
        spark.sparkContext.setLogLevel("OFF")
        with patch.object(type(spark.range(0)), "write", property(failing_writer)):
            return collect_job_results(spark, data_dir, folder)


@pytest.fixture(scope="module")
def recovered(small, tmp_path_factory) -> tuple[Path, dict[str, list[tuple]]]:
    folder = tmp_path_factory.mktemp("recovered")
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        return folder, pool.submit(results_despite_failures, small, folder).result()


def test_task_retries_do_not_change_results(spark, small, recovered, tmp_path):
    assert recovered[1] == collect_job_results(spark, small, tmp_path)


def test_archive_contains_each_page_exactly_once(spark, small, recovered):
    records = b"".join(
        gzip.decompress(file.read_bytes())
        for file in recovered[0].glob("archive/records/*")
    )
    pages = spark.read.parquet(f"{small}/pages.parquet").collect()
    assert sorted(map(int, re.findall(rb"\r\nWARC-Page-ID: (\d+)", records))) == sorted(
        page.page_id for page in pages
    )
    assert any(recovered[0].glob("archive/_attempts/*.warc.gz"))


def test_rejects_write_to_existing_archive(spark, small, recovered):
    with pytest.raises(FileExistsError):
        jobs.warc_round_trip(spark, small, output_dir=f"{recovered[0]}/archive")


def test_move_files_is_idempotent(tmp_path):
    for name in "ab":
        (tmp_path / name).write_text(name)
    for names in ("a", "ab"):
        move_files(names, tmp_path.as_uri(), (tmp_path / "moved").as_uri())
    assert {file.name: file.read_text() for file in tmp_path.glob("moved/*")} == {
        "a": "a",
        "b": "b",
    }
