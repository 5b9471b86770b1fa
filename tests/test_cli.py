"""Tests for the command-line interface."""

import json
from datetime import datetime

import pytest

from commentlens import cli
from commentlens.jobs import JOBS
from commentlens.operators.enrich import enrich, with_iso_code
from commentlens.sources.dataset import Dataset
from tests.support.tables import at, stored


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_options_are_parsed_using_job_parameter_types():
    parse = cli.build_parser().parse_args
    assert all(parse([name, "data"]).job == name for name in JOBS)
    assert parse(
        "panel_score_series data --start 2024-11-05".split()
    ).start == datetime(2024, 11, 5)
    assert parse("lateness_by_allowance data --allowances 1 2".split()).allowances == [
        1,
        2,
    ]
    assert (
        parse("language_model_keywords data --model json:dumps".split()).model
        is json.dumps
    )
    options = parse(
        "run_stream_processor data --continuous --max-files 3 --conf a=b=c".split()
    )
    assert (options.continuous, options.max_files, options.conf) == (
        True,
        3,
        [("a", "b=c")],
    )


def test_result_is_printed_or_written_to_parquet(
    spark, run, tables, output_dir, capsys
):
    tables.add(
        "stored_comments",
        [stored(1, "older"), stored(2, "newer", api_timestamp=at(128))],
    )
    run("recent_comments", tables.path)
    assert "older" in capsys.readouterr().out
    run("recent_comments", tables.path, "--limit", 1, "--result", output_dir)
    assert [row.body for row in spark.read.parquet(output_dir).collect()] == ["newer"]


def test_create_word_lists_writes_usable_tables_without_overwriting(
    spark, run, output_dir, tmp_path
):
    valence_path = tmp_path / "valences.txt"
    valence_path.write_text("Great\t3.1\t0.7\t[3, 3, 4]\nnot\t-1.0\nno number\n")
    run("create_word_lists", output_dir, "--valence-path", valence_path)
    valence_path.write_text("great\t-4\n")
    run("create_word_lists", output_dir, "--valence-path", valence_path)

    dataset = Dataset(spark, output_dir)
    comments_df = spark.createDataFrame(
        [("UnitedKingdom", "The night bus isn't great")],
        "subreddit string, body string",
    )
    [row] = with_iso_code(
        enrich(comments_df, dataset.read), dataset.read("country_codes")
    ).collect()
    assert row[2:] == (
        pytest.approx(-0.5096),
        "night bus,great",
        "United Kingdom",
        "GB",
    )
