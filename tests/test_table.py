"""Tests for keyed tables: upserts, interrupted writes and compaction."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from commentlens.sources import table as table_module
from commentlens.sources.table import Table, TableSpec
from commentlens.sources.warehouse import Warehouse
from tests.support.tables import at

SPEC = TableSpec(
    "values",
    "name string, api_timestamp timestamp, value int",
    ("name", "api_timestamp"),
    daily=True,
)


@pytest.fixture
def rows(spark):
    return lambda *records: spark.createDataFrame(
        [(name, at(days=day), n) for name, day, n in records], SPEC.schema
    )


def values(table: Table) -> list[int]:
    return sorted(row.value for row in table.read().collect())


@pytest.mark.parametrize("daily", [True, False])
def test_last_write_wins_across_compactions(spark, output_dir, rows, daily):
    table = Table(spark, output_dir, replace(SPEC, daily=daily))
    assert values(table) == [] and table.compact() == 0
    table.upsert(rows(("a", 0, 1), ("a", 1, 2), (None, 0, 3)))
    table.upsert(rows(("a", 0, 4), (None, 0, 5)))
    snapshot_df = table.read()
    assert table.compact() == 2 and values(table) == [2, 4, 5]
    table.upsert(rows(("a", 1, 6), ("b", 2, 7)))
    table.upsert(rows(("b", 2, 8)))
    assert values(table) == [4, 5, 6, 8]
    assert table.compact() == 2 and values(table) == [4, 5, 6, 8]
    table.replace(rows(("c", 2, 9)))
    assert values(table) == [9] and snapshot_df.count() == 3


def test_precedence_overrides_write_order(spark, output_dir, rows):
    table = Table(spark, output_dir, replace(SPEC, precedence=("-value",)))
    table.replace(rows(("a", 0, 5), ("b", 0, 1)))
    table.upsert(rows(("a", 0, 4), ("b", 0, 2)))
    assert values(table) == [2, 5]


@pytest.mark.parametrize("precedence", [(), ("-value",)])
@pytest.mark.parametrize(("changes", "is_broadcast"), [(1_000, True), (300_000, False)])
def test_many_changes_in_small_files_are_not_broadcast(
    spark, output_dir, rows, capsys, precedence, changes, is_broadcast
):
    table = Table(spark, output_dir, replace(SPEC, precedence=precedence))
    table.upsert(rows((None, 0, 1), ("7", 0, 1), ("untouched", 0, 1)))
    updates_df = spark.range(changes).selectExpr(
        "string(nullif(id, 0)) AS name", "2 AS value"
    )
    table.upsert(updates_df.withColumn("api_timestamp", F.lit(at())))
    counts_df = table.read().groupBy("value").count()
    assert dict(counts_df.collect()) == {1: 1, 2: changes}
    counts_df.explain()
    assert ("BroadcastExchange" in capsys.readouterr().out) == is_broadcast


def test_compaction_rewrites_only_changed_partitions(spark, output_dir, rows):
    table = Table(spark, output_dir, SPEC)
    table.replace(rows(("a", 0, 1), ("a", 1, 2), ("b", 1, 3)))
    table.upsert(rows(("a", 1, 4)))
    table.compact()
    assert [
        partition.name for partition in Path(output_dir).glob("*-days/event_date=*")
    ] == ["event_date=2024-11-11"]
    assert values(table) == [1, 3, 4]


def test_row_can_change_partition_when_key_excludes_timestamp(spark, output_dir, rows):
    table = Table(spark, output_dir, replace(SPEC, key=("name",)))
    table.replace(rows(("a", 0, 1)))
    table.upsert(rows(("a", 1, 2)))
    table.compact()
    assert values(table) == [2]


def test_failed_write_leaves_existing_data_unchanged(spark, output_dir, rows):
    warehouse = Warehouse(spark, output_dir)
    table = warehouse.table(SPEC)
    table.upsert(warehouse.publish("report", rows(("a", 0, 1))))
    failing_df = rows(("a", 0, 2)).withColumn(
        "value", F.raise_error("made to fail").cast("int")
    )
    for write in (
        table.upsert,
        table.replace,
        lambda df: warehouse.publish("report", df),
    ):
        with pytest.raises(PySparkException, match="made to fail"):
            write(failing_df)
    assert values(table) == [1] and warehouse.report("report").first().value == 1


def test_upsert_is_not_lost_during_concurrent_compaction(
    spark, output_dir, rows, monkeypatch
):
    slow_writer = Table(spark, output_dir, SPEC)
    fast_writer = Table(spark, output_dir, SPEC)

    def write_after_compaction(name, df):
        monkeypatch.undo()
        fast_writer.upsert(rows(("b", 0, 2)))
        fast_writer.compact()
        slow_writer._write(name, df)

    monkeypatch.setattr(slow_writer, "_write", write_after_compaction)
    slow_writer.upsert(rows(("a", 0, 1)))
    assert values(fast_writer) == [1, 2]


def test_auto_compaction_limits_pending_upserts(spark, output_dir, rows, monkeypatch):
    monkeypatch.setattr(table_module, "MAX_UPSERTS", 2)
    table = Table(spark, output_dir, replace(SPEC, self_compacting=True))
    for value in range(3):
        table.upsert(rows(("a", value, value)))
    assert table.compact() == 1 and values(table) == [0, 1, 2]


def test_writer_deletes_own_superseded_writes_and_only_lists_those_of_other_runs(
    spark, output_dir, rows, monkeypatch
):
    monkeypatch.setattr(table_module, "MAX_UPSERTS", 3)
    monkeypatch.setattr(table_module, "RETENTION_SECONDS", 0)
    spec = replace(SPEC, self_compacting=True)
    Table(spark, output_dir, spec).upsert(rows(("earlier run", 9, 100)))
    [previous_run_write] = [write_dir.name for write_dir in Path(output_dir).iterdir()]

    table = Table(spark, output_dir, spec)
    for value in range(20):
        table.upsert(rows(("a", value // 10, value)))
        assert len(list(Path(output_dir).iterdir())) <= 10
    assert values(table) == [9, 19, 100]
    assert (
        spark.read.option("recursiveFileLookup", True).parquet(output_dir).count() < 12
    )
    assert previous_run_write in table.superseded_writes(
        0
    ) and not table.superseded_writes(3600)
