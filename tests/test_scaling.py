"""Tests for scalability: physical query plans and fallback joins for data too large to broadcast."""

import re
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentlens.operators import joins, lookup, ranking
from commentlens.plans import dashboard, enrichment, reclassify, store, topics
from commentlens.scratch import CHECKPOINT_SETTING, new_scratch_path
from commentlens.sources.catalog import COUNTRY_SENTIMENT
from commentlens.sources.dataset import Dataset
from commentlens.sources.warehouse import Warehouse
from tests.support.compare import assert_matches_sql
from tests.support.statements import JOBS_WITH_SQL
from tests.support.tables import stored


@pytest.fixture
def plan(capsys):
    def get_physical_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return re.sub(r"#\d+L?", "", capsys.readouterr().out)

    return get_physical_plan


def test_panel_filters_are_pushed_down(spark, small, plan):
    [pushed_filters] = re.findall(
        "PushedFilters: .*", plan(dashboard.panel_sentiment_share(spark, small))
    )
    assert all(
        part in pushed_filters
        for part in ("(topic,Transit)", "(country,Ostrevia)", "LessThan(api_timestamp")
    )


def test_panel_prunes_date_partitions(spark, small, output_dir, plan):
    rollup_df = Dataset(spark, small).current_rollup(COUNTRY_SENTIMENT)
    table = Warehouse(spark, output_dir).table(COUNTRY_SENTIMENT)
    table.replace(rollup_df)
    table.upsert(rollup_df.filter("topic = 'Transit'"))
    physical_plan = plan(dashboard.panel_score_series(spark, output_dir))
    assert re.search("PartitionFilters: .*event_date >= 2024-11-01", physical_plan)


def test_panel_prunes_partitions_and_skips_deduplication_after_rebuild(
    spark, small, output_dir, plan
):
    reclassify.reclassify_history(spark, small, output_dir=output_dir)
    physical_plan = plan(dashboard.panel_sentiment_share(spark, output_dir))
    assert re.search("PartitionFilters: .*event_date >= 2024-11-01", physical_plan)
    assert "Join" not in physical_plan and "Window" not in physical_plan


def test_partial_window_limit_reduces_hot_keys_before_every_shuffle(spark, small, plan):
    physical_plan = plan(store.recent_comments(spark, small))
    assert (
        len(re.findall(r"row_number\(\), \d+, Partial", physical_plan))
        == physical_plan.count("hashpartitioning")
        == 2
    )
    assert "keywords" not in physical_plan


def test_sentiment_scoring_avoids_shuffle_with_enough_input_files(spark, tables, plan):
    for _ in range(spark.sparkContext.defaultParallelism):
        tables.add("fetched_comments", [])
    physical_plan = plan(enrichment.sentiment_scores(spark, tables.path))
    assert (
        "Exchange" not in physical_plan
        and "ReadSchema: struct<fetch_id:bigint,body:string>" in physical_plan
    )


def test_compacted_comments_are_read_without_a_shuffle(spark, tables, plan):
    tables.add_dictionary()
    tables.add("stored_comments", [stored(1, "bus"), stored(2, "derby", id="c1")])
    store.compact_comment_store(spark, tables.path, output_dir=tables.path)
    labelled_df = topics.match_distinct_topics(spark, tables.path)
    assert "Exchange" not in plan(labelled_df) and labelled_df.collect() == [
        ("c1", "Football", ["derby"], 1)
    ]


@pytest.mark.parametrize(
    "name",
    [
        "match_all_topics",
        "match_distinct_topics",
        "topic_change_impact",
        "watch_topic_changes",
        "expire_old_topics",
        "expand_topic_keywords",
        "dictionary_coverage",
        "sentiment_drivers",
        "messages_to_sentiment_share",
    ],
)
def test_results_match_sql_with_inlining_and_broadcast_disabled(
    spark, awkward, monkeypatch, name
):
    monkeypatch.setattr(lookup, "MAX_INLINE_ENTRIES", 0)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    job, sql = JOBS_WITH_SQL[name]
    assert_matches_sql(job(spark, awkward), awkward, sql)


@pytest.mark.parametrize(
    "broadcast_bytes",
    [0, 100, 10_000],
    ids=["nothing fits", "the hot key fits", "all fits"],
)
def test_skewed_join_matches_regular_join(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    df = spark.range(900).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id > 9 THEN string(id % 50) END key"
    )
    entries = [
        ("hot", 1),
        ("hot", 2),
        (None, 3),
        *((str(number), number) for number in range(30, 60)),
    ]
    lookup_df = spark.createDataFrame(entries, "key string, value int")
    assert sorted(joins.join_skewed(df, lookup_df, "key").collect()) == sorted(
        df.join(lookup_df, "key").collect()
    )


def test_salted_top_n_matches_unsalted_top_n(spark, monkeypatch):
    monkeypatch.setattr(ranking, "FAN_IN", 2)
    df = spark.range(3_000).selectExpr(
        "id", "nullif(least(id % 5, 2), 0) AS country", "hash(id) % 9 AS score"
    )
    order = [F.desc("score"), "id"]
    salted_df = ranking.salted_top_n_per_group(
        df, ["country"], order, 200, "rank", unique="id"
    )
    assert sorted(salted_df.collect()) == sorted(
        ranking.top_n_per_group(df, ["country"], order, 200, "rank").collect()
    )


def test_scratch_path_requires_shared_checkpoint_dir(spark):
    assert new_scratch_path(spark, "trial").startswith(
        spark.conf.get(CHECKPOINT_SETTING)
    )
    unconfigured_cluster = Mock(
        conf={}, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_scratch_path(unconfigured_cluster, "trial")
