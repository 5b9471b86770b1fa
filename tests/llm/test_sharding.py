"""Tests for weighted hash tree sharding: row distribution, rebalancing and slot assignment."""

from collections import Counter
from dataclasses import replace
from itertools import pairwise

import pytest

from commentlens.llm.sharding import (
    Shard,
    regular_layout,
    assign_shard,
    with_shards,
    write_shards,
)
from tests.llm.support import check_and_collect, documents, sort_rows, generate_text

NUM_KEYS = 40_000


def compute_shard_assignments(spark, *layouts):
    assignments_df = spark.range(NUM_KEYS).select(
        *(assign_shard("id", layout).alias(str(i)) for i, layout in enumerate(layouts))
    )
    return [column.to_pylist() for column in assignments_df.toArrow()]


def moves(before, after):
    return {(old, new) for old, new in zip(before, after) if old != new}


def test_adding_shard_rebalances_evenly_and_moves_rows_only_to_new_shard(spark):
    assignments = compute_shard_assignments(spark, *map(regular_layout, range(1, 15)))
    for num_shards, (before, after) in enumerate(pairwise(assignments), start=2):
        assert {new for _, new in moves(before, after)} == {num_shards - 1}
        assert Counter(after) == pytest.approx(
            dict.fromkeys(range(num_shards), NUM_KEYS / num_shards), rel=0.08
        )


def test_distribution_follows_weights_and_rows_move_only_to_upweighted_subtrees(spark):
    uniform_layout = regular_layout(12)
    weighted_layout = [replace(uniform_layout[0], weight=5.0), *uniform_layout[1:]]
    closed_shard_layout = [
        replace(shard, is_open=shard.number != 5) for shard in uniform_layout
    ]
    before, after_reweight, after_close, after_reorder = compute_shard_assignments(
        spark,
        uniform_layout,
        weighted_layout,
        closed_shard_layout,
        uniform_layout[::-1],
    )

    assert Counter(after_reweight) == pytest.approx(
        {shard.number: NUM_KEYS * shard.weight / 16 for shard in weighted_layout},
        rel=0.08,
    )
    upweighted_subtrees = [{0}, {0, 1}, {0, 1, 2, 3}]
    for old, new in moves(before, after_reweight):
        assert any(
            new in subtree and old not in subtree for subtree in upweighted_subtrees
        )
    assert {old for old, _ in moves(before, after_close)} == {
        5
    } and 5 not in after_close
    assert after_reorder == before


def test_write_shards_preserves_rows_and_assigns_contiguous_slots(spark, output_dir):
    rows = [(doc_id, generate_text(doc_id, 3)) for doc_id in range(300)]
    rows += [
        (None, "no id"),
        (None, None),
        (1, ""),
        (2, generate_text(2, 200_000)),
        rows[3],
        rows[3],
    ]
    written_df = write_shards(
        documents(spark, rows).selectExpr("*", "'old' AS shard"),
        output_dir,
        regular_layout(3),
    )
    actual = check_and_collect(written_df, "doc_id", "text", "shard", "slot")
    assert sort_rows(row[:2] for row in actual) == sort_rows(rows)
    assert len({(doc_id, shard) for doc_id, _, shard, _ in actual}) == 301
    for shard, count in Counter(row[2] for row in actual).items():
        assert sorted(
            slot for *_, row_shard, slot in actual if row_shard == shard
        ) == list(range(count))


def test_text_key_colocates_duplicates_regardless_of_partitioning(spark):
    docs_df = documents(
        spark, [(doc_id, generate_text(min(doc_id, 40), 3)) for doc_id in range(120)]
    )
    original, repartitioned = (
        check_and_collect(
            with_shards(df, regular_layout(4), key="text"),
            "doc_id",
            "text",
            "shard",
            "slot",
        )
        for df in (docs_df, docs_df.repartition(3))
    )
    assert original == repartitioned and len({row[1:3] for row in original}) == len(
        {row[1] for row in original}
    )


@pytest.mark.parametrize(
    "layout",
    [
        [],
        [Shard(0, "a", "b", is_open=False)],
        [Shard(0, "a", "b", 0.0)],
        [Shard(0, "a", "b")] * 2,
    ],
)
def test_rejects_invalid_layout(spark, layout):
    with pytest.raises(ValueError, match="layout"):
        assign_shard("id", layout)
