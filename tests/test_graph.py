"""Compare phrase co-occurrence links and graph algorithms with brute-force results."""

import random
from collections import Counter
from itertools import pairwise, permutations

import pytest
from pyspark.sql import functions as F

from commentlens.operators import graph, joins
from commentlens.operators.components import connected_components
from commentlens.operators.cooccurrence import LinkRule, basket_pairs, phrase_links
from commentlens.scratch import materialize


def materialize_edges(spark, pairs):
    rows = [
        (str(src), str(dst), 3) for pair in pairs for src, dst in permutations(pair)
    ]
    return materialize(
        spark.createDataFrame(rows, "phrase string, neighbour string, weight bigint"),
        "links",
    )


@pytest.mark.parametrize(
    ("short_basket", "broadcast"), [(0, True), (4, False), (100, True)]
)
def test_phrase_links_match_brute_force(spark, monkeypatch, short_basket, broadcast):
    if not broadcast:
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 2_000)
    rng = random.Random(short_basket)
    vocabulary = [f"p{i}" for i in range(150)]
    weights = [1 / rank for rank in range(1, 151)]
    comments = [
        sorted(set(rng.choices(vocabulary, weights, k=rng.choice([0, 1, 3, 5, 9, 60]))))
        for _ in range(300)
    ]
    comments += [vocabulary] * 2 + [["p0", "copied"]] * 150

    phrase_counts = Counter(phrase for comment in comments for phrase in comment)
    pair_counts = Counter(
        pair for comment in comments for pair in permutations(comment, 2)
    )
    expected = [
        (a, b, pair_count, phrase_counts[a])
        for (a, b), pair_count in pair_counts.items()
        if pair_count >= 3
        and 20 * pair_count >= phrase_counts[a] + phrase_counts[b] - pair_count
    ]
    comments_df = spark.createDataFrame(
        [(comment,) for comment in comments], "phrases array<string>"
    )
    assert sorted(
        phrase_links(comments_df, LinkRule(), short_basket).collect()
    ) == sorted(expected)


def test_large_basket_pairs_are_balanced_across_partitions(spark):
    members_df = materialize(
        spark.range(3_000).selectExpr("0 AS basket", "3000 AS length", "id AS node"),
        "members",
    )
    partition_sizes = [
        row["count"]
        for row in basket_pairs(members_df)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 3_000 * 2_999 // 2
    assert (
        max(partition_sizes)
        < 2 * sum(partition_sizes) / spark.sparkContext.defaultParallelism
    )


def test_finds_connected_components_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 10_000)
    chain = range(400)
    ring = range(400, 450)
    star = range(450, 500)
    edges = [
        *pairwise(chain),
        *pairwise([*ring, ring[0]]),
        *((star[0], leaf) for leaf in star[1:]),
        (500, 501),
    ]
    nodes_by_component = {}
    for row in connected_components(
        materialize_edges(spark, edges).drop("weight")
    ).collect():
        nodes_by_component.setdefault(row.component, []).append(int(row.node))
    assert sorted(map(sorted, nodes_by_component.values())) == [
        list(chain),
        list(ring),
        list(star),
        [500, 501],
    ]


def test_hop_counts_have_no_depth_limit(spark, monkeypatch):
    monkeypatch.setattr(graph, "STATE_ROWS_PER_TASK", 1)
    seeds_df = spark.createDataFrame(
        [("A", "0"), ("A", "lone"), ("B", "3"), ("B", "5")],
        "topic string, phrase string",
    )
    hops_df = graph.hop_counts(
        materialize_edges(spark, [*pairwise(range(18)), (30, 31)]), seeds_df
    )
    expected = [("A", "lone", 0), *(("A", str(node), node) for node in range(18))]
    expected += [
        ("B", str(node), min(abs(node - 3), abs(node - 5))) for node in range(18)
    ]
    assert sorted(hops_df.collect()) == sorted(expected)


def test_distributed_personalised_pagerank_matches_reference(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    num_nodes, num_iterations = 10, 7
    scores = restart = [1.0] + [0.0] * (num_nodes - 1)
    for _ in range(num_iterations):
        scores = [
            0.15 * restart[i] + 0.85 * (scores[i - 1] + scores[(i + 1) % num_nodes]) / 2
            for i in range(num_nodes)
        ]
    seeds_df = spark.createDataFrame(
        [("A", "0"), ("A", "lone"), ("B", "lone")], "topic string, phrase string"
    )
    ranks_df = graph.personalised_rank(
        materialize_edges(spark, pairwise([*range(num_nodes), 0])),
        seeds_df,
        num_iterations,
        0.15,
    )
    assert sorted(ranks_df.collect()) == [
        ("A", str(i), pytest.approx(scores[i]), i == 0) for i in range(num_nodes)
    ]
