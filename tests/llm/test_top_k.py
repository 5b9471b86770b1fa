"""Tests for score-at-a-time top-k search against brute-force scoring of all pairs."""

import random

import numpy as np
import pytest

from commentlens.llm import top_k
from tests.llm.support import with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(query_ids, vectors, k):
    results = []
    for query_id in query_ids:
        scores = {
            vec_id: sum(x * y for x, y in zip(vectors[query_id], vectors[vec_id]))
            for vec_id in vectors
        }
        top_ids = sorted(
            set(vectors) - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, start=1)
        ]
    return results


def search(spark, rows, query_filter, k):
    vectors_df = with_conflicting_columns(spark.createDataFrame(rows, VECTOR_SCHEMA))
    return sorted(
        top_k.top_inner_products(
            vectors_df.filter(query_filter), vectors_df, k
        ).collect()
    )


@pytest.mark.parametrize(
    "components_per_side", [500, 2**21], ids=["many tiles", "few tiles"]
)
def test_top_k_matches_brute_force(spark, monkeypatch, components_per_side):
    monkeypatch.setattr(top_k, "COMPONENTS_PER_SIDE", components_per_side)
    monkeypatch.setattr(top_k, "ACCUMULATORS_AT_ONCE", 2000)
    rng = random.Random(1)
    base_vector = [rng.randint(-900, 900) for _ in range(12)]
    vector_factories = [
        lambda: base_vector,
        lambda: [x + rng.randint(-1, 1) for x in base_vector],
        lambda: [round(rng.gauss(0, 400)) for _ in range(12)],
        lambda: [rng.choice([0, 0, 0, rng.randint(-5000, 5000)]) for _ in range(12)],
        lambda: [rng.randint(-1, 1) for _ in range(rng.randrange(14))],
    ]
    vectors = {vec_id: rng.choice(vector_factories)() for vec_id in range(-50, 850)}
    assert search(
        spark, list(vectors.items()), "vec_id % 9 = 0", 10
    ) == brute_force_top_k(range(-45, 850, 9), vectors, 10)


def test_ignores_invalid_and_duplicate_rows_and_keeps_large_scores_exact(spark):
    vectors = {
        0: [2**31, 1],
        1: [2**31, 2],
        2: [2**31, 3],
        3: [],
        4: [0, 0],
        5: [1] * 100_000,
    }
    rows = [
        *vectors.items(),
        (1, [2**31, 2]),
        (2, [2**32, 9]),
        (None, [9, 9]),
        (6, None),
        (7, [9, None]),
    ]
    assert search(spark, rows, "true", 10) == brute_force_top_k(vectors, vectors, 10)


def test_fixed_point_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    rows = [
        ([0.5, -0.0001, 0.0],),
        ([1.0, None],),
        ([float("nan")],),
        ([float("-inf")],),
        (None,),
    ]
    scaled_df = spark.createDataFrame(rows, "embedding array<float>").select(
        top_k.fixed_point("embedding", 1024)
    )
    assert [row[0] for row in scaled_df.collect()] == [
        [512, -1, 0],
        None,
        None,
        None,
        None,
    ]


def test_search_terminates_early_once_top_k_is_determined():
    vectors = np.random.default_rng(0).integers(-30, 30, (2000, 16))
    vectors[:5, 0] = 1000
    index = top_k.ImpactIndex(vectors)
    magnitudes = [abs(value) for wave in index.waves for value, _, _ in wave.segments]
    assert magnitudes == sorted(magnitudes, reverse=True)

    index.waves[1:] = [wave._replace(segments=None) for wave in index.waves[1:]]
    [(_, candidate_rows)] = index.possible_members(
        np.eye(1, 16, dtype=int), np.zeros((2000, 1), bool), 5
    )
    assert candidate_rows.tolist() == [0, 1, 2, 3, 4]
