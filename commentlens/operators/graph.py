"""Iterative graph algorithms over materialised phrase links, which list each edge in both directions.

The state is checkpointed to the shared scratch folder every few steps, which truncates the lineage and limits
recomputation after an executor loss to those steps. It has one row per topic and reached phrase, and is repartitioned
by size after each checkpoint.

The links can be skewed: a few long comments with the same phrases link all of them, creating high-degree nodes. The
links are therefore broadcast if they fit, with a salted join as the fallback.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentlens.operators.frames import union_all
from commentlens.operators.joins import fits_broadcast, join_salted
from commentlens.scratch import materialize
from commentlens.session import estimate_task_count

STATE_ROWS_PER_TASK = 100_000
STEPS_PER_WRITE = 5


def hop_counts(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return every ``phrase`` reachable from each ``topic``'s seed phrases, with the minimum number of ``hops``."""
    self_loops = links.selectExpr(
        "phrase", "phrase AS neighbour", "0 AS cost"
    ).distinct()
    join_transitions = _make_transition_joiner(
        links.selectExpr("phrase", "neighbour", "1 AS cost").union(self_loops)
    )
    frontier = materialize(seeds.selectExpr("topic", "phrase", "0 AS hops"), "reached")
    visited_layers = [frontier]
    while not frontier.isEmpty():
        frontier = _repartition_state(frontier)
        for _ in range(STEPS_PER_WRITE):
            expanded = join_transitions(frontier).selectExpr(
                "topic", "neighbour AS phrase", "hops + cost AS hops"
            )
            frontier = expanded.groupBy("topic", "phrase").agg(
                F.min("hops").alias("hops")
            )
        # These steps can only revisit the two latest layers, so the anti-join can skip the earlier ones.
        new_layer = materialize(
            frontier.join(
                union_all(visited_layers[-2:]), ["topic", "phrase"], "left_anti"
            ),
            "reached",
        )
        frontier = new_layer.filter(
            F.col("hops") == STEPS_PER_WRITE * len(visited_layers)
        )
        visited_layers.append(new_layer)
    return union_all(visited_layers)


def personalised_rank(
    links: DataFrame, seeds: DataFrame, num_steps: int, restart_prob: float
) -> DataFrame:
    """Compute each topic's personalised PageRank ``score`` after ``num_steps``, restarting at its linked seeds."""
    weight_totals = links.groupBy("phrase").agg(F.sum("weight").alias("total"))
    transition_prob = ((1 - restart_prob) * (F.col("weight") / F.col("total"))).alias(
        "share"
    )
    join_transitions = _make_transition_joiner(
        join_salted(links, weight_totals, "phrase", "neighbour").select(
            "phrase", "neighbour", transition_prob
        )
    )
    linked_seeds = seeds.join(weight_totals, "phrase", "left_semi")
    initial_scores = materialize(
        linked_seeds.selectExpr(
            "topic", "phrase", "1 / count(*) OVER (PARTITION BY topic) AS score"
        ),
        "base",
    )

    restart_scores = initial_scores.withColumn("score", restart_prob * F.col("score"))
    scores = _repartition_state(initial_scores)
    for step in range(1, num_steps + 1):
        contributions = join_transitions(scores).selectExpr(
            "topic", "neighbour", "score * share"
        )
        scores = (
            restart_scores.union(contributions)
            .groupBy("topic", "phrase")
            .agg(F.sum("score").alias("score"))
        )
        if step % STEPS_PER_WRITE == 0 and step < num_steps:
            scores = _repartition_state(materialize(scores, "scores"))

    keyword_flags = initial_scores.select(
        "topic", "phrase", F.lit(True).alias("is_keyword")
    )
    return scores.join(keyword_flags, ["topic", "phrase"], "left").fillna(
        {"is_keyword": False}
    )


def _make_transition_joiner(transitions: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Build a function that joins a state to the transitions on ``phrase``, materialising and sizing them once."""
    transitions = materialize(transitions, "moves")
    if fits_broadcast(transitions):
        return lambda state: state.join(F.broadcast(transitions), "phrase")
    return lambda state: join_salted(
        transitions, state, "phrase", spread_by="neighbour"
    )


def _repartition_state(state: DataFrame) -> DataFrame:
    return state.repartition(
        estimate_task_count(state.sparkSession, state.count(), STATE_ROWS_PER_TASK),
        "topic",
        "phrase",
    )
