"""Ridge regression of a score on a text's terms, solved with the preconditioned conjugate gradient method."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentlens.functions.measures import comment_count
from commentlens.learning.term_values import TermValues, term_values

# The solver has converged when the relative loss improvement over this many steps is below the tolerance.
CONVERGENCE_STEPS = 4
CONVERGENCE_TOLERANCE = 0.001
# A gradient this small relative to the loss is floating-point noise.
EPSILON = 1e-20


def fit_term_weights(
    examples_df: DataFrame, min_comments: int, penalty: float
) -> DataFrame:
    """Return ``comment_count`` and ``learned_weight`` for each ``term`` in at least ``min_comments`` comments.

    The examples must be materialized and have an ``id``, distinct ``terms`` and a ``score``. The prediction is
    the sum of an example's term weights. The loss is the squared error plus ``penalty`` times the squared weights.
    """
    initial_state_df = (
        examples_df.select("score", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(comment_count(), F.sum("score").alias("residual"))
        .filter(F.col("comment_count") >= min_comments)
        .withColumns({"learned_weight": F.lit(0.0), "direction": F.lit(0.0)})
    )
    initial_loss = examples_df.agg(F.sum(F.col("score") ** 2)).first()[0] or 0.0
    with term_values(
        examples_df.withColumn("weight", F.lit(1.0)), initial_state_df
    ) as state:
        _minimise_loss(state, initial_loss, penalty)
        return state.to_frame().select("term", "comment_count", "learned_weight")


def _minimise_loss(state: TermValues, initial_loss: float, penalty: float) -> None:
    """Run conjugate gradient steps until the loss converges. Each step is one pass over the examples."""
    losses, previous_norm = [initial_loss], math.inf
    while len(losses) <= CONVERGENCE_STEPS or losses[-1 - CONVERGENCE_STEPS] > losses[
        -1
    ] * (1 + CONVERGENCE_TOLERANCE):
        preconditioned_residual = state["residual"] / (state["comment_count"] + penalty)
        [norm] = state.totals(state["residual"] * preconditioned_residual)
        if norm <= EPSILON * initial_loss:
            return
        state.update(
            {
                "direction": preconditioned_residual
                + norm / previous_norm * state["direction"]
            }
        )

        direction = state["direction"]
        hessian_product = state.multiply(["direction"])[0] + penalty * direction
        step_size = norm / state.totals(direction * hessian_product)[0]
        weights = state["learned_weight"] + step_size * direction
        residual = state["residual"] - step_size * hessian_product
        state.update({"learned_weight": weights, "residual": residual})
        losses.append(losses[-1] - step_size * norm)
        previous_norm = norm
