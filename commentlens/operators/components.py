"""Connected components by randomised contraction (based on Bögeholz, Brand and Todor, 2020).

Each iteration hashes the nodes with a new seed and merges every node into the lowest-hashed of itself and its
neighbours. Only edges between different merged nodes are kept. The graph shrinks by at least a constant factor per
iteration, so even long chains converge quickly. Each iteration is materialised to the shared scratch folder, so losing
an executor recomputes only that iteration. To avoid skew, the edges of high-degree nodes are aggregated before the
shuffle and joined in their existing partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentlens.operators.joins import join_skewed
from commentlens.scratch import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Label each linked ``node`` with its connected ``component``, identified by a representative node.

    ``links`` must be a materialised edge list with two non-null columns of the same type. Edges are undirected, so
    one direction is enough.
    """
    edges, merges = links.toDF("node", "other"), []
    while not (merges and edges.isEmpty()):
        merges.append(materialize(_choose_merges(edges, seed=len(merges)), "merges"))
        edges = materialize(_contract_edges(edges, merges[-1]), "contracted-links")

    labels = merges.pop()
    for merge in reversed(merges):
        final_labels = labels.selectExpr("node AS component", "component AS final")
        joined = join_skewed(merge, final_labels, "component", how="left")
        labels = materialize(
            joined.select("node", F.coalesce("final", "component").alias("component")),
            "labels",
        )
    return labels.select("node", "component")


def _choose_merges(edges: DataFrame, seed: int) -> DataFrame:
    """Return each ``node`` with its ``degree`` and the ``component`` it merges into."""
    endpoints = [
        F.struct(F.xxhash64(F.lit(seed), name).alias("rank"), F.col(name).alias("node"))
        for name in edges.columns
    ]
    candidates = edges.select(
        F.explode(F.array(*edges.columns)).alias("node"),
        F.least(*endpoints).alias("first"),
    )
    return candidates.groupBy("node").agg(
        F.min_by("first.node", "first.rank").alias("component"),
        F.count("*").alias("degree"),
    )


def _contract_edges(edges: DataFrame, merges: DataFrame) -> DataFrame:
    source_relabelled = join_skewed(edges, merges, "node", "degree").selectExpr(
        "other AS node", "component AS moved"
    )
    relabelled = join_skewed(source_relabelled, merges, "node", "degree").filter(
        "moved <> component"
    )
    return relabelled.selectExpr(
        "least(moved, component) AS node", "greatest(moved, component) AS other"
    ).distinct()
