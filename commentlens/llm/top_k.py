"""Exact top-k maximum inner product search using impact-ordered, score-at-a-time evaluation.

Vectors are partitioned into shards and queries into blocks, both of bounded size. Partitioning by id hash prevents
skew from duplicate vectors. Each task searches one shard for one query block, and Spark merges the per-shard results.

Within a shard (following Anh and Moffat, 2006), each component is quantized to a small integer *impact*. Vectors with
the same impact in a dimension form a posting *segment*, and segments are added to the query accumulators in order of
descending absolute impact. The error of a partial score is bounded by the query norm times the vector's residual
norm. A query terminates early once these bounds exclude all but a few vectors from its top k, and the remaining
candidates are rescored exactly.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commentlens.operators.ranking import first_per_key, top_n_per_group
from commentlens.scratch import materialize
from commentlens.session import estimate_task_count

IMPACT_BITS = 6
# Approximate maximum number of vector components per shard and per query block.
COMPONENTS_PER_SIDE = 2**21
ACCUMULATORS_AT_ONCE = 2**20
# Rescoring this fraction of a shard exactly is cheaper than scanning more segments.
RESCORED_SHARE = 1 / 16
HITS = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())]
)


def fixed_point(vector: Column | str, scale: int) -> Column:
    """Quantize each component x to floor(scale * x). Return null if any component is null, infinite or NaN."""
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries_df: DataFrame, vectors_df: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` matches per ``query_id`` as 1-based ``rank``, ``vec_id`` and ``score``, excluding its own id.

    Both inputs need ``vec_id`` and an integer ``vector``; other columns are ignored. Ties are broken by ascending id,
    and a query with fewer than ``k`` candidates returns them all. Rows with a null id, vector or component are dropped,
    and duplicate ids keep only the smallest vector. Shorter vectors are zero-padded. A top-k score that overflows
    64 bits raises an error. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    valid_queries_df = _materialize_vectors(queries_df)
    corpus_df = _materialize_vectors(vectors_df)
    num_shards = estimate_task_count(
        vectors_df.sparkSession, _count_components(corpus_df), COMPONENTS_PER_SIDE
    )
    num_blocks = _count_components(valid_queries_df) // COMPONENTS_PER_SIDE + 1

    def assign_bucket(num_buckets: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(num_buckets))

    def replicate(num_buckets: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(num_buckets - 1)))

    def search_tile(tile: pa.Table) -> pa.Table:
        return _search_shard(
            tile.filter(tile["is_query"]), tile.filter(pc.invert(tile["is_query"])), k
        )

    index_df = corpus_df.withColumns(
        {
            "is_query": F.lit(False),
            "shard": assign_bucket(num_shards),
            "block": replicate(num_blocks),
        }
    )
    probe_df = valid_queries_df.withColumns(
        {
            "is_query": F.lit(True),
            "shard": replicate(num_shards),
            "block": assign_bucket(num_blocks),
        }
    )
    tiles_df = index_df.unionByName(probe_df).repartitionByRange(
        num_shards * num_blocks, "shard", "block"
    )
    hits_df = tiles_df.groupBy("shard", "block").applyInArrow(
        search_tile, "query_id long, vec_id long, score long"
    )
    top_k_df = top_n_per_group(
        hits_df, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return top_k_df.select("query_id", "rank", "vec_id", "score")


class _ImpactTier(NamedTuple):
    """Segments whose impacts have the same bit length, and each vector's residual norm after processing them."""

    segments: list[tuple[float, int, np.ndarray]]
    unread: np.ndarray


class ImpactIndex:
    """Impact-ordered index of one shard's vectors, stored as (value, dimension, rows) posting segments."""

    def __init__(self, vectors: np.ndarray):
        residuals = vectors.astype(np.float64)
        step = max(
            np.ceil(np.abs(residuals).max(initial=0) / (2**IMPACT_BITS - 1)), 1.0
        )
        quantized = np.rint(residuals / step).astype(np.int8)
        self.lengths = np.linalg.norm(residuals, axis=1)
        self.waves = []
        for bits in range(IMPACT_BITS, 0, -1):
            rows, dimensions = np.nonzero(np.abs(quantized) >> (bits - 1) == 1)
            impacts = quantized[rows, dimensions]
            residuals[rows, dimensions] -= impacts * step
            order = np.lexsort((dimensions, impacts, -np.abs(impacts)))
            rows, dimensions, impacts = rows[order], dimensions[order], impacts[order]
            starts = np.flatnonzero(
                np.diff(impacts, prepend=0) | np.diff(dimensions, prepend=0)
            )
            segments = [
                (impacts[i] * step, dimensions[i], rows[i:end])
                for i, end in pairwise([*starts, len(rows)])
            ]
            # The tolerance covers floating-point rounding error in the accumulators.
            self.waves.append(
                _ImpactTier(
                    segments, np.linalg.norm(residuals, axis=1) + 1e-9 * self.lengths
                )
            )

    def possible_members(
        self, queries: np.ndarray, excluded: np.ndarray, k: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each query's index and non-excluded candidate rows, guaranteed to contain its top k including ties."""
        weights = queries.T.astype(np.float64, order="C")
        active = np.arange(len(queries))
        scores = np.where(excluded, -np.inf, 0.0)
        k = min(k, len(scores))
        for tier in self.waves:
            for value, dimension, rows in tier.segments:
                scores[rows] += value * weights[dimension]
            error_bound = np.outer(tier.unread, np.linalg.norm(weights, axis=0))
            threshold = np.partition(scores - error_bound, -k, axis=0)[-k]
            is_candidate = (scores + error_bound >= threshold) & np.isfinite(scores)
            done = (is_candidate.sum(axis=0) <= k + RESCORED_SHARE * len(scores)) | (
                tier is self.waves[-1]
            )
            yield from zip(active[done], map(np.flatnonzero, is_candidate.T[done]))
            if done.all():
                return
            active = active[~done]
            weights = weights.compress(~done, 1)
            scores = scores.compress(~done, 1)


def _search_shard(query_block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    if not len(query_block) or not len(shard):
        return HITS.empty_table()
    width = pc.max(pc.list_value_length(shard["vector"])).as_py()
    query_ids = query_block["vec_id"].to_numpy()
    queries = _to_matrix(query_block["vector"], width)
    ids = shard["vec_id"].to_numpy()
    vectors = _to_matrix(shard["vector"], width)
    index = ImpactIndex(vectors)
    may_overflow = index.lengths.max() * np.linalg.norm(queries, axis=1).max() >= 2**62
    score_dtype = object if may_overflow else np.int64

    hits = []
    batch_size = max(ACCUMULATORS_AT_ONCE // len(ids), 1)
    for start in range(0, len(queries), batch_size):
        batch_ids = query_ids[start : start + batch_size]
        batch = queries[start : start + batch_size]
        for query_idx, rows in index.possible_members(
            batch, ids[:, None] == batch_ids, k
        ):
            scores = vectors[rows] @ batch[query_idx].astype(score_dtype)
            top_k = np.lexsort((ids[rows], -scores))[:k]
            hits.append(
                np.array(
                    [
                        np.full(len(top_k), batch_ids[query_idx]),
                        ids[rows[top_k]],
                        scores[top_k],
                    ],
                    np.int64,
                )
            )
    return pa.table(list(np.hstack(hits)), schema=HITS)


def _to_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Return a matrix with one row per vector, truncated or zero-padded to ``width``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), max(width, lengths.max())), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :width]


def _materialize_vectors(rows: DataFrame) -> DataFrame:
    typed_df = rows.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    valid_df = typed_df.filter(
        F.isnotnull("vec_id") & F.forall("vector", lambda x: x.isNotNull())
    )
    return materialize(first_per_key(valid_df, ["vec_id"], ["vector"]), "vectors")


def _count_components(vectors_df: DataFrame) -> int:
    return vectors_df.agg(
        F.count("*") * F.greatest(F.max(F.size("vector")), F.lit(1))
    ).first()[0]
