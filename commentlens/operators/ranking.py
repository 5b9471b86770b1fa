"""Top-N ranking and deduplication that scale to groups of any size."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commentlens.session import get_shuffle_partitions

# In a salted ranking, each task merges the top rows from at most this many tasks of the previous stage.
FAN_IN = 32


def top_n_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    For limits up to 1,000, Spark applies the group limit before the shuffle, so each task shuffles at most
    ``limit`` rows per group. For larger limits, use ``salted_top_n_per_group``.
    """
    ranked = rows.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    )
    return ranked.filter(F.col(rank_col) <= limit)


def salted_top_n_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
    unique: str,
) -> DataFrame:
    """Compute ``top_n_per_group`` for any limit by salting on ``unique``, a column that uniquely identifies each row.

    Each group is first ranked in one salt bucket per shuffle partition, then in progressively fewer buckets.
    A row outside its bucket's top N cannot be in the overall top N, so the result is exact.
    """
    num_buckets = get_shuffle_partitions(rows.sparkSession)
    while num_buckets > 1:
        salted = rows.withColumn("_slice", F.pmod(F.hash(unique), F.lit(num_buckets)))
        rows = top_n_per_group(
            salted, [*group_cols, "_slice"], order, limit, rank_col
        ).drop("_slice", rank_col)
        num_buckets = -(-num_buckets // FAN_IN)
    return top_n_per_group(rows, group_cols, order, limit, rank_col)


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the entire first row for each key. Column pruning and predicate pushdown on the key still apply."""
    return top_n_per_group(rows, key, order, 1, "_rank").drop("_rank")


def latest_per_key(rows: DataFrame, key: Sequence[str], *version: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``version`` column values (last write wins)."""
    return first_per_key(rows, key, [F.desc(column) for column in version])


def merge_changes(
    base: DataFrame,
    changes: DataFrame,
    key: Sequence[str],
    deduplicate: Callable[[DataFrame], DataFrame],
    disable_broadcast: bool = False,
) -> DataFrame:
    """Upsert ``changes`` into ``base``, which has one row per key, applying ``deduplicate`` only to the changed keys.

    Set ``disable_broadcast`` for large change sets so that their keys are never broadcast.
    """
    keys = changes.select(F.struct(*key).alias("_changed")).distinct()
    changed_keys = keys.hint("merge") if disable_broadcast else keys
    join_condition = F.struct(*key) == F.col("_changed")
    candidates = base.join(changed_keys, join_condition, "left_semi").unionByName(
        changes
    )
    return base.join(changed_keys, join_condition, "left_anti").unionByName(
        deduplicate(candidates)
    )
