"""Weighted shard assignment over a tree of regions and racks, based on CRUSH (Weil, Brandt, Miller and Maltzahn, 2006).

Each level uses weighted rendezvous hashing: every child gets an exponential draw from a hash of the row key and the
child's name, divided by its weight, and the child with the smallest draw is selected. A child's share is proportional
to its weight and its draw is independent of its siblings, so rows only move into or out of a reweighted subtree.

A failed or planned shard can be marked closed without changing any weights. A row assigned to a closed shard retries
from the root, with that region's next draw added to its arrival time. Opening a shard therefore only moves rows into
it, closing a shard only moves its own rows, and rows are always distributed across open shards by weight.
"""

import hashlib
import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commentlens.llm.columns import pack_rows, unpack_rows
from commentlens.session import get_shuffle_partitions

LEVELS = ("region", "rack", "number")
CLOSED = -1
RANGES_PER_TASK = 32


@dataclass(frozen=True)
class Shard:
    """A leaf of the placement tree. A rack's or region's weight is the sum over its shards, including closed ones."""

    number: int
    region: str
    rack: str
    weight: float = 1.0
    is_open: bool = True


class _Node(NamedTuple):
    seed: int
    weight: float
    children: tuple["_Node", ...]
    shard: int = CLOSED


def regular_layout(
    count: int, racks_per_region: int = 2, shards_per_rack: int = 2
) -> list[Shard]:
    """Return equally weighted shards 0 to ``count`` - 1, padding the last region with closed shards.

    Increasing ``count`` by one only ever moves rows into the new shard.
    """
    per_region = racks_per_region * shards_per_rack
    return [
        Shard(
            number,
            f"region-{number // per_region}",
            f"rack-{number // shards_per_rack}",
            is_open=number < count,
        )
        for number in range(count + -count % per_region)
    ]


def assign_shard(key: Column | str, layout: Sequence[Shard]) -> Column:
    """Return the number of the open shard assigned to the key. Null keys are assigned like any other value."""
    valid_numbers = {
        shard.number for shard in layout if shard.number >= 0 and shard.weight > 0
    }
    if len(valid_numbers) < len(layout) or not any(shard.is_open for shard in layout):
        raise ValueError(
            "a layout needs an open shard, positive weights, and distinct numbers that aren't negative"
        )
    regions = _build_subtree(layout, ()).children

    def assign_batch(key_hashes: pa.Array) -> pa.Array:
        return pa.array(_place_keys(key_hashes.to_numpy().view(np.uint64), regions))

    return F.arrow_udf(assign_batch, "int")(F.xxhash64(key))


def with_shards(
    df: DataFrame, layout: Sequence[Shard], key: str = "doc_id", id_col: str = "doc_id"
) -> DataFrame:
    """Add ``shard``, assigned by ``key``, and ``slot``, a contiguous zero-based index within the shard.

    Rows with equal keys share a shard, so ``key="text"`` co-locates duplicates. Slots are ordered by a hash of
    ``id_col``, giving a deterministic pseudorandom order; rows with equal or null ids get adjacent slots. To avoid
    processing a whole shard in one task, rows are numbered per hash range and offset by the preceding ranges' counts.

    Returns one row per input row, regardless of its size. Input columns are preserved unless an output column has
    the same name.
    """
    num_ranges = RANGES_PER_TASK * get_shuffle_partitions(df.sparkSession)
    if key == id_col:
        num_ranges = math.ceil(num_ranges / sum(shard.is_open for shard in layout))
    assigned_df = pack_rows(
        df, shard=assign_shard(key, layout), order=F.xxhash64(F.lit("slot"), id_col)
    )
    hash_range = F.shiftright("order", 64 - num_ranges.bit_length())
    bucketed_df = assigned_df.withColumn(
        "part", F.struct("shard", hash_range.alias("range"))
    )

    range_offset = F.sum("count").over(
        Window.partitionBy("part.shard").orderBy("part.range")
    ) - F.col("count")
    offsets_df = (
        bucketed_df.groupBy("part").count().select("part", range_offset.alias("start"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("part").orderBy("order", F.col("row")[id_col])
    )
    numbered_df = bucketed_df.withColumn("number", row_number).join(offsets_df, "part")
    return unpack_rows(
        numbered_df, shard=F.col("shard"), slot=F.col("start") + F.col("number") - 1
    )


def write_shards(
    df: DataFrame, output_dir: str, layout: Sequence[Shard], key: str = "doc_id"
) -> DataFrame:
    """Write the output of ``with_shards`` to a new directory as Parquet partitioned by shard, and read it back."""
    sharded_df = with_shards(df, layout, key)
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )
    return df.sparkSession.read.schema(sharded_df.schema).parquet(output_dir)


def _build_subtree(shards: Sequence[Shard], path: tuple) -> _Node:
    seed = int.from_bytes(hashlib.blake2b(repr(path).encode(), digest_size=8).digest())
    weight = math.fsum(shard.weight for shard in shards)
    if len(path) == len(LEVELS):
        return _Node(
            seed, weight, (), shards[0].number if shards[0].is_open else CLOSED
        )
    level_key = attrgetter(LEVELS[len(path)])
    groups = groupby(sorted(shards, key=level_key), level_key)
    return _Node(
        seed,
        weight,
        tuple(_build_subtree(list(members), (*path, name)) for name, members in groups),
    )


def _place_keys(keys: np.ndarray, regions: Sequence[_Node]) -> np.ndarray:
    """Assign keys to open shards. Each key has one PRNG state per region, advanced after each attempt there."""
    rng_states = np.tile(keys, (len(regions), 1))
    arrival_times = np.array([_exponential_draws(keys, region) for region in regions])
    shards = np.full(len(keys), CLOSED, np.int32)
    unassigned = np.arange(len(keys))
    while len(unassigned):
        selected = arrival_times[:, unassigned].argmin(axis=0)
        for region_idx in np.unique(selected):
            rows = unassigned[selected == region_idx]
            shards[rows] = _select_leaf_shards(
                rng_states[region_idx, rows], regions[region_idx]
            )
            rng_states[region_idx, rows] = _splitmix64(rng_states[region_idx, rows])
            arrival_times[region_idx, rows] += _exponential_draws(
                rng_states[region_idx, rows], regions[region_idx]
            )
        unassigned = unassigned[shards[unassigned] == CLOSED]
    return shards


def _select_leaf_shards(rng_states: np.ndarray, node: _Node) -> np.ndarray:
    shards = np.full(len(rng_states), node.shard, np.int32)
    if node.children:
        selected = np.argmin(
            [_exponential_draws(rng_states, child) for child in node.children], axis=0
        )
        for idx in np.unique(selected):
            shards[selected == idx] = _select_leaf_shards(
                rng_states[selected == idx], node.children[idx]
            )
    return shards


def _exponential_draws(rng_states: np.ndarray, node: _Node) -> np.ndarray:
    """Return exponentially distributed samples with the node's weight as the rate."""
    uniform = ((_splitmix64(rng_states ^ np.uint64(node.seed)) >> 12) + 0.5) / 2**52
    return -np.log(uniform) / node.weight


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply one step of the SplitMix64 generator, using its published constants."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
