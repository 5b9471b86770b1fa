"""Joins on skewed keys, such as phrases, where a few values account for most of the rows."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from commentlens.scratch import materialize
from commentlens.session import get_shuffle_partitions

MAX_BROADCAST_BYTES = 64 * 2**20


def fits_broadcast(df: DataFrame) -> bool:
    """Scan the DataFrame and return whether its estimated size is within the broadcast limit."""
    return (df.agg(_total_bytes(df)).first()[0] or 0) <= MAX_BROADCAST_BYTES


def join_skewed(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    frequency: str | None = None,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join skewed ``rows`` to a materialized ``lookup`` table with few rows per key.

    The lookup table is broadcast if it fits. Otherwise, hot keys are broadcast up to the size limit, and only
    rows with the remaining low-frequency keys are shuffled. ``frequency`` names a lookup column holding each
    key's row count. If omitted, counts are computed from ``rows``, including keys missing from the lookup table.
    """
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), key, how)

    key_counts = (
        lookup
        if frequency
        else materialize(
            rows.groupBy(key).count().join(lookup, key, "left"), "counted-keys"
        )
    )
    hot_keys = F.broadcast(
        _select_broadcast_hot_keys(key_counts, frequency or "count").select(key)
    )
    hot_lookup = F.broadcast(lookup.join(hot_keys, key, "left_semi"))
    hot_rows = rows.join(hot_keys, key, "left_semi")
    cold_rows = rows.join(hot_keys, key, "left_anti")
    return hot_rows.join(hot_lookup, key, how).unionByName(
        cold_rows.join(lookup, key, how)
    )


def join_salted(
    rows: DataFrame, lookup: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Run a salted inner or left join to a ``lookup`` table that grows with ``rows``, with no size check or broadcast.

    The salt, a hash of the ``spread_by`` column, distributes each key across all shuffle partitions. Lookup rows are
    replicated only for the salts that occur with their key. ``rows`` is read twice, so it should be narrow or materialized.
    """
    salted = rows.withColumn(
        "_salt",
        F.pmod(F.xxhash64(spread_by), F.lit(get_shuffle_partitions(rows.sparkSession))),
    )
    replicated_lookup = salted.select(key, "_salt").distinct().join(lookup, key)
    return salted.join(replicated_lookup, [key, "_salt"], how).drop("_salt")


def _select_broadcast_hot_keys(df: DataFrame, frequency: str) -> DataFrame:
    """Select the most frequent keys that fit in a broadcast, using at most 64 log2 buckets to avoid sorting the table."""
    frequency_bucket = F.floor(F.log2(frequency))
    sizes = dict(
        sorted(
            df.groupBy(frequency_bucket).agg(_total_bytes(df)).collect(), reverse=True
        )
    )
    hot_buckets = [
        bucket
        for bucket, total in zip(sizes, accumulate(sizes.values()))
        if total <= MAX_BROADCAST_BYTES
    ]
    return df.filter(frequency_bucket.isin(hot_buckets))


def _total_bytes(df: DataFrame) -> Column:
    non_numeric_cols = [
        field.name for field in df.schema if not isinstance(field.dataType, NumericType)
    ]
    return F.sum(
        F.octet_length(F.to_json(F.struct(*non_numeric_cols))) + 8 * len(df.columns)
    )
