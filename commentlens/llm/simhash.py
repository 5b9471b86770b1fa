"""Near-duplicate detection with SimHash (Charikar, 2002; Manku, Jain and Das Sarma, 2007).

Fingerprints are deduplicated first, so exact duplicates need no comparisons. If two fingerprints are within Hamming
distance r and are split into r + 1 blocks, at least one block matches exactly. Fingerprints are therefore bucketed by
each block, and oversized buckets are split recursively on the bits not yet in the bucket key. No match is missed and
no bucket exceeds the size limit, regardless of corpus or cluster size. Fingerprints within a bucket are compared
using bit planes, and each bucket emits only a spanning forest of its edges.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commentlens.llm.bit_planes import BITS, find_hamming_components
from commentlens.llm.columns import (
    document_version,
    let,
    extract_lowercase_words,
    pack_rows,
    index_range,
    unpack_rows,
)
from commentlens.llm.slices import slice_by_size
from commentlens.operators.components import connected_components
from commentlens.operators.frames import union_all, with_column_once
from commentlens.operators.joins import join_salted, join_skewed
from commentlens.operators.ranking import first_per_key
from commentlens.scratch import materialize

WORD = r"[^\x20\x09-\x0D]+"
MAX_BUCKET = 4096
HASHES_AT_ONCE = 2**18

BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


def with_near_duplicates(
    docs_df: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Add each document's 64-bit ``fingerprint`` and ``component_id``, the smallest ``doc_id`` in its cluster.

    A fingerprint bit is set if it is set in more than half of the XXH64 shingle hashes, counting repeated shingles.
    Text is split on ASCII whitespace and A-Z are lowercased. A text with too few words forms a single shingle.

    A cluster is a connected component of fingerprints linked by a Hamming distance of at most ``max_distance``. Null
    texts and texts without words get fingerprint 0 and are clustered normally. Rows with null ids still link other
    rows; ``component_id`` is null only if every id in the cluster is null. Returns one row per input row, including
    duplicates and texts of any length. Input columns are preserved unless an output column has the same name.
    """
    clusters_df = _group_near_duplicates(docs_df, shingle_words, max_distance)
    joined_df = pack_rows(docs_df, version=document_version()).join(
        clusters_df, "version"
    )
    return unpack_rows(
        joined_df, fingerprint=F.col("fingerprint"), component_id=F.col("keeper.doc_id")
    )


def drop_near_duplicates(
    docs_df: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per ``with_near_duplicates`` cluster, preferring the smallest non-null id."""
    canonical_df = _group_near_duplicates(docs_df, shingle_words, max_distance).filter(
        "version = keeper"
    )
    matched_df = pack_rows(docs_df, version=document_version()).join(
        canonical_df, "version", "left_semi"
    )
    return unpack_rows(first_per_key(matched_df, ["version"], ["version"]))


def spanning_links(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Return edges that yield the same connected components as all pairs within ``max_distance``.

    The input must be a materialized table of distinct ``fingerprint`` values.
    """
    if not 0 <= max_distance < MAX_BUCKET.bit_length():
        raise ValueError(
            f"max_distance must be from 0 to {MAX_BUCKET.bit_length() - 1}"
        )
    pending_df = fingerprints_df.select(
        "fingerprint", F.lit(0).cast("long").alias("mask")
    )
    masks = [0]
    buckets = []
    while masks:
        members_df = _split_buckets(pending_df, masks, max_distance + 1)
        oversized_df = materialize(
            members_df.groupBy("bucket").count().filter(F.col("count") > MAX_BUCKET),
            "large-buckets",
        )
        joined_df = join_skewed(
            members_df, oversized_df, "bucket", frequency="count", how="left"
        )
        buckets.append(
            joined_df.filter(F.isnull("count"))
            .groupBy("bucket")
            .agg(F.collect_list("fingerprint").alias("all"))
        )
        if masks := [
            row.mask for row in oversized_df.select("bucket.mask").distinct().collect()
        ]:
            pending_df = materialize(
                joined_df.filter(F.isnotnull("count")).select(
                    "fingerprint", "bucket.mask"
                ),
                "crowded",
            )
    candidates_df = union_all(buckets).select("all").filter(F.size("all") > 1)
    return candidates_df.mapInArrow(
        partial(_link_buckets, radius=max_distance), "fingerprint long, root long"
    ).distinct()


def _group_near_duplicates(
    docs_df: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each distinct ``version`` with its ``fingerprint`` and its cluster's canonical version (``keeper``)."""
    versions_df = materialize(
        _compute_fingerprints(docs_df, shingle_words).distinct(), "fingerprints"
    )
    sort_key = F.struct(F.isnull("version.doc_id").alias("is_nameless"), "version")
    unique_df = materialize(
        versions_df.groupBy("fingerprint").agg(F.min(sort_key).alias("first")),
        "fingerprint-classes",
    )

    labels_df = connected_components(
        materialize(spanning_links(unique_df, max_distance), "fingerprint-links")
    )
    linked_df = labels_df.withColumnRenamed("node", "fingerprint")
    by_component = linked_df.join(unique_df, "fingerprint").groupBy("component")
    clusters_df = materialize(
        by_component.agg(
            F.min("first").alias("first_linked"), F.count("*").alias("size")
        ),
        "keepers",
    )
    canonical_df = unique_df.join(
        join_skewed(linked_df, clusters_df, "component", frequency="size"),
        "fingerprint",
        "left",
    )
    canonical_col = F.coalesce("first_linked", "first")["version"].alias("keeper")
    return join_salted(
        versions_df,
        canonical_df.select("fingerprint", canonical_col),
        "fingerprint",
        spread_by="version",
    )


def _compute_fingerprints(docs_df: DataFrame, shingle_words: int) -> DataFrame:
    def hash_shingles(words: Column) -> Column:
        def hash_at(start: Column) -> Column:
            return F.xxhash64(
                F.concat_ws(
                    " ",
                    *(F.get(words, start + offset) for offset in range(shingle_words)),
                )
            )

        num_words = F.size(words)
        return F.transform(
            index_range(
                F.greatest(num_words - shingle_words + 1, F.least(num_words, F.lit(1)))
            ),
            hash_at,
        )

    def compute_simhash(hashes: pa.Array) -> pa.Array:
        chunks = slice_by_size(hashes, pc.list_value_length(hashes), HASHES_AT_ONCE)
        return pa.concat_arrays([_majority_bits(chunk) for chunk in chunks])

    texts_df = docs_df.select(document_version().alias("version"), "text")
    hashed_df = with_column_once(
        texts_df, "hashes", let(extract_lowercase_words("text", WORD), hash_shingles)
    )
    return hashed_df.select(
        "version", F.arrow_udf(compute_simhash, "long")("hashes").alias("fingerprint")
    )


def _split_buckets(rows: DataFrame, masks: list[int], num_blocks: int) -> DataFrame:
    """Emit one row per fingerprint and block of bits outside its ``mask``, with a ``bucket`` key covering both."""
    mask_map = F.create_map(
        *(
            F.lit(item)
            for mask in masks
            for item in (mask, _refine_masks(mask, num_blocks))
        )
    )
    exploded_df = rows.withColumn(
        "mask", F.explode(mask_map.cast("map<long, array<long>>")[F.col("mask")])
    )
    bucket_key = F.struct(
        "mask", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("bits")
    )
    return exploded_df.select("fingerprint", bucket_key.alias("bucket"))


def _refine_masks(mask: int, num_blocks: int) -> list[int]:
    unmasked_bits = [
        bit for bit in (1 << np.arange(BITS, dtype=np.int64)).tolist() if not mask & bit
    ]
    return [mask | sum(unmasked_bits[block::num_blocks]) for block in range(num_blocks)]


def _majority_bits(hashes: pa.ListArray) -> pa.Array:
    """Return the bitwise majority of each hash list. Counting by byte value takes 8 passes instead of 64."""
    bin_offsets = pc.list_parent_indices(hashes).to_numpy() * 256
    hash_bytes = hashes.flatten().to_numpy().view(np.uint8).reshape(-1, 8)
    histograms = (
        np.bincount(bin_offsets + byte, minlength=256 * len(hashes))
        for byte in hash_bytes.T
    )
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ BITS_OF_BYTE for histogram in histograms]
    )
    is_majority = 2 * bit_counts > pc.list_value_length(hashes).to_numpy()[:, None]
    return pa.array(np.packbits(is_majority, bitorder="little").view("<i8"))


def _link_buckets(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for buckets in slice_by_size(
            batch["all"], pc.list_value_length(batch["all"]), 8 * MAX_BUCKET
        ):
            fingerprints = buckets.flatten().to_numpy()
            sizes = pc.list_value_length(buckets).to_numpy()
            roots = fingerprints[
                find_hamming_components(
                    fingerprints.view(np.uint64),
                    np.repeat(sizes.cumsum(), sizes),
                    radius,
                )
            ]
            is_linked = roots != fingerprints
            yield pa.record_batch(
                {"fingerprint": fingerprints[is_linked], "root": roots[is_linked]}
            )
