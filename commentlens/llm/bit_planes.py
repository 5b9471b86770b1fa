"""Bit-sliced comparison of the 64-bit fingerprints in one task's buckets, 64 at a time.

A *block* is 64 consecutive fingerprints transposed into bit planes: word b holds bit b of each, one per *lane*.
A single XOR compares one bit of a probe with the whole block. The Hamming distance counters are also bit-sliced.
"""

import numpy as np

BITS = LANES = 64
ALL_LANES = np.uint64(2**LANES - 1)
PLANES_PER_CHECK = 8
COMPARISONS_AT_ONCE = 2**15


def find_hamming_components(
    fingerprints: np.ndarray, bucket_ends: np.ndarray, radius: int
) -> np.ndarray:
    """Label each fingerprint with the lowest index in its connected component.

    Edges connect fingerprints in the same bucket with a Hamming distance of at most ``radius``. Buckets must be
    contiguous, and ``bucket_ends`` holds the exclusive end index of each fingerprint's bucket.
    """
    planes = _to_bit_planes(fingerprints)
    roots = np.arange(len(fingerprints))
    probes, blocks = _get_candidate_blocks(bucket_ends)
    for start in range(0, len(probes), COMPARISONS_AT_ONCE):
        probe = probes[start : start + COMPARISONS_AT_ONCE]
        block = blocks[start : start + COMPARISONS_AT_ONCE]
        lane_masks = _lane_mask_from(probe + 1 - block * LANES) & ~_lane_mask_from(
            bucket_ends[probe] - block * LANES
        )
        match_masks = _lanes_within_radius(
            planes, fingerprints[probe], block, lane_masks, radius
        )
        hits = np.flatnonzero(match_masks)
        match, lane = np.nonzero(_unpack_bits(match_masks[hits]))
        roots = _union_components(
            roots, probe[hits][match], block[hits][match] * LANES + lane
        )
    return roots


def _lanes_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lanes: np.ndarray,
    radius: int,
) -> np.ndarray:
    """For each probe, return a mask of the given lanes in its block that are within Hamming distance ``radius``.

    Counters are initialised to overflow exactly when a distance exceeds the radius, which masks out the lane.
    A block is pruned once all its lanes are masked out.
    """
    width = max(radius.bit_length(), 1)
    bias = 2**width - 1 - radius
    counters = [
        np.full(len(probes), ALL_LANES if bias >> digit & 1 else 0, np.uint64)
        for digit in range(width)
    ]
    result = np.zeros_like(lanes)
    remaining = np.arange(len(probes))
    for plane in range(0, BITS, 2):
        first, second = (
            planes[bit][blocks] ^ -(probes >> bit & 1) for bit in (plane, plane + 1)
        )
        # A carry-save adder sums two planes at once, and only its carry propagates to the higher digits.
        parity = first ^ second
        carry, counters[0] = (first & second) | (
            parity & counters[0]
        ), parity ^ counters[0]
        for digit in range(1, width):
            carry, counters[digit] = carry & counters[digit], carry ^ counters[digit]
        lanes = lanes & ~carry
        if (plane + 2) % PLANES_PER_CHECK == 0:
            active = np.flatnonzero(lanes)
            remaining, probes, blocks, lanes = (
                remaining[active],
                probes[active],
                blocks[active],
                lanes[active],
            )
            counters = [counter[active] for counter in counters]
    result[remaining] = lanes
    return result


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes, indexed by bit and then by block."""
    by_block = _unpack_bits(
        np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    ).reshape(-1, LANES, BITS)
    return (
        np.packbits(by_block.transpose(2, 0, 1), bitorder="little")
        .view("<u8")
        .reshape(BITS, -1)
    )


def _get_candidate_blocks(bucket_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pair each index with every block that contains a later fingerprint from the same bucket."""
    next_indices = np.arange(1, len(bucket_ends) + 1)
    counts = np.where(
        next_indices < bucket_ends,
        (bucket_ends - 1) // LANES - next_indices // LANES + 1,
        0,
    )
    offsets = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return (
        np.repeat(next_indices - 1, counts),
        np.repeat(next_indices // LANES, counts) + offsets,
    )


def _lane_mask_from(first_lane: np.ndarray) -> np.ndarray:
    return np.where(
        first_lane < LANES,
        ALL_LANES << first_lane.clip(0, LANES - 1).astype(np.uint64),
        0,
    )


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, BITS
    )


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Merge the components at the endpoints of each edge and return the updated union-find roots."""
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
