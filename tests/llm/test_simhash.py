"""Tests for SimHash fingerprints, bit-sliced comparison and grouping against brute-force references."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from commentlens.llm import bit_planes, simhash
from commentlens.scratch import materialize
from tests.llm.support import check_and_collect, documents, sort_rows, generate_text


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return components


def find_pairs_within_radius(fingerprints, radius):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def generate_fingerprint_clusters(seed, count):
    """Generate fingerprints a few bits from one of three centres. One cluster is dense because few of its bits vary."""
    rng = random.Random(seed)
    centres = [
        (rng.getrandbits(64), rng.sample(range(64), num_varying_bits))
        for num_varying_bits in (12, 30, 64)
    ]
    sampled_centres = (rng.choice(centres) for _ in range(count))
    return list(
        {
            centre ^ sum(1 << bit for bit in rng.sample(bits, rng.randrange(8)))
            for centre, bits in sampled_centres
        }
    )


@pytest.mark.parametrize("radius", range(9))
def test_hamming_components_match_brute_force(monkeypatch, radius):
    monkeypatch.setattr(bit_planes, "COMPARISONS_AT_ONCE", 100)
    fingerprints = generate_fingerprint_clusters(radius, 800)[:500]
    bucket_sizes = np.array([1, 63, 64, 2, 370])
    bucket_ends = np.repeat(bucket_sizes.cumsum(), bucket_sizes)
    positions = {fingerprint: i for i, fingerprint in enumerate(fingerprints)}
    edges = [
        (positions[a], positions[b])
        for a, b in find_pairs_within_radius(fingerprints, radius)
    ]
    expected = find_connected_components(
        range(500), [(a, b) for a, b in edges if bucket_ends[a] == bucket_ends[b]]
    )
    roots = bit_planes.find_hamming_components(
        np.array(fingerprints, np.uint64), bucket_ends, radius
    )
    assert roots.tolist() == [min(expected[i]) for i in range(500)]


def test_splitting_large_buckets_preserves_connected_components(spark, monkeypatch):
    monkeypatch.setattr(simhash, "MAX_BUCKET", 16)
    fingerprints = (
        np.array(generate_fingerprint_clusters(0, 900), np.uint64)
        .view(np.int64)
        .tolist()
    )
    fingerprints_df = materialize(
        spark.createDataFrame([(value,) for value in fingerprints], "fingerprint long"),
        "fingerprints",
    )
    assert find_connected_components(
        fingerprints, simhash.spanning_links(fingerprints_df, 2).collect()
    ) == find_connected_components(
        fingerprints, find_pairs_within_radius(fingerprints, 2)
    )


def test_near_duplicate_groups_match_brute_force(spark):
    texts = [
        None,
        "",
        " \n\t",
        "one",
        "ONE",
        "two words",
        "É a b c",
        "é a b c",
        "a b c d",
        generate_text(9, 300_000),
    ]
    texts += [
        generate_text(seed, 900 + extra)
        for seed in range(3)
        for extra in range(0, 40, 2)
    ] + [generate_text(0, 900)] * 30
    rows = [
        *enumerate(texts),
        (3, "one"),
        (4, "another text"),
        (None, "two  words"),
        (None, "without any id"),
    ]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    components = find_connected_components(
        fingerprints, find_pairs_within_radius(set(fingerprints), 2)
    )
    assert max(map(len, components.values())) > 3

    def get_min_doc_id(fingerprint):
        ids = (
            doc_id
            for (doc_id, _), other in zip(rows, fingerprints)
            if other in components[fingerprint] and doc_id is not None
        )
        return min(ids, default=None)

    docs_df = documents(spark, rows)
    actual = check_and_collect(
        simhash.with_near_duplicates(docs_df), "doc_id", "fingerprint", "component_id"
    )
    expected = [
        (doc_id, fingerprint, get_min_doc_id(fingerprint))
        for (doc_id, _), fingerprint in zip(rows, fingerprints)
    ]
    assert sort_rows(
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in actual
    ) == sort_rows(expected)

    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert check_and_collect(deduplicated_df, "doc_id") == sort_rows(
        [get_min_doc_id(min(members))] for members in set(components.values())
    )
