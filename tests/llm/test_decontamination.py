"""Tests for winnowing-based decontamination against a brute-force comparison of all windows."""

import random
import re

import pytest

from commentlens.llm import decontamination
from commentlens.llm.decontamination import with_contamination
from commentlens.operators import joins
from commentlens.scratch import materialize
from tests.llm.support import (
    check_and_collect,
    documents,
    sort_rows,
    generate_text,
    uses_python_workers,
)

ITEM_SCHEMA = "item_id long, text string"


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_contamination(text, items, window):
    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize(item_text)
        size = min(len(item_words), window)
        windows = {
            tuple(item_words[start : start + size])
            for start in range(len(item_words) - size + 1)
            if size
        }
        for start in range(len(words)):
            if tuple(words[start : start + size]) in windows:
                hit_positions |= set(range(start, start + size))
                matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(matched_ids - {None}),
        bool(hit_positions),
    )


@pytest.mark.parametrize(
    ("window", "gram", "broadcast_bytes"), [(10, 5, 2**20), (6, 2, 500)]
)
def test_contamination_matches_brute_force(
    spark, monkeypatch, window, gram, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(window)

    def make_text(num_words):
        return "".join(
            rng.choice(["a", "A", "b", "É", "é"]) + rng.choice([" ", ", ", "_"])
            for _ in range(num_words)
        )

    items = [
        (item_id, make_text(length))
        for item_id, length in enumerate([3, 4, 5, 7, 8, 9, 10, 11, 30, 60])
    ]
    items += [
        (20, None),
        (21, "?!"),
        (22, "lone"),
        (23, "two words"),
        (None, "nameless item"),
    ]
    items += [(24, "b " * 12), items[8]]
    texts = [
        make_text(rng.randrange(40)) + item_text[rng.randrange(5) :][:45] + make_text(3)
        for _, item_text in items[:10] * 6
    ]
    texts += [
        None,
        "",
        "Lone",
        "two-words",
        "words two",
        "a nameless item",
        "b " * 40,
        "b " * (window - 1),
    ]
    rows = [
        *enumerate(texts),
        (None, "lone"),
        (None, "clean"),
        (0, "lone"),
        (1, texts[1]),
    ]

    result = with_contamination(
        documents(spark, rows), spark.createDataFrame(items, ITEM_SCHEMA), window, gram
    )
    expected = [
        (doc_id, *brute_force_contamination(text, items, window))
        for doc_id, text in rows
    ]
    assert check_and_collect(
        result, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    ) == sort_rows(expected)


def test_finds_spans_in_long_texts_without_python_workers(spark, monkeypatch):
    def assert_native_and_materialize(df, purpose):
        assert not uses_python_workers(df)
        return materialize(df, purpose)

    monkeypatch.setattr(decontamination, "materialize", assert_native_and_materialize)
    passage = " ".join(f"q{i}" for i in range(12))
    rows = [
        (1, f"{passage} {passage} {generate_text(1, 300_000)} {passage}"),
        (2, "z " * 100_000),
    ]
    result = with_contamination(
        documents(spark, rows),
        spark.createDataFrame([(7, passage), (8, "z " * 10)], ITEM_SCHEMA),
    )
    assert not uses_python_workers(result)
    assert check_and_collect(result, "doc_id", "spans") == [
        (1, [(0, 24), (300_024, 300_036)]),
        (2, [(0, 100_000)]),
    ]


def test_empty_benchmark_flags_no_documents(spark):
    result = with_contamination(
        documents(spark, [(1, "some words")]), spark.createDataFrame([], ITEM_SCHEMA)
    )
    assert check_and_collect(result, "n_words", "spans", "contaminated") == [
        (2, [], False)
    ]


@pytest.mark.parametrize(
    ("cells", "most_strangers"),
    [(2**10, 1_000), (1, 95_000)],
    ids=["roomy", "overfull"],
)
def test_bloom_filter_has_no_false_negatives(spark, monkeypatch, cells, most_strangers):
    monkeypatch.setattr(decontamination, "SIEVE_CELLS", cells)
    min_hash_expr = "array_min(transform(sequence(1, 6), n -> xxhash64(n, id)))"
    fingerprints_df = spark.range(100_000).selectExpr(
        "id", f"{min_hash_expr} AS fingerprint"
    )
    filtered_df = decontamination.apply_bloom_filter(
        fingerprints_df, fingerprints_df.filter("id < 5000")
    )
    assert filtered_df.filter("id < 5000").count() == 5000
    assert filtered_df.filter("id >= 5000").count() <= most_strangers
