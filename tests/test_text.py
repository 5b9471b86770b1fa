"""Tests for sentiment scoring and key phrase extraction. All texts are synthetic."""

import math
import random
from collections import Counter

import pytest

from commentlens.functions import batches
from commentlens.operators import lookup
from commentlens.plans import enrichment
from tests.support import by_hand
from tests.support.awkward import SEPARATORS, WORDS
from tests.support.tables import sighting


def squashed(total: float) -> float:
    return round(total / math.sqrt(total * total + 15), 4)


def collect_sorted_results(job, spark, tables, texts) -> list:
    tables.add(
        "fetched_comments",
        [sighting(fetch_id, text) for fetch_id, text in enumerate(texts)],
    )
    return sorted(job(spark, tables.path).collect())


@pytest.fixture(scope="module")
def random_texts() -> list[str]:
    rng = random.Random(7)
    words = [*WORDS, "İstanbul", "ΟΔΟΣ", "οδος", "½", "\x00", "never"]
    lengths = [0, 3000, *(rng.randrange(25) for _ in range(1500))]
    return [
        "".join(rng.choice(words) + rng.choice(SEPARATORS) for _ in range(length))
        for length in lengths
    ]


@pytest.fixture(params=["inline", "joined", "tiny slices"])
def any_strategy(request, monkeypatch):
    if request.param == "joined":
        monkeypatch.setattr(lookup, "MAX_INLINE_ENTRIES", 1)
    if request.param == "tiny slices":
        monkeypatch.setattr(batches, "SLICE_BYTES", 16)


def test_core_sentiment_rules(spark, tables):
    raw_scores = {
        "good": 2.0,
        "(good),": 2.0,
        " \n": 0.0,
        "so GOOD": 2.733,
        "SO GOOD": 2.0,
        "very good": 2.293,
        "very - bad": -2.293,
        "very much so good": 2 + 0.293 * 0.9,
        "very far too much good": 2.0,
        "hardly good": 1.707,
        "not very good": 2.293 * -0.74,
        "very not good": 2 * -0.74 - 0.293 * 0.95,
        "good BUT bad but good": 1 - 3 + 3,
        "good!!!!!!": 2 + 4 * 0.292,
        "good bad!!": 0.0,
        "good\xa0good": 0.0,
    }
    rows = collect_sorted_results(
        enrichment.sentiment_scores, spark, tables, [*raw_scores, "", None]
    )
    assert [row.sentiment_score for row in rows] == pytest.approx(
        [*map(squashed, raw_scores.values()), None, None]
    )
    assert [row.sentiment_class for row in rows[-6:]] == [
        "positive",
        "positive",
        "neutral",
        "neutral",
        None,
        None,
    ]


def test_extended_sentiment_rules(spark, tables, any_strategy):
    raw_scores = {
        "this is the  bomb": 3.0,
        "not the bomb": 3 * -0.74,
        "the bombing": 0.0,
        "well :)": 2.0,
        "well :D.": 2.3,
        "see http://example.invalid": 0.0,
        "done👍👍": 3.8,
        "kind of good": 1.707,
        "never so good": 2.5,
        "without doubt good": 2.0,
        "least good": -1.48,
        "at least good": 2.0,
        "wouldn’t be good": -1.48,
        "good?": 2.0,
        "good???": 2.54,
        "bad?????": -2.96,
        "good\xa0good": 4.0,
    }
    rows = collect_sorted_results(
        enrichment.sentiment_scores_all_rules, spark, tables, [*raw_scores, None]
    )
    assert [row.sentiment_score for row in rows] == pytest.approx(
        [*map(squashed, raw_scores.values()), None]
    )


def test_extended_rules_do_not_change_plain_text_scores(spark, tables):
    rng = random.Random(3)
    texts = [
        " ".join(rng.choices("good GOOD bad! very hardly not but bus".split(), k=9))
        for _ in range(200)
    ]
    rows = collect_sorted_results(
        enrichment.sentiment_scores_all_rules, spark, tables, texts
    )
    assert [row.sentiment_score for row in rows] == pytest.approx(
        [by_hand.score(text) for text in texts]
    )


def test_scores_match_reference_implementation(
    spark, tables, random_texts, any_strategy
):
    rows = collect_sorted_results(
        enrichment.sentiment_scores, spark, tables, random_texts
    )
    assert [row.sentiment_score for row in rows] == pytest.approx(
        [by_hand.score(text) for text in random_texts]
    )


def test_key_phrases_match_reference_implementation(
    spark, tables, random_texts, any_strategy
):
    for text, row in zip(
        random_texts,
        collect_sorted_results(enrichment.key_phrases, spark, tables, random_texts),
        strict=True,
    ):
        ranked = by_hand.rank_phrases(text)
        assert row.keywords == (",".join(phrase for _, phrase in ranked) or None)
        assert (row.phrase_count, row.top_score) == (
            len(ranked),
            pytest.approx(ranked[0][0]) if ranked else None,
        )


def test_text_exceeding_slice_size_is_not_split(spark, tables):
    word_count = batches.SLICE_BYTES // 2
    [row] = collect_sorted_results(
        enrichment.key_phrases, spark, tables, ["bus " * word_count + ". Tram"]
    )
    assert (row.phrase_count, row.top_score, row.keywords[-8:]) == (
        2,
        word_count * word_count,
        "bus,tram",
    )


def test_document_phrases_match_reference_implementation(spark, tables, random_texts):
    tables.add("documents", list(enumerate(random_texts)))
    expected = {
        (doc_id, rank, phrase, len(phrase.split()), occurrences)
        for doc_id, text in enumerate(random_texts)
        for rank, ((_, phrase), occurrences) in enumerate(
            Counter(by_hand.rank_phrases(text)).items(), start=1
        )
        if rank <= 3
    }
    assert (
        set(
            enrichment.document_key_phrases(spark, tables.path, limit=3)
            .drop("score")
            .collect()
        )
        == expected
    )
