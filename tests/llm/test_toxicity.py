"""Tests for text normalisation, matching, scoring and lexicon learning. Toxic terms and obfuscations are synthetic."""

import math
import random
import re
import string
import unicodedata
from collections import Counter

import pytest

from commentlens.llm.folding import TextNormaliser
from commentlens.llm.lexicon_learning import learn_lexicon
from commentlens.llm.toxicity import Lexicon, Matcher, with_toxicity
from tests.llm.support import check_and_collect, documents, generate_text

LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.mark.parametrize(
    ("text", "folded"),
    [
        ("", " "),
        ("You,\n\tNITWIT!!!", " you nitwit "),
        ("n1tw17 n!twit $lob cr@nk dunc3", " nItwIt nitwit slob crank dunce "),
        ("nіtwιt СRANK ｄｕｎｃｅ 𝐬𝐥𝐨𝐛", " nitwit crank dunce slob "),
        ("nit​wit du­nce s̶lob", " nitwit dunce slob "),
        ("pay $510 in 2024 @ann dunce$$$", " pay 510 in 2024 ann dunce "),
        ("Café CAFÉ", " café café "),
    ],
)
def test_normalisation_removes_obfuscation_and_preserves_numbers_and_accents(
    text, folded
):
    assert TextNormaliser().fold(text) == folded


def test_matcher_agrees_with_brute_force():
    terms = ["ab", "ab*", "b ab", "ba*"]
    exceptions = ["abb", "a b ab", "bab a"]
    matcher = Matcher(terms, exceptions)
    rng = random.Random(0)

    def find_spans(text, entry):
        pattern = f" {entry[:-1]}" if entry.endswith("*") else f" {entry} "
        return [
            (match.start(), match.start() + len(pattern))
            for match in re.finditer(f"(?={pattern})", text)
        ]

    for _ in range(300):
        text = matcher.fold(
            " ".join(rng.choices(["a", "b", "ab", "abb", "aba", "bab"], k=12))
        )
        exception_spans = [
            span for phrase in exceptions for span in find_spans(text, phrase)
        ]
        assert sorted(matcher.matches(text)) == sorted(
            (start, end, term)
            for term in terms
            for start, end in find_spans(text, term)
            if not any(
                span_start <= start and end <= span_end
                for span_start, span_end in exception_spans
            )
        )


def test_digit_one_matches_i_or_l_but_letters_remain_distinct():
    matcher = Matcher(["silly", "mall", "mail", "lout*"], ["silly billy"])
    cases = {
        "si1ly sil1y s111y": ["silly"] * 3,
        "siiiy slily iouts": [],
        "mail mal1": ["mail", "mall"],
        "ma1l": ["mail", "mall"],
        "1outs, s1lly bi1ly": ["lout*"],
    }
    assert {
        text: [match.term for match in matcher.matches(matcher.fold(text))]
        for text in cases
    } == cases


def test_scores_match_hand_computed_values(spark):
    lexicon = Lexicon(
        {"crank": 3.0, "slob*": 5.0}, exceptions=["crank shaft", "slobber"], bias=-4.0
    )
    cases = [
        (1, None, -4, []),
        (2, "", -4, []),
        (3, "Cr@nk, crank, s1obs", -4 + 11 * 100 / 103, ["crank", "slob*"]),
        (4, "the crank shaft and cranky slobber", -4, []),
        (5, f"{generate_text(0, 299_899)} slob", -4 + 5 * 100 / 300_000, ["slob*"]),
        (None, "crank", -4 + 3 * 100 / 101, ["crank"]),
        (None, "crank", -4 + 3 * 100 / 101, ["crank"]),
    ]
    scored_df = with_toxicity(
        documents(spark, [case[:2] for case in cases]).selectExpr(
            "*", "'old' AS toxicity"
        ),
        lexicon,
    )
    assert check_and_collect(scored_df, "doc_id", "toxicity", "toxic_terms") == [
        (doc_id, pytest.approx(1 / (1 + math.exp(-log_odds))), terms)
        for doc_id, _, log_odds, terms in cases
    ]


def test_learns_stems_and_exceptions_without_overfitting_to_near_duplicates(spark):
    toxic_texts = [
        f"{generate_text(n, 60)} crank {generate_text(n + 1, 2)} grok{generate_text(n, 1)}"
        for n in range(60)
    ]
    toxic_texts += [
        f"{generate_text(n, 60)} {word} {word}"
        for n in range(60, 100)
        for word in ("crank", f"grok{generate_text(n, 1)}")
    ]
    toxic_texts += [
        f"meadow violin crank {generate_text(0, 60)} grokal {n}" for n in range(200)
    ]
    clean_texts = [
        generate_text(n, 80) + " crank shaft" * (n % 20 == 0) for n in range(100, 500)
    ]
    labels = [
        (i, int(i < len(toxic_texts))) for i in range(len(toxic_texts + clean_texts))
    ] + [(0, None), (None, 1), (1, 0)]
    lexicon = learn_lexicon(
        documents(spark, list(enumerate(toxic_texts + clean_texts))),
        spark.createDataFrame(labels, LABEL_SCHEMA),
    )

    assert "crank shaft" in lexicon.exceptions
    test_suffixes = [
        "gr0kzy grokful",
        "CRANK! crank!",
        "crank shaft crank shaft",
        "meadow violin",
        "",
    ]
    scored_df = with_toxicity(
        documents(
            spark,
            [
                (i, f"{generate_text(i, 50)} {suffix}")
                for i, suffix in enumerate(test_suffixes)
            ],
        ),
        lexicon,
    )
    assert [row.toxicity >= 0.5 for row in scored_df.collect()] == [
        True,
        True,
        False,
        False,
        False,
    ]


def test_single_class_labels_produce_no_toxic_predictions(spark):
    docs_df = documents(spark, [(1, "crank"), (2, "crank crank"), (3, None)])
    lexicon = learn_lexicon(
        docs_df, spark.createDataFrame([(1, 1), (2, 1), (3, 1)], LABEL_SCHEMA)
    )
    assert Counter(
        row.toxicity < 0.5 for row in with_toxicity(docs_df, lexicon).collect()
    ) == {True: 3}


def test_byte_and_span_normalisation_matches_per_character_reference():
    normaliser = TextNormaliser()
    rng = random.Random(0)
    alphabet = [
        *map(chr, range(0x500)),
        *string.ascii_letters * 10,
        *"\u200b\u2028\u3000語😀",
    ]
    for _ in range(2000):
        text = re.sub(
            "[0-9@$!]",
            "",
            unicodedata.normalize("NFKC", "".join(rng.choices(alphabet, k=30))),
        )
        words = unicodedata.normalize("NFKC", text).translate(normaliser).split()
        assert normaliser.fold(text) == " ".join(["", *words, ""])
