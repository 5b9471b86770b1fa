"""Toxicity scoring with a weighted lexicon, using Aho-Corasick matching on normalised text.

Scoring needs no shuffle and takes one pass per text regardless of lexicon size, so it also supports streaming.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commentlens.llm.columns import null_to_empty, pack_rows, unpack_rows
from commentlens.llm.folding import I_OR_L, TextNormaliser

STEM_WILDCARD = "*"
# Smoothing term added to the word count, so a single match doesn't dominate the score of a very short text.
PADDING_WORDS = 100
TOXICITY_RESULT_TYPE = pa.struct(
    [("score", pa.float64()), ("terms", pa.list_(pa.string()))]
)


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, exception phrases that suppress them, and the log odds of a text with no matches.

    A term is a whole word, a phrase, or a stem such as ``fool*``, which matches any word with that prefix.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    bias: float = -4.0


class Match(NamedTuple):
    """The span of a term in normalised text, including its leading space."""

    start: int
    end: int
    term: str


class Matcher:
    """Finds terms outside exception phrases, using a single automaton for both.

    The automaton treats i, l and the digit 1 as equivalent. Candidate matches are then verified, so ``ma11`` and
    ``mal1`` both match ``mall``, but ``mail`` does not.
    """

    def __init__(self, terms: Sequence[str], exceptions: Sequence[str] = ()):
        self.fold = TextNormaliser().fold
        entries = [
            *((term, term) for term in terms),
            *((phrase, "") for phrase in exceptions),
        ]
        patterns = {
            self.fold(text).removesuffix(
                " " if text.endswith(STEM_WILDCARD) else ""
            ): term
            for text, term in entries
        }
        patterns_by_key = defaultdict(list)
        for pattern, term in patterns.items():
            if pattern.strip():
                patterns_by_key[_collapse_ambiguous_letters(pattern)].append(
                    (pattern, term)
                )
        self._automaton = ahocorasick.Automaton()
        for match_key, candidates in patterns_by_key.items():
            self._automaton.add_word(match_key, candidates)
        self._automaton.make_automaton()

    def matches(self, normalised: str) -> Iterator[Match]:
        """Yield all term matches not contained in an exception phrase, including overlapping matches."""
        exception_end = 0
        for match in sorted(
            self._occurrences(normalised),
            key=lambda match: (match.start, -match.end, match.term),
        ):
            if not match.term:
                exception_end = max(exception_end, match.end)
            elif match.end > exception_end:
                yield match

    def _occurrences(self, normalised: str) -> Iterator[Match]:
        """Yield all term and exception matches. Exception matches have an empty ``term``."""
        for last_idx, candidates in (
            self._automaton.iter(_collapse_ambiguous_letters(normalised))
            if len(self._automaton)
            else ()
        ):
            for pattern, term in candidates:
                match = Match(last_idx + 1 - len(pattern), last_idx + 1, term)
                if _matches_pattern(normalised[match.start : match.end], pattern):
                    yield match


def length_factor(normalised: str) -> float:
    """Return the per-match scaling factor: 1 for the shortest text, approaching a rate per 100 words for long texts."""
    return PADDING_WORDS / (PADDING_WORDS + normalised.count(" ") - 1)


def sanitise_utf8(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD, so Python can decode the text."""
    return F.make_valid_utf8(null_to_empty(text))


def with_toxicity(docs_df: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1 and the distinct ``toxic_terms`` in ``text``, by descending total weight.

    The score is sigmoid(bias + sum of match weights * length factor). Texts with no matches, including empty ones,
    score sigmoid(bias). Terms with equal weight are ordered by first occurrence. Null text is treated as empty, and
    long text is not truncated. Returns one row per input row, including duplicates. Input columns are preserved
    unless an output column has the same name.
    """

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = Matcher(list(lexicon.weights), lexicon.exceptions)
        for texts in batches:
            yield pa.array(
                [
                    _score_text(matcher.fold(text.as_py()), matcher, lexicon)
                    for text in texts
                ],
                TOXICITY_RESULT_TYPE,
            )

    scored_df = pack_rows(
        docs_df,
        judgement=F.arrow_udf(score_batches, "score double, terms array<string>")(
            sanitise_utf8("text")
        ),
    )
    return unpack_rows(
        scored_df,
        toxicity=F.col("judgement.score"),
        toxic_terms=F.col("judgement.terms"),
    )


def _collapse_ambiguous_letters(normalised: str) -> str:
    return normalised.replace(I_OR_L, "i").replace("l", "i")


def _matches_pattern(text: str, pattern: str) -> bool:
    return text == pattern or all(
        char == expected or I_OR_L in (char, expected)
        for char, expected in zip(text, pattern)
    )


def _score_text(normalised: str, matcher: Matcher, lexicon: Lexicon) -> dict:
    counts = Counter(match.term for match in matcher.matches(normalised))
    weights = {term: count * lexicon.weights[term] for term, count in counts.items()}
    log_odds = lexicon.bias + sum(weights.values()) * length_factor(normalised)
    return {
        "score": (1 + math.tanh(log_odds / 2)) / 2,
        "terms": sorted(weights, key=weights.get, reverse=True),
    }
