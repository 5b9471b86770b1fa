"""The full sentiment rule set: idioms, emoticons, question marks, multi-word dampeners and special negations."""

import re
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from commentlens.functions.batches import TokenBatch, matches, rewrite_matching
from commentlens.functions.sentiment import SentimentRules

# Idioms whose sentiment differs from that of their individual words, on the lexicon's scale of -4 to 4.
IDIOMS = {
    "bad ass": 1.5,
    "cut the mustard": 2.0,
    "hand to mouth": -2.0,
    "kiss of death": -1.5,
    "the bomb": 3.0,
    "the shit": 3.0,
    "to die for": 3.0,
    "yeah right": -2.0,
}

# Common emoticons (lowercased) and emoji, on the same scale.
EMOTICONS = {
    ":)": 2.0,
    ":-)": 1.3,
    ":d": 2.3,
    ":-d": 2.3,
    ";)": 0.9,
    ";-)": 1.0,
    ":p": 1.0,
    "<3": 1.9,
    ":(": -1.9,
    ":-(": -1.5,
    ":'(": -2.2,
    ":/": -1.4,
    "</3": -3.0,
}
EMOJI = {
    "🙂": 1.7,
    "😀": 1.5,
    "😂": 1.9,
    "👍": 1.9,
    "❤": 3.2,
    "🙁": -1.1,
    "😢": -2.1,
    "😡": -2.3,
    "👎": -1.9,
}

# Expressions that dampen the next sentiment word, intensify it, or only look like a negation.
DAMPENERS = ("just enough", "kind of", "sort of")
INTENSIFIERS = ("never so", "never this")
FALSE_NEGATIONS = (
    "at least",
    "no doubt",
    "very least",
    "without a doubt",
    "without doubt",
)
EXTRA_NEGATORS = ("least", "n't")
DAMPENER_WEIGHT = -0.293

BUILT_IN_EXPRESSIONS = (
    *((text, "idiom", weight) for text, weight in IDIOMS.items()),
    *((text, "emoticon", weight) for text, weight in EMOTICONS.items()),
    *((text, "emoji", weight) for text, weight in EMOJI.items()),
    *((text, "booster", DAMPENER_WEIGHT) for text in DAMPENERS),
)

NEGATED_CONTRACTION = r"(?i)\b[a-z]+n['’]t\b"
NON_ASCII_SPACE_PATTERN = r"[^\PZ ]"
# Joins a multi-word expression into a single token. The tokenizer never splits on this character.
PHRASE_JOINER = "\N{NO-BREAK SPACE}"


@dataclass(frozen=True)
class FullSentimentRules(SentimentRules):
    """The core rules, extended to treat each fixed expression as a single token with its own vocabulary entry.

    ``expressions`` holds (text, kind, weight), where kind is ``idiom``, ``emoticon``, ``emoji`` or ``booster``.
    Overlaps resolve to the leftmost, then longest, match. Lexicon entries take precedence over expressions.
    """

    expressions: tuple[tuple[str, str, float], ...] = BUILT_IN_EXPRESSIONS
    intensifier_factor: float = 1.25
    question_boost: float = 0.18
    max_counted_questions: int = 3
    many_questions_boost: float = 0.96

    def vocabulary(self, lexicon_df: DataFrame) -> DataFrame:
        """Build the vocabulary from the lexicon plus any expressions it doesn't already define."""
        entries = [
            *(
                (text, "booster" if kind == "booster" else "valence", weight)
                for text, kind, weight in self.expressions
            ),
            *((text, "intensifier", self.intensifier_factor) for text in INTENSIFIERS),
            *((text, "negator", None) for text in EXTRA_NEGATORS),
        ]
        entries_by_token = {
            text.lower().replace(" ", PHRASE_JOINER): (kind, weight)
            for text, kind, weight in entries
        }
        rows = [
            {"word": word, "kind": kind, "weight": weight}
            for word, (kind, weight) in entries_by_token.items()
        ]
        expressions_df = lexicon_df.sparkSession.createDataFrame(
            pa.Table.from_pylist(rows)
        )
        return super().vocabulary(
            lexicon_df.unionByName(expressions_df.join(lexicon_df, "word", "left_anti"))
        )

    def tokens(self, texts: pa.Array) -> TokenBatch:
        """Tokenize with one token per emoji or fixed expression, normalising negated contractions to "n't"."""
        replacements = {NON_ASCII_SPACE_PATTERN: " ", NEGATED_CONTRACTION: "n't"}
        if emoji := self._listed("emoji"):
            replacements["|".join(map(re.escape, emoji))] = r" \0 "
        phrases = [
            *self._listed("idiom"),
            *self._listed("booster"),
            *INTENSIFIERS,
            *FALSE_NEGATIONS,
        ]
        return super().tokens(
            _join_phrase_words(_apply_replacements(texts, replacements), phrases)
        )

    def stripped(self, raw_tokens: pa.Array) -> pa.Array:
        """Strip leading and trailing punctuation, preserving emoticons."""
        candidates = pc.ascii_lower(pc.ascii_rtrim(raw_tokens, ".,!?"))
        is_emoticon = pc.is_in(
            candidates, pa.array(self._listed("emoticon"), candidates.type)
        )
        return pc.if_else(is_emoticon, candidates, super().stripped(raw_tokens))

    def is_shouted(self, tokens: pa.Array) -> np.ndarray:
        """Flag all-caps tokens. An uppercase letter is required so that emoticons without letters don't qualify."""
        return super().is_shouted(tokens) & matches(tokens, r"\p{Lu}")

    def punctuation_boost(self, texts: pa.Array) -> np.ndarray:
        """Extend the punctuation boost to multiple question marks. A single one adds no emphasis."""
        question_counts = pc.count_substring(texts, "?").to_numpy()
        conditions = [question_counts > self.max_counted_questions, question_counts > 1]
        boosts = [self.many_questions_boost, question_counts * self.question_boost]
        return super().punctuation_boost(texts) + np.select(conditions, boosts)

    def _listed(self, target_kind: str) -> list[str]:
        return [
            text.lower() for text, kind, _ in self.expressions if kind == target_kind
        ]


def _apply_replacements(texts: pa.Array, replacements: dict[str, str]) -> pa.Array:
    def replace_patterns(matched_texts: pa.Array) -> pa.Array:
        for pattern, replacement in replacements.items():
            matched_texts = pc.replace_substring_regex(
                matched_texts, pattern, replacement
            )
        return matched_texts

    return rewrite_matching(
        texts, "|".join(f"(?:{pattern})" for pattern in replacements), replace_patterns
    )


def _join_phrase_words(texts: pa.Array, phrases: list[str]) -> pa.Array:
    """Join the words of each matched phrase with ``PHRASE_JOINER``, handling all phrases in a single pass."""
    longest_first = sorted(phrases, key=len, reverse=True)
    phrase_pattern = (
        "(?i:"
        + "|".join(
            r"\s+".join(map(re.escape, phrase.split())) for phrase in longest_first
        )
        + ")"
    )
    parts = pc.split_pattern(
        pc.replace_substring_regex(
            texts, rf"\b{phrase_pattern}\b", rf"{PHRASE_JOINER}\0{PHRASE_JOINER}"
        ),
        PHRASE_JOINER,
    )
    join_words = partial(
        pc.replace_substring_regex, pattern=r"\s+", replacement=PHRASE_JOINER
    )
    joined_parts = rewrite_matching(parts.flatten(), f"^{phrase_pattern}$", join_words)
    return pc.binary_join(
        pa.ListArray.from_arrays(parts.offsets, joined_parts),
        pa.scalar("", joined_parts.type),
    )
