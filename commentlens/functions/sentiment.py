"""Lexicon- and rule-based sentiment scoring, following VADER (Hutto and Gilbert, 2014)."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentlens.functions.batches import (
    TextFunction,
    TokenBatch,
    encode,
    lower,
    matches,
    group_items_by_row,
)

LOWER_CASE_LETTER = r"\p{Ll}"
# Values that cancel out can leave a floating-point residue, which the punctuation boost must not amplify.
ZERO_TOLERANCE = 1e-9
SCORE_DECIMALS = 4


@dataclass(frozen=True)
class SentimentRules:
    """Scoring rules for all-caps words, boosters, negation, contrast and exclamation marks.

    The defaults are the empirical constants from the VADER paper.
    """

    capitals_boost: float = 0.733
    booster_damping: tuple[float, ...] = (1.0, 0.95, 0.9)
    negation_factor: float = -0.74
    contrast_word: str = "but"
    before_contrast: float = 0.5
    after_contrast: float = 1.5
    exclamation_boost: float = 0.292
    max_exclamations: int = 4
    normaliser: float = 15.0

    def score(self) -> TextFunction:
        """Build a function returning a text's score from -1 to 1, or null if the text is empty."""
        return TextFunction(self._scores, "float", self._words)

    def word_values(self) -> TextFunction:
        """Build a function returning a text's sentiment words and the contribution of each."""
        return TextFunction(
            self._listed_values, "array<struct<word string, value double>>", self._words
        )

    def vocabulary(self, lexicon_df: DataFrame) -> DataFrame:
        """Map each ``word`` to its ``valence``, or to the ``boost`` or ``factor`` it applies to following words."""
        kind, weight = F.col("kind"), F.col("weight")
        return lexicon_df.select(
            "word",
            F.when(kind == "valence", weight).alias("valence"),
            F.when(kind == "booster", weight).alias("boost"),
            F.when(kind == "negator", self.negation_factor)
            .when(kind == "intensifier", weight)
            .alias("factor"),
        )

    def tokens(self, texts: pa.Array) -> TokenBatch:
        """Split on whitespace, strip surrounding punctuation and drop empty tokens."""
        rows, codes, raw_tokens = encode(pc.ascii_split_whitespace(texts))
        spellings = self.stripped(raw_tokens)
        is_non_empty = np.asarray(pc.not_equal(spellings, ""))[codes]
        return TokenBatch(rows[is_non_empty], codes[is_non_empty], spellings)

    def stripped(self, raw_tokens: pa.Array) -> pa.Array:
        """Strip leading and trailing ASCII punctuation from each token."""
        return pc.ascii_trim(raw_tokens, string.punctuation)

    def is_shouted(self, tokens: pa.Array) -> np.ndarray:
        """Flag tokens with no lowercase letters. These only count as emphasis if their text contains lowercase."""
        return ~matches(tokens, LOWER_CASE_LETTER)

    def punctuation_boost(self, texts: pa.Array) -> np.ndarray:
        """Return the amount that punctuation adds to the magnitude of each text's raw score."""
        return (
            np.minimum(pc.count_substring(texts, "!"), self.max_exclamations)
            * self.exclamation_boost
        )

    def _words(self, texts: pa.Array) -> pa.ListArray:
        rows, codes, spellings = self.tokens(texts)
        return group_items_by_row(rows, lower(spellings).take(codes), len(texts))

    def _scores(self, texts: pa.Array, vocabulary: pa.Table) -> pa.Array:
        rows, _, values = self._values(texts, vocabulary)
        sums = np.bincount(rows, values, len(texts))
        sums = sums + np.where(
            np.abs(sums) > ZERO_TOLERANCE,
            np.sign(sums) * self.punctuation_boost(texts),
            0,
        )
        scores = np.round(sums / np.sqrt(sums * sums + self.normaliser), SCORE_DECIMALS)
        # Rounding can produce -0.0; adding zero converts it to 0.0.
        return pa.array(
            scores + 0.0, pa.float32(), mask=np.asarray(pc.equal(texts, ""))
        )

    def _listed_values(self, texts: pa.Array, vocabulary: pa.Table) -> pa.ListArray:
        rows, words, values = self._values(texts, vocabulary)
        return group_items_by_row(
            rows,
            pa.StructArray.from_arrays([words, values], ["word", "value"]),
            len(texts),
        )

    def _values(
        self, texts: pa.Array, vocabulary: pa.Table
    ) -> tuple[np.ndarray, pa.Array, np.ndarray]:
        """Return the row index, word and rule-adjusted value of each token that has a valence."""
        rows, codes, spellings = self.tokens(texts)
        words = lower(spellings)
        entries = vocabulary.take(pc.index_in(words, vocabulary["word"]))
        valences = entries["valence"].to_numpy()
        boosts = entries["boost"].fill_null(0).to_numpy()
        factors = entries["factor"].fill_null(1).to_numpy()

        positions = np.flatnonzero(~np.isnan(valences)[codes])
        values = valences[codes[positions]]
        has_caps_emphasis = (
            matches(texts, LOWER_CASE_LETTER)[rows[positions]]
            & self.is_shouted(spellings)[codes[positions]]
        )
        values += has_caps_emphasis * np.sign(values) * self.capitals_boost

        for distance, damping in enumerate(self.booster_damping, start=1):
            prev_positions = np.maximum(positions - distance, 0)
            in_same_text = (positions >= distance) & (
                rows[prev_positions] == rows[positions]
            )
            boosted = (
                values
                + np.where(values < 0, -damping, damping)
                * boosts[codes[prev_positions]]
            )
            values = np.where(
                in_same_text, boosted * factors[codes[prev_positions]], values
            )

        contrast_positions = np.flatnonzero(
            np.asarray(pc.equal(words, self.contrast_word))[codes]
        )
        return (
            rows[positions],
            words.take(codes[positions]),
            values
            * self._contrast_weights(rows, contrast_positions, positions, len(texts)),
        )

    def _contrast_weights(
        self,
        rows: np.ndarray,
        contrast_positions: np.ndarray,
        positions: np.ndarray,
        row_count: int,
    ) -> np.ndarray:
        """Weight the tokens at ``positions`` by whether they precede or follow their text's first contrast word."""
        first_contrast_by_row = np.full(row_count, np.nan)
        np.fmin.at(first_contrast_by_row, rows[contrast_positions], contrast_positions)
        boundaries = first_contrast_by_row[rows[positions]]
        return np.select(
            [positions < boundaries, positions > boundaries],
            [self.before_contrast, self.after_contrast],
            1.0,
        )
