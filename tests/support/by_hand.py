"""Pure-Python reference implementations for verifying the vectorised sentiment scoring and phrase ranking."""

import math
import string
from collections import Counter
from itertools import groupby
from unicodedata import category

from tests.support.tables import WORD_LISTS

LEXICON = {word: (kind, weight) for word, kind, weight in WORD_LISTS["lexicon"]}
STOP_WORDS = {word for (word,) in WORD_LISTS["stop_words"]}


def score(text: str) -> float | None:
    """Compute the sentiment score using the core rules, or return None for empty text."""
    if not text:
        return None
    tokens = [
        token
        for raw_token in text.encode().split()
        if (token := raw_token.decode().strip(string.punctuation))
    ]
    words = [token.lower() for token in tokens]
    entries = [LEXICON.get(word, (None, None)) for word in words]
    total = 0.0
    for i, (kind, valence) in enumerate(entries):
        if kind != "valence" or valence is None:
            continue
        if _has_lower_case(text) and not _has_lower_case(tokens[i]):
            valence += math.copysign(0.733, valence)
        for (prev_kind, weight), damping in zip(
            reversed(entries[max(i - 3, 0) : i]), (1, 0.95, 0.9)
        ):
            if prev_kind == "booster":
                valence += weight * (-damping if valence < 0 else damping)
            elif prev_kind == "negator":
                valence *= -0.74
        total += valence * (
            1 if "but" not in words else 0.5 if i < words.index("but") else 1.5
        )
    if abs(total) > 1e-9:
        total += math.copysign(0.292 * min(text.count("!"), 4), total)
    return round(total / math.sqrt(total * total + 15), 4)


def rank_phrases(text: str) -> list[tuple[float, str]]:
    """Return the RAKE score and text of every phrase occurrence, highest score first."""
    delimited_text = "".join(
        (
            character
            if category(character)[0] in "LN" or character in f"_{string.whitespace}"
            else " . "
        )
        for character in text.lower()
    )
    runs = groupby(
        delimited_text.split(), lambda word: word != "." and word not in STOP_WORDS
    )
    phrases = [list(run) for is_phrase, run in runs if is_phrase]
    frequency, degree = Counter(), Counter()
    for phrase in phrases:
        for word in phrase:
            frequency[word] += 1
            degree[word] += len(phrase)
    scores = [
        round(sum(degree[word] / frequency[word] for word in phrase), 9)
        for phrase in phrases
    ]
    return sorted(zip(scores, map(" ".join, phrases)), reverse=True)


def _has_lower_case(text: str) -> bool:
    return any(category(character) == "Ll" for character in text)
