"""Text normalisation for lexicon matching: handles homoglyphs, leetspeak and invisible characters."""

import re
import string
import unicodedata

# Each entry is a Latin letter followed by its Cyrillic and Greek homoglyphs. Accented letters are not mapped,
# because accents distinguish words.
HOMOGLYPHS = """
aАаΑα bВвΒβ cСс dԀԁ eЕеΕε hНнΗη iІіΙιı jЈј kКкΚκ mМмΜμ nΝν oОоΟο pРрΡρ sЅѕ tТтΤτ xХхΧχ yУуΥυ zΖζ
""".split()
# The digit 1 can mean either i or l. Its placeholder is the only uppercase letter that normalised text can contain.
I_OR_L = "I"
# Digits and symbols used in place of letters.
LEET_SUBSTITUTIONS = str.maketrans("01345789@$!", f"o{I_OR_L}eastbgasi")
SIGNS_AS_SPACES = str.maketrans("@$!", "   ")
COMBINING_ACCENTS = range(0x300, 0x370)

HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, *glyphs in HOMOGLYPHS for glyph in glyphs
}
DIGITS_AND_SIGNS = re.compile(r"[0-9@$!][0-9@$!]*")
# A span starting with a non-ASCII character other than a lowercase Latin-1 letter, which normalisation never changes.
OTHER_CHARACTERS = re.compile(r"[^\x00-\x7Fß-öø-ÿ][^a-z]*")


class TextNormaliser(dict):
    """Normalises text, caching the replacement for each code point."""

    def __init__(self):
        self._bytes = bytes(
            ord(self[code_point]) if code_point < 128 else code_point
            for code_point in range(256)
        )

    def fold(self, text: str) -> str:
        """Return the text as normalised lowercase words, separated and surrounded by single spaces.

        ASCII is translated as bytes, which is many times faster than a per-character lookup.
        """
        text = (
            unicodedata.normalize("NFKC", text).encode().translate(self._bytes).decode()
        )
        text = OTHER_CHARACTERS.sub(lambda match: match[0].translate(self), text)
        padded = f" {DIGITS_AND_SIGNS.sub(_decode_leetspeak, text)} "
        while "  " in padded:
            padded = padded.replace("  ", " ")
        return padded

    def __missing__(self, code_point: int) -> str:
        self[code_point] = "".join(map(_normalise_character, chr(code_point).lower()))
        return self[code_point]


def _normalise_character(character: str) -> str:
    category = unicodedata.category(character)
    if category == "Cf" or ord(character) in COMBINING_ACCENTS:
        return ""
    return (
        HOMOGLYPH_TO_LATIN.get(character, character)
        if category[0] in "LMN" or character in "@$!"
        else " "
    )


def _decode_leetspeak(run: re.Match) -> str:
    """Decode digits adjacent to a letter and symbols followed by a letter. Standalone numbers are unchanged."""
    text = run.string
    start = run.start()
    end = run.end()
    follows_letter = start > 0 and text[start - 1].isalpha()
    if text[end : end + 1].isalpha():
        return (run[0] if follows_letter else run[0].lstrip("@")).translate(
            LEET_SUBSTITUTIONS
        )
    suffix = run[0].lstrip(string.digits)
    digits = run[0].removesuffix(suffix)
    return (
        digits.translate(LEET_SUBSTITUTIONS) if follows_letter else digits
    ) + suffix.translate(SIGNS_AS_SPACES)
