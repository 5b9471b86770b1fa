"""String trimming and splitting helpers. Whitespace always means the six ASCII whitespace characters."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
WORD_CHARACTERS = r"\p{L}\p{N}_"


def trim_whitespace(text: Column | str) -> Column:
    """Remove leading and trailing whitespace, including line breaks."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def folded(text: Column | str) -> Column:
    """Trim and lowercase the text to normalise it for topic and keyword comparisons."""
    return F.lower(trim_whitespace(text))


def is_blank(text: Column | str) -> Column:
    """Return true if the text is null, empty or only whitespace."""
    return F.coalesce(trim_whitespace(text), F.lit("")) == ""


def split_phrases(text: Column | str) -> Column:
    """Split comma-separated text into trimmed, lowercase, non-empty items.

    Order and duplicates are preserved. Null input returns an empty array.
    """
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[^,\s][^,]*(?<!\s)"), 0
    )


def words(text: Column | str) -> Column:
    """Tokenize into lowercase runs of letters, numbers and underscores. Null input returns an empty array."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(f"[{WORD_CHARACTERS}]+"), 0
    )


def capitalise_first(text: Column | str) -> Column:
    """Uppercase the first character and leave the rest unchanged."""
    return F.concat(F.upper(F.substring(text, 1, 1)), F.substr(text, F.lit(2)))
