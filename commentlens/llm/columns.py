"""Column expressions and row helpers shared by the corpus operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A to Z. All-ASCII text uses ``lower``, which is equivalent and much faster."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def extract_lowercase_words(text: Column | str, word_pattern: str) -> Column:
    """Extract all matches of the pattern from the ASCII-lowercased text. Null text has no matches."""
    return F.regexp_extract_all(
        ascii_lower(null_to_empty(text)), F.lit(word_pattern), 0
    )


def index_range(count: Column) -> Column:
    """Return the array ``[0, ..., count - 1]``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if it is used inside a higher-order function."""
    return F.transform(F.array(value), func)[0]


def document_version() -> Column:
    """Return a non-null join key that distinguishes rows with the same ``doc_id`` but different ``text``."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def pack_rows(df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Pack the input columns into a ``row`` struct and add temporary columns without name collisions."""
    return df.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in temp_cols.items())
    )


def unpack_rows(packed: DataFrame, **result_cols: Column) -> DataFrame:
    """Unpack the ``row`` struct. Result columns replace columns of the same name, or are appended."""
    names = packed.schema["row"].dataType.names
    input_cols = {
        name.lower() if name.lower() in result_cols else name: F.col("row")[name]
        for name in names
    }
    return packed.select(
        *(value.alias(name) for name, value in (input_cols | result_cols).items())
    )
