"""Key phrase extraction with RAKE (Rose, Engel, Cramer and Cowley, 2010).

A phrase is a maximal sequence of words with no stop words or punctuation. Within a text, a word's frequency
is its number of occurrences, and its degree is the total length of the phrases containing those occurrences.
A phrase's score is the sum of degree / frequency over its words.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from commentlens.functions.batches import (
    TextFunction,
    encode,
    lower,
    group_items_by_row,
)
from commentlens.functions.text import WHITE_SPACE, WORD_CHARACTERS

PHRASE_DELIMITER = ","
# Compare scores at nine decimals so that ties don't depend on floating-point summation order.
SCORE_DECIMALS = 9


def phrase_summary() -> TextFunction:
    """Build a function returning a text's comma-joined phrases (highest score first), their count and top score.

    For a text with no phrases, ``keywords`` and ``top_score`` are null.
    """
    return TextFunction(
        _summarise_phrases,
        "keywords string, phrase_count int, top_score double",
        _tokenize_with_delimiters,
    )


def best_phrases(limit: int) -> TextFunction:
    """Build a function returning a text's top ``limit`` distinct phrases, highest score first."""
    result_type = (
        "array<struct<phrase string, score double, word_count int, occurrences int>>"
    )
    return TextFunction(
        partial(_top_distinct_phrases, limit), result_type, _tokenize_with_delimiters
    )


def _tokenize_with_delimiters(texts: pa.Array) -> pa.ListArray:
    """Split each text into lowercase words, replacing punctuation with a delimiter token."""
    delimited = pc.replace_substring_regex(
        lower(texts), f"[^{WORD_CHARACTERS}{WHITE_SPACE}]+", f" {PHRASE_DELIMITER} "
    )
    return pc.ascii_split_whitespace(delimited)


def _rank_phrases(texts: pa.Array, stop_words: pa.Table) -> pa.RecordBatch:
    """Score every phrase occurrence and sort by ``row``, then by descending ``score`` and ``phrase``."""
    rows, codes, vocabulary = encode(_tokenize_with_delimiters(texts))
    is_delimiter = pc.or_(
        pc.is_in(vocabulary, stop_words["word"]),
        pc.is_in(vocabulary, pa.array([PHRASE_DELIMITER, ""])),
    )
    positions = np.flatnonzero(~np.asarray(is_delimiter)[codes])
    rows, codes = rows[positions], codes[positions]

    is_phrase_start = (np.diff(positions, prepend=0) > 1) | (
        np.diff(rows, prepend=-1) > 0
    )
    phrase_ids = np.cumsum(is_phrase_start) - 1
    lengths = np.bincount(phrase_ids)
    _, row_word_ids = np.unique(rows * len(vocabulary) + codes, return_inverse=True)
    degree_over_frequency = np.bincount(
        row_word_ids, lengths[phrase_ids]
    ) / np.bincount(row_word_ids)
    scores = np.bincount(phrase_ids, degree_over_frequency[row_word_ids]).astype(float)

    phrases = pa.record_batch(
        {
            "row": rows[is_phrase_start],
            "phrase": pc.binary_join(
                group_items_by_row(phrase_ids, vocabulary.take(codes), len(lengths)),
                " ",
            ),
            "score": scores,
            "rounded": scores.round(SCORE_DECIMALS),
            "word_count": lengths.astype(np.int32),
        }
    )
    return phrases.sort_by(
        [("row", "ascending"), ("rounded", "descending"), ("phrase", "descending")]
    )


def _summarise_phrases(texts: pa.Array, stop_words: pa.Table) -> pa.StructArray:
    ranked = _rank_phrases(texts, stop_words)
    rows = ranked["row"].to_numpy()
    counts = np.bincount(rows, minlength=len(texts))
    top_scores = np.zeros(len(texts))
    np.maximum.at(top_scores, rows, ranked["score"].to_numpy())
    summaries = {
        "keywords": pc.if_else(
            counts > 0,
            pc.binary_join(group_items_by_row(rows, ranked["phrase"], len(texts)), ","),
            None,
        ),
        "phrase_count": counts.astype(np.int32),
        "top_score": pa.array(top_scores, mask=counts == 0),
    }
    return pa.record_batch(summaries).to_struct_array()


def _top_distinct_phrases(
    limit: int, texts: pa.Array, stop_words: pa.Table
) -> pa.ListArray:
    """Deduplicate each text's phrases and return the top ``limit``.

    Duplicates have equal scores, so they are adjacent in the ranking.
    """
    ranked = _rank_phrases(texts, stop_words)
    rows = ranked["row"].to_numpy()
    codes = ranked["phrase"].dictionary_encode().indices.to_numpy()
    run_starts = np.flatnonzero(
        (np.diff(rows, prepend=-1) != 0) | (np.diff(codes, prepend=-1) != 0)
    )
    occurrences = pa.array(np.diff(run_starts, append=len(rows)), pa.int32())
    distinct = (
        ranked.select(["phrase", "score", "word_count"])
        .take(run_starts)
        .append_column("occurrences", occurrences)
    )
    return pc.list_slice(
        group_items_by_row(rows[run_starts], distinct.to_struct_array(), len(texts)),
        0,
        limit,
    )
