"""Vectorised text operations on Arrow batches that avoid Python loops over texts or words."""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are processed in slices of roughly this size to bound task memory, even when they are long.
SLICE_BYTES = 2**20


class TokenBatch(NamedTuple):
    """Dictionary-encoded tokens of a text batch, in order. Each has a row index and an index into ``spellings``.

    Values that depend only on the spelling are computed once per dictionary entry and looked up by ``codes``.
    """

    rows: np.ndarray
    codes: np.ndarray
    spellings: pa.Array


@dataclass(frozen=True)
class TextFunction:
    """A vectorised text function that uses a word lookup table.

    ``compute`` takes texts and the lookup entries, and returns one ``result_type`` value per text.
    ``words`` returns, for each text, every word that ``compute`` might look up.
    """

    compute: Callable[[pa.Array, pa.Table], pa.Array]
    result_type: str
    words: Callable[[pa.Array], pa.ListArray]

    def __call__(self, texts: pa.Array, entries: pa.Table) -> pa.Array:
        """Compute one value per text, slice by slice. A text is never split across slices."""
        slice_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // SLICE_BYTES
        bounds = [0, *np.flatnonzero(np.diff(slice_ids)) + 1, len(texts)]
        slices = (texts[start:end].cast(pa.string()) for start, end in pairwise(bounds))
        return pa.concat_arrays(
            [self.compute(text_slice, entries) for text_slice in slices]
        )


def matches(texts: pa.Array, pattern: str) -> np.ndarray:
    """Return a boolean mask of the texts that contain a match for the regex."""
    return np.asarray(pc.match_substring_regex(texts, pattern))


def rewrite_matching(
    texts: pa.Array, pattern: str, rewrite: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Apply an expensive rewrite only to the texts that contain a match for the regex."""
    mask = pc.match_substring_regex(texts, pattern)
    return (
        pc.replace_with_mask(texts, mask, rewrite(texts.filter(mask)))
        if mask.true_count
        else texts
    )


def lower(texts: pa.Array) -> pa.Array:
    """Lowercase the texts the way Spark does. Arrow alone mishandles the dotted İ and a final Σ."""

    def lower_special_cases(matched_texts: pa.Array) -> pa.Array:
        return pa.array(matched_texts.to_pandas().str.lower(), matched_texts.type)

    return pc.utf8_lower(rewrite_matching(texts, "[İΣ]", lower_special_cases))


def encode(token_lists: pa.ListArray) -> TokenBatch:
    """Flatten and dictionary-encode the token lists."""
    encoded = token_lists.flatten().dictionary_encode()
    return TokenBatch(
        pc.list_parent_indices(token_lists).to_numpy(),
        encoded.indices.to_numpy(),
        encoded.dictionary,
    )


def group_items_by_row(
    rows: np.ndarray, items: pa.Array, row_count: int
) -> pa.ListArray:
    """Group the items into one list per row. They must already be sorted by row."""
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(row_count + 1)), items
    )
