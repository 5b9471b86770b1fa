"""SentencePiece unigram encoding with Viterbi search (Kudo, 2018), and decoding.

Each text is prefixed with a space and segmented into the pieces with the highest total log score. Out-of-vocabulary
characters use byte fallback. No normalisation is applied, and a literal space marker in the input is treated as out
of vocabulary, so decoding is lossless when the vocabulary has byte pieces.

Encoding requires no shuffle. Within each slice of a batch, every distinct word is segmented once, and the search is
vectorised across words.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commentlens.llm.columns import null_to_empty
from commentlens.llm.double_array import NOTHING
from commentlens.llm.slices import slice_by_size
from commentlens.llm.vocabulary import Vocabulary

BYTES_AT_ONCE = 2**20
SPACE = ord(" ")


class _Lattice(NamedTuple):
    """Segmentation lattice with one edge per candidate piece at each byte position."""

    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray
    score: np.ndarray


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode text as piece ids, returning an empty array for empty or null text. Ties favour the longer last piece.

    Invalid UTF-8 bytes are replaced with U+FFFD before encoding.
    """

    def encode_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_encode(chunk, vocabulary) for chunk in _text_slices(texts)]
        )

    return F.arrow_udf(encode_texts, "array<int>")(_to_utf8_bytes(text))


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode piece ids to text, converting space markers to spaces and removing the leading one.

    A null array decodes to an empty string. Control pieces and null ids are skipped, and invalid UTF-8 bytes become
    U+FFFD. An id outside the vocabulary raises an error.
    """

    def decode_ids(id_lists: pa.Array) -> pa.Array:
        chunks = slice_by_size(id_lists, pc.list_value_length(id_lists), BYTES_AT_ONCE)
        return pa.concat_arrays([_decode(chunk, vocabulary) for chunk in chunks])

    return F.make_valid_utf8(F.arrow_udf(decode_ids, "binary")(ids).cast("string"))


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and ``round_trip`` (whether decoding reproduces the text).

    Each input row produces one output row, regardless of duplication or length. Null text is treated as empty, and
    other columns are ignored. A single UDF both encodes and decodes, so each task needs only one Python worker.
    """

    def round_trip_chunk(texts: pa.Array) -> pa.Array:
        ids = _encode(texts, vocabulary)
        return pa.StructArray.from_arrays(
            [ids, pc.equal(_decode(ids, vocabulary), texts)], ["ids", "is_restored"]
        )

    def round_trip_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [round_trip_chunk(chunk) for chunk in _text_slices(texts)]
        )

    result = F.arrow_udf(round_trip_batch, "ids array<int>, is_restored boolean")(
        _to_utf8_bytes("text")
    )
    return docs.select("doc_id", "text", result.alias("trip")).select(
        "doc_id",
        F.col("trip.ids").alias("token_ids"),
        F.size("trip.ids").cast("long").alias("n_tokens"),
        (F.col("trip.is_restored") & F.is_valid_utf8(null_to_empty("text"))).alias(
            "round_trip"
        ),
    )


def _to_utf8_bytes(text: Column | str) -> Column:
    return F.make_valid_utf8(null_to_empty(text)).cast("binary")


def _text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    return slice_by_size(texts, pc.binary_length(texts), BYTES_AT_ONCE)


def _encode(texts: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    prefixed = pc.if_else(
        pc.equal(texts, b""), texts, pc.binary_replace_slice(texts, 0, 0, b" ")
    )
    data, text_offsets = _bytes_and_bounds(prefixed)
    is_boundary = np.zeros(len(data) + 1, bool)
    if vocabulary.stays_in_words:
        is_boundary[1:-1] = (data[1:] == SPACE) & (data[:-1] != SPACE)
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(word_offsets) - 1, buffers
    ).dictionary_encode()

    ids_by_word = _segment_words(words.dictionary, vocabulary).take(words.indices)
    id_offsets = ids_by_word.offsets.take(np.searchsorted(word_offsets, text_offsets))
    return pa.ListArray.from_arrays(id_offsets, ids_by_word.values)


def _segment_words(words: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    data, offsets = _bytes_and_bounds(words)
    piece_ids = np.full(len(data), NOTHING, np.int32)
    if len(data):
        edges = _build_lattice(data, offsets, vocabulary)
        path = _best_path(edges, len(data))
        piece_ids[edges.start[path]] = edges.piece[path]
    starts = np.flatnonzero(piece_ids != NOTHING)
    return pa.ListArray.from_arrays(np.searchsorted(starts, offsets), piece_ids[starts])


def _build_lattice(
    data: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary
) -> _Lattice:
    is_char_start = data & 0xC0 != 0x80
    char_starts = np.flatnonzero(is_char_start)
    widths = np.zeros(len(data), np.int8)
    widths[char_starts] = np.diff(char_starts, append=len(data))
    word_ends = np.repeat(offsets[1:], np.diff(offsets))[char_starts]

    edges = []
    in_vocabulary = np.zeros(len(data), bool)
    for length, starts, pieces in vocabulary.trie.matches(data, char_starts, word_ends):
        edges.append(
            _Lattice(starts, starts + length, pieces, vocabulary.scores[pieces])
        )
        in_vocabulary[starts[widths[starts] == length]] = True
    # Byte fallback: an out-of-vocabulary character gets one edge per byte, with the penalty on the first edge.
    oov_positions = np.flatnonzero(
        np.repeat(~in_vocabulary[char_starts], widths[char_starts])
    )
    penalties = np.where(is_char_start[oov_positions], vocabulary.fallback_score, 0.0)
    edges.append(
        _Lattice(
            oov_positions,
            oov_positions + 1,
            vocabulary.fallback[data[oov_positions]],
            penalties,
        )
    )
    return _Lattice(*map(np.concatenate, zip(*edges)))


def _best_path(edges: _Lattice, size: int) -> np.ndarray:
    """Return the edge indices of the highest-scoring (Viterbi) path from 0 to ``size``.

    Every path passes through the *cut points*, the positions that no edge spans. The search is vectorised across the
    segments between them: step n relaxes the edges that start n bytes into their segment, no two of which end at the
    same position.
    """
    max_end = np.arange(size + 1)
    np.maximum.at(max_end, edges.start + 1, edges.end)
    is_cut_point = np.maximum.accumulate(max_end) == np.arange(size + 1)
    cut_points = np.flatnonzero(is_cut_point)
    depths = edges.start - np.repeat(cut_points[:-1], np.diff(cut_points))[edges.start]
    by_depth = np.argsort(
        depths.astype(np.min_scalar_type(depths.max())), kind="stable"
    )

    best_scores = np.full(size + 1, -np.inf)
    backpointers = np.zeros(size + 1, np.int64)
    for depth, (start, stop) in enumerate(
        pairwise([0, *np.bincount(depths).cumsum().tolist()])
    ):
        edge_ids = by_depth[start:stop]
        ends = edges.end[edge_ids]
        scores = edges.score[edge_ids] + (
            best_scores[edges.start[edge_ids]] if depth else 0
        )
        is_better = scores > best_scores[ends]
        best_scores[ends[is_better]], backpointers[ends[is_better]] = (
            scores[is_better],
            edge_ids[is_better],
        )

    is_on_path = np.zeros(len(depths), bool)
    positions = cut_points[1:]
    while len(positions):
        is_on_path[backpointers[positions]] = True
        positions = edges.start[backpointers[positions]]
        positions = positions[~is_cut_point[positions]]
    return np.flatnonzero(is_on_path)


def _decode(id_lists: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    surfaces = vocabulary.surfaces.take(id_lists.flatten()).fill_null(b"")
    offsets = np.append(
        0, pc.list_value_length(id_lists).fill_null(0).to_numpy().cumsum()
    )
    texts = pc.binary_join(pa.ListArray.from_arrays(offsets, surfaces), pa.scalar(b""))
    return pc.if_else(
        pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, b""), texts
    )


def _bytes_and_bounds(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a null-free binary array and its value offsets, including the end offset."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
