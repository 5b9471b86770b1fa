"""Tests for subword tokenization using a reference Viterbi search, the sentencepiece library and round trips."""

import os
import random
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from commentlens.llm import pieces
from commentlens.llm.double_array import DoubleArrayTrie
from commentlens.llm.vocabulary import (
    DEFAULT_MODEL,
    Kind,
    Piece,
    build_vocabulary,
    load_vocabulary,
    read_pieces,
)
from tests.llm.support import documents, generate_text

BYTE_PIECES = [Piece(f"<0x{byte:02X}>", kind=Kind.BYTE) for byte in range(256)]


@pytest.fixture
def model_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


def encode_texts(spark, texts, vocabulary):
    docs_df = documents(spark, list(enumerate(texts)))
    return [
        row[0] for row in docs_df.select(pieces.encode("text", vocabulary)).collect()
    ]


def reference_encode(text, entries):
    piece_ids = {
        piece.spelling.replace("▁", " "): i
        for i, piece in enumerate(entries)
        if piece.kind is Kind.TEXT
    }
    unknown_score = min(entries[piece_id].score for piece_id in piece_ids.values()) - 10
    prefixed = f" {text}" if text else ""
    best_paths = [(0.0, [])]
    for end in range(1, len(prefixed) + 1):
        edges = [
            (start, piece_ids[prefixed[start:end]])
            for start in range(end)
            if prefixed[start:end] in piece_ids
        ]
        paths = [
            (
                best_paths[start][0] + entries[piece_id].score,
                [*best_paths[start][1], piece_id],
            )
            for start, piece_id in edges
        ]
        if prefixed[end - 1] not in piece_ids:
            paths.append(
                (
                    best_paths[-1][0] + unknown_score,
                    [*best_paths[-1][1], *prefixed[end - 1].encode()],
                )
            )
        best_paths.append(max(paths, key=lambda path: path[0]))
    return best_paths[-1][1]


def test_trie_finds_every_key_at_every_position():
    rng = random.Random(0)
    alphabet = [0, 1, 97, 98, 254, 255]
    values = {bytes(rng.choices(alphabet, k=rng.randint(1, 6))): i for i in range(800)}
    data = bytes(rng.choices([*alphabet, 2], k=3000))
    matches = DoubleArrayTrie(values).matches(
        np.frombuffer(data, np.uint8), np.arange(3000), np.full(3000, 3000)
    )
    assert {
        (start, size, value) for size, *hits in matches for start, value in zip(*hits)
    } == {
        (start, len(key), value)
        for key, value in values.items()
        for start in range(3000)
        if data.startswith(key, start)
    }


@pytest.mark.parametrize(
    "inner_letters", ["abé", "abé▁😀"], ids=["within words", "across words"]
)
def test_encoding_matches_reference_viterbi_including_ties(
    spark, monkeypatch, inner_letters
):
    monkeypatch.setattr(pieces, "BYTES_AT_ONCE", 200)
    rng = random.Random(0)
    spellings = {
        rng.choice("ab▁😀") + "".join(rng.choices(inner_letters, k=rng.randrange(4)))
        for _ in range(70)
    }
    entries = [
        *BYTE_PIECES,
        *(
            Piece(spelling, -rng.randint(1, 6) / 2)
            for spelling in sorted(spellings - {"😀"})
        ),
    ]
    texts = [
        "".join(rng.choices("aabbé  😀▁\n", k=rng.randrange(40))) for _ in range(300)
    ]
    assert encode_texts(spark, texts, build_vocabulary(entries)) == [
        reference_encode(text, entries) for text in texts
    ]


def test_token_ids_match_sentencepiece_unigram(spark, small, model_file):
    model = pytest.importorskip(
        "sentencepiece.sentencepiece_model_pb2"
    ).ModelProto.FromString(model_file.read_bytes())
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    for proto_piece, piece in zip(model.pieces, read_pieces(str(model_file))):
        proto_piece.score = piece.score
    processor = sentencepiece.SentencePieceProcessor(
        model_proto=model.SerializeToString()
    )

    rows = spark.read.parquet(f"{small}/documents.parquet").collect()
    texts = [line for row in rows for line in row.text.splitlines()] + [
        "日本語\t𝔘 <s> <0x0A>"
    ]
    for actual, expected in zip(
        encode_texts(spark, texts, load_vocabulary()), processor.encode(texts)
    ):
        # SentencePiece sums scores in single precision, so it may break near ties differently.
        assert actual == expected or sum(
            map(processor.get_score, actual)
        ) == pytest.approx(sum(map(processor.get_score, expected)), abs=1e-3)
        assert processor.decode(actual) == processor.decode(expected)


def test_round_trip_is_lossless(spark):
    texts = [
        None,
        "",
        " ",
        "  two  spaces ",
        "a▁marker",
        "\x00\r\n\t",
        "𝔘ñï😀日本",
        "<s></s><unk><0x41>",
    ]
    rows = [
        *enumerate([*texts, generate_text(0, 300_000), "a" * 30_000]),
        (None, "no id"),
        (2, " "),
    ]
    result = pieces.round_trip(
        documents(spark, rows).selectExpr("*", "0 AS token_ids"), load_vocabulary()
    ).collect()
    assert [(row.doc_id, row.round_trip) for row in result] == [
        (doc_id, True) for doc_id, _ in rows
    ]
    assert [row.n_tokens > 0 for row in result] == [bool(text) for _, text in rows]
    assert min(token_id for row in result for token_id in row.token_ids) > 2


def test_handles_unknown_characters_control_pieces_and_invalid_utf8(spark):
    entries = [
        Piece("<unk>", kind=Kind.UNKNOWN),
        Piece("<s>", kind=Kind.CONTROL),
        Piece("▁a", -1.0),
    ]
    assert encode_texts(spark, ["a😀 a"], build_vocabulary(entries)) == [[2, 0, 2]]

    vocabulary = build_vocabulary([*BYTE_PIECES, *entries])
    # The byte 0xFF is deliberately not valid UTF-8.
    ids_df = spark.createDataFrame(
        [([257, 258, None, 256, 0xFF],), (None,)], "ids array<int>"
    )
    assert [
        row[0] for row in ids_df.select(pieces.decode("ids", vocabulary)).collect()
    ] == ["a ⁇ �", ""]
    encoded_df = spark.range(1).select(
        pieces.encode(F.unhex(F.lit("61FF")).cast("string"), vocabulary)
    )
    assert encoded_df.first()[0] == [258, *"�".encode()]
