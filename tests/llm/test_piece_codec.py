"""Test that streaming Viterbi encoding matches SentencePiece and that decoding round-trips."""

import os
import struct
from itertools import cycle, islice
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.builders import physical_plan
from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    empty_documents,
    edge_case_documents,
    read_sample_rows,
)
from tierhouse.llm import queries
from tierhouse.llm.piece_codec import DEFAULT_MODEL, decode_documents, encode_documents
from tierhouse.llm.piece_model import PieceModel
from tierhouse.sources.frames import create_local_dataframe

FRAGMENTS = [
    " ",
    "   ",
    "the",
    "in",
    "a",
    "aaa",
    "==",
    "-",
    "\n",
    "é",
    "語",
    "😀",
    "<s>",
    "\0",
    "12",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join) | st.text(
    st.characters(codec="utf-8", exclude_characters="▁")
)


@pytest.fixture(scope="module")
def bpe() -> tuple[PieceModel, SentencePieceProcessor]:
    model_proto = Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()
    return PieceModel(model_proto), SentencePieceProcessor(model_proto=model_proto)


@pytest.fixture(scope="module")
def unigram() -> tuple[PieceModel, SentencePieceProcessor]:
    """Load a hand-encoded unigram model protobuf with synthetic pieces and scores."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    scores = {
        "▁": -3,
        "a": -4,
        "b": -4.5,
        "ab": -5.25,
        "ba": -5.125,
        "▁ab": -6.0625,
        "abab": -9.03125,
    }
    model_proto = encode_field(1, encode_field(1, b"<unk>") + b"\x18\x02") + b"".join(
        encode_field(
            1, encode_field(1, piece.encode()) + b"\x15" + struct.pack("<f", score)
        )
        for piece, score in (scores | {"b▁a": -7.015625}).items()
    )
    return PieceModel(model_proto), SentencePieceProcessor(model_proto=model_proto)


@given(TEXTS)
@settings(deadline=None, max_examples=400)
def test_bpe_ids_match_sentencepiece_and_round_trip(bpe, text):
    model, reference = bpe
    assert model.encode([text])[0].tolist() == reference.encode(text)
    assert list(model.stream(f" {text}" if text else "")) == reference.encode(text)
    assert model.decode(*model.encode([text, "", text])) == [text, "", text]


@given(st.text("ab ", max_size=80))
@settings(deadline=None)
def test_unigram_ids_match_sentencepiece(unigram, text):
    model, reference = unigram
    assert model.encode([text])[0].tolist() == reference.encode(text)
    assert model.decode(*model.encode([text])) == [" ".join(text.split())]


@pytest.mark.parametrize("pattern", ["internationalization", "a", " ", "ab "])
def test_stream_emits_ids_for_unbounded_input(bpe, pattern):
    model, reference = bpe
    streamed_ids = list(islice(model.stream(cycle(pattern)), 200))
    assert streamed_ids == list(model.stream(pattern * 5000))[:200]


def test_handles_edge_cases_and_empty_input(spark):
    result = decode_documents(encode_documents(edge_case_documents(spark)))
    assert_rows_equal(
        result.select("decoded", "key"), [(row[1], "mine") for row in EDGE_CASE_ROWS]
    )
    null_or_empty_docs = result.where("doc_id IN (-5, 7)").select(
        "doc_id", "ids", "n_tokens"
    )
    assert_rows_equal(null_or_empty_docs, [(-5, [], 0), (7, None, 0)])
    assert decode_documents(encode_documents(empty_documents(spark))).count() == 0


def test_decodes_control_unknown_and_invalid_ids(spark):
    df = create_local_dataframe(
        spark, [([1, 2],), ([None, -1, 10**6],), ([3 + 0xC3],)], "ids array<int>"
    )
    assert_rows_equal(
        decode_documents(df).select("decoded"), [("",), ("⁇  ⁇  ⁇ ",), ("�",)]
    )


def test_query_matches_sentencepiece_without_shuffle(spark, sample_dir, bpe):
    result = queries.sentencepiece_round_trip(spark, sample_dir)
    encoded = [
        (row["doc_id"], bpe[1].encode(row["text"]))
        for row in read_sample_rows(sample_dir, "documents")
    ]
    assert_rows_equal(
        result, [(doc_id, len(ids), ids, True) for doc_id, ids in encoded]
    )
    assert "Exchange" not in physical_plan(result)
