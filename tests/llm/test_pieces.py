"""Tests that encoding and decoding match the sentencepiece library."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from swimmable.llm import pieces
from swimmable.llm.vocabulary import PieceType, Vocabulary, read_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    evaluate,
    generate_text,
    with_conflicting_columns,
)

LIBRARY = sentencepiece.SentencePieceProcessor(model_proto=read_model())
VOCABULARY = Vocabulary.parse(read_model())
ENCODER = pieces.Encoder(VOCABULARY)
DECODER = pieces.Decoder(VOCABULARY)
PIECES = [piece.text for piece in VOCABULARY.of_kind(PieceType.NORMAL)]
TOKEN_ID_LISTS = st.lists(
    st.integers(0, 270) | st.sampled_from([1, 2, 28705, 229, 153, 132, 257, 258]),
    max_size=12,
)


def encode_to_ids(texts: list[str]) -> list[list[int]]:
    return [
        np.frombuffer(packed, np.int32).tolist() for packed in ENCODER.encode(texts)
    ]


@settings(max_examples=1_500, deadline=None)
@given(
    st.text()
    | st.text(" ▁\n\raet.-=", max_size=80)
    | st.lists(st.sampled_from(PIECES), max_size=12).map("".join)
)
def test_encode_matches_sentencepiece_on_arbitrary_text(text):
    assert encode_to_ids([text]) == LIBRARY.encode([text])


def test_encode_matches_sentencepiece_on_all_pieces_and_tied_scores():
    runs = [f"a{char * length}b" for char in " =-.a" for length in range(70)]
    texts = [*PIECES, *(f"\n{piece}" for piece in PIECES), *runs]
    assert encode_to_ids(texts) == LIBRARY.encode(texts)


def test_encode_matches_sentencepiece_on_full_corpus(medium_dir):
    texts = pq.read_table(f"{medium_dir}/documents.parquet")["text"].to_pylist()
    assert encode_to_ids(texts) == LIBRARY.encode(texts)


@settings(max_examples=1_500, deadline=None)
@given(st.lists(TOKEN_ID_LISTS, max_size=4))
def test_decode_matches_sentencepiece_on_arbitrary_ids(rows):
    batch = pa.array([[5], *rows], pa.list_(pa.int32()))[1:]
    assert DECODER.decode(batch) == [LIBRARY.decode(ids) for ids in rows]


def test_round_trips_edge_case_and_long_texts_on_spark(spark):
    texts = [*EDGE_CASE_TEXTS, "one", generate_text(1, 250_000)]
    expected = [LIBRARY.encode(text or "", add_eos=True) for text in texts]
    assert evaluate(spark, texts, pieces.encode("text")) == expected
    assert evaluate(
        spark, texts, pieces.decode(pieces.encode("text"))
    ) == LIBRARY.decode(expected)
    round_tripped = evaluate(spark, texts, pieces.round_trip("text"))
    assert list(map(tuple, round_tripped)) == [
        (ids, LIBRARY.decode(ids)) for ids in expected
    ]


def test_bos_and_eos_tokens_are_optional(spark):
    encoded = evaluate(spark, ["one", None], pieces.encode("text", bos=True, eos=False))
    assert encoded == LIBRARY.encode(["one", ""], add_bos=True)


def test_decode_handles_null_and_out_of_range_ids(spark):
    df = spark.createDataFrame(
        [(None,), ([],), ([None, -4, 32_000],)], "ids array<int>"
    )
    decoded = [row[0] for row in df.select(pieces.decode("ids")).collect()]
    assert decoded == ["", "", LIBRARY.decode([0, 0, 0])]


def test_handles_empty_input_and_conflicting_columns(spark):
    assert (
        make_documents_df(spark, [])
        .select(pieces.decode(pieces.encode("text")))
        .collect()
        == []
    )
    docs = with_conflicting_columns(
        make_documents_df(spark, [(None, "one")]), "ids n_tokens"
    )
    assert docs.select(pieces.encode("text")).first()[0] == LIBRARY.encode(
        "one", add_eos=True
    )


def test_rejects_model_that_normalizes_text():
    # The appended normalizer message overrides the model's own and enables whitespace removal.
    with pytest.raises(ValueError, match="drops repeated spaces"):
        Vocabulary.parse(read_model() + b"\x1a\x02\x20\x01")
