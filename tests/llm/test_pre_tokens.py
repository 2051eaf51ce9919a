"""Tests that batch pre-tokenization matches a reference regex applied to each text."""

from __future__ import annotations

import itertools
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from swimmable.llm.pre_tokens import PreTokenizer
from swimmable.llm.vocabulary import PieceType, ModelType, Piece, Vocabulary


@pytest.mark.parametrize(
    ("piece", "pattern"),
    [
        (" aé", " *[abé]+| *[^ \nabé]+| +|\n"),
        ("a1", " *[^ \n]+| +|\n"),
        ("a b", "(?s).+"),
    ],
)
@settings(max_examples=200, deadline=None)
@given(
    texts=st.lists(st.text(" ▁\n\0abé1.日😀", max_size=12), max_size=5),
    spaced=st.booleans(),
)
def test_uses_finest_split_that_keeps_pieces_intact(piece, pattern, texts, spaced):
    vocabulary = Vocabulary(
        (Piece(0, piece, 0.0, PieceType.NORMAL),), ModelType.BPE, spaced, 1, 2, "?"
    )
    pre_tokens = PreTokenizer(vocabulary).split(texts)
    expected = [
        re.findall(pattern, t and " " * spaced + t.replace("▁", " ")) for t in texts
    ]

    assert expected == [
        [pre_tokens.distinct[code] for code in pre_tokens.codes[start:end]]
        for start, end in itertools.pairwise(pre_tokens.offsets)
    ]
    assert sorted(pre_tokens.distinct) == sorted(set().union(*expected))
    lengths = pre_tokens.totals([len(token) for token in pre_tokens.distinct])
    assert lengths.tolist() == [len("".join(row)) for row in expected]
