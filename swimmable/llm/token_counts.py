"""Count the tokens a unigram tokenizer produces for each text, without materializing them.

A unigram tokenizer segments a pre-token into the pieces that maximize the product of probabilities.
The forward score of a prefix does not depend on what follows it, so each task inserts its distinct
pre-tokens into a trie, scores every node once and caches the token count at each terminal node.
"""

from __future__ import annotations

import functools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from swimmable.llm.columns import map_slices, sanitize_utf8
from swimmable.llm.pre_tokens import PreTokenizer
from swimmable.llm.vocabulary import PieceType, ModelType, Vocabulary, read_model

# The trie is reset at this size to bound worker memory. Resetting does not affect the counts.
MAX_TRIE_NODES = 1 << 20

# A cost packs a negative log probability in millionths (high bits) and a token count (low bits)
# into one integer. Sums are exact, and ties go to the segmentation with fewer tokens.
_COUNT_BITS = 32
_UNITS_PER_NAT = 1_000_000
# An unknown character is this many nats less likely than the rarest piece, as in SentencePiece.
_UNKNOWN_PENALTY = 10.0
_CODE_POINT_BITS = 21


def count_tokens(text: Column | str, model_path: str | None = None) -> Column:
    """Return a struct of ``n_pre_tokens`` and ``n_tokens`` per text; zeros if null or empty.

    An out-of-vocabulary character counts as one token per UTF-8 byte. No special tokens are added.
    Ties between equally likely segmentations go to the one with fewer tokens.

    Rows are processed independently: duplicates get the same result, other columns are ignored,
    and empty input produces empty output.
    """
    model = read_model(model_path)

    def count_batch(texts: pa.Array) -> pa.Array:
        pre_tokenizer, trie = _load_tokenizer(model)
        words = pre_tokenizer.split(texts.to_pylist())
        counts = [np.diff(words.offsets), words.totals(trie.counts(words.distinct))]
        return pa.StructArray.from_arrays(counts, ["n_pre_tokens", "n_tokens"])

    return map_slices(
        sanitize_utf8(text), count_batch, "n_pre_tokens bigint, n_tokens bigint"
    )


def log_probabilities(vocabulary: Vocabulary) -> dict[str, float]:
    """Return the unigram log probability of each piece.

    A BPE model stores only ranks, so its probabilities are estimated with Zipf's law.
    """
    pieces = vocabulary.of_kind(PieceType.NORMAL)
    if vocabulary.model_type == ModelType.UNIGRAM:
        return {piece.text: piece.score for piece in pieces}
    ranked = sorted(pieces, key=lambda piece: -piece.score)
    harmonic = sum(1 / rank for rank in range(1, len(ranked) + 1))
    return {
        piece.text: -math.log(rank * harmonic)
        for rank, piece in enumerate(ranked, start=1)
    }


class PrefixTrie:
    """A trie of pre-tokens that caches the minimum segmentation cost of every prefix."""

    def __init__(self, scores: dict[str, float]) -> None:
        self._unknown_cost = _cost(min(scores.values()) - _UNKNOWN_PENALTY)
        # Trie of reversed pieces: character -> [piece cost or None if not a piece, children]
        self._endings: dict[str, list] = {}
        for piece, score in scores.items():
            entry = [None, self._endings]
            for character in reversed(piece):
                entry = entry[1].setdefault(character, [None, {}])
            entry[0] = _cost(score) + 1
        self._edges: dict[int, int] = {}
        self._forward = [0]
        self._terminals: dict[str, int] = {}

    def __len__(self) -> int:
        """Return the number of scored prefixes."""
        return len(self._edges)

    def counts(self, pre_tokens: list[str]) -> list[int]:
        """Return the token count of each pre-token, inserting any that are not cached."""
        get_cached = self._terminals.get
        return [get_cached(word) or self._insert(word) for word in pre_tokens]

    def _insert(self, word: str) -> int:
        edges, forward = self._edges, self._forward
        if len(edges) >= MAX_TRIE_NODES:
            edges.clear()
            self._terminals.clear()
            del forward[1:]
        node, prefix_costs = 0, [0]
        for character in word:
            node = edges.setdefault(
                node << _CODE_POINT_BITS | ord(character), len(forward)
            )
            if node == len(forward):
                forward.append(self._extend(word, prefix_costs))
            prefix_costs.append(forward[node])
        count = self._terminals[word] = prefix_costs[-1] % (1 << _COUNT_BITS)
        return count

    def _extend(self, word: str, prefix_costs: list[int]) -> int:
        """Return the minimum cost of the next prefix, given the costs of all shorter prefixes."""
        start = len(prefix_costs) - 1
        cost, children = self._endings.get(word[start]) or (None, {})
        best_cost = prefix_costs[start] + (
            cost or self._unknown_cost + len(word[start].encode())
        )
        while start and (entry := children.get(word[start - 1])):
            start -= 1
            cost, children = entry
            if cost and (candidate_cost := prefix_costs[start] + cost) < best_cost:
                best_cost = candidate_cost
        return best_cost


def _cost(log_probability: float) -> int:
    return round(-log_probability * _UNITS_PER_NAT) << _COUNT_BITS


@functools.lru_cache(maxsize=1)
def _load_tokenizer(model: bytes) -> tuple[PreTokenizer, PrefixTrie]:
    vocabulary = Vocabulary.parse(model)
    return PreTokenizer(vocabulary), PrefixTrie(log_probabilities(vocabulary))
