"""A linear-chain conditional random field (CRF) with two tags, such as clean and toxic.

The score of a tag sequence is the sum of the feature weights and bias of every tagged word, plus a
transition weight for each pair of adjacent tagged words. With two tags, one transition weight is
enough: the other entries of the transition matrix would be redundant with the bias. All texts in a
batch are concatenated into one chain, with a zero transition weight at text boundaries.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd

from swimmable.llm.lbfgs import minimize
from swimmable.llm.words import TokenizedTexts

# Words per block in the forward and backward passes. Odds carry over between blocks.
PIECE_WORDS = 1 << 17

_CHUNK_LENGTH = 64
_MAX_LOG_ODDS = 50


class Marginals(NamedTuple):
    """The probability that each word is tagged, and that both it and the previous word are."""

    tagged: np.ndarray
    both: np.ndarray
    log_partition: float


class Examples(NamedTuple):
    """A training batch: word labels and a (word, feature) pair per known feature occurrence."""

    tagged: np.ndarray
    follows: np.ndarray
    word_of: np.ndarray
    feature_of: np.ndarray

    @classmethod
    def of(
        cls, texts: Sequence[str], spans: Sequence, features: np.ndarray
    ) -> Examples:
        vocab = pd.Index(features)
        words = TokenizedTexts.of(
            texts, lambda hashes: _feature_indices(vocab, hashes).astype(np.int32)
        )
        _, word_indices = coords = np.nonzero(words.features >= 0)
        tagged = words.touching(spans)
        return cls(
            tagged, words.follows, word_indices.astype(np.int32), words.features[coords]
        )

    def counts(
        self, n_features: int, tagged: np.ndarray, both: np.ndarray
    ) -> np.ndarray:
        """Return the sufficient statistics: the feature, transition and bias counts."""
        feature_counts = np.bincount(self.feature_of, tagged[self.word_of], n_features)
        return np.append(feature_counts, [both[self.follows].sum(), tagged.sum()])

    def observed(self, n_features: int) -> np.ndarray:
        return self.counts(
            n_features, self.tagged, self.tagged & np.roll(self.tagged, 1)
        )

    def surprise(self, point: np.ndarray) -> np.ndarray:
        """Return the negative log-likelihood at parameters ``point``, followed by its gradient."""
        (transition, bias), n_features = point[-2:], len(point) - 2
        scores = bias + np.bincount(
            self.word_of, point[self.feature_of], len(self.tagged)
        )
        *expected, log_partition = forward_backward(scores, transition * self.follows)
        observed = self.observed(n_features)
        gold_score = (
            _clip_log_odds(scores[self.tagged]).sum()
            + _clip_log_odds(transition) * observed[-2]
        )
        return np.append(
            log_partition - gold_score, self.counts(n_features, *expected) - observed
        )


@dataclass(frozen=True)
class ChainCrf:
    """A fitted CRF with ``weights`` for its hashed ``features``. Unknown features have weight 0."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    transition: float

    @classmethod
    def fit(cls, features: np.ndarray, total: Callable, l2: float) -> ChainCrf:
        """Maximize the L2-regularized likelihood. ``total`` sums a function over all ``Examples``.

        The loss and gradient are sums over texts, so the result does not depend on partitioning.
        """
        n_features = len(features)
        counts = total(lambda own: np.append(len(own.tagged), own.observed(n_features)))
        n_words, observed = counts[0], counts[1:]
        penalties = np.append(np.full(n_features + 1, l2), 0)
        # Precondition the weights, since the loss has higher curvature for frequent features.
        scales = (1 + observed) ** -0.25

        def loss_and_gradient(scaled: np.ndarray) -> tuple[float, np.ndarray]:
            point = scaled * scales
            summed = total(functools.partial(Examples.surprise, point=point))
            return (
                summed[0] + penalties @ point**2 / 2,
                (summed[1:] + penalties * point) * scales,
            )

        prior = np.log((observed[-1] + 1) / (n_words - observed[-1] + 1))
        point = (
            minimize(
                loss_and_gradient, np.append(np.zeros(n_features + 1), prior) / scales
            )
            * scales
        )
        return cls(features, point[:-2], point[-1], point[-2])

    def marginals(self, texts: Sequence[str]) -> tuple[TokenizedTexts, np.ndarray]:
        """Return the tokenized texts and each word's marginal probability of being tagged."""
        vocab = pd.Index(self.features)
        weights = np.append(self.weights, 0)
        words = TokenizedTexts.of(
            texts,
            lambda hashes: self.bias
            + weights[_feature_indices(vocab, hashes)].sum(axis=0),
        )
        return (
            words,
            forward_backward(words.features, self.transition * words.follows).tagged,
        )


def tagged_features(texts: Sequence[str], spans: Sequence) -> np.ndarray:
    """Return the distinct features of words that overlap the spans. Only these get a weight."""
    words = TokenizedTexts.of(texts)
    return np.unique(words.features[:, words.touching(spans)])


def forward_backward(scores: np.ndarray, transitions: np.ndarray) -> Marginals:
    """Compute exact marginals from each word's score and incoming transition weight."""
    blocks = [
        slice(start, start + PIECE_WORDS)
        for start in range(0, len(scores), PIECE_WORDS)
    ]
    backward = np.empty(len(scores))
    next_transitions = np.append(transitions[1:], 0.0)
    odds = 0.0
    for block in reversed(blocks):
        unary, pairwise = (
            np.exp(_clip_log_odds(values[block][::-1]))
            for values in (scores, next_transitions)
        )
        backward[block] = _forward_odds(unary, pairwise, odds)[::-1]
        odds = backward[block.start]

    # Reuse the backward-pass buffers for the output, overwriting values no longer needed.
    tagged = backward
    both = next_transitions[: len(scores)]
    odds = 0.0
    log_partition = 0.0
    for block in blocks:
        unary, pairwise = (
            np.exp(_clip_log_odds(values[block])) for values in (scores, transitions)
        )
        forward = _forward_odds(unary, pairwise, odds)
        prev_odds = np.append(odds, forward[:-1])
        odds = forward[-1]
        joint_odds = prev_odds * pairwise * backward[block]
        total = 1 + prev_odds + backward[block] + joint_odds
        tagged[block], both[block] = (
            backward[block] + joint_odds
        ) / total, joint_odds / total
        log_partition += np.log1p(forward).sum()
    return Marginals(tagged, both, log_partition)


def _forward_odds(
    own: np.ndarray, pairwise: np.ndarray, initial_odds: float
) -> np.ndarray:
    """Compute each word's forward odds of being tagged from unary (``own``) and pairwise potentials.

    The recursion is linear in the two forward probabilities, so it can be vectorized across chunks
    of the chain. A first pass computes each chunk's 2x2 transfer matrix. These matrices propagate
    the exact odds from chunk to chunk, and a second pass fills in the odds within each chunk.
    """
    length = len(own)
    own, pairwise = (
        np.pad(x, (0, -length % _CHUNK_LENGTH)).reshape(-1, _CHUNK_LENGTH).T.copy()
        for x in (own, pairwise)
    )
    untagged, tagged = np.repeat(np.eye(2)[:, :, None], own.shape[1], axis=2)
    for unary_t, pairwise_t in zip(own, pairwise, strict=True):
        untagged, tagged = untagged + tagged, unary_t * (untagged + pairwise_t * tagged)
        scale = 1 / untagged[0]
        untagged = untagged * scale
        tagged = tagged * scale

    boundary_odds = [float(initial_odds)]
    for a, b, c, d in zip(*tagged.tolist(), *untagged.tolist(), strict=True):
        boundary_odds.append((a + b * boundary_odds[-1]) / (c + d * boundary_odds[-1]))

    odds = np.array(boundary_odds[:-1])
    word_odds = np.empty_like(own)
    for step in range(_CHUNK_LENGTH):
        odds = word_odds[step] = own[step] * (1 + pairwise[step] * odds) / (1 + odds)
    return word_odds.T.ravel()[:length]


def _clip_log_odds(log_odds: np.ndarray) -> np.ndarray:
    """Clip log-odds to avoid overflow. Probabilities beyond the bound are effectively 0 or 1."""
    return np.clip(log_odds, -_MAX_LOG_ODDS, _MAX_LOG_ODDS)


def _feature_indices(vocab: pd.Index, features: np.ndarray) -> np.ndarray:
    """Return each feature's index in ``vocab``, or -1 if it is missing."""
    return vocab.get_indexer(features.ravel()).reshape(features.shape)
