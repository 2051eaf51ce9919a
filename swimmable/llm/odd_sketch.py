"""Shingling, MinHash LSH bands and odd sketches for estimating Jaccard similarity.

Based on Mitzenmacher, Pagh and Pham, "Efficient estimation for high similarities using odd sketches"
(2014). Each MinHash sample flips one bit of a bitmap. Samples shared by two sets cancel out in the
XOR of their bitmaps, so its population count reflects only the few samples that differ.
"""

from __future__ import annotations

import itertools
import math
import re
from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

N_SAMPLES = 512
SKETCH_BITS = 512

# Probability of missing a pair exactly at the threshold. It applies separately to LSH banding and
# to the sketch distance check. Both rates drop steeply for pairs above the threshold.
FALSE_NEGATIVE_RATE = 1e-6

_SHINGLE_BATCH_SIZE = 128
_MATRIX_CELLS = 1 << 22
# Matches about 1 MB of text, ending at a word boundary.
_TEXT_CHUNK = re.compile(rb".{1,1000000}\S*", re.DOTALL)


class Sketcher:
    """Tests whether texts have a shingle Jaccard similarity of at least ``min_percent`` percent.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    ``shingle_words`` words produces a single shingle, and a text with no words produces none.
    """

    def __init__(self, min_percent: int = 80, shingle_words: int = 5) -> None:
        if not 50 <= min_percent < 100 or shingle_words < 1:
            raise ValueError(
                "min_percent must be from 50 to 99, and shingle_words positive"
            )
        self.min_percent = min_percent
        self.n_bands, self.band_samples = _choose_lsh_bands(min_percent / 100)
        self.least_estimate = _estimate_similarity(
            _max_hamming_distance(min_percent / 100)
        )
        random_uint64 = np.random.PCG64(0).random_raw
        self._orders = random_uint64(N_SAMPLES).astype(np.uint32) | 1
        self._sample_factors = random_uint64(N_SAMPLES) | 1
        self._word_factors = random_uint64(shingle_words) | 1

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the 64-bit hashes of a text's distinct shingles, in ascending order."""
        word_chunks = (chunk[0].lower().split() for chunk in _TEXT_CHUNK.finditer(text))
        words = itertools.chain.from_iterable(word_chunks)
        hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64)
        if not len(hashes):
            return hashes
        hashes = np.sort(np.correlate(hashes, self._word_factors[: len(hashes)]))
        return hashes[np.append(True, hashes[1:] != hashes[:-1])]

    def samples(self, shingles: np.ndarray) -> np.ndarray:
        """Return the MinHash value for each permutation, rehashed with a per-permutation factor."""
        keys = (shingles >> 32).astype(np.uint32)[:, None] | 1
        min_hashes = keys[0] * self._orders
        for start in range(0, len(keys), _SHINGLE_BATCH_SIZE):
            permuted = keys[start : start + _SHINGLE_BATCH_SIZE] * self._orders
            np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
        return min_hashes * self._sample_factors

    def bands(self, samples: np.ndarray) -> np.ndarray:
        """Return one key per LSH band. Two sets share a key if all samples in that band match."""
        banded_samples = samples[: self.n_bands * self.band_samples]
        return banded_samples.reshape(self.n_bands, -1).sum(axis=1).view(np.int64)

    def sketches_agree(self, sketches: Sequence[bytes], n_queries: int) -> np.ndarray:
        """Return a mask of likely matches between the first ``n_queries`` sketches and all sketches."""
        return estimated_similarities(sketches, n_queries) >= self.least_estimate

    def texts_agree(self, texts: Sequence[bytes], n_queries: int) -> np.ndarray:
        """Return a mask of verified matches between the first ``n_queries`` texts and all others."""
        sets = [self.shingles(text) for text in texts]
        sizes = np.array([len(s) for s in sets])
        overlaps = _intersection_sizes(sets, n_queries)
        return 100 * overlaps >= self.min_percent * (
            sizes[:n_queries, None] + sizes - overlaps
        )


def build_odd_sketch(samples: np.ndarray) -> bytes:
    """Build an odd sketch, where each bit is the parity of the number of samples hashed to it."""
    bit_indices = ((samples >> 32) * SKETCH_BITS >> 32).view(np.int64)
    return np.packbits(np.bincount(bit_indices, minlength=SKETCH_BITS) & 1).tobytes()


def estimated_similarities(sketches: Sequence[bytes], n_queries: int) -> np.ndarray:
    """Estimate Jaccard similarities between the first ``n_queries`` sets and all sets from sketches."""
    distances = np.zeros((n_queries, len(sketches)), np.uint16)
    for word in (
        np.frombuffer(b"".join(sketches), np.uint64).reshape(len(sketches), -1).T.copy()
    ):
        distances += np.bitwise_count(word[:n_queries, None] ^ word)
    return _SIMILARITY_ESTIMATES[distances]


def _estimate_similarity(distance: int) -> float:
    """Estimate Jaccard similarity from the Hamming distance between two sketches."""
    if 2 * distance >= SKETCH_BITS:
        return 0.0
    return max(
        1 + SKETCH_BITS / (4 * N_SAMPLES) * math.log1p(-2 * distance / SKETCH_BITS), 0.0
    )


_SIMILARITY_ESTIMATES = np.array(
    [_estimate_similarity(distance) for distance in range(SKETCH_BITS + 1)]
)


def _choose_lsh_bands(similarity: float) -> tuple[int, int]:
    """Return (band count, band size) for the longest bands that meet ``FALSE_NEGATIVE_RATE``."""
    sizes = range(1, N_SAMPLES + 1)
    shapes = (
        (math.ceil(math.log(FALSE_NEGATIVE_RATE) / math.log1p(-(similarity**n))), n)
        for n in sizes
    )
    return max(shape for shape in shapes if math.prod(shape) <= N_SAMPLES)


def _max_hamming_distance(similarity: float) -> int:
    """Return the sketch distance cutoff that meets ``FALSE_NEGATIVE_RATE`` at this similarity."""
    decrement_probs = np.arange(SKETCH_BITS + 1) / SKETCH_BITS

    def apply_bit_flip(pmf: np.ndarray) -> np.ndarray:
        return np.roll(pmf * decrement_probs, -1) + np.roll(
            pmf * (1 - decrement_probs), 1
        )

    pmf = np.eye(1, SKETCH_BITS + 1)[0]
    for _ in range(N_SAMPLES):
        pmf = similarity * pmf + (1 - similarity) * apply_bit_flip(apply_bit_flip(pmf))
    return int(np.searchsorted(pmf.cumsum(), 1 - FALSE_NEGATIVE_RATE))


def _intersection_sizes(sets: Sequence[np.ndarray], n_queries: int) -> np.ndarray:
    """Count shingles shared between different sets, using an incidence matrix of repeated shingles."""
    hashes = np.concatenate(sets)
    order = hashes.argsort()
    is_duplicate = np.append(False, np.diff(hashes[order]) == 0)
    is_shared = is_duplicate | np.roll(is_duplicate, -1)
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])[order[is_shared]]
    columns = np.cumsum(~is_duplicate[is_shared]) - 1

    overlaps = np.zeros((n_queries, len(sets)))
    block_width = _MATRIX_CELLS // len(sets) + 1
    for start in range(0, columns.max(initial=-1) + 1, block_width):
        block = slice(*np.searchsorted(columns, [start, start + block_width]))
        incidence = np.zeros((len(sets), columns[block][-1] - start + 1), np.float32)
        incidence[rows[block], columns[block] - start] = 1
        overlaps += incidence[:n_queries] @ incidence.T
    return overlaps
