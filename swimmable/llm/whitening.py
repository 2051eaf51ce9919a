"""PCA whitening for embeddings: project onto principal components and scale to unit variance.

The covariance matrix is never built. Executors only multiply the centred rows by one vector at a
time, so each pass costs about as much as a scan, regardless of dimensionality.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swimmable.llm.columns import map_slices, iter_slices
from swimmable.llm.lanczos import leading_singular_pairs
from swimmable.llm.passes import passes_over
from swimmable.sources.folders import Folder
from swimmable.workspace import materialize

_MODEL_FILE = "whitening.json"

# Every pass transfers all blocks, so store each in the first of these dtypes that is lossless.
_BLOCK_TYPES = (np.int8, np.int16, np.float32, np.float64)
# Centre rows in chunks small enough to stay in the CPU cache for both matrix products.
_CHUNK_ELEMENTS = 1 << 15


@dataclass(frozen=True)
class WhiteningModel:
    """The top principal components of ``n_rows`` vectors, one per row, by descending variance.

    Variances are population variances (divided by ``n_rows``). ``explained`` is each component's
    explained variance ratio. ``identity_error`` is the maximum absolute element-wise difference
    between the covariance of the whitened training rows and the identity matrix.
    """

    n_rows: int
    mean: list[float]
    components: list[list[float]]
    deviations: list[float]
    explained: list[float]
    identity_error: float

    @classmethod
    def fit(
        cls, rows: DataFrame, n_components: int, vector_col: str = "embedding"
    ) -> WhiteningModel:
        """Fit up to ``n_components`` principal components to the vectors in ``vector_col``.

        Null vectors and vectors with null or non-finite elements are dropped, and shorter ones are
        zero-padded. Rows are not deduplicated. Components with equal variance form an arbitrary
        orthonormal basis of their subspace. Each component's largest-magnitude element is positive.
        Empty input or identical vectors yield no components. Other columns are ignored.
        """
        if n_components < 1:
            raise ValueError("n_components must be positive")
        vector = F.col(vector_col).cast("array<double>")
        vectors = materialize(
            rows.select(vector.alias("vector")).filter(is_finite_vector("vector"))
        )
        n_rows, width = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
        if not width:
            return cls(n_rows, [], [], [], [], 0.0)

        with passes_over(vectors, functools.partial(_blocks, width)) as passes:
            mean = (
                passes.total(lambda block: block.sum(axis=0, dtype=np.float64)) / n_rows
            )

            def sum_over_centred(
                chunk_fn: Callable[[np.ndarray], np.ndarray],
            ) -> np.ndarray:
                return passes.total(
                    lambda block: sum(map(chunk_fn, _iter_centred_chunks(mean, block)))
                )

            def scatter_products(vector: np.ndarray) -> tuple[float, np.ndarray]:
                packed = sum_over_centred(
                    functools.partial(_scatter_vector_product, vector)
                )
                return packed[0], packed[1:]

            # A second pass corrects rounding error in the mean, which would show up as variance.
            mean += sum_over_centred(lambda centred: centred.sum(axis=0)) / n_rows
            sum_of_squares = sum_over_centred(lambda centred: np.square(centred).sum())
            singular_values, axes = leading_singular_pairs(
                scatter_products, width, sum_of_squares, n_components
            )
            axes *= np.sign(axes[np.arange(len(axes)), np.abs(axes).argmax(axis=1)])[
                :, None
            ]
            std_devs = singular_values / np.sqrt(n_rows)
            scatter = sum_over_centred(
                functools.partial(_whitened_scatter_matrix, axes.T / std_devs)
            )
        identity_error = np.abs(scatter / n_rows - np.eye(len(axes))).max(initial=0.0)
        params = (
            mean,
            axes,
            std_devs,
            singular_values**2 / sum_of_squares,
            identity_error,
        )
        return cls(n_rows, *(param.tolist() for param in params))

    @classmethod
    def load(cls, folder: Folder) -> WhiteningModel:
        return cls(**json.loads(folder.read_text(_MODEL_FILE)))

    def save(self, folder: Folder) -> None:
        folder.write_text(_MODEL_FILE, json.dumps(asdict(self)))

    def whiten(self, vector: Column | str) -> Column:
        """Centre a vector, project it onto the components and scale to unit variance.

        Returns null for vectors that ``fit`` would drop or that exceed the fitted dimension.
        """
        vector = (F.col(vector) if isinstance(vector, str) else vector).cast(
            "array<double>"
        )
        mean = np.array(self.mean)
        shape = (len(self.components), len(self.mean))
        projection = np.reshape(self.components, shape).T / self.deviations
        valid_vector = F.when(
            is_finite_vector(vector) & (F.size(vector) <= len(mean)), vector
        )
        return map_slices(
            valid_vector, functools.partial(_project, mean, projection), "array<double>"
        )


def is_finite_vector(vector: Column | str) -> Column:
    """Check that a vector and its elements are non-null and finite. Treat a null result as false."""
    return F.forall(vector, lambda x: F.abs(x) < float("inf"))


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    value_mask = (
        np.arange(width) < vectors.value_lengths().fill_null(0).to_numpy()[:, None]
    )
    matrix = np.zeros(value_mask.shape)
    matrix[value_mask] = vectors.flatten().to_numpy()
    return matrix


def _blocks(width: int, batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    return (
        _downcast_lossless(_to_matrix(vectors, width))
        for vectors in iter_slices(batch[0])
    )


def _downcast_lossless(matrix: np.ndarray) -> np.ndarray:
    with np.errstate(invalid="ignore", over="ignore"):
        return next(
            cast
            for cast in map(matrix.astype, _BLOCK_TYPES)
            if np.array_equal(cast, matrix)
        )


def _iter_centred_chunks(mean: np.ndarray, block: np.ndarray) -> Iterator[np.ndarray]:
    chunk_size = _CHUNK_ELEMENTS // len(mean) + 1
    return (
        block[start : start + chunk_size] - mean
        for start in range(0, len(block), chunk_size)
    )


def _scatter_vector_product(vector: np.ndarray, centred: np.ndarray) -> np.ndarray:
    projected = centred @ vector
    return np.append(projected @ projected, centred.T @ projected)


def _whitened_scatter_matrix(projection: np.ndarray, centred: np.ndarray) -> np.ndarray:
    whitened = centred @ projection
    return whitened.T @ whitened


def _project(mean: np.ndarray, projection: np.ndarray, vectors: pa.Array) -> pa.Array:
    whitened = (_to_matrix(vectors, len(mean)) - mean) @ projection
    offsets = np.arange(len(vectors) + 1) * projection.shape[1]
    return pa.ListArray.from_arrays(offsets, whitened.ravel(), mask=vectors.is_null())
