"""Tests for bidiagonalisation and whitening against a dense decomposition of synthetic vectors."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from swimmable.llm import whitening
from swimmable.llm.lanczos import leading_singular_pairs
from swimmable.llm.whitening import WhiteningModel
from swimmable.sources.folders import Folder
from tests.llm.corpus import with_conflicting_columns

SCHEMA = "vec_id bigint, embedding array<double>"

SPECTRA = {
    "flat": np.linspace(1.05, 1, 64),
    "steep": 0.8 ** np.arange(300),
    "tied at the top": [9, 9, 9, *0.8 ** np.arange(297)],
    "all tied": [2] * 40,
    "low rank": [5, 3, *[0] * 48],
    "one short of full rank": [*np.linspace(1.1, 1, 63), 0],
    "wide range": [1, 1e-1, 1e-3, 1e-4, *[1e-5] * 8],
    "one column": [7],
}


def make_matrix_with_singular_values(values) -> np.ndarray:
    rng, size = np.random.default_rng(1), len(values)
    left, right = (
        np.linalg.qr(rng.normal(size=(n_rows, size)))[0] for n_rows in (size + 50, size)
    )
    return left * values @ right


def decompose(
    matrix: np.ndarray, n_components: int
) -> tuple[np.ndarray, np.ndarray, int]:
    projections = []

    def compute_products(vector):
        projections.append(matrix @ vector)
        return projections[-1] @ projections[-1], matrix.T @ projections[-1]

    pairs = leading_singular_pairs(
        compute_products, matrix.shape[1], np.square(matrix).sum(), n_components
    )
    return *pairs, len(projections)


def make_embeddings_df(spark, vectors):
    return spark.createDataFrame(list(enumerate(vectors)), SCHEMA).repartition(3)


def apply_whitening(spark, model: WhiteningModel, vectors) -> list:
    rows = (
        make_embeddings_df(spark, vectors)
        .select("vec_id", model.whiten("embedding"))
        .collect()
    )
    return [coordinates for _, coordinates in sorted(rows)]


@pytest.mark.parametrize("name", SPECTRA)
def test_singular_pairs_are_accurate_to_double_precision(name):
    matrix = make_matrix_with_singular_values(SPECTRA[name])
    values, vectors, _ = decompose(matrix, 4)
    assert values == pytest.approx(
        [value for value in SPECTRA[name][:4] if value], rel=1e-7
    )
    assert vectors @ vectors.T == pytest.approx(np.eye(len(values)), abs=1e-13)
    residuals = vectors @ matrix.T @ matrix - vectors * values[:, None] ** 2
    assert np.abs(residuals).max() < 1e-13 * values[0] ** 2


def test_truncated_decomposition_converges_in_few_passes():
    assert decompose(make_matrix_with_singular_values(SPECTRA["steep"]), 4)[2] < 40
    assert decompose(make_matrix_with_singular_values(SPECTRA["flat"]), 64)[2] == 64


def test_whitening_matches_dense_svd_and_skips_invalid_vectors(spark, tmp_path):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + 1e6
    matrix[:100], matrix[-1, 4:] = matrix[0], 0
    invalid_vectors = [None, [1.0, None], [math.nan] * 9, [1.0, -math.inf]]
    vectors = [*matrix[:-1].tolist(), matrix[-1, :4].tolist(), *invalid_vectors]
    embeddings_df = with_conflicting_columns(
        make_embeddings_df(spark, vectors), "vector block"
    )
    WhiteningModel.fit(embeddings_df, 2).save(Folder(spark, str(tmp_path)))
    model = WhiteningModel.load(Folder(spark, str(tmp_path)))

    left, values, _ = np.linalg.svd(matrix - matrix.mean(axis=0), full_matrices=False)
    whitened = apply_whitening(spark, model, [*vectors, [1.0] * 7])
    assert np.abs(whitened[:300]) == pytest.approx(
        np.abs(left[:, :2]) * 300**0.5, abs=1e-5
    )
    assert whitened[300:] == [None] * 5
    assert model.explained == pytest.approx(values[:2] ** 2 / (values @ values))
    assert model.n_rows == 300 and model.identity_error < 1e-6
    assert all(max(component, key=abs) > 0 for component in model.components)


@pytest.mark.parametrize(
    ("vectors", "expected"),
    [
        ([], []),
        ([None, []], [None, []]),
        ([[0.1, 0.7]] * 7, [[]] * 7),
        ([[0.0, 1.0], [6.0, 9.0]], [[-1.0], [1.0]]),
    ],
)
def test_component_count_is_limited_by_covariance_rank(spark, vectors, expected):
    model = WhiteningModel.fit(make_embeddings_df(spark, vectors), 4)
    assert apply_whitening(spark, model, vectors) == [
        pytest.approx(row) for row in expected
    ]


@pytest.mark.parametrize(
    ("entry", "n_bytes"),
    [(-128.0, 1), (128.0, 2), (32768.0, 4), (0.5, 4), (0.1, 8), (1e300, 8)],
)
def test_blocks_use_smallest_lossless_dtype(entry, n_bytes):
    (block,) = whitening._blocks(2, pa.record_batch({"vector": [[1.0, entry], [3.0]]}))
    assert block.tolist() == [[1, entry], [3, 0]] and block.itemsize == n_bytes


@pytest.mark.parametrize("kind", [np.int8, np.float32])
def test_narrow_dtypes_are_whitened_in_double_precision(spark, kind):
    rng = np.random.default_rng(2)
    matrix = (
        (rng.normal(size=(30_000, 4)) * [9, 5, 3, 2] + 70).astype(kind).astype(float)
    )
    model = WhiteningModel.fit(make_embeddings_df(spark, matrix.tolist()), 4)
    variances = np.linalg.eigvalsh(np.cov(matrix.T, bias=True))[::-1]
    assert model.mean == pytest.approx(matrix.mean(axis=0), rel=1e-13)
    assert model.deviations == pytest.approx(np.sqrt(variances), rel=1e-12)
    assert model.identity_error < 1e-12
