"""Whitening against a dense eigendecomposition, on invented vectors."""

from __future__ import annotations

import numpy as np
import pytest

from tarmac.llm.whitening import leading_pairs, whiten, whitened_embeddings


def checked(spark, vectors: list, components: int = 4):
    """The whitened rows, after a comparison with numpy."""
    rows = [(i, v, "n") for i, v in enumerate(vectors)] + [(None, vectors[0], "n"), (7, None, "n")]
    got = whiten(spark.createDataFrame(rows, "vec_id long, vector array<long>, others string"), components).toPandas()
    width = max(map(len, vectors))
    x = np.array([v + [0] * (width - len(v)) for v in vectors], float)
    fit = np.unique(x, axis=0)
    values, found = np.linalg.eigh(np.cov(fit.T, bias=True).reshape(width, width))
    k = got.component.max()
    assert len(got) == (len(vectors) + 1) * k and (got.n == len(fit)).all() and (got.identity_error < 1e-9).all()
    sums = [int(s) for s in fit.sum(0)]
    for c in range(1, k + 1):
        part = got[(got.component == c) & got.vec_id.notna()].drop_duplicates("vec_id").set_index("vec_id").sort_index()
        want = (x - fit.mean(0)) @ found[:, -c] / np.sqrt(values[-c])
        assert np.allclose(part.whitened * np.sign(part.whitened @ want), want, atol=1e-8)
        assert np.allclose(part.explained, values[-c] / values.sum(), rtol=1e-10)
        deviation = [sum((len(fit) * int(v) - s) ** 2 for v, s in zip(row, sums, strict=True)) for row in x]
        assert [int(d) for d in part.deviation] == deviation
    return got


def test_components_match_a_dense_decomposition(spark):
    noise = np.random.default_rng(1)
    rows = np.floor(noise.standard_normal((400, 12)) * np.linspace(300, 100, 12) + 50).astype(int).tolist()
    assert checked(spark, rows + [rows[0]] * 200 + [[5, 5], []]).component.max() == 4


@pytest.mark.parametrize("vectors", [[[1], [2], [9]], [[3, 0, 0], [0, 3, 0], [0, 0, 5]], [[2 ** 40, 1], [-2 ** 40, 5], [2 ** 39, 2]]])
def test_few_dimensions_few_rows_and_large_entries(spark, vectors):
    checked(spark, vectors)


def test_nothing_to_whiten(spark):
    schema = "vec_id long, vector array<long>"
    for rows in ([], [(1, None)], [(1, [])], [(1, [4, 4]), (2, [4, 4])]):
        assert whiten(spark.createDataFrame(rows, schema)).collect() == []


@pytest.mark.parametrize("values", [[9, 9, 9, 9, 9, 1, 1, 0], np.linspace(1, 1.001, 90), [1.0] * 6])
def test_pairs_of_ties_and_close_values(values):
    turn = np.linalg.qr(np.random.default_rng(2).standard_normal((len(values), len(values))))[0]
    operator = turn @ np.diag(values) @ turn.T
    found, vectors = leading_pairs(lambda x: operator @ x, len(values), 4)
    assert np.allclose(found, np.sort(values)[::-1][:4], rtol=1e-12)
    assert np.allclose(operator @ vectors, vectors * found, atol=1e-12) and np.allclose(vectors.T @ vectors, np.eye(4), atol=1e-12)


def test_embeddings_table(spark, small):
    rows = whitened_embeddings(spark, small)
    assert dict(rows.dtypes)["deviation"] == "bigint" and rows.where("abs(identity_error) > 1e-4 or deviation is null").count() == 0
