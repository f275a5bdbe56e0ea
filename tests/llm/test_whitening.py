"""Whitening against a full eigendecomposition, on made-up vectors."""

import numpy as np
import pytest

from sentiloom.llm.contour_eigen import count_above, largest_eigenpairs, tridiagonal
from sentiloom.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, n string, component string"


@pytest.mark.parametrize("size", [1, 2, 5, 40])
@pytest.mark.parametrize("spectrum", ["mixed", "even", "repeated", "steep", "none"])
def test_eigenpairs(size, spectrum):
    draw = np.random.default_rng(size)
    values = {
        "mixed": draw.exponential(size=size),
        "even": np.linspace(1, 2, size),
        "repeated": np.repeat([2.0, 1.0], [min(size, 6), size - min(size, 6)]),
        "steep": 1e4 / 10.0 ** np.arange(size),
        "none": np.zeros(size),
    }[spectrum]
    turn, _ = np.linalg.qr(draw.normal(size=(size, size)))
    matrix = (turn * values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = largest_eigenpairs(matrix, 4)
    reach = max(1.0, values.max())
    assert np.allclose(found, np.sort(values)[::-1][:4], atol=1e-12 * reach, rtol=0)
    assert np.allclose(matrix @ vectors.T, vectors.T * found, atol=1e-12 * reach, rtol=0)
    assert np.allclose(vectors @ vectors.T, np.eye(len(found)), atol=1e-9)
    assert count_above(tridiagonal(matrix), 0.5) == (values > 0.5).sum()


def test_whitened_rows(spark):
    draw = np.random.default_rng(3)
    x = (draw.normal(size=(300, 12)) * np.linspace(2, 0.1, 12)).astype(np.float32)
    rows = [(i, v.tolist(), "extra", "extra") for i, v in enumerate(x)]
    # Copies count once in the fit; the others are left out.
    rows += [(1000 + i, x[0].tolist(), "", "") for i in range(100)] + [rows[1], (None, x[2].tolist(), "", "")]
    rows += [(2000, None, "", ""), (2001, [], "", ""), (2002, [None] * 12, "", ""), (2003, [float("nan")] * 12, "", ""), (2004, [1.0], "", "")]
    got = whiten(spark.createDataFrame(rows, SCHEMA).repartition(3)).toPandas()
    steps = np.floor(256 * x.astype(float)).astype(int)
    values, vectors = np.linalg.eigh(np.cov(steps.T, bias=True))
    assert len(got) == 4 * 402 and set(got.n) == {300} and got.identity_error.max() < 1e-9
    for k in range(1, 5):
        mine = got[(got.component == k) & (got.vec_id < 300)].drop_duplicates("vec_id").sort_values("vec_id")
        want = (steps - steps.mean(axis=0)) @ vectors[:, -k] / np.sqrt(values[-k])
        assert min(np.abs(mine.whitened - want).max(), np.abs(mine.whitened + want).max()) < 1e-9
        assert np.allclose(mine.explained, values[-k] / values.sum())
        assert mine.deviation.tolist() == ((300 * steps - steps.sum(axis=0)) ** 2).sum(axis=1).tolist()


def test_tables_without_variance(spark):
    def rows_of(*rows):
        return whiten(spark.createDataFrame(list(rows), SCHEMA)).collect()

    assert rows_of() == rows_of((1, None, "", "")) == []
    assert [(r.component, r.n, r.deviation, r.whitened) for r in rows_of((1, [1.0, 2.0], "", ""))] == [(1, 1, 0, None), (2, 1, 0, None)]
    # Squares that a long cannot hold.
    assert {r.deviation for r in rows_of((1, [1e30, 1.0], "", ""), (2, [0.0, 0.0], "", ""))} == {None}
