"""The largest eigenvalues of a symmetric matrix and their vectors, by contour integration (FEAST).

A circle in the complex plane encloses the wanted eigenvalues.  Solving the shifted matrix at a few points of the
circle and adding the solutions up projects any vectors onto the enclosed eigenspace; a small eigenproblem inside it
(Rayleigh-Ritz) gives the pairs.  How many eigenvalues lie above a number follows from the signs in a factorisation
of the shifted matrix (its inertia).  The counts place the circle in a gap and prove that none was missed.

The work depends on the size of the matrix only, not on the rows that it was made of.
"""

from __future__ import annotations

import numpy as np

#: Points of the half circle at which the shifted matrix is solved; the other half is their mirror image.
POINTS = 8
ROUNDS = 40
#: Distance, as a share of the matrix's size, from which on eigenvalues are told apart.
CLOSE = 1e-6


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and squared off-diagonal of a tridiagonal matrix with the eigenvalues of ``matrix``."""
    a = np.array(matrix, float)
    for k in range(len(a) - 2):
        x = a[k + 1 :, k].copy()
        x[0] += np.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(x)
        if size:
            x /= size
            a[k + 1 :, k:] -= 2 * np.outer(x, x @ a[k + 1 :, k:])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ x, x)
    return np.diag(a).copy(), np.diag(a, -1) ** 2


def count_above(bands: tuple[np.ndarray, np.ndarray], bound: float) -> int:
    """How many eigenvalues exceed ``bound``: the positive pivots of the shifted tridiagonal matrix."""
    count, pivot = 0, 1.0
    for value, coupled in zip(bands[0].tolist(), [0.0, *bands[1].tolist()]):
        pivot = value - bound - coupled / pivot
        pivot = pivot or -1e-300
        count += pivot > 0
    return count


def _eigenvalue(bands: tuple[np.ndarray, np.ndarray], place: int, low: float, high: float) -> float:
    """The ``place``-th largest eigenvalue, narrowed down by counts."""
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if count_above(bands, middle) >= place else (low, middle)
    return (low + high) / 2


def _enclosed(matrix: np.ndarray, low: float, high: float, wanted: int, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` eigenvalues between ``low`` and ``high``, ascending, and their vectors as columns."""
    size, centre, radius = len(matrix), (low + high) / 2, (high - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    turns = np.exp(0.5j * np.pi * (nodes + 1))
    space = np.random.default_rng(11).normal(size=(size, min(size, 2 * wanted + 4)))
    for _ in range(ROUNDS):
        filtered = np.zeros_like(space)
        for turn, weight in zip(turns, weights):
            solved = np.linalg.solve((centre + radius * turn) * np.eye(size) - matrix, space.astype(complex))
            filtered += weight / 2 * (radius * turn * solved).real
        basis, _ = np.linalg.qr(filtered)
        values, inner = np.linalg.eigh(basis.T @ matrix @ basis)
        space = basis @ inner
        inside = (values > low) & (values < high)
        error = np.abs(matrix @ space[:, inside] - space[:, inside] * values[inside]).max(initial=0)
        if inside.sum() == wanted and error <= 1e-15 * reach:
            break
    if inside.sum() != wanted or error > 1e-12 * reach:
        raise ArithmeticError(f"{wanted} eigenvalues lie between {low} and {high}, {inside.sum()} were found")
    return values[inside], space[:, inside]


def largest_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, and their unit vectors as rows.

    All of them if the matrix has fewer.  Of the two signs of a vector, the one with its largest entry positive.
    """
    size = len(matrix)
    count = min(count, size)
    reach = float(np.abs(matrix).sum(axis=1).max(initial=0))
    if not reach:
        return np.zeros(count), np.eye(size)[:count]
    bands = tridiagonal(matrix)
    # Eigenvalues closer than this share a circle; its edges lie in the gaps around them.
    close = CLOSE * reach
    values = [_eigenvalue(bands, 1, -reach, reach)]
    groups, start = [], 0
    while start < count:
        end = len(values)
        below = _eigenvalue(bands, end + 1, -reach, reach) if end < size else values[-1] - reach
        if values[-1] - below > close:
            above = values[start - 1] if start else values[0] + reach
            edge = min(above - values[start], values[-1] - below) / 2
            groups.append(_enclosed(matrix, values[-1] - edge, values[start] + edge, end - start, reach))
            start = end
        values.append(below)
    found = np.concatenate([v[::-1] for v, _ in groups])[:count]
    vectors = np.concatenate([x.T[::-1] for _, x in groups])[:count]
    signs = np.sign(vectors[np.arange(count), np.abs(vectors).argmax(axis=1)])
    return found, vectors * signs[:, None]
