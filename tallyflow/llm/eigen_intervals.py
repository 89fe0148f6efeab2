"""Eigenvectors of a symmetric matrix whose eigenvalues lie in an interval, by contour integration.

The integral of shifted inverses along a circle around an interval is the projection onto
the eigenvectors inside. A few complex solves approximate it, the Rayleigh-Ritz method takes
eigenvectors out of the projected space, and both repeat until they settle. How many
eigenvalues an interval holds is known beforehand from inertia: the signs in a factorisation
of the shifted matrix.
"""

from __future__ import annotations

import numpy as np

NODES = 8
ROUNDS = 60
APART = 1e-6


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and squared off-diagonal of a tridiagonal matrix with the same eigenvalues, by reflections."""
    a = np.array(matrix, float)
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = v @ v
        if size:
            rest = a[k + 1 :, k + 1 :]
            p = 2 / size * (rest @ v)
            w = p - (p @ v) / size * v
            rest -= np.outer(v, w) + np.outer(w, v)
            a[k + 1 :, k] -= 2 / size * (v @ a[k + 1 :, k]) * v
    return np.diag(a).copy(), np.diag(a, -1) ** 2


def count_above(diagonal: np.ndarray, squares: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a tridiagonal matrix are greater than ``shift``: the positive pivots."""
    tiny = np.finfo(float).tiny ** 0.5
    above, pivot = 0, 1.0
    for value, square in zip(diagonal.tolist(), [0.0, *squares.tolist()]):
        pivot = value - shift - square / pivot
        if abs(pivot) < tiny:
            pivot = -tiny
        above += pivot > 0
    return above


def place(parts: tuple[np.ndarray, np.ndarray], number: int, high: float) -> float:
    """Where the eigenvalue stands that has ``number`` greater ones, by halving the range from 0 to ``high``."""
    low = 0.0
    while high - low > 1e-15:
        middle = (low + high) / 2
        if count_above(*parts, middle) > number:
            low = middle
        else:
            high = middle
    return (low + high) / 2


def inside(matrix: np.ndarray, low: float, high: float, count: int) -> np.ndarray:
    """The unit eigenvectors, as columns, of the ``count`` eigenvalues between ``low`` and ``high``."""
    size = len(matrix)
    middle, radius = (low + high) / 2, (high - low) / 2
    points, weights = np.polynomial.legendre.leggauss(NODES)
    turns = np.exp(1j * np.pi / 2 * (1 - points))
    space = np.random.default_rng(0).normal(size=(size, min(size, count + count // 2 + 4)))
    for _ in range(ROUNDS):
        projected = np.zeros_like(space)
        for turn, weight in zip(turns, weights):
            solved = np.linalg.solve((middle + radius * turn) * np.eye(size) - matrix, space.astype(complex))
            projected += weight / 2 * (radius * turn * solved).real
        # Rayleigh-Ritz: the eigenvectors of the matrix within the projected space.
        space = np.linalg.qr(projected)[0]
        values, mix = np.linalg.eigh(space.T @ matrix @ space)
        space = space @ mix
        found = (values > low) & (values < high)
        vectors = space[:, found]
        if found.sum() == count and np.abs(matrix @ vectors - vectors * values[found]).max() < 1e-13:
            return vectors
    raise ArithmeticError(f"{count} eigenvalues lie between {low} and {high}, but {found.sum()} were found")


def greatest(matrix: np.ndarray, count: int, least: float = 1e-12) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` greatest eigenvalues of a covariance matrix, falling, and their eigenvectors as columns.

    Eigenvalues of at most ``least`` times the trace are none: they are left out. Eigenvalues
    closer than ``APART`` times the trace share an interval; intervals end halfway to the next.
    """
    trace = float(np.trace(matrix))
    if not trace > 0:
        return np.zeros(0), np.zeros((len(matrix), 0))
    scaled = matrix / trace
    parts = tridiagonal(scaled)
    count = min(count, count_above(*parts, least))
    above, places, start, vectors = 1 + 2 * APART, [], 0, []
    while start < count:
        places.append(place(parts, len(places), places[-1] + 1e-14 if places else 1 + APART))
        after = place(parts, len(places), places[-1] + 1e-14) if len(places) < len(matrix) else -APART
        if places[-1] - after >= APART:
            margin = min(above - places[start], places[-1] - after) / 2
            low, high = places[-1] - margin, places[start] + margin
            held = count_above(*parts, low) - count_above(*parts, high)
            vectors.append(inside(scaled, low, high, held))
            above, start = places[-1], len(places)
    space = np.linalg.qr(np.concatenate(vectors, axis=1))[0]
    values, mix = np.linalg.eigh(space.T @ scaled @ space)
    return values[::-1][:count] * trace, (space @ mix)[:, ::-1][:, :count]
