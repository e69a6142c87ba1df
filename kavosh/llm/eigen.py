"""Leading eigenvectors of a symmetric matrix.

Householder reflections bring the matrix to tridiagonal form.  There, counting
sign changes tells how many eigenvalues lie below a number, so each leading one
is found by bisection.  Inverse iteration gives its vector, kept orthogonal to
those of nearby eigenvalues.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
CLOSE = 1e-3  # eigenvalues closer than this share of the largest form a cluster


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, side diagonal and the reflections that lead there."""
    a, n, mirrors = matrix.astype(float).copy(), len(matrix), []
    for k in range(n - 2):
        v = a[k + 1:, k].copy()
        length = np.linalg.norm(v)
        if length > 0:
            v[0] += length if v[0] >= 0 else -length
            v /= np.linalg.norm(v)
            rest = a[k + 1:, k + 1:]
            p = rest @ v
            w = 2 * (p - (v @ p) * v)
            rest -= np.outer(v, w) + np.outer(w, v)
            a[k + 1:, k] -= 2 * v * (v @ a[k + 1:, k])
        mirrors.append(v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), mirrors


def count_below(diagonal: np.ndarray, side: np.ndarray, at: np.ndarray) -> np.ndarray:
    """For each number in ``at``, how many eigenvalues are less."""
    tiny = EPS * (np.abs(diagonal).max() + np.abs(side).max(initial=0)) + np.finfo(float).tiny
    q = diagonal[0] - at
    below = (q < 0).astype(int)
    for d, s in zip(diagonal[1:], side):
        q = d - at - s * s / np.where(np.abs(q) < tiny, -tiny, q)
        below += q < 0
    return below


def leading_eigenvalues(diagonal: np.ndarray, side: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues, falling."""
    n = len(diagonal)
    reach = np.concatenate([np.abs(side), [0]]) + np.concatenate([[0], np.abs(side)])
    low, high = np.full(count, (diagonal - reach).min()), np.full(count, (diagonal + reach).max())
    low, high = low - EPS * np.abs(low) - 1e-300, high + EPS * np.abs(high) + 1e-300
    wanted = n - 1 - np.arange(count)  # eigenvalues below the one sought
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        above = count_below(diagonal, side, middle) > wanted
        low, high = np.where(above, low, middle), np.where(above, middle, high)


def _solver(diagonal: np.ndarray, side: np.ndarray, value: float, tiny: float):
    """Solve (T - value) x = b by elimination with row exchanges."""
    n = len(diagonal)
    rows, steps = [], []
    a, b, c = diagonal[0] - value, (side[0] if n > 1 else 0.0), 0.0
    for i in range(n - 1):
        low, mid, up = side[i], diagonal[i + 1] - value, (side[i + 1] if i + 2 < n else 0.0)
        if abs(low) > abs(a):
            factor, swap = a / low, True
            rows.append((low, mid, up))
            a, b, c = b - factor * mid, c - factor * up, 0.0
        else:
            a = a if abs(a) > tiny else tiny
            factor, swap = low / a, False
            rows.append((a, b, c))
            a, b, c = mid - factor * b, up - factor * c, 0.0
        steps.append((factor, swap))
    rows.append((a if abs(a) > tiny else tiny, 0.0, 0.0))

    def solve(right: np.ndarray) -> np.ndarray:
        x = right.tolist() + [0.0, 0.0]
        for i, (factor, swap) in enumerate(steps):
            if swap:
                x[i], x[i + 1] = x[i + 1], x[i]
            x[i + 1] -= factor * x[i]
        for i in range(n - 1, -1, -1):
            a, b, c = rows[i]
            x[i] = (x[i] - b * x[i + 1] - c * x[i + 2]) / a
        return np.array(x[:n])
    return solve


def leading_eigenvectors(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors as columns."""
    diagonal, side, mirrors = tridiagonal(matrix)
    count = min(count, len(matrix))
    values = leading_eigenvalues(diagonal, side, count)
    size = max(np.abs(diagonal).max(), np.abs(side).max(initial=0), np.finfo(float).tiny)
    random, vectors, cluster = np.random.default_rng(0), np.zeros((len(matrix), count)), 0
    for i, value in enumerate(values):
        if i and values[i - 1] - value > CLOSE * size:
            cluster = i
        near = vectors[:, cluster:i]
        solve, x = _solver(diagonal, side, value, EPS * size), random.standard_normal(len(matrix))
        for _ in range(5):
            for _ in range(2):
                x -= near @ (near.T @ x)
            x = solve(x / np.linalg.norm(x))
            x /= np.abs(x).max()
        for _ in range(2):
            x -= near @ (near.T @ x)
            x /= np.linalg.norm(x)
        vectors[:, i] = x
    for k in range(len(mirrors) - 1, -1, -1):
        v = mirrors[k]
        vectors[k + 1:] -= 2 * np.outer(v, v @ vectors[k + 1:])
    return values, vectors
