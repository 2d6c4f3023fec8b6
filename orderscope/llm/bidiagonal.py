"""Singular values and right singular vectors of a small matrix, to high relative accuracy.

Householder reflections make the matrix bidiagonal.  Its singular values come from
qd transforms with shifts (dqds), which only ever add, multiply and divide positive
numbers and so keep small values accurate.  Each vector comes from a twisted
factorisation of the shifted tridiagonal matrix.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps
_BOLD = 0.9


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper diagonal and V, with matrix = U B V' for some orthogonal U."""
    a = np.array(matrix, float)
    n = a.shape[1]
    v = np.eye(n)
    for k in range(n):
        w = _reflector(a[k:, k])
        a[k:, k:] -= np.outer(w, w @ a[k:, k:])
        if k < n - 2:
            w = _reflector(a[k, k + 1 :])
            a[k:, k + 1 :] -= np.outer(a[k:, k + 1 :] @ w, w)
            v[:, k + 1 :] -= np.outer(v[:, k + 1 :] @ w, w)
    return np.diag(a).copy(), np.diag(a, 1).copy(), v


def _reflector(x: np.ndarray) -> np.ndarray:
    """w such that x - w (w'x) has zeros after its first entry."""
    w = x.copy()
    size = np.linalg.norm(x)
    if size == 0:
        return w
    w[0] += np.copysign(size, x[0])
    return w * (np.sqrt(2) / np.linalg.norm(w))


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """The squared singular values of an upper bidiagonal matrix, largest first, by dqds.

    Each round is a transform without a shift, whose pivots give bounds of the least value,
    and one with a shift.  A shift close to the upper bound is tried first; if it proves too
    large, the lower bound keeps all values positive.  The least value splits off as soon as
    its link to the others is negligible."""
    q, e = (diagonal**2).tolist(), (upper**2).tolist()
    found, moved = [], 0.0
    while q:
        if len(q) == 1 or e[-1] <= _EPS**2 * (moved + q[-1]):
            found.append(moved + q.pop())
            e = e[: max(0, len(q) - 1)]
            continue
        q, e, pivots = _transform(q, e, 0.0)
        if min(pivots) > 0:
            lower = (1 - 8 * len(q) * _EPS) / sum(1 / d for d in pivots)
            for shift in (max(lower, _BOLD * min(pivots)), lower):
                shifted = _transform(q, e, shift)
                if min(shifted[2]) >= 0:
                    q, e, _ = shifted
                    moved += shift
                    break
    return np.sort(found)[::-1]


def _transform(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
    """The qd transform of (q, e) with a shift, and its pivots."""
    next_q, next_e, pivots = [], [], [q[0] - shift]
    for below, link in zip(q[1:], e, strict=True):
        total = pivots[-1] + link
        part = below / total if total else 0.0
        next_q.append(total)
        next_e.append(link * part)
        pivots.append(pivots[-1] * part - shift)
    return [*next_q, pivots[-1]], next_e, pivots


def _twisted(diagonal: np.ndarray, upper: np.ndarray, value: float) -> tuple[np.ndarray, float]:
    """A unit vector that B'B takes to about ``value`` times itself, and what to add to the value.

    B'B less the value is factorised from the top down and from the bottom up; the vector
    starts at the row where the two leave the least remainder."""
    n = len(diagonal)
    tiny = _EPS * _EPS * value or np.finfo(float).tiny
    main, square, link = (diagonal**2).tolist(), (upper**2).tolist(), (diagonal[:-1] * upper).tolist()
    rest, down = [-value], []
    for i in range(n - 1):
        down.append(main[i] + rest[i] or tiny)
        rest.append(square[i] * (rest[i] / down[i]) - value)
    up, p = [0.0] * (n - 1), main[-1] - value
    remainder = [0.0] * (n - 1) + [rest[-1] + main[-1]]
    for i in reversed(range(n - 1)):
        up[i] = square[i] + p or tiny
        remainder[i] = rest[i] + main[i] * (p / up[i])
        p = main[i] * (p / up[i]) - value
    k = int(np.argmin(np.abs(remainder)))
    z = np.zeros(n)
    z[k] = 1.0
    for i in reversed(range(k)):
        z[i] = -link[i] / down[i] * z[i + 1]
    for i in range(k, n - 1):
        z[i + 1] = -link[i] / up[i] * z[i]
    size = np.linalg.norm(z)
    return z / size, remainder[k] / size**2


def _apart(start: np.ndarray, earlier: np.ndarray, diagonal: np.ndarray, upper: np.ndarray, value: float) -> np.ndarray:
    """A vector for a value that lies very close to earlier ones, at right angles to theirs, by inverse iteration."""
    b = np.diag(diagonal) + np.diag(upper, 1)
    shifted = b.T @ b - value * (1 + 64 * _EPS) * np.eye(len(diagonal))
    z = start + np.cos(np.arange(1, len(start) + 1) * (1 + earlier.shape[1]))
    for _ in range(4):
        z = np.linalg.solve(shifted, _orthogonal(z, earlier))
        z /= np.linalg.norm(z)
    return _orthogonal(z, earlier)


def _orthogonal(z: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    for _ in range(2):
        z = z - earlier @ (earlier.T @ z)
        z /= np.linalg.norm(z)
    return z


def leading_vectors(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest ``most`` squared singular values and their right singular vectors, as columns.

    Values that are zero to working precision are left out."""
    diagonal, upper, v = bidiagonalise(matrix)
    values = squared_singular_values(diagonal, upper)[:most]
    values = values[values > _EPS * len(diagonal) * values[:1].sum()]
    found = np.zeros((len(diagonal), 0))
    for value in values:
        more = _twisted(diagonal, upper, value)[1]
        z = _twisted(diagonal, upper, value + more)[0]
        if np.abs(found.T @ z).max(initial=0) > 1e-8:
            z = _apart(z, found, diagonal, upper, value)
        found = np.column_stack([found, _orthogonal(z, found)])
    return values, v @ found
