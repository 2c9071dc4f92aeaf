"""Singular values and right singular vectors of a small square matrix.

Householder reflections make the matrix bidiagonal.  The differential
quotient-difference algorithm with shifts finds the squared singular values;
it only adds, multiplies and divides positive numbers, so small values are as
accurate as large ones.  Twisted factorisations, which start from both ends and
meet at the largest entry, then give each vector on its own.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
CLOSE = 1e-4  # relative distance of values whose vectors are made orthogonal explicitly


def bidiagonalise(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper diagonal and V of ``A = U B V'``."""
    a = a.astype(float)
    n = len(a)
    v = np.eye(n)

    def reflector(x: np.ndarray) -> np.ndarray | None:
        size = np.linalg.norm(x)
        if size == 0:
            return None
        w = x / size
        w[0] += np.copysign(1, w[0])
        return w / np.linalg.norm(w)

    for k in range(n):
        if (w := reflector(a[k:, k])) is not None:
            a[k:, k:] -= 2 * np.outer(w, w @ a[k:, k:])
        if k + 2 < n and (w := reflector(a[k, k + 1 :])) is not None:
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ w, w)
            v[:, k + 1 :] -= 2 * np.outer(v[:, k + 1 :] @ w, w)
    return np.diag(a).copy(), np.diag(a, 1).copy(), v


def shifted(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float] | None:
    """One quotient-difference step; None if the shift exceeds the least value.  Also sums 1/d, which bounds that value."""
    d, inverse = q[0] - shift, 0.0
    q_new, e_new = [], []
    for i, off in enumerate(e):
        if d < 0:
            return None
        inverse += 1 / d if d else np.inf
        total = d + off
        q_new.append(total)
        ratio = q[i + 1] / total if total else 0.0
        e_new.append(off * ratio)
        d = d * ratio - shift if total else q[i + 1] - shift
    if d < 0:
        return None
    return [*q_new, d], e_new, inverse + (1 / d if d else np.inf)


def squared_values(q: list[float], e: list[float]) -> list[float]:
    """The eigenvalues of ``B'B`` for squared diagonals of B, ascending."""
    found, gone = [], 0.0
    while q:
        while e and e[-1] > (EPS / 4) ** 2 * (gone + q[-1]) and e[-1] > EPS**2 * q[-1]:
            q, e, inverse = shifted(q, e, 0.0)
            safe = (1 - 8 * EPS * len(q)) / inverse if inverse < np.inf else 0.0
            # The least value of the last two rows is a better guess, which the step itself checks.
            a, b = q[-2] + (e[-2] if len(e) > 1 else 0.0), q[-1] + e[-1]
            guess = 2 * q[-2] * q[-1] / (a + b + ((a - b) ** 2 + 4 * q[-2] * e[-1]) ** 0.5) if a + b else 0.0
            for shift in (guess * (1 - 1e-9), safe, 0.0):
                if shift >= safe and (step := shifted(q, e, shift)):
                    q, e, gone = step[0], step[1], gone + shift
                    break
                if shift == 0:
                    break
        found.append(gone + q[-1])
        q, e = q[:-1], e[:-1]
    return sorted(found)


def twisted_vector(diagonal: np.ndarray, lower: np.ndarray, value: float) -> np.ndarray:
    """The eigenvector of ``L D L'`` to an eigenvalue, L having ones and ``lower`` below them."""
    n = len(diagonal)
    tiny = np.finfo(float).tiny ** 0.5
    down, up = np.zeros(n), np.zeros(n)  # factors of the elimination from above and from below
    s, p = np.full(n, -value), np.full(n, -value)
    for i in range(n - 1):
        pivot = s[i] + diagonal[i] or tiny
        down[i] = diagonal[i] * lower[i] / pivot
        s[i + 1] = down[i] * lower[i] * s[i] - value
    p[-1] = diagonal[-1] - value
    for i in range(n - 2, -1, -1):
        ratio = diagonal[i] / (diagonal[i] * lower[i] ** 2 + p[i + 1] or tiny)
        up[i] = lower[i] * ratio
        p[i] = p[i + 1] * ratio - value
    at = int(np.argmin(np.abs(s + p + value)))
    z = np.zeros(n)
    z[at] = 1
    for i in range(at - 1, -1, -1):
        z[i] = -down[i] * z[i + 1]
    for i in range(at, n - 1):
        z[i + 1] = -up[i] * z[i]
    return z / np.linalg.norm(z)


def block_vectors(q: np.ndarray, off: np.ndarray, values: list[float]) -> np.ndarray:
    """Orthonormal eigenvectors of one block of ``B'B`` without zeros beside the diagonal."""
    diagonal = np.sqrt(q)
    b = np.diag(diagonal) + np.diag(off, 1)
    out = np.zeros((len(q), len(values)))
    start = np.random.default_rng(0)
    for k, value in enumerate(values):
        z = twisted_vector(q, off / np.maximum(diagonal[:-1], np.finfo(float).tiny), value)
        near = out[:, [j for j in range(k) if abs(values[j] - value) <= CLOSE * value]]
        for _ in range(5):
            z = z - near @ (near.T @ z)
            size = np.linalg.norm(z)
            if size > 0.1:
                break
            # Values that can't be told apart led to one vector; solving from another start leads to the next.
            z = np.linalg.solve(b.T @ b - value * (1 + 100 * EPS) * np.eye(len(q)), start.normal(size=len(q)))
            z /= np.linalg.norm(z)
        out[:, k] = z / np.linalg.norm(z)
    return out


def right_singular(a: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, float]:
    """Up to ``most`` largest singular values of a square matrix with their right
    vectors as columns, and the sum of all squared values.

    Values of less than 1e-11 times the largest are rounding and left out.
    """
    main, off, v = bidiagonalise(a)
    split = np.abs(off) <= 8 * EPS * np.minimum(np.abs(main[:-1]), np.abs(main[1:])) if len(off) else np.zeros(0, bool)
    split |= np.abs(off) <= EPS**2 * max(np.abs(main).max(initial=0), np.abs(off).max(initial=0))
    bounds = [0, *(np.flatnonzero(split) + 1).tolist(), len(main)]
    # Signs move into V, so that the bidiagonal matrix has none on its diagonal.
    blocks = []
    for a0, b0 in zip(bounds, bounds[1:]):
        values = squared_values((main[a0:b0] ** 2).tolist(), (off[a0 : b0 - 1] ** 2).tolist())
        blocks += [(value, a0, b0) for value in values]
    blocks.sort(reverse=True)
    total = sum(value for value, _, _ in blocks)
    kept = [x for x in blocks[:most] if x[0] > 1e-22 * blocks[0][0]]
    vectors = np.zeros((len(main), len(kept)))
    for a0, b0 in {x[1:] for x in kept}:
        own = [i for i, x in enumerate(kept) if x[1:] == (a0, b0)]
        signs = np.where(main[a0:b0] < 0, -1.0, 1.0)
        vectors[a0:b0, own] = block_vectors(main[a0:b0] ** 2, off[a0 : b0 - 1] * signs[:-1], [kept[i][0] for i in own])
    return np.sqrt([x[0] for x in kept]), v @ vectors, total
