"""Leading eigenvalues and eigenvectors of a symmetric matrix by spectrum slicing.

By Sylvester's law the number of negative pivots in the LDLᵀ factors of ``A - s I`` is the
number of eigenvalues below ``s``. Such counts close in on each eigenvalue until it stands
alone, Rayleigh quotient iteration then finds it and its vector to the last digits, and two
more counts certify that it is the one with the wanted number. The matrix is first brought
to tridiagonal form, which has the same eigenvalues and needs no pivoting.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues."""
    a = np.array(matrix, float)
    off = np.zeros(max(len(a) - 1, 0))
    for k in range(len(a) - 1):
        column = a[k + 1 :, k]
        length = float(np.linalg.norm(column))
        off[k] = length
        mirror = column.copy()
        mirror[0] += np.copysign(length, column[0])
        if not (size := np.linalg.norm(mirror)):
            continue
        mirror /= size
        rest = a[k + 1 :, k + 1 :]
        w = rest @ mirror
        w -= mirror * (mirror @ w)
        rest -= 2 * (np.outer(mirror, w) + np.outer(w, mirror))
    return np.diag(a).copy(), off


def count_above(diagonal: np.ndarray, off: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie above each shift, from the signs of the pivots of LDLᵀ."""
    least = EPS * max(np.abs(diagonal).max(), np.abs(off).max(initial=0), np.finfo(float).tiny / EPS)
    pivot = diagonal[0] - shifts
    above = (pivot > 0).astype(int)
    for d, b in zip(diagonal[1:], off, strict=True):
        pivot = np.where(np.abs(pivot) < least, -least, pivot)
        pivot = d - shifts - b * b / pivot
        above += pivot > 0
    return above


def isolate(diagonal: np.ndarray, off: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Ends of an interval for each of the ``wanted`` largest eigenvalues, the largest first.

    The intervals shrink until each is narrow beside its distance from the next ones, or
    as narrow as rounding allows, as for eigenvalues that are equal.
    """
    around = np.append(np.abs(off), 0) + np.append(0, np.abs(off))
    number = np.arange(1, min(wanted + 1, len(diagonal)) + 1)
    low = np.full(len(number), (diagonal - around).min())
    high = np.full(len(number), (diagonal + around).max())
    least = 4 * EPS * max(abs(low[0]), abs(high[0]))
    while True:
        gap = np.append(np.append(np.inf, low[:-1] - high[1:]), np.inf)
        clear = np.minimum(gap[:-1], gap[1:])
        if ((high - low <= 0.01 * clear) | (high - low <= least)).all():
            return low[:wanted], high[:wanted]
        middle = (low + high) / 2
        enough = count_above(diagonal, off, middle) >= number
        low, high = np.where(enough, middle, low), np.where(enough, high, middle)


def solved(matrix: np.ndarray, shift: float, vector: np.ndarray, nudge: float) -> np.ndarray:
    """``(matrix - shift I)`` solved for the vector; a shift that hits an eigenvalue moves by ``nudge``."""
    while True:
        try:
            turned = np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
            return turned / np.linalg.norm(turned)
        except np.linalg.LinAlgError:
            shift += nudge


def leading_eigenpairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit vectors as rows.

    The largest entry of each vector is positive. Equal eigenvalues get orthogonal vectors.
    """
    size = len(matrix)
    wanted = min(wanted, size)
    diagonal, off = tridiagonal(matrix)
    scale = max(np.abs(matrix).max(initial=0) * size, np.finfo(float).tiny)
    values, vectors = np.zeros(wanted), np.zeros((wanted, size))
    start = np.random.default_rng(1)
    for k, (low, high) in enumerate(zip(*isolate(diagonal, off, wanted), strict=True)):
        found = vectors[:k]
        vector, shift, error = start.standard_normal(size), (low + high) / 2, np.inf
        while True:
            vector = solved(matrix, shift, vector, EPS * scale)
            for _ in range(2):
                vector -= found.T @ (found @ vector)
                vector /= np.linalg.norm(vector)
            value, before = vector @ matrix @ vector, error
            error = np.linalg.norm(matrix @ vector - value * vector)
            if error >= before / 2:
                break
            if low <= value <= high:
                shift = value
        slip = 16 * EPS * scale
        more, fewer = count_above(diagonal, off, np.array([value - slip, value + slip]))
        if not fewer <= k < more:
            raise ArithmeticError(f"eigenvalue {k + 1} of {size} was not found")
        values[k], vectors[k] = value, vector * np.sign(vector[np.abs(vector).argmax()])
    return values, vectors
