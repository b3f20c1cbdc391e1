"""Leading eigenvalues of a symmetric matrix by spectrum slicing.

The signs of the pivots of LDL' for a shifted matrix say how many eigenvalues
lie below the shift. Bisection with these counts isolates each eigenvalue from
the largest down. Rayleigh quotient iteration, which converges cubically, then finds
it to double precision, and two more counts certify that it has the right number.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
#: Steps of the iteration before its interval is halved further.
STEPS = 12


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues, by reflections.

    Its LDL' has the same signs for every shift and takes a step per row.
    """
    a = np.array(matrix, float)
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        size = np.linalg.norm(v)
        if size == 0:
            continue
        end = -np.copysign(size, v[0])
        v[0] -= end
        v /= np.linalg.norm(v)
        rest = a[k + 1 :, k + 1 :]
        p = rest @ v
        w = 2 * (p - (v @ p) * v)
        rest -= np.outer(v, w) + np.outer(w, v)
        a[k + 1, k] = end
    return np.diagonal(a).copy(), np.diagonal(a, -1).copy()


def count_above(diagonal: np.ndarray, beside: np.ndarray, shift: float) -> int:
    """How many eigenvalues are larger than ``shift``: the positive pivots of LDL' of the shifted matrix."""
    tiny = EPS * EPS * max(1.0, float(np.abs(diagonal).max(initial=0.0)))
    found, pivot, squares = 0, np.inf, [0.0, *(beside**2).tolist()]
    for entry, square in zip(diagonal.tolist(), squares):
        pivot = entry - shift - square / pivot
        if abs(pivot) < tiny:
            pivot = -tiny
        found += pivot > 0
    return found


def _iterate(matrix: np.ndarray, shift: float, earlier: np.ndarray, start: np.ndarray, scale: float) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from ``shift``, orthogonal to the vectors already found."""
    vector, value = start, shift
    for _ in range(STEPS):
        try:
            vector = np.linalg.solve(matrix - value * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:
            vector = np.linalg.solve(matrix - (value + EPS * scale) * np.eye(len(matrix)), vector)
        for _ in range(2):
            vector = vector / np.linalg.norm(vector)
            vector = vector - earlier.T @ (earlier @ vector)
        vector = vector / np.linalg.norm(vector)
        value = float(vector @ matrix @ vector)
        if np.linalg.norm(matrix @ vector - value * vector) <= 8 * EPS * scale:
            break
    return value, vector


def leading_eigenpairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest ``wanted`` eigenvalues of a covariance, falling, and their unit vectors as rows.

    Eigenvalues that are zero to double precision are left out. Equal eigenvalues get orthogonal
    vectors. Each vector's largest entry is positive, so a rerun gives the same signs.
    """
    size = len(matrix)
    scale = float(np.abs(matrix).sum(axis=1).max(initial=0.0))
    values, vectors = [], np.zeros((0, size))
    if scale == 0:
        return np.array(values), vectors
    diagonal, beside = tridiagonal(matrix)
    above = lambda shift: count_above(diagonal, beside, shift)
    slack = 16 * EPS * scale * max(4, size)
    draw = np.random.default_rng(0)
    for number in range(1, min(wanted, size) + 1):
        low, high = -slack, (values[-1] if values else scale) + slack
        while True:
            middle = (low + high) / 2
            narrow = high - low <= 2 * slack
            if narrow or above(low) - above(high) == 1:
                value, vector = _iterate(matrix, middle, vectors, draw.standard_normal(size), scale)
                if low - slack <= value <= high + slack and above(value + slack) < number <= above(value - slack):
                    break
                if narrow:
                    raise ArithmeticError(f"eigenvalue {number} could not be certified")
            if above(middle) >= number:
                low = middle
            else:
                high = middle
        if value <= slack:
            break
        values.append(value)
        vectors = np.vstack([vectors, vector * np.sign(vector[np.abs(vector).argmax()])])
    return np.array(values), vectors
