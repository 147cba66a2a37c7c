"""Leading eigenpairs of a symmetric matrix by spectrum slicing.

By Sylvester's law of inertia, the pivots of A - s I = L D L' tell how many
eigenvalues lie above s.  Such counts halve an interval until it holds the
wanted eigenvalue alone.  Rayleigh quotient iteration then converges
cubically, and two more counts, just below and above the result, certify its
number.
"""

from __future__ import annotations

import numpy as np

_TURN = (1 + 17**0.5) / 8  # bounds the growth of entries with pivots of one or two rows
_EPS = float(np.finfo(float).eps)


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues exceed ``shift``: the positive pivots of an LDL'
    factorization with pivots of one row, or of two rows with one positive
    and one negative eigenvalue."""
    a = matrix - shift * np.eye(len(matrix))
    k, above, n = 0, 0, len(a)

    def swap(i: int, j: int) -> None:
        a[[i, j]] = a[[j, i]]
        a[:, [i, j]] = a[:, [j, i]]

    while k < n:
        rest = np.abs(a[k + 1 :, k])
        largest = rest.max(initial=0.0)
        two = False
        if abs(a[k, k]) < _TURN * largest:
            r = k + 1 + int(rest.argmax())
            column = np.abs(a[k:, r])
            column[r - k] = 0
            other = column.max()
            if abs(a[k, k]) * other < _TURN * largest**2:
                two = abs(a[r, r]) < _TURN * other
                swap(k + two, r)
        if two:
            left = a[k + 2 :, k : k + 2]
            a[k + 2 :, k + 2 :] -= left @ np.linalg.solve(a[k : k + 2, k : k + 2], left.T)
            above += 1
            k += 2
        else:
            pivot = a[k, k]
            if pivot:
                left = a[k + 1 :, k]
                a[k + 1 :, k + 1 :] -= np.outer(left, left / pivot)
            above += pivot > 0
            k += 1
    return int(above)


def _polished(matrix: np.ndarray, value: float, found: np.ndarray, start: np.ndarray) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from a value and a vector, at right angles
    to the vectors found before."""
    norm, vector = np.abs(matrix).sum(axis=1).max(), start
    best = (np.inf, value, start)
    for _ in range(12):
        try:
            vector = np.linalg.solve(matrix - value * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:  # the value is exact
            vector = np.linalg.solve(matrix - (value + _EPS * norm) * np.eye(len(matrix)), vector)
        vector -= found.T @ (found @ vector)
        vector /= np.linalg.norm(vector)
        value = float(vector @ matrix @ vector)
        left = float(np.linalg.norm(matrix @ vector - value * vector))
        if left >= best[0] / 2:
            break
        best = (left, value, vector)
    return best[1], best[2]


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k largest positive eigenvalues, falling, and their unit vectors as
    rows; fewer where the matrix has no more.  Each vector's largest entry is
    positive.  Equal eigenvalues get vectors at right angles."""
    n = len(matrix)
    norm = float(np.abs(matrix).sum(axis=1).max(initial=0.0))
    slack = 16 * n * _EPS * norm
    values, vectors = np.zeros(0), np.zeros((0, n))
    random = np.random.default_rng(7)
    above = {norm + slack: 0}  # what the counts so far have told

    def count(shift: float) -> int:
        if shift not in above:
            above[shift] = count_above(matrix, shift)
        return above[shift]

    for number in range(1, min(k, n) + 1):
        if count(slack) < number:
            break
        while True:
            low, high = max(s for s, c in above.items() if c >= number), min(s for s, c in above.items() if c < number)
            # alone in the interval, or no longer to be told from its neighbours
            close = high - low <= slack
            if close or above[low] - above[high] == 1:
                value, vector = _polished(matrix, (low + high) / 2, vectors, random.normal(size=n))
                if close or low < value < high and count(value - slack) >= number > count(value + slack):
                    break
            count((low + high) / 2)
        values, vectors = np.append(values, value), np.vstack([vectors, vector * np.sign(vector[np.abs(vector).argmax()])])
    return values, vectors
