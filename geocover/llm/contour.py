"""Leading eigenvectors of a symmetric matrix by contour integration (the FEAST method).

For an interval of eigenvalues, the integral of the resolvent along a circle round it projects any vectors onto
the eigenvectors inside.  A few complex linear systems approximate that integral; Rayleigh-Ritz extracts
eigenpairs from the projected vectors, which are projected again until they fit.  The signs of the pivots of a
shifted matrix (its inertia) tell how many eigenvalues lie above the shift: that places the intervals between
eigenvalues, and verifies afterwards that none was missed.
"""

from __future__ import annotations

import numpy as np

NODES = 8
ROUNDS = 30
CLOSE = 1e-6  # eigenvalues nearer than this part of the largest one share an interval
NOISE = 1e-8  # eigenvalues below this part of the largest one count as zero


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and squared off-diagonal of a tridiagonal matrix with the same eigenvalues, by reflections."""
    m = np.array(matrix, float)
    for k in range(len(m) - 2):
        v = m[k + 1:, k].copy()
        length = np.linalg.norm(v)
        if length:
            m[k + 1, k] = -np.copysign(length, v[0])
            v[0] -= m[k + 1, k]
            v /= np.linalg.norm(v)
            rest = m[k + 1:, k + 1:]
            w = rest @ v
            w -= v * (v @ w)
            rest -= 2 * (np.outer(v, w) + np.outer(w, v))
    return np.diag(m).copy(), np.diag(m, -1) ** 2


class Inertia:
    """How many eigenvalues of a symmetric matrix lie above a shift."""

    def __init__(self, matrix: np.ndarray):
        diagonal, off = tridiagonal(matrix)
        self.rows = list(zip(diagonal.tolist(), [0.0, *off.tolist()]))
        self.tiny = max(float(np.abs(matrix).max()), 1e-300) * 1e-18

    def above(self, shift: float) -> int:
        count, pivot = 0, 1.0
        for a, b in self.rows:
            pivot = a - shift - b / pivot or self.tiny
            count += pivot > 0
        return count

    def locate(self, k: int, low: float, high: float, width: float) -> float:
        """The ``k``-th largest eigenvalue, to about ``width``."""
        while high - low > width:
            middle = (low + high) / 2
            low, high = (middle, high) if self.above(middle) >= k else (low, middle)
        return (low + high) / 2


def project(matrix: np.ndarray, vectors: np.ndarray, low: float, high: float) -> np.ndarray:
    """``vectors`` projected onto the eigenvectors whose eigenvalues lie between ``low`` and ``high``."""
    node, weight = np.polynomial.legendre.leggauss(NODES)
    out, radius = np.zeros_like(vectors), (high - low) / 2
    for turn, w in zip(np.exp(0.5j * np.pi * (node + 1)), weight):
        shifted = ((low + high) / 2 + radius * turn) * np.eye(len(matrix)) - matrix
        out += w / 2 * (radius * turn * np.linalg.solve(shifted, vectors)).real
    return out


def ritz(matrix: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, largest first, and eigenvectors of the matrix within the space of ``vectors``."""
    basis = np.linalg.qr(vectors)[0]
    values, inner = np.linalg.eigh(basis.T @ matrix @ basis)
    return values[::-1], basis @ inner[:, ::-1]


def inside(matrix: np.ndarray, low: float, high: float, count: int) -> np.ndarray:
    """The ``count`` eigenvectors whose eigenvalues lie between ``low`` and ``high``."""
    vectors = np.random.default_rng(0).standard_normal((len(matrix), min(len(matrix), 2 * count + 2)))
    fit, scale = np.inf, np.abs(matrix).max() * len(matrix)
    for _ in range(ROUNDS):
        values, vectors = ritz(matrix, project(matrix, vectors, low, high))
        found = (values > low) & (values < high)
        # A vector that the projection all but removed can have a Ritz value in the interval by chance.
        off = np.linalg.norm(matrix @ vectors - vectors * values, axis=0)
        best = np.flatnonzero(found)[np.argsort(off[found], kind="stable")][:count]
        last, fit = fit, off[best].max(initial=0) if len(best) == count else np.inf
        if fit <= 1e-15 * scale or (fit < 1e-11 * scale and fit > last / 2):
            return vectors[:, np.sort(best)]
    raise ArithmeticError(f"{count} eigenvalues between {low} and {high}, but their vectors did not converge")


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest positive eigenvalues, falling, and their unit eigenvectors as columns.

    Eigenvalues below ``NOISE`` times the largest one are left out.  A vector's largest entry is positive.
    """
    size, top = len(matrix), float(np.abs(matrix).sum(axis=1).max(initial=0))
    if not top:
        return np.zeros(0), np.zeros((size, 0))
    inertia = Inertia(matrix)
    places = [inertia.locate(1, 0.0, top * 1.001, top * NOISE / 100)]
    floor = places[0] * NOISE
    usable = inertia.above(floor)
    # Whole groups of close eigenvalues are looked for, so the last wanted one may bring others with it.
    while len(places) < usable and (len(places) <= most or places[-2] - places[-1] < CLOSE * places[0]):
        places.append(inertia.locate(len(places) + 1, floor, places[-1] * (1 + CLOSE), floor / 100))
    edges = [(a + b) / 2 for a, b in zip(places, places[1:]) if a - b >= CLOSE * places[0]]
    if len(places) == usable:
        edges.append(max(floor, places[-1] / 2))
    vectors = []
    for above, below in zip([np.inf, *edges], edges):
        group = [p for p in places if below < p < above]
        room = min(group[-1] - below, above - group[0])
        low, high = group[-1] - room, group[0] + room
        vectors.append(inside(matrix, low, high, inertia.above(low) - inertia.above(high)))
    values, found = ritz(matrix, np.hstack(vectors))
    if len(values) != inertia.above(edges[-1]):
        raise ArithmeticError(f"{inertia.above(edges[-1])} eigenvalues above {edges[-1]}, but {len(values)} were found")
    sign = np.sign(found[np.abs(found).argmax(axis=0), np.arange(found.shape[1])])
    return values[:most], (found * sign)[:, :most]
