"""Leading eigenvectors of a symmetric matrix by contour integration, with a count that proves none is missing."""

from __future__ import annotations

import numpy as np

#: Points on the upper half of the contour where shifted systems are solved.
NODES = 12
#: An eigenvalue below this share of the largest counts as zero.
ZERO = 1e-12


def count_above(matrix: np.ndarray, bound: float) -> int:
    """How many eigenvalues exceed ``bound``, by Sylvester's law: as many as pivots of the shifted matrix are positive."""
    scale = np.abs(matrix).max() or 1.0
    while True:
        left, count = matrix - bound * np.eye(len(matrix)), 0
        while len(left):
            at = int(np.abs(np.diag(left)).argmax())
            pivot = left[at, at]
            if abs(pivot) < 1e-13 * scale:
                break
            count += pivot > 0
            column = np.delete(left[:, at], at)
            left = np.delete(np.delete(left, at, 0), at, 1) - np.outer(column, column / pivot)
        if not len(left):
            return int(count)
        bound += 1e-12 * scale  # the shift meets an eigenvalue, here or in a smaller block: step past it


def _lower_end(matrix: np.ndarray, top: float, wanted: int) -> tuple[float, int]:
    """A bound above which at least ``wanted`` eigenvalues lie, in the widest gap found just below them, and their count."""

    def edge(rank: int) -> tuple[float, float]:
        """Two close bounds on the eigenvalue of this rank."""
        low, high = 0.0, top
        while high - low > 1e-3 * high and high > ZERO * top:
            middle = (low + high) / 2
            low, high = (middle, high) if count_above(matrix, middle) >= rank else (low, middle)
        return low, high

    last = edge(wanted)
    best = (-1.0, 0.0, wanted)
    for rank in range(wanted, min(len(matrix), wanted + 8)):
        below = edge(rank + 1)
        gap = (last[0] - below[1]) / top
        if gap > best[0]:
            best = (gap, (last[0] + below[1]) / 2, rank)
        last = below
    bound = best[1] if best[0] > 0 else last[0]
    return bound, count_above(matrix, bound)


def leading_eigenpairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` greatest positive eigenvalues of a covariance matrix, falling, and their unit eigenvectors as columns.

    There are fewer if the matrix has fewer that aren't zero. The resolvent, integrated along a circle around the wanted
    eigenvalues, projects random vectors onto their eigenvectors; the matrix is then solved within that small space
    (Rayleigh-Ritz), again and again until nothing is left over. The number found must equal the number that
    :func:`count_above` proves; otherwise the search starts anew with more vectors.
    """
    size = len(matrix)
    top = float(np.abs(matrix).sum(axis=1).max(initial=0.0)) * (1 + 1e-9)  # no eigenvalue lies beyond
    rank = count_above(matrix, ZERO * top) if top > 0 else 0
    wanted = min(wanted, rank)
    if not wanted:
        return np.zeros(0), np.zeros((size, 0))
    low, inside = (ZERO * top, rank) if wanted == size else _lower_end(matrix, top, wanted)
    centre, radius = (top + low) / 2, (top - low) / 2
    angles, weights = np.polynomial.legendre.leggauss(NODES)
    turns = np.exp(0.5j * np.pi * (angles + 1))
    extra = max(8, inside // 2)
    while True:
        basis = np.random.default_rng(size).standard_normal((size, min(size, inside + extra)))
        left_over = np.inf
        for _ in range(60):
            projected = np.zeros_like(basis)
            for turn, weight in zip(turns, weights):
                solved = np.linalg.solve((centre + radius * turn) * np.eye(size) - matrix, basis.astype(complex))
                projected += weight / 2 * (radius * turn * solved).real
            basis = np.linalg.qr(projected)[0]
            values, inner = np.linalg.eigh(basis.T @ matrix @ basis)
            basis = basis @ inner
            chosen = values > low
            before, left_over = left_over, np.abs(matrix @ basis[:, chosen] - basis[:, chosen] * values[chosen]).max(initial=0)
            if left_over < 1e-13 * top and left_over >= before / 2:
                break
        if chosen.sum() == inside and left_over < 1e-10 * top:
            order = np.flatnonzero(chosen)[::-1][:wanted]
            return values[order], basis[:, order]
        if basis.shape[1] == size:
            raise ArithmeticError(f"found {chosen.sum()} eigenvalues of {inside}")
        extra *= 2
