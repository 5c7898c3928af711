"""Eigenvectors of a symmetric matrix by spectral divide and conquer.

The polar factor of the matrix minus a shift is +1 on the eigenvectors above the
shift and -1 on those below. It splits the space into two invariant subspaces,
which are split again until each holds one eigenvector. Polar factors come from
the dynamically weighted Halley iteration in its QR form, which needs no inverse
and settles in a few steps however close an eigenvalue lies to the shift.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps


def polar_factor(matrix: np.ndarray) -> np.ndarray | None:
    """Orthogonal polar factor of a symmetric matrix, or None if the matrix is singular in double precision."""
    n = len(matrix)
    x = matrix / np.linalg.norm(matrix)
    try:
        least = 1 / np.linalg.norm(np.linalg.inv(x))
    except np.linalg.LinAlgError:
        return None
    if not least > 4 * n * _EPS:
        return None
    for _ in range(60):
        square = least * least
        root = np.sqrt(1 + np.cbrt(4 * (1 - square) / square ** 2))
        a = root + np.sqrt(8 - 4 * (root ** 2 - 1) + 8 * (2 - square) / (square * root)) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(n)]))[0]
        following = b / c * x + (a - b / c) / np.sqrt(c) * q[:n] @ q[n:].T
        moved, x = np.linalg.norm(following - x), (following + following.T) / 2
        least = min(least * (a + b * square) / (1 + c * square), 1.0)
        if moved < np.cbrt(_EPS) and 1 - least < 10 * _EPS:
            return x
    return None


def _split(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Bases of the spaces above and below the mean eigenvalue; None if all eigenvalues are equal."""
    n, mean = len(matrix), np.trace(matrix) / len(matrix)
    spread = np.linalg.norm(matrix - mean * np.eye(n)) / np.sqrt(n)
    # The mean lies between the eigenvalues, and so do shifts near it. One of n + 1 shifts is not an eigenvalue.
    for step in range(n + 1):
        shift = mean + (-1) ** step * ((step + 1) // 2) * spread / (8 * n * n)
        sign = polar_factor(matrix - shift * np.eye(n))
        if sign is None:
            continue
        projector = (sign + np.eye(n)) / 2
        rank = round(np.trace(projector))
        if 0 < rank < n:
            start = np.random.default_rng(n).standard_normal((n, rank))
            basis = np.linalg.qr(projector @ np.linalg.qr(projector @ start)[0], mode="complete")[0]
            return basis[:, :rank], basis[:, rank:]
    return None


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in falling order and the unit eigenvectors as columns."""
    scale = np.linalg.norm(matrix)

    def solve(part: np.ndarray) -> np.ndarray:
        n = len(part)
        if n < 2 or np.linalg.norm(part - np.trace(part) / n * np.eye(n)) <= n * _EPS * scale:
            return np.eye(n)
        halves = _split(part)
        if halves is None:
            return np.eye(n)
        return np.hstack([basis @ solve((inner + inner.T) / 2)
                          for basis in halves for inner in [basis.T @ part @ basis]])

    vectors = solve((matrix + matrix.T) / 2)
    values = np.einsum("ij,ij->j", vectors, matrix @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]
