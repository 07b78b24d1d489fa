"""Eigenvectors of symmetric matrices, found in single precision and refined by matrix multiplication."""

from __future__ import annotations

import numpy as np

#: Refinement steps at most; the error is squared in each, so few are needed.
STEPS = 12


def _clusters(values: np.ndarray, width: float) -> list[np.ndarray]:
    """Runs of eigenvalues, given in falling order, whose neighbours are within ``width`` of each other."""
    runs = np.split(np.arange(len(values)), np.flatnonzero(values[:-1] - values[1:] > width) + 1)
    return [run for run in runs if len(run) > 1]


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(eigenvalues in falling order, unit eigenvectors as columns) of a symmetric matrix.

    The method of Ogita and Aishima: the vectors come from a solver in single
    precision. Each step then measures in extended precision how far they are
    from orthogonal and from diagonalising the matrix, and corrects both at
    once. Where eigenvalues lie too close together for that, the small
    matrix of their vectors, taken relative to their mean, is solved by
    itself. The largest component of each vector is positive.
    """
    exact = np.asarray(matrix, np.longdouble)
    scale = np.abs(exact).max(initial=0)
    if not scale:
        return np.zeros(len(exact)), np.eye(len(exact))
    exact = exact / scale
    _, start = np.linalg.eigh(exact.astype(np.float32))
    vectors = start[:, ::-1].astype(np.longdouble)
    one = np.eye(len(exact), dtype=np.longdouble)
    for _ in range(STEPS):
        skew, inner = one - vectors.T @ vectors, vectors.T @ exact @ vectors
        values = np.diag(inner) / (1 - np.diag(skew))
        order = np.argsort(-values, kind="stable")
        vectors, values, skew, inner = vectors[:, order], values[order], skew[order][:, order], inner[order][:, order]
        close = 2 * (np.linalg.norm((inner - np.diag(values)).astype(float), 2)
                     + np.linalg.norm(exact.astype(float), 2) * np.linalg.norm(skew.astype(float), 2))
        gap = values - values[:, None]
        near = np.abs(gap) <= close
        change = np.where(near, skew / 2, (inner + values * skew) / np.where(near, 1, gap))
        vectors = vectors + vectors @ change
        for run in _clusters(values, close):
            part = vectors[:, run]
            centre = values[run].mean()
            rest = part.T @ (exact @ part - centre * part)
            if width := np.abs(rest).max():
                vectors[:, run] = part @ np.linalg.eigh((rest / width).astype(float))[1][:, ::-1].astype(np.longdouble)
        if close < 1e-17 * len(exact) or np.abs(change).max() < 1e-18:
            break
    for _ in range(2):  # divisions by small gaps may have left them slightly askew
        vectors = vectors + vectors @ (one - vectors.T @ vectors) / 2
    values = (vectors * (exact @ vectors)).sum(0)
    order = np.argsort(-values, kind="stable")
    vectors = vectors[:, order]
    vectors = vectors * np.where(vectors[np.abs(vectors).argmax(0), np.arange(len(exact))] < 0, -1, 1)
    return (values[order] * scale).astype(float), vectors.astype(float)
