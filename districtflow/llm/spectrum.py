"""The eigenvalues and eigenvectors of a scatter matrix, kept up to date while rows arrive.

A spectrum describes the rows seen so far: how many, their mean, and the eigendecomposition of the sum of the
outer products of their centred values. Rows, and whole other spectra, are added as rank-one terms: each one
moves the eigenvalues to the roots of a secular equation, and terms that a direction hardly has are left out of
it (deflation).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

EPS = np.finfo(float).eps
#: Halvings of the interval that holds a root, which leave nothing of a double's 53 bits open.
HALVINGS = 60


@dataclass
class Spectrum:
    """``values`` ascending, ``vectors`` in columns."""

    count: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, dims: int) -> Spectrum:
        return cls(0, np.zeros(dims), np.zeros(dims), np.eye(dims))

    def add_rank_one(self, term: np.ndarray) -> None:
        """Add the outer product of ``term`` with itself."""
        values, vectors, z = self.values, self.vectors, self.vectors.T @ term
        tiny = 8 * EPS * max(values[-1], z @ z)
        # Where eigenvalues are equal, any basis will do: turn it so that only the last vector meets the term.
        for i in np.flatnonzero(np.diff(values) <= tiny):
            length = np.hypot(z[i], z[i + 1])
            if z[i] != 0 and length > 0:
                c, s = z[i + 1] / length, z[i] / length
                vectors[:, [i, i + 1]] = vectors[:, [i, i + 1]] @ np.array([[c, s], [-s, c]])
                z[i], z[i + 1] = 0, length
        live = np.flatnonzero(np.abs(z) * np.sqrt(z @ z) > tiny)
        if len(live):
            values[live], turned = _secular(values[live], z[live])
            vectors[:, live] = vectors[:, live] @ turned
            order = np.argsort(values, kind="stable")
            self.values, self.vectors = values[order], vectors[:, order]

    def _move_mean(self, count: int, mean: np.ndarray) -> None:
        """Count rows with the given mean in; the distance of both means is a rank-one term of its own."""
        total = self.count + count
        if self.count:
            self.add_rank_one((mean - self.mean) * np.sqrt(self.count * count / total))
        self.mean = self.mean + (mean - self.mean) * (count / total)
        self.count = total

    def add_rows(self, rows: np.ndarray) -> None:
        """Add a block of rows; more rows than dimensions are first turned into as many with the same scatter."""
        if len(rows):
            mean = rows.mean(axis=0)
            centred = rows - mean
            for term in np.linalg.qr(centred, mode="r") if len(rows) > rows.shape[1] else centred:
                self.add_rank_one(term)
            self._move_mean(len(rows), mean)

    def add_spectrum(self, other: Spectrum) -> None:
        if other.count:
            for value, vector in zip(other.values, other.vectors.T):
                if value > 0:
                    self.add_rank_one(np.sqrt(value) * vector)
            self._move_mean(other.count, other.mean)


def _secular(poles: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors of diag(poles) + z z^T; poles ascend strictly and no z is zero.

    Each root lies between two poles. It is sought as a distance from the nearer one, as only that keeps the
    digits which the eigenvectors depend on.
    """
    squares = z * z
    gaps = np.append(np.diff(poles), squares.sum())
    offsets = poles - poles[:, None]
    beyond = 1 + (squares / (offsets - gaps[:, None] / 2)).sum(axis=1) < 0  # the root is nearer to the next pole
    beyond[-1] = False
    origin = np.arange(len(poles)) + beyond
    offsets = poles - poles[origin][:, None]
    near = np.zeros(len(poles))
    far = np.where(beyond, -gaps / 2, gaps / 2)
    far[-1] = gaps[-1]
    for _ in range(HALVINGS):
        middle = (near + far) / 2
        value = 1 + (squares / (offsets - middle[:, None])).sum(axis=1)
        outside = (value < 0) != beyond  # the root lies farther from the origin
        near, far = np.where(outside, middle, near), np.where(outside, far, middle)
    distance = offsets - far[:, None]  # of every pole from every root
    # The term for which these roots are exact; it makes the eigenvectors orthogonal.
    spread = poles - poles[:, None]
    np.fill_diagonal(spread, 1)
    ratio = distance / np.where(np.eye(len(poles), dtype=bool), -1, spread)
    exact = np.sqrt(np.abs(np.prod(ratio, axis=0))) * np.sign(z)
    vectors = (exact / distance).T
    return poles[origin] + far, vectors / np.linalg.norm(vectors, axis=0)
