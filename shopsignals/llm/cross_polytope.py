"""Multiprobe cross-polytope LSH for angular distance (Andoni et al., 2015)."""

import numpy as np

_ROTATION_ROUNDS = 3


def hadamard_transform(matrix: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to columns of power-of-two length."""
    n_rows, n_cols = matrix.shape
    for level in range(n_rows.bit_length() - 1):
        halves = matrix.reshape(1 << level, 2, -1)
        matrix = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
        )
    return matrix.reshape(n_rows, n_cols) / n_rows**0.5


class CrossPolytopeHash:
    """``tables`` independent hash tables, each partitioning the sphere into ``buckets`` cells.

    Each hash function applies a pseudo-random rotation and picks the nearest signed axis. A table
    concatenates enough hashes to reach ``min_buckets``; the last may use fewer axes. Cell ids are
    unique across tables.
    """

    def __init__(self, dimensions: int, tables: int, min_buckets: int, seed: int):
        self.width = 1 << (dimensions - 1).bit_length()
        self.buckets = max(2 * self.width, 1 << max(min_buckets - 1, 0).bit_length())
        self.tables, self._choices = tables, []
        remaining = self.buckets
        while remaining > 1:
            self._choices.append(min(remaining, 2 * self.width))
            remaining //= self._choices[-1]
        shape = (tables, len(self._choices), _ROTATION_ROUNDS, self.width, 1)
        self._signs = np.random.default_rng(seed).choice(np.float32([-1, 1]), shape)

    def cells(self, vectors: np.ndarray, n_probes: int = 1) -> np.ndarray:
        """Return the ``n_probes`` nearest cells per non-zero vector and table, own cell first."""
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        unit_vectors = (
            scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
        ).T.astype(np.float32, "C")
        table_buckets = [
            self._nearest_buckets(unit_vectors, signs, n_probes)
            for signs in self._signs
        ]
        return (
            np.stack(table_buckets, axis=1)
            + self.buckets * np.arange(self.tables)[:, None]
        )

    def _nearest_buckets(
        self, unit_vectors: np.ndarray, signs: np.ndarray, n_probes: int
    ) -> np.ndarray:
        """Return the top ``n_probes`` buckets by summed projection onto their axes, descending."""
        n_vectors = unit_vectors.shape[1]
        buckets = np.zeros((n_vectors, 1), np.int64)
        scores = np.zeros((n_vectors, 1), np.float32)
        for n_vertices, rotation in zip(self._choices, signs):
            rotated = unit_vectors
            for diagonal in rotation:
                rotated = hadamard_transform(rotated * diagonal)
            rotated = rotated[: n_vertices // 2].T
            axes, projections = _top_k(np.hstack([rotated, -rotated]), n_probes)
            candidate_scores = scores[:, :, None] + projections[:, None, :]
            candidate_buckets = buckets[:, :, None] * n_vertices + axes[:, None, :]
            top_indices, scores = _top_k(
                candidate_scores.reshape(n_vectors, -1), n_probes
            )
            buckets = np.take_along_axis(
                candidate_buckets.reshape(n_vectors, -1), top_indices, axis=1
            )
        return buckets


def _top_k(values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    if k == 1:
        indices = values.argmax(axis=1, keepdims=True)
    else:
        indices = np.argsort(-values, axis=1, kind="stable")[:, :k]
    return indices, np.take_along_axis(values, indices, axis=1)
