"""Cross-polytope locality-sensitive hashing (LSH) for angular distance.

Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, "Practical and Optimal LSH for Angular Distance"
(NeurIPS 2015). Three rounds of random sign flips and a fast Hadamard transform approximate a random rotation,
and a rotated unit vector hashes to the nearest signed axis. Each table's key concatenates several such
hashes; the last uses only as many axes as are needed to reach the requested number of buckets.
"""

from collections.abc import Iterator

import numpy as np

_ROUNDS = 3


def hadamard(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Hadamard transform to each column. The column length must be a power of two."""
    size, num_columns = columns.shape
    for level in range(size.bit_length() - 1):
        halves = columns.reshape(size >> (level + 1), 2, num_columns << level)
        columns = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
        )
    return columns.reshape(size, num_columns) / size**0.5


class CrossPolytopeHash:
    """`tables` independent hash functions with 2**`bits` buckets each. Bucket ids are unique across tables."""

    def __init__(self, dimension: int, tables: int, bits: int, seed: int = 0):
        self.tables, self.buckets = tables, 1 << bits
        self._size = 1 << (dimension - 1).bit_length()
        polytope_bits = self._size.bit_length()
        self._axes = [
            1 << (min(polytope_bits, bits - used_bits) - 1)
            for used_bits in range(0, bits, polytope_bits)
        ]
        shape = (tables, len(self._axes), _ROUNDS, self._size, 1)
        self._signs = np.random.default_rng(seed).choice(np.float32([-1, 1]), shape)

    def _unit_columns(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        columns = np.zeros((self._size, len(vectors)), np.float32)
        columns[: vectors.shape[1]] = (
            scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
        ).T
        return columns

    def _closeness(self, unit_vectors: np.ndarray, table: int) -> Iterator[np.ndarray]:
        """Yield the cosine similarities between rotated vectors and signed axes for each polytope in a table."""
        for round_signs, num_axes in zip(self._signs[table], self._axes):
            rotated = unit_vectors
            for signs in round_signs:
                rotated = hadamard(rotated * signs)
            yield np.concatenate([rotated[:num_axes], -rotated[:num_axes]]).T

    def probe(self, vectors: np.ndarray, probes: int = 1) -> np.ndarray:
        """Return the `probes` nearest buckets per non-zero vector and table, in order, its own bucket first."""
        unit_vectors = self._unit_columns(vectors)
        keys_by_table = []
        for table in range(self.tables):
            keys = np.full((len(vectors), 1), table)
            top_scores = np.zeros((len(vectors), 1), np.float32)
            for similarities in self._closeness(unit_vectors, table):
                num_vertices = similarities.shape[1]
                scores = (top_scores[:, :, None] + similarities[:, None, :]).reshape(
                    len(vectors), -1
                )
                top_idx = (
                    scores.argmax(axis=1)[:, None]
                    if probes == 1
                    else np.argsort(-scores, kind="stable")
                )
                top_idx = top_idx[:, :probes]
                keys = (
                    np.take_along_axis(keys, top_idx // num_vertices, axis=1)
                    * num_vertices
                    + top_idx % num_vertices
                )
                top_scores = np.take_along_axis(scores, top_idx, axis=1)
            keys_by_table.append(keys)
        return np.stack(keys_by_table, axis=1)
