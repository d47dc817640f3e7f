"""Balanced centroids and an in-memory graph for approximate nearest-centroid search within tasks."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from meterhouse.llm.vectors import top_k_indices, normalise_rows

_NEAR_EDGES = 24
_RANDOM_EDGES = 4
_EXPANSION_BATCH_SIZE = 16
_MAX_CHUNK_SCORES = 1 << 22


def fit_balanced_centroids(unit_vectors: np.ndarray, k: int) -> np.ndarray:
    """Return the normalised centroids of ``k`` equal-sized clusters, found by recursive bisection."""
    if k == 1:
        return normalise_rows(unit_vectors.sum(axis=0, keepdims=True))
    split_index = len(unit_vectors) * (k // 2) // k
    axis = unit_vectors[0] - unit_vectors[-1]
    for _ in range(4):
        low, high = np.split(
            unit_vectors[np.argpartition(unit_vectors @ axis, split_index)],
            [split_index],
        )
        axis = high.mean(axis=0) - low.mean(axis=0)
    return np.concatenate(
        [fit_balanced_centroids(low, k // 2), fit_balanced_centroids(high, k - k // 2)]
    )


def nearest_centroids(
    unit_vectors: np.ndarray, centroids: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each unit vector's ``k`` nearest centroids, nearest first, by brute-force search."""
    chunk_size = max(_MAX_CHUNK_SCORES // len(centroids), 1)
    chunks = (
        unit_vectors[start : start + chunk_size]
        for start in range(0, len(unit_vectors), chunk_size)
    )
    return np.concatenate([top_k_indices(chunk @ centroids.T, k) for chunk in chunks])


@dataclass(frozen=True)
class CentroidGraph:
    """Graph linking each centroid to its nearest neighbours, a few random ones and, for connectivity, the next by index."""

    centroids: np.ndarray
    edges: np.ndarray

    @classmethod
    def over(cls, centroids: np.ndarray) -> CentroidGraph:
        num_centroids = len(centroids)
        random_edges = np.random.default_rng(0).integers(
            num_centroids, size=(num_centroids, _RANDOM_EDGES)
        )
        ring_edges = (np.arange(num_centroids)[:, None] + 1) % num_centroids
        edges = np.hstack(
            [
                nearest_centroids(centroids, centroids, _NEAR_EDGES + 1),
                random_edges,
                ring_edges,
            ]
        )
        return cls(centroids, edges.astype(np.int32))

    def distances(
        self, unit_vectors: np.ndarray, centroid_indices: np.ndarray
    ) -> np.ndarray:
        """Return the Euclidean distances from each unit vector to the centroids in its row of ``centroid_indices``."""
        return np.sqrt(
            np.maximum(
                2
                - 2
                * (self.centroids[centroid_indices] @ unit_vectors[:, :, None])[
                    :, :, 0
                ],
                0,
            )
        )

    def search(self, unit_vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each unit vector's ``k`` approximate nearest centroids, nearest first, and their distances.

        Runs a vectorised beam search: each query follows the edges of its nearest
        unexpanded centroids until its whole beam is expanded.
        """
        num_centroids = len(self.centroids)
        rows = np.arange(len(unit_vectors))[:, None]
        seen, expanded = np.zeros((2, len(unit_vectors), num_centroids), bool)
        beam = np.zeros((len(unit_vectors), min(k, num_centroids)), np.int32)
        distances = np.full(beam.shape, np.inf, np.float32)
        candidates = np.tile(
            np.arange(0, num_centroids, math.isqrt(num_centroids), np.int32),
            (len(unit_vectors), 1),
        )
        while True:
            is_new = ~seen[rows, candidates] & (
                np.diff(candidates, axis=1, prepend=-1) > 0
            )
            seen[rows, candidates] = True
            distances = np.hstack(
                [
                    distances,
                    np.where(is_new, self.distances(unit_vectors, candidates), np.inf),
                ]
            )
            top_indices = top_k_indices(-distances, beam.shape[1])
            beam = np.hstack([beam, candidates])[rows, top_indices]
            distances = distances[rows, top_indices]

            is_pending = ~expanded[rows, beam] & np.isfinite(distances)
            if not is_pending.any():
                return beam, distances
            beam_indices = np.argsort(~is_pending, axis=1, kind="stable")[
                :, :_EXPANSION_BATCH_SIZE
            ]
            row, column = np.nonzero(is_pending[rows, beam_indices])
            expanded[row, beam[row, beam_indices[row, column]]] = True
            candidates = np.sort(
                self.edges[beam[rows, beam_indices]].reshape(len(unit_vectors), -1),
                axis=1,
            )
