"""Locality-sensitive hashing (LSH) with the E8 lattice, the densest sphere packing in eight dimensions."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import product

import numpy as np

from meterhouse.llm.batches import mix64

_QUANTIZATION_STEP = 2.0**-18


def _build_roots() -> np.ndarray:
    integer_points = np.array(list(product((-1.0, 0.0, 1.0), repeat=8)))
    half_integer_points = np.array(list(product((-0.5, 0.5), repeat=8)))
    points = np.concatenate([integer_points, half_integer_points])
    roots = points[((points**2).sum(axis=1) == 2) & (points.sum(axis=1) % 2 == 0)]
    positive_roots = roots[roots @ 2.0 ** np.arange(8) > 0]
    return np.concatenate([positive_roots, -positive_roots])


# The 240 offsets from a lattice point to its adjacent cells: 120 positive roots, followed by their negations.
ROOTS = _build_roots()
_FORWARD = ROOTS[: len(ROOTS) // 2]


def nearest_e8_points(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 lattice point for each row of eight coordinates (Conway and Sloane, 1982).

    E8 is the union of D8 (integer points with an even sum) and D8 shifted by 0.5 in every coordinate.
    """
    d8 = _nearest_d8_points(points)
    shifted_d8 = _nearest_d8_points(points - 0.5) + 0.5
    d8_is_nearer = ((points - d8) ** 2).sum(axis=1) <= ((points - shifted_d8) ** 2).sum(
        axis=1
    )
    return np.where(d8_is_nearer[:, None], d8, shifted_d8)


def _nearest_d8_points(points: np.ndarray) -> np.ndarray:
    nearest = np.rint(points)
    odd_rows = np.flatnonzero(nearest.sum(axis=1) % 2)
    max_error_cols = np.abs(points[odd_rows] - nearest[odd_rows]).argmax(axis=1)
    nearest[odd_rows, max_error_cols] += np.where(
        points[odd_rows, max_error_cols] > nearest[odd_rows, max_error_cols], 1, -1
    )
    return nearest


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe LSH over the E8 lattice.

    Each of the ``tables`` hash tables randomly projects a vector to ``blocks`` blocks of eight coordinates
    and decodes each block to its nearest lattice point. These points identify the vector's home cell; the
    ``probes`` nearest neighbouring cells are also probed. Projections are scaled so that two vectors at the
    similarity threshold are ``spread`` apart per coordinate. More blocks reduce collisions, which is
    necessary for billions of vectors, while more tables and probes recover the lost recall.
    """

    tables: int = 16
    blocks: int = 4
    probes: int = 5
    spread: float = 0.11
    seed: int = 0

    def __post_init__(self) -> None:
        if min(
            self.tables, self.blocks
        ) < 1 or not 0 <= self.probes <= self.blocks * len(_FORWARD):
            raise ValueError(
                f"a lattice hash needs a table and a block, and at most {len(_FORWARD)} probes per block"
            )

    def cells(
        self, unit_vectors: np.ndarray, table_index: int, threshold: float
    ) -> np.ndarray:
        """Return each unit vector's cell keys in one hash table: the home cell first, then the probed cells."""
        input_dim = unit_vectors.shape[1]
        projected_dim = 8 * self.blocks
        rng = np.random.default_rng([self.seed, input_dim, table_index])
        max_distance = math.sqrt(max(2 - 2 * threshold, 1e-4))
        projection = np.linalg.qr(
            rng.normal(
                size=(max(input_dim, projected_dim), min(input_dim, projected_dim))
            )
        ).Q
        projection = (
            (projection if input_dim >= projected_dim else projection.T)
            * math.sqrt(max(input_dim, projected_dim))
            * self.spread
            / max_distance
        )
        # Quantization makes all sums exact, so cell assignment is deterministic across tasks and machines.
        points = (
            _quantize(unit_vectors) @ _quantize(projection)
            + _quantize(rng.uniform(0, 2, projected_dim))
        ).reshape(-1, 8)
        home_points = nearest_e8_points(points)
        root_indices, signs = _top_k_by_magnitude(
            ((points - home_points) @ _FORWARD.T).reshape(len(unit_vectors), -1),
            self.probes,
        )

        # Keys are linear in the coordinates before bit mixing, so each neighbour's key takes only one addition.
        coefficients = rng.integers(-(1 << 63), 1 << 63, (self.blocks, 8))
        home_keys = (2 * home_points).astype(np.int64).reshape(
            len(unit_vectors), -1
        ) @ coefficients.reshape(-1, 1) + coefficients.sum()
        key_offsets = (
            signs
            * (coefficients @ (2 * _FORWARD.T).astype(np.int64)).ravel()[root_indices]
        )
        return mix64(
            np.hstack([home_keys, home_keys + key_offsets]).view(np.uint64)
        ).view(np.int64)


def _top_k_by_magnitude(values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the column indices and signs of each row's top ``k`` values by magnitude. Ties go to the first column."""
    rows = np.arange(len(values))
    magnitudes = np.abs(values)
    columns = np.empty((len(values), k), np.intp)
    for rank in range(k):
        columns[:, rank] = magnitudes.argmax(axis=1)
        magnitudes[rows, columns[:, rank]] = -1
    return columns, np.where(np.take_along_axis(values, columns, 1) < 0, -1, 1)


def _quantize(values: np.ndarray) -> np.ndarray:
    return np.rint(values / _QUANTIZATION_STEP) * _QUANTIZATION_STEP
