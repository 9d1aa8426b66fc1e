"""Locality-sensitive hashing with the E8 lattice.

Each hash table randomly projects a unit vector into several eight-dimensional blocks and quantizes each block to
its nearest lattice point. Together, these points identify the vector's cell. E8 has the most spherical Voronoi
cells known in eight dimensions, so it separates near and far vectors better than a grid (Jégou, Amsaleg, Schmid
and Gros, "Query-Adaptative Locality Sensitive Hashing", 2008). A near neighbor outside the cell is most likely just
across one of the closest boundaries, so those adjacent cells are also probed.
"""

import itertools
from dataclasses import dataclass

import numpy as np

from stockstrata.llm.arrays import mix64


def e8_roots() -> np.ndarray:
    """Return the 240 shortest vectors of E8, which are the offsets from a lattice point to its adjacent cells."""
    integer_roots = [
        root
        for root in itertools.product((-1, 0, 1), repeat=8)
        if sum(map(abs, root)) == 2
    ]
    half_integer_roots = [
        root for root in itertools.product((-0.5, 0.5), repeat=8) if sum(root) % 2 == 0
    ]
    return np.array(integer_roots + half_integer_roots)


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 point to each row. Its coordinates are all integers or all half-integers, with even sum."""
    integer_points = _nearest_with_even_sum(points)
    half_integer_points = _nearest_with_even_sum(points - 0.5) + 0.5
    is_integer_nearest = ((points - integer_points) ** 2).sum(axis=1) <= (
        (points - half_integer_points) ** 2
    ).sum(axis=1)
    return np.where(is_integer_nearest[:, None], integer_points, half_integer_points)


def _nearest_with_even_sum(points: np.ndarray) -> np.ndarray:
    rounded = np.rint(points)
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    error = points[odd_rows] - rounded[odd_rows]
    max_error_idx = np.abs(error).argmax(axis=1)
    rounded[odd_rows, max_error_idx] += np.where(
        error[np.arange(len(odd_rows)), max_error_idx] < 0, -1, 1
    )
    return rounded


def random_directions(
    rng: np.random.Generator, dimensions: int, count: int
) -> np.ndarray:
    """Return ``count`` random unit columns, orthogonal within each group of ``dimensions`` to minimize distortion."""
    sizes = np.diff([*range(0, count, dimensions), count])
    return np.hstack(
        [np.linalg.qr(rng.standard_normal((dimensions, size))).Q for size in sizes]
    )


@dataclass(frozen=True)
class LatticeIndex:
    """Multi-probe LSH parameters. More ``blocks`` improve precision; more ``tables`` and ``probes`` improve recall.

    ``spread`` is the typical projected distance, within a block, between two vectors at the target distance. For
    scale, adjacent lattice points are 1.41 apart.
    """

    tables: int = 24
    blocks: int = 3
    probes: int = 5
    spread: float = 0.55
    seed: int = 0

    def cells(
        self, unit_vectors: np.ndarray, distance: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each unit vector's cell key in every table, and the keys of the adjacent cells to probe."""
        n_vectors, dimensions = unit_vectors.shape
        rng = np.random.default_rng([self.seed, dimensions])
        roots = e8_roots()
        scale = self.spread / distance * np.sqrt(dimensions / 8)
        cell_keys, probe_keys = [], []
        for _ in range(self.tables):
            directions = random_directions(rng, dimensions, 8 * self.blocks)
            shift = rng.random(8 * self.blocks)
            projected = (unit_vectors @ directions * scale + 2 * shift).reshape(-1, 8)
            points = nearest_e8(projected)
            # Keys are linear in the doubled coordinates, so each adjacent cell's key differs by a constant offset.
            coefficients = rng.integers(2**63, size=(self.blocks, 8))
            cell_key = (2 * points).astype(np.int64).reshape(
                n_vectors, -1
            ) @ coefficients.ravel() + rng.integers(2**63)
            key_offsets = (coefficients @ (2 * roots).astype(np.int64).T).ravel()
            probe_scores = (
                (projected - points).astype(np.float32) @ roots.T.astype(np.float32)
            ).reshape(n_vectors, -1)
            cell_keys.append(cell_key)
            for _ in range(self.probes):
                nearest_boundary = probe_scores.argmax(axis=1)
                probe_scores[np.arange(n_vectors), nearest_boundary] = -np.inf
                probe_keys.append(cell_key + key_offsets[nearest_boundary])
        keys = mix64(np.column_stack(cell_keys + probe_keys).view(np.uint64))
        return keys[:, : self.tables], keys[:, self.tables :]
