"""P-stable LSH (Datar et al., 2004) with query-directed multi-probe search (Lv et al., VLDB 2007).

Each hash function projects a point onto a Gaussian direction and quantizes the result into a slot. A bucket combines
one slot from each of a table's hash functions. A neighbour outside the query's bucket is most likely just across the
slot boundaries nearest to the query, so buckets are probed in order of squared distance to those boundaries.

Maximum inner product search reduces to nearest neighbour search by mapping the points onto a sphere with one extra
dimension (Bachrach et al., RecSys 2014).
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np

from rentalmart.llm.vectors import normalize_rows

# Slot width for points scaled into the unit ball, and the approximate collision probability of two unrelated points.
_SLOT_WIDTH = 3.0
SLOT_COLLISION_PROBABILITY = 0.63


@dataclass(frozen=True)
class HashTables:
    """LSH hash functions for all tables and the probe count per query, for points with norm at most `radius`."""

    inner_product: bool
    radius: float
    directions: np.ndarray
    shifts: np.ndarray
    weights: np.ndarray
    perturbations: np.ndarray
    probes: int

    @classmethod
    def draw(
        cls,
        inner_product: bool,
        radius: float,
        dimensions: int,
        tables: int,
        hashes: int,
        probes: int,
        seed: int,
    ) -> HashTables:
        """Generate random hash tables. With zero hashes, each table has a single bucket and search is exhaustive."""
        rng = np.random.default_rng(seed)
        perturbations = generate_perturbations(hashes, 2 * probes)
        return cls(
            inner_product,
            radius,
            directions=rng.standard_normal((dimensions + 1, tables, hashes))
            / _SLOT_WIDTH,
            shifts=rng.random((tables, hashes)),
            # A bucket ID is a weighted sum of its slots, small enough to be represented exactly as a double.
            weights=rng.integers(1 << 40, size=(tables, hashes)).astype(float),
            perturbations=perturbations,
            probes=min(probes, len(perturbations)),
        )

    @property
    def dimensions(self) -> int:
        """The dimensionality of the input vectors."""
        return len(self.directions) - 1

    @property
    def tables(self) -> int:
        """The number of tables. A bucket ID modulo this value gives its table index."""
        return len(self.shifts)

    def buckets(self, points: np.ndarray) -> np.ndarray:
        """Return the bucket ID of each point in each table."""
        scaled = points / self.radius
        extra_coordinate = (
            np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0)) * self.inner_product
        )
        slots = np.floor(self._project(np.column_stack([scaled, extra_coordinate])))
        return self._numbered((slots * self.weights).sum(axis=2, keepdims=True))[
            :, :, 0
        ]

    def visits(self, queries: np.ndarray) -> np.ndarray:
        """Return the bucket IDs to probe per query and table, starting with the most likely to contain a neighbour."""
        scaled = (
            normalize_rows(queries) if self.inner_product else queries / self.radius
        )
        slots, fractions = np.divmod(
            self._project(np.column_stack([scaled, np.zeros(len(scaled))])), 1
        )
        boundary_distances = np.concatenate([fractions, 1 - fractions], axis=2)
        order = np.argsort(boundary_distances, axis=2)
        steps = np.take_along_axis(
            np.concatenate([-self.weights, self.weights], axis=1)[None], order, axis=2
        )
        probe_distances = (
            np.take_along_axis(boundary_distances, order, axis=2) ** 2
            @ self.perturbations.T
        )
        top_probes = np.argsort(probe_distances, axis=2)[:, :, : self.probes]
        bucket_deltas = np.take_along_axis(
            steps @ self.perturbations.T, top_probes, axis=2
        )
        return self._numbered(
            (slots * self.weights).sum(axis=2, keepdims=True) + bucket_deltas
        )

    def _project(self, points: np.ndarray) -> np.ndarray:
        return np.tensordot(points, self.directions, axes=1) + self.shifts

    def _numbered(self, weighted_sums: np.ndarray) -> np.ndarray:
        return (
            weighted_sums.astype(np.int64) * self.tables
            + np.arange(self.tables)[:, None]
        )


def generate_perturbations(hashes: int, count: int) -> np.ndarray:
    """Return up to `count` perturbation masks over a query's slot boundaries, with columns from nearest to farthest.

    Each row marks the boundaries to cross, and rows are ordered by expected squared distance. The j-th nearest and
    j-th farthest boundaries belong to the same slot, so no row crosses both.
    """
    rank = np.arange(1, hashes + 1)
    near_scores = rank * (rank + 1) / (4 * (hashes + 1) * (hashes + 2))
    scores = np.concatenate(
        [near_scores, (1 - rank / (hashes + 1) + near_scores)[::-1]]
    ).tolist()
    perturbations: list[tuple[int, ...]] = [()]
    heap = [(scores[0], (0,))] if hashes else []
    while heap and len(perturbations) < count:
        score, boundaries = heapq.heappop(heap)
        if not any(len(scores) - 1 - boundary in boundaries for boundary in boundaries):
            perturbations.append(boundaries)
        if (next_index := boundaries[-1] + 1) < len(scores):
            heapq.heappush(
                heap, (score + scores[next_index], (*boundaries, next_index))
            )
            heapq.heappush(
                heap,
                (
                    score + scores[next_index] - scores[boundaries[-1]],
                    (*boundaries[:-1], next_index),
                ),
            )
    masks = np.zeros((len(perturbations), len(scores)))
    for mask, boundaries in zip(masks, perturbations):
        mask[list(boundaries)] = 1
    return masks
