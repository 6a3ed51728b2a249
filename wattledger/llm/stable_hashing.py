"""Multi-probe locality-sensitive hashing (LSH) with Gaussian random projections.

Uses the p-stable hashes of Datar et al. (2004) and the probing scheme of Lv et al. (2007). These
find Euclidean nearest neighbours, so vectors are first augmented with one component that maps them
onto the unit sphere. This reduces maximum inner product search to nearest neighbour search
(Neyshabur and Srebro, 2015).
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

# Hash slot width, as a multiple of the mean distance between a query and its neighbours.
SLOT_WIDTH = 3.0
MAX_FUNCTIONS = 32


@dataclass(frozen=True)
class HashTables:
    """LSH with `tables` hash tables of `functions` hash functions each, for norms up to `radius`.

    With zero hash functions, all vectors share one bucket and the search is exhaustive.
    """

    radius: float = 1.0
    width: float = 1.0
    tables: int = 1
    functions: int = 0
    probes: int = 1

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket key of each vector in each table."""
        points = lift_vectors(vectors, self.radius)
        keys = np.zeros((len(points), self.tables), np.int64)
        for function_idx in range(self.functions):
            projections, multipliers = self._project(points, function_idx)
            keys += np.floor(projections).astype(np.int64) * multipliers
        return keys

    def probe_order(self, queries: np.ndarray) -> np.ndarray:
        """Return the top `probes` buckets per query and table, most likely to hold a neighbour first.

        A probed bucket may differ from the query's bucket by one slot in any hash function. Its
        cost is the sum of squared distances to the slot boundaries crossed; a higher cost means a
        less likely match. Costs are additive, so pruning to the top k after each hash function
        yields the global top k.
        """
        points = lift_queries(queries)
        keys = np.zeros((len(points), self.tables, 1), np.int64)
        costs = np.zeros(keys.shape)
        for function_idx in range(self.functions):
            projections, multipliers = (
                arr[..., None] for arr in self._project(points, function_idx)
            )
            keys = keys + np.floor(projections).astype(np.int64) * multipliers
            slot_offset = projections % 1
            keys = np.concatenate(
                [keys, keys - multipliers, keys + multipliers], axis=2
            )
            costs = np.concatenate(
                [costs, costs + slot_offset**2, costs + (1 - slot_offset) ** 2], axis=2
            )
            top_idx = np.argsort(costs, axis=2, kind="stable")[..., : self.probes]
            keys, costs = (
                np.take_along_axis(arr, top_idx, axis=2) for arr in (keys, costs)
            )
        return keys

    def _project(
        self, points: np.ndarray, function_idx: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return one hash function's projections (in slot units) and key multipliers per table."""
        rng = np.random.default_rng(function_idx)
        shifts = rng.random(self.tables)
        multipliers = rng.integers(1, 2**62, self.tables)
        directions = rng.normal(size=(points.shape[1], self.tables))
        return points @ directions / self.width + shifts, multipliers


def lift_vectors(vectors: np.ndarray, radius: float) -> np.ndarray:
    """Scale vectors into the unit ball and append a component that gives them unit norm."""
    scaled = vectors / radius
    return np.column_stack(
        [scaled, np.sqrt((1 - np.square(scaled).sum(axis=1)).clip(0))]
    )


def lift_queries(queries: np.ndarray) -> np.ndarray:
    """Normalise queries to unit norm and append a zero component."""
    return np.pad(
        queries / np.linalg.norm(queries, axis=1, keepdims=True), [(0, 0), (0, 1)]
    )


def tune_hash_tables(
    queries: np.ndarray, neighbours: np.ndarray, limits: HashTables, recall: float
) -> HashTables:
    """Return the most selective tables within `limits` that reach `recall`, with the fewest probes.

    `queries` and `neighbours` have one row per ground-truth pair. Falls back to exhaustive search
    if no configuration reaches the target recall.
    """
    distances = np.linalg.norm(
        lift_queries(queries) - lift_vectors(neighbours, limits.radius), axis=1
    )
    unique_queries, query_idx = np.unique(queries, axis=0, return_inverse=True)
    best = HashTables(limits.radius)
    for num_functions in range(2, MAX_FUNCTIONS + 1, 2):
        candidate = replace(
            limits,
            width=SLOT_WIDTH * max(distances.mean(), 1e-3),
            functions=num_functions,
        )
        hits = (
            candidate.probe_order(unique_queries)[query_idx]
            == candidate.buckets(neighbours)[..., None]
        )
        cumulative_recall = np.logical_or.accumulate(hits.any(axis=1), axis=1).mean(
            axis=0
        )
        if cumulative_recall[-1] < recall:
            break
        best = replace(
            candidate, probes=int(np.searchsorted(cumulative_recall, recall)) + 1
        )
    return best
