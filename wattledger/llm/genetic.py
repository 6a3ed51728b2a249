"""A single island of a grouping genetic algorithm for bin packing (Falkenauer, 1996).

A packing is an array that maps each item to its bin id. Bin ids are consecutive and start at 0.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from dataclasses import dataclass
from itertools import count

import numpy as np

UNPLACED = -1
INJECTED_BINS = 8
DISSOLVED_BINS = 8

# Noise that perturbs the initial population's decreasing item order, as a fraction of item length.
INITIAL_POPULATION_NOISE = 0.02


@dataclass(frozen=True)
class Island:
    """Evolves packings of items with the given `lengths` into bins of size `capacity`."""

    lengths: np.ndarray
    capacity: int
    random: np.random.Generator

    def found(self, size: int) -> list[np.ndarray]:
        """Create the initial population.

        It includes the best-fit decreasing packing, so the result is never worse than that.
        """
        noise = self.random.normal(
            1, INITIAL_POPULATION_NOISE, (size - 1, len(self.lengths))
        )
        empty_packing = np.full(len(self.lengths), UNPLACED)
        return [
            self._best_fit(empty_packing, self.lengths * scale) for scale in [1, *noise]
        ]

    def evolve(
        self, population: list[np.ndarray], generations: int
    ) -> list[np.ndarray]:
        """Replace the worst packings with better offspring; return the population, best first."""
        ranked = [(self.cost(packing), packing) for packing in population]
        ranked.sort(key=lambda entry: entry[0])
        min_bins = -(-self.lengths.sum() // self.capacity)
        for _ in range(generations):
            if ranked[0][0][0] == min_bins:
                break
            better_idx, worse_idx = sorted(self.random.choice(len(ranked), 2))
            child = self.cross(
                receiver=ranked[better_idx][1], donor=ranked[worse_idx][1]
            )
            cost = self.cost(child)
            if all(cost != existing_cost for existing_cost, _ in ranked):
                insort(ranked, (cost, child), key=lambda entry: entry[0])
                ranked.pop()
        return [packing for _, packing in ranked]

    def cost(self, packing: np.ndarray) -> tuple[int, float]:
        """Return the bin count and the negated sum of squared loads; lower is better.

        The second term breaks ties in favour of uneven loads, which are closer to emptying a bin.
        """
        loads = np.bincount(packing, self.lengths)
        return len(loads), -float(np.square(loads).sum())

    def cross(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Create a child by copying some well-filled bins of `donor` intact into `receiver`.

        Receiver bins that would duplicate an item are removed. Mutation removes a few more, sampled
        with weights that grow with free space. Items left unplaced are reinserted by best fit.
        """
        loads = np.bincount(donor, self.lengths)
        well_filled_bins = np.flatnonzero(loads >= np.median(loads))
        is_injected = np.isin(
            donor, self.random.choice(well_filled_bins, INJECTED_BINS)
        )
        weights = self.capacity + 1 - np.bincount(receiver, self.lengths)
        mutated_bins = self.random.choice(
            len(weights), DISSOLVED_BINS, p=weights / weights.sum()
        )
        is_removed = np.isin(
            receiver, np.concatenate([receiver[is_injected], mutated_bins])
        )
        child = np.select(
            [is_injected, is_removed], [donor + len(weights), UNPLACED], receiver
        )
        return self._best_fit(child, self.lengths)

    def _best_fit(self, packing: np.ndarray, priority: np.ndarray) -> np.ndarray:
        """Assign each unplaced item to the tightest bin it fits, highest `priority` first."""
        packing = packing.copy()
        is_placed = packing != UNPLACED
        items = np.flatnonzero(~is_placed)
        items = items[np.argsort(-priority[items], kind="stable")]
        free_space = self.capacity - np.bincount(
            packing[is_placed], self.lengths[is_placed]
        ).astype(np.int64)
        min_length = self.lengths[items].min(initial=self.capacity)
        usable_bins = np.flatnonzero(
            (free_space >= min_length) & (free_space < self.capacity)
        )
        open_bins = sorted(zip(free_space[usable_bins].tolist(), usable_bins.tolist()))
        new_bin_ids = count(len(free_space))
        for item, length in zip(items.tolist(), self.lengths[items].tolist()):
            idx = bisect_left(open_bins, (length, 0))
            space, bin_id = (
                open_bins.pop(idx)
                if idx < len(open_bins)
                else (self.capacity, next(new_bin_ids))
            )
            insort(open_bins, (space - length, bin_id))
            packing[item] = bin_id
        return (np.cumsum(np.bincount(packing) > 0) - 1)[packing]
