"""Grouping genetic algorithm for bin packing (Falkenauer, 1996), run on a single island.

A packing is an array that maps each item to its bin. Bin ids are consecutive and start at 0.
"""

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

_UNPLACED = -1
_MAX_INJECTED_BINS = 16
_EMPTIED_BINS = 3


@dataclass(frozen=True)
class Island:
    """Evolves packings of items with the given `lengths` into bins of a fixed `capacity`."""

    lengths: np.ndarray
    capacity: int
    random: np.random.Generator

    def found(self, population_size: int) -> list[np.ndarray]:
        """Create the initial population by best-fit decreasing on increasingly noisy lengths."""
        empty_packing = np.full(len(self.lengths), _UNPLACED, np.int32)
        return [
            self._best_fit(empty_packing, noise)
            for noise in np.linspace(0, 0.2, population_size)
        ]

    def evolve(
        self, packings: list[np.ndarray], population_size: int, generations: int
    ) -> list[np.ndarray]:
        """Evolve and return up to `population_size` packings, best first. The best always survives."""
        by_cost = {self.cost(packing): packing for packing in packings}
        for _ in range(generations):
            best_costs = sorted(by_cost)[:population_size]
            by_cost = {cost: by_cost[cost] for cost in best_costs}
            # Tournament selection: each parent is the better of two random candidates.
            host_rank, donor_rank = self.random.integers(
                len(best_costs), size=(2, 2)
            ).min(axis=1)
            child = self.mutate(
                self.cross(
                    by_cost[best_costs[host_rank]], by_cost[best_costs[donor_rank]]
                )
            )
            by_cost[self.cost(child)] = child
        return [by_cost[cost] for cost in sorted(by_cost)[:population_size]]

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Rank by fewest bins, then most uneven loads, since a nearly empty bin is easier to remove."""
        loads = self.fills(packing)
        return len(loads), -int(loads @ loads)

    def fills(self, packing: np.ndarray) -> np.ndarray:
        is_placed = packing != _UNPLACED
        return np.bincount(packing[is_placed], self.lengths[is_placed]).astype(np.int64)

    def cross(self, host: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Perform crossover by injecting some well-filled `donor` bins intact into `host`.

        Host bins that contain an injected item are removed, and their remaining items are
        reinserted by best fit.
        """
        loads = self.fills(donor)
        candidate_bins = self.random.permutation(
            np.flatnonzero(loads >= np.median(loads))
        )
        is_injected = np.isin(
            donor, candidate_bins[: self.random.integers(_MAX_INJECTED_BINS) + 1]
        )
        child = np.where(np.isin(host, host[is_injected]), _UNPLACED, host)
        child[is_injected] = host.max() + 1 + donor[is_injected]
        return self._best_fit(child)

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Empty the least loaded bins and a few random ones, then reinsert their items."""
        loads = self.fills(packing)
        random_bins = self.random.integers(len(loads), size=_EMPTIED_BINS)
        emptied_bins = np.r_[
            np.argsort(loads, kind="stable")[:_EMPTIED_BINS], random_bins
        ]
        return self._best_fit(
            np.where(np.isin(packing, emptied_bins), _UNPLACED, packing), blur=0.2
        )

    def _best_fit(self, partial_packing: np.ndarray, blur: float = 0.0) -> np.ndarray:
        """Assign each unplaced item, longest first, to the fullest bin that can hold it."""
        loads = self.fills(partial_packing)
        num_bins = len(loads)
        # Encode each open bin as a single sort key: free_space * stride + bin_id.
        stride = num_bins + len(partial_packing)
        open_bins = np.flatnonzero((loads > 0) & (loads < self.capacity))
        bin_keys = np.sort(
            (self.capacity - loads[open_bins]) * stride + open_bins
        ).tolist()

        items = np.flatnonzero(partial_packing == _UNPLACED)
        noisy_lengths = self.lengths[items] * self.random.normal(1, blur, len(items))
        items = items[np.argsort(-noisy_lengths, kind="stable")]
        assigned_bins = []
        for length in self.lengths[items].tolist():
            best_fit_index = bisect_left(bin_keys, length * stride)
            if best_fit_index < len(bin_keys):
                free_space, bin_id = divmod(bin_keys.pop(best_fit_index), stride)
            else:
                free_space = self.capacity
                bin_id = num_bins
                num_bins = num_bins + 1
            if free_space > length:
                insort(bin_keys, (free_space - length) * stride + bin_id)
            assigned_bins.append(bin_id)

        packing = partial_packing.copy()
        packing[items] = assigned_bins
        return (np.cumsum(np.bincount(packing) > 0, dtype=np.int32) - 1)[packing]
