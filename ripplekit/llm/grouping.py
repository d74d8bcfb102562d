"""A single island of an island-model grouping genetic algorithm for bin packing (Falkenauer, 1996).

A *packing* maps each item to a bin id, with ids contiguous from 0. Genes represent whole bins rather than items.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Sequence

import numpy as np

_UNASSIGNED = -1

# Standard deviation of the multiplicative noise that perturbs the longest-first order in the initial population.
_ORDER_NOISE = 0.05
_MAX_INJECTED_BINS = 24
_MUTATED_BINS = 4


class Island:
    """Evolves a population of packings for one set of items."""

    def __init__(self, lengths: np.ndarray, capacity: int, seed: Sequence[int] = (0,)):
        self._lengths = lengths.astype(np.int64)
        self._capacity = capacity
        self._random = np.random.default_rng(seed)
        self.fewest_possible = max(
            math.ceil(self._lengths.sum() / capacity),
            int((2 * self._lengths > capacity).sum()),
        )

    def cost(self, packing: np.ndarray) -> tuple[int, float]:
        """Return a cost that prefers fewer bins, then uneven loads, since a nearly empty bin is easier to eliminate."""
        loads = self._loads(packing)
        return len(loads), -float(loads @ loads)

    def evolve(
        self, population: list[np.ndarray], size: int, generations: int
    ) -> list[np.ndarray]:
        """Evolve the population and return the top ``size`` packings, best first. Stop early on a proven optimum."""
        by_cost = {
            self.cost(packing): packing
            for packing in population or self._first_generation(size)
        }
        for _ in range(generations):
            parents = [by_cost[cost] for cost in sorted(by_cost)]
            if min(by_cost)[0] <= self.fewest_possible:
                break
            for recipient_index, donor_index in self._random.integers(
                len(parents), size=(size, 2, 2)
            ).min(axis=2):
                child = self.crossover(parents[recipient_index], parents[donor_index])
                by_cost[self.cost(child)] = child
            by_cost = {cost: by_cost[cost] for cost in sorted(by_cost)[:size]}
        return [by_cost[cost] for cost in sorted(by_cost)[:size]]

    def crossover(self, recipient: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Create a child by injecting some of the donor's well-filled bins into the recipient.

        Recipient bins that would duplicate an item are removed, along with a few underfilled bins as a mutation
        step. The displaced items are reinserted using best-fit decreasing.
        """
        loads = self._loads(donor)
        well_filled_bins = self._random.permutation(
            np.flatnonzero(loads >= np.median(loads))
        )
        n_injected = self._random.integers(
            1, min(_MAX_INJECTED_BINS, len(well_filled_bins)) + 1
        )
        is_injected = np.isin(donor, well_filled_bins[:n_injected])
        free_space = self._capacity - self._loads(recipient)
        mutated_bins = np.argsort(free_space * self._random.random(len(free_space)))[
            -_MUTATED_BINS:
        ]
        child = np.where(
            np.isin(recipient, np.append(recipient[is_injected], mutated_bins)),
            _UNASSIGNED,
            recipient,
        )
        child[is_injected] = len(free_space) + donor[is_injected]
        return self._best_fit(child, self._lengths)

    def _first_generation(self, size: int) -> list[np.ndarray]:
        """Return the best-fit decreasing packing, plus variants with a perturbed order unless it is proven optimal."""
        empty_packing = np.full(len(self._lengths), _UNASSIGNED)
        baseline = self._best_fit(empty_packing, self._lengths)
        if self.cost(baseline)[0] <= self.fewest_possible:
            return [baseline]
        noise = self._random.normal(1, _ORDER_NOISE, (size - 1, len(self._lengths)))
        return [
            baseline,
            *(
                self._best_fit(empty_packing, self._lengths * factors)
                for factors in noise
            ),
        ]

    def _best_fit(
        self, partial_packing: np.ndarray, priority: np.ndarray
    ) -> np.ndarray:
        """Place each unassigned item, by descending priority, in the fullest bin that fits it or in a new bin."""
        assigned = partial_packing != _UNASSIGNED
        packing = partial_packing.astype(np.int32)
        packing[assigned] = (np.cumsum(np.bincount(partial_packing[assigned]) > 0) - 1)[
            partial_packing[assigned]
        ]
        free_space = self._capacity - np.bincount(
            packing[assigned], self._lengths[assigned]
        ).astype(np.int64)
        n_bins = len(free_space)
        open_bin_ids = np.flatnonzero(free_space)
        open_bins = sorted(
            zip(free_space[open_bin_ids].tolist(), open_bin_ids.tolist(), strict=True)
        )

        items = np.flatnonzero(~assigned)
        items = items[np.argsort(-priority[items], kind="stable")]
        for item, length in zip(
            items.tolist(), self._lengths[items].tolist(), strict=True
        ):
            best_fit_index = bisect_left(open_bins, (length, 0))
            if best_fit_index < len(open_bins):
                remaining_capacity, bin_id = open_bins.pop(best_fit_index)
            else:
                remaining_capacity = self._capacity
                bin_id = n_bins
                n_bins = n_bins + 1
            packing[item] = bin_id
            if remaining_capacity > length:
                insort(open_bins, (remaining_capacity - length, bin_id))
        return packing

    def _loads(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing, self._lengths)
