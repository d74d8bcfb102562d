"""Hamming-distance similarity search over 64-bit fingerprints using a binary trie self-join."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from ripplekit.llm.texts import concat_ranges

# Node pairs are expanded depth-first in batches of this size to bound memory usage on dense tries.
_PAIRS_PER_BATCH = 2**16


@dataclass(frozen=True)
class Trie:
    """Path-compressed binary tries over sorted fingerprints, stored as arrays with one entry per node.

    A node covers ``size`` fingerprints starting at index ``first``. All of them have the bits in ``ones`` set and
    those in ``zeros`` clear. An internal node's children are ``child`` and ``child + 1``. Roots are stored first.
    """

    n_roots: int
    first: np.ndarray
    size: np.ndarray
    child: np.ndarray
    ones: np.ndarray
    zeros: np.ndarray

    @classmethod
    def build(cls, fingerprints: np.ndarray, run_starts: np.ndarray) -> Trie:
        """Build one trie per run of unsigned, distinct, ascending fingerprints, given each run's start index."""
        padded = np.append(fingerprints, np.uint64(0))
        adjacent_xor = np.append(np.uint64(0), fingerprints[1:] ^ fingerprints[:-1])
        bounds = np.column_stack(
            [run_starts, np.append(run_starts[1:], len(fingerprints))]
        )
        levels, n_nodes = [], 0
        while len(bounds):
            first = bounds[:, 0]
            size = bounds[:, 1] - bounds[:, 0]
            ones = np.bitwise_and.reduceat(padded, bounds.ravel())[::2]
            zeros = ~np.bitwise_or.reduceat(padded, bounds.ravel())[::2]
            n_nodes += len(bounds)
            levels.append(
                (first, size, n_nodes + 2 * (np.cumsum(size > 1) - 1), ones, zeros)
            )
            start, end = bounds[size > 1].T
            split = _argmax_per_range(adjacent_xor, start + 1, end)
            bounds = np.column_stack([start, split, split, end]).reshape(-1, 2)
        return cls(len(run_starts), *map(np.concatenate, zip(*levels, strict=True)))

    def close_pairs(self, budget: int) -> Iterator[np.ndarray]:
        """Yield (2, n) batches of index pairs for fingerprints in the same trie within Hamming distance ``budget``.

        Traversal starts from every pair of siblings. A node pair is pruned once more than ``budget`` bits differ
        between all fingerprints on one side and all on the other; otherwise its larger node is expanded.
        """
        left_children = self.child[self.size > 1]
        stack = [np.stack([left_children, left_children + 1])]
        while stack:
            pairs = stack.pop()
            if pairs.shape[1] > _PAIRS_PER_BATCH:
                stack += np.array_split(pairs, 2, axis=1)
                continue
            a, b = pairs
            differing_bits = self.ones[a] & self.zeros[b] | self.zeros[a] & self.ones[b]
            pairs = pairs[:, np.bitwise_count(differing_bits) <= budget]
            larger, smaller = np.where(
                self.size[pairs[0]] >= self.size[pairs[1]], pairs, pairs[::-1]
            )
            is_internal = self.size[larger] > 1
            yield self.first[pairs[:, ~is_internal]]
            if is_internal.any():
                child = self.child[larger[is_internal]]
                other = smaller[is_internal]
                stack.append(np.block([[child, child + 1], [other, other]]))


def find_connected_components(
    fingerprints: np.ndarray, run_starts: np.ndarray, budget: int
) -> np.ndarray:
    """Label each fingerprint with the lowest index in its component, using union-find over each run's close pairs."""
    parent = np.arange(len(fingerprints))
    for pairs in Trie.build(fingerprints, run_starts).close_pairs(budget):
        while (pairs := parent[pairs[:, parent[pairs[0]] != parent[pairs[1]]]]).size:
            np.minimum.at(parent, pairs.max(axis=0), pairs.min(axis=0))
            while not np.array_equal(parent, grandparent := parent[parent]):
                parent = grandparent
    return parent


def _argmax_per_range(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the index of the maximum in each range. Each range must have a unique maximum."""
    lengths = ends - starts
    indices = concat_ranges(starts, lengths)
    maxima = np.maximum.reduceat(values[indices], np.cumsum(lengths) - lengths)
    return indices[values[indices] == np.repeat(maxima, lengths)]
