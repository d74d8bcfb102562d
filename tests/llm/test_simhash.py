"""Tests for near-duplicate detection with SimHash."""

import random

import numpy as np
import pytest

from ripplekit.llm import jobs
from ripplekit.llm.hamming_trie import Trie
from ripplekit.llm.simhash import fingerprint
from tests.llm import brute_force
from tests.llm.corpus import generate_text


def _make_clustered_fingerprints(seed, n_clusters, size, max_bit_flips):
    """Generate clusters of unsigned fingerprints by flipping a few bits of earlier members of each cluster."""
    rng, fingerprints = random.Random(seed), set()
    for centre in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(n_clusters))]:
        cluster = [centre]
        for _ in range(size):
            bits_to_flip = rng.sample(range(64), rng.randint(1, max_bit_flips))
            cluster.append(rng.choice(cluster) ^ sum(1 << bit for bit in bits_to_flip))
        fingerprints.update(cluster)
    return sorted(fingerprints)


def test_fingerprint_of_long_text_counts_every_shingle():
    text = generate_text(70_000, "very long")
    assert fingerprint(text.encode()) % 2**64 == brute_force.simhash(text)


@pytest.mark.parametrize("budget", [0, 1, 4, 9])
def test_trie_join_finds_each_pair_within_hamming_distance_once(budget):
    fingerprints = _make_clustered_fingerprints(budget, 6, 40, 6)
    batches = Trie.build(np.array(fingerprints, np.uint64), np.array([0])).close_pairs(
        budget
    )
    actual = sorted(
        tuple(sorted(pair)) for pairs in batches for pair in pairs.T.tolist()
    )
    expected = [
        (i, j)
        for j, b in enumerate(fingerprints)
        for i, a in enumerate(fingerprints[:j])
        if (a ^ b).bit_count() <= budget
    ]
    assert actual == sorted(expected)
