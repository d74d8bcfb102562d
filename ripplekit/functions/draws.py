"""Deterministic random values derived from a seed, a stream name and a row key.

``rand(seed)`` depends on partitioning and row order, so a retried task may produce different
values. Hashing the key gives the same value on every run and every cluster.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import cos, lit, log, shiftrightunsigned, sqrt, xxhash64

_FRACTION_BITS = 52


def uniform(key: str, seed: int, stream_name: str) -> Column:
    """Sample uniformly from the open interval (0, 1). Different stream names give independent samples."""
    bits = shiftrightunsigned(
        xxhash64(lit(f"{seed} {stream_name}"), key), 64 - _FRACTION_BITS
    )
    return (bits + 0.5) / 2.0**_FRACTION_BITS


def normal(key: str, seed: int, stream_name: str) -> Column:
    """Sample from the standard normal distribution using the Box-Muller transform."""
    radius = sqrt(-2 * log(uniform(key, seed, f"{stream_name} radius")))
    return radius * cos(math.tau * uniform(key, seed, f"{stream_name} angle"))
