"""Risk propagation rules, shared by individual steps and full runs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col

from ripplekit.functions.numeric import or_zero

# Pending risk and shares must exceed these thresholds to propagate; a run stops after MAX_ROUNDS rounds.
PENDING_THRESHOLD = 0.1
SHARE_THRESHOLD = 0.001
MAX_ROUNDS = 20

# A computed value must exceed a threshold by this margin, so floating-point summation order cannot change the outcome.
THRESHOLD_EPSILON = 1e-12


@dataclass(frozen=True)
class PropagationRules:
    """Configurable propagation settings. If ``signed`` is set, negative corrections propagate like positive risk."""

    pending_threshold: float = PENDING_THRESHOLD
    share_threshold: float = SHARE_THRESHOLD
    max_rounds: int = MAX_ROUNDS
    honour_whitelist: bool = True
    signed: bool = False

    def __post_init__(self):
        if min(self.pending_threshold, self.share_threshold) < 0:
            raise ValueError("thresholds must not be negative")
        if self.max_rounds < 1:
            raise ValueError("max_rounds must be at least 1")


def is_whitelisted() -> Column:
    """Return whether ``is_whitelist`` is exactly 1; null, 0 and all other values give false."""
    return col("is_whitelist").eqNullSafe(1)


def exceeds(value: Column, threshold: float) -> Column:
    """Return whether ``value`` exceeds ``threshold`` by more than `THRESHOLD_EPSILON`."""
    return value > threshold + THRESHOLD_EPSILON


def share_of(pending: Column | str, n_entries: Column | str) -> Column:
    """Return the per-transaction share of pending risk, reserving one extra share for the sender."""
    return or_zero(pending) / (or_zero(n_entries) + 1)
