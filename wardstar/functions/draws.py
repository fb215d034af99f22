"""Reproducible pseudo-random values.

`rand(seed)` depends on how rows are partitioned. These expressions hash the seed, the row ID and
a label instead, so they are deterministic across clusters and task retries.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    floor,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

_DOUBLE_BITS = 53


@dataclass(frozen=True)
class RowRandomGenerator:
    """Generates random values keyed on `row_id`. Different labels give independent values."""

    seed: int
    row_id: str

    def uniform(
        self, label: str, low: Column | float = 0.0, high: Column | float = 1.0
    ) -> Column:
        """Sample a double uniformly from `[low, high)`."""
        hashed = xxhash64(lit(f"{self.seed}:{label}"), self.row_id)
        fraction = shiftrightunsigned(hashed, 64 - _DOUBLE_BITS) / float(
            2**_DOUBLE_BITS
        )
        return fraction * (high - low) + low

    def integer(self, label: str, low: int, high: int) -> Column:
        """Sample an integer uniformly from `low` to `high`, inclusive."""
        return floor(self.uniform(label, 0, high - low + 1)) + low

    def weighted(self, label: str, weights: Mapping[object, float]) -> Column:
        """Sample a key from `weights` with probability proportional to its weight."""
        sample = self.uniform(label, 0, sum(weights.values()))
        *choices, last_choice = weights
        bounds = accumulate(weights.values())
        cases = (when(sample < bound, choice) for choice, bound in zip(choices, bounds))
        return coalesce(*cases, lit(last_choice))
