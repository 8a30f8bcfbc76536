"""Deterministic pseudorandom values generated by hashing a row's columns.

Unlike ``rand`` and ``randomSplit``, they do not depend on row order or partitioning, so results
are reproducible across reruns, task retries and cluster sizes.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import (
    cos,
    exp,
    get,
    lit,
    log1p,
    shiftrightunsigned,
    sqrt,
    when,
    xxhash64,
)

SEED = 42


@dataclass(frozen=True)
class KeyedRandom:
    """Random value generator keyed by ``columns``. Different salts give independent samples."""

    columns: Sequence[str]
    seed: int = SEED

    def uniform(self, salt: str) -> Column:
        """Sample a double uniformly from [0, 1)."""
        row_hash = xxhash64(lit(f"{self.seed}/{salt}"), *self.columns)
        return shiftrightunsigned(row_hash, 11) / float(2**53)

    def integer(self, salt: str, low: int, high: int) -> Column:
        """Sample an integer from ``low`` to ``high`` inclusive."""
        return (self.uniform(salt) * (high - low + 1)).cast("int") + low

    def one_of(self, salt: str, values: Sequence) -> Column:
        """Sample one of ``values`` with equal probability."""
        return get(lit(list(values)), self.integer(salt, 0, len(values) - 1))

    def weighted(self, salt: str, probabilities: Mapping[object, float]) -> Column:
        """Sample a key from ``probabilities``, which maps each outcome to its probability."""
        *values, last = probabilities
        sample = self.uniform(salt)
        choice = when(lit(False), last)
        for value, upper_bound in zip(values, accumulate(probabilities.values())):
            choice = choice.when(sample < upper_bound, value)
        return choice.otherwise(last)

    def lognormal(self, salt: str, mu: float, sigma: float) -> Column:
        """Sample a log-normal double using the Box-Muller transform."""
        radius = sqrt(-2 * log1p(-self.uniform(f"{salt}/radius")))
        angle = math.tau * self.uniform(f"{salt}/angle")
        return exp(mu + sigma * radius * cos(angle))
