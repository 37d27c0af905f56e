"""Deterministic pseudorandom values.

`rand(seed)` depends on partitioning and row order, so a retried task may produce different values.
These expressions hash a seed, a salt and the row key, so they are reproducible on any cluster.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from coursemart.functions import ColumnOrName, as_column
from coursemart.functions.dates import elapsed

_NUMBER_BITS = 20


class KeyedRandom:
    """Random generator for rows identified by `keys`. Different salts give independent values."""

    def __init__(self, seed: int, *keys: ColumnOrName):
        self._seed = seed
        self._keys = keys

    def with_key(self, key: ColumnOrName) -> KeyedRandom:
        """Return a new generator with `key` added to its key columns."""
        return KeyedRandom(self._seed, *self._keys, key)

    def bits(self, salt: str) -> Column:
        """Return 64 random bits."""
        return F.xxhash64(F.lit(f"{self._seed}:{salt}"), *self._keys)

    def integer(self, salt: str, low: Column | int, high: Column | int) -> Column:
        """Return a uniform random bigint from `low` to `high`, inclusive."""
        return F.pmod(self.bits(salt), F.lit(high - low + 1)) + low

    def fraction(self, salt: str) -> Column:
        """Return a uniform random double in [0, 1)."""
        return F.shiftrightunsigned(self.bits(salt), 11) * 2.0**-53

    def chance(self, salt: str, probability: float) -> Column:
        """Return true with the given probability."""
        return self.fraction(salt) < probability

    def moment(self, salt: str, start: ColumnOrName, end: ColumnOrName) -> Column:
        """Return a uniform random timestamp from `start` to `end`, in one-second steps."""
        seconds = self.integer(salt, 0, elapsed(start, end).cast("long"))
        return as_column(start) + seconds.cast("interval second")

    def few_of(self, salt: str, size: Column, population: Column | int) -> Column:
        """Sample `size` integers from 1 to `population` uniformly without replacement.

        Uses Floyd's algorithm, which supports any population size. Each step raises the upper
        bound by one and draws a candidate. If it is already in the sample, the bound is added
        instead.
        """

        def extend_sample(sample: Column, upper_bound: Column) -> Column:
            candidate = self.with_key(upper_bound).integer(salt, 1, upper_bound)
            is_duplicate = F.array_contains(sample, candidate)
            return F.array_append(
                sample, F.when(is_duplicate, upper_bound).otherwise(candidate)
            )

        upper_bounds = F.when(
            size > 0, F.sequence(population - size + 1, F.lit(population))
        )
        return F.aggregate(upper_bounds, F.array().cast("array<bigint>"), extend_sample)

    def many_of(self, salt: str, size: Column, population: Column) -> Column:
        """Sample `size` integers from 1 to `population` uniformly without replacement.

        `population` must be below 2**20. Each integer is prefixed with random high bits, so a plain
        bigint sort produces a random permutation.
        """

        def add_random_prefix(value: Column) -> Column:
            return F.shiftleft(self.with_key(value).bits(salt), _NUMBER_BITS) + value

        shuffled = F.sort_array(
            F.transform(F.sequence(F.lit(1), population), add_random_prefix)
        )
        sample = F.slice(shuffled, 1, size.cast("int"))
        return F.transform(
            sample, lambda x: x.bitwiseAND(2**_NUMBER_BITS - 1).cast("int")
        )
