"""Row hashes, and deterministic random values derived from a row's keys."""

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_BITS = 53


def row_hash(columns: Sequence[str]) -> Column:
    """Return a 64-bit hash that, unlike plain ``xxhash64``, depends on which columns are null."""
    return F.xxhash64(*columns, *[F.isnull(name) for name in columns])


def fingerprint(columns: Sequence[str]) -> Column:
    """Return a 32-byte digest that replaces a wide row in shuffles and streaming state.

    SHA-256 is wide enough that the risk of a collision is negligible at any table size.
    """
    return F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256))


class KeyedRandom:
    """Reproducible random values for the rows identified by ``keys``.

    A value depends only on the seed, the row's keys and the name of the draw. Unlike ``rand()``
    it is therefore the same on any cluster and after any task retry. Draws with different names
    are independent.
    """

    def __init__(self, seed: int, *keys: Column | str):
        self._seed = seed
        self._keys = keys

    def _bits(self, name: str) -> Column:
        return F.xxhash64(F.xxhash64(F.lit(f"{self._seed}:{name}"), *self._keys))

    def uniform(self, name: str) -> Column:
        """Draw a double uniformly from [0, 1)."""
        return (
            F.shiftrightunsigned(self._bits(name), 64 - _MANTISSA_BITS)
            / 2.0**_MANTISSA_BITS
        )

    def integer(self, name: str, low: Column | int, high: Column | int) -> Column:
        """Draw an integer uniformly from ``low`` to ``high`` inclusive."""
        return F.pmod(self._bits(name), F.lit(high - low + 1)) + low

    def normal(self, name: str, mean: Column | float, stddev: Column | float) -> Column:
        """Draw a normally distributed double using the Box-Muller transform."""
        radius = F.sqrt(-2 * F.log1p(-self.uniform(f"{name} radius")))
        return radius * F.cos(self.uniform(f"{name} angle") * math.tau) * stddev + mean

    def element(self, name: str, choices: Column) -> Column:
        """Draw one element uniformly from a non-empty array."""
        return F.get(choices, self.integer(name, 0, F.size(choices) - 1).cast("int"))

    def weighted(self, name: str, weights: Mapping[str | int, float]) -> Column:
        """Draw one key of ``weights`` with probability proportional to its weight."""
        *thresholds, total = accumulate(weights.values())
        sample = self.uniform(name) * total
        index = sum(
            ((sample >= threshold).cast("int") for threshold in thresholds), F.lit(0)
        )
        return F.get(F.lit(list(weights)), index)
