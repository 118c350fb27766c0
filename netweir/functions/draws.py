"""Repeatable random draws.

`rand` depends on how rows are split among tasks. These draws hash the row's key instead, so a
rerun, a retried task and a cluster of another size all give the same rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    get,
    lit,
    pmod,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

DEFAULT_SEED = 42

_SMALL_BOUND = 1 << 15


@dataclass(frozen=True)
class UniformSampler:
    """Uniform draws for the rows that `key` identifies. Draws of different names are independent."""

    key: Sequence[Column | str]
    seed: int = DEFAULT_SEED

    def below(self, name: str, bound: int) -> Column:
        """A number from 0 up to, but excluding, `bound`."""
        bits = xxhash64(lit(zlib.crc32(f"{self.seed}:{name}".encode())), *self.key)
        if bound > _SMALL_BOUND:
            return pmod(bits, lit(bound))
        # Scaling 48 of the bits needs no division, and so no code for a divisor of zero.
        return shiftright(shiftrightunsigned(bits, 16) * bound, 48)

    def between(self, name: str, low: int, high: int) -> Column:
        """A number from `low` to `high`, both included."""
        return self.below(name, high - low + 1) + low

    def choice(self, name: str, values: Sequence) -> Column:
        """One of `values`."""
        return get(lit(list(values)), self.below(name, len(values)).cast("int"))
