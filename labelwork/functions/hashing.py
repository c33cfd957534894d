"""Seeded, partition-independent pseudo-random values derived from row keys.

Sampling, splitting, shuffling and variant assignment order rows by a hash of
``seed:purpose`` and the row key. The same seed and key give the same value on
every run and every partitioning, so a retried task reproduces its rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(2 ** 53)


def stable_hash(seed: int | str, purpose: str, *cols: Column | str) -> Column:
    """A signed 64-bit hash of the seed, the purpose and the key columns."""
    return F.xxhash64(F.lit(f"{seed}:{purpose}"), *cols)


def unit_hash(seed: int | str, purpose: str, *cols: Column | str) -> Column:
    """A value in [0, 1) from the top 53 bits of :func:`stable_hash`."""
    return F.shiftrightunsigned(stable_hash(seed, purpose, *cols), 11).cast("double") / F.lit(_TWO_POW_53)
