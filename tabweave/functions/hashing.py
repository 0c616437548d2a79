"""Hash-based pseudorandom values that are deterministic across runs, task retries and partitionings."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42


def sampling_hash(key: Column, seed: int = SEED) -> Column:
    """Return the sort key used for sampling: the hexadecimal MD5 of ``<seed>:<key>``."""
    return F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))


def uniform(*keys: Column | str, seed: int = SEED) -> Column:
    """Hash the keys to a uniform value in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 12) + 0.5) / float(
        1 << 52
    )


def standard_normal(key: Column, draw: int, seed: int = SEED) -> Column:
    """Return the ``draw``-th independent standard normal sample for a key, using the Box-Muller transform."""
    u1, u2 = (uniform(F.lit(2 * draw + offset), key, seed=seed) for offset in (0, 1))
    return F.sqrt(-2 * F.log(u1)) * F.cos(2 * math.pi * u2)
