"""Deterministic pseudorandom values derived from row keys.

`rand()` depends on partitioning and row order, so task retries or table compaction can change its output. Hashing the
key gives the same value on every run and every cluster.
"""

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    floor,
    lit,
    md5,
    regexp_replace,
    shiftrightunsigned,
    when,
    xxhash64,
)

_FRACTION_BITS = 53


def uniform(salt: str, seed: int, *keys: Column | str) -> Column:
    """Return a uniform value in [0, 1). Different salts produce independent draws."""
    key_hash = xxhash64(lit(f"{salt}/{seed}"), *keys)
    return shiftrightunsigned(key_hash, 64 - _FRACTION_BITS) / float(
        1 << _FRACTION_BITS
    )


def integer_between(draw: Column, low: int, high: int) -> Column:
    """Map a uniform `draw` to an integer between `low` and `high`, inclusive."""
    return floor(draw * (high - low + 1)) + low


def weighted_choice(draw: Column, weights: Mapping[str, float]) -> Column:
    """Map a uniform `draw` to a key of `weights`, with probability proportional to its weight."""
    total = sum(weights.values())
    *leading, last = weights
    bounds = zip(leading, accumulate(weights.values()))
    return coalesce(
        *[when(draw < bound / total, value) for value, bound in bounds], lit(last)
    )


def synthetic_uuid(salt: str, seed: int, *keys: Column | str) -> Column:
    """Return a deterministic ID in UUID format. With 128 bits, collisions are negligible at any table size."""
    digest = md5(concat_ws("/", lit(f"{salt}/{seed}"), *keys))
    return regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")
