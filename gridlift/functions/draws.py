"""Deterministic sampling based on a seeded hash of the row key.

``rand`` depends on partitioning, so a retried task could produce different values. Hashing the key avoids this.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a pseudorandom 64-bit hash per key; different salts give independent values.

    The hash is injective on a single bigint key, so such keys never collide.
    """
    return F.xxhash64(F.lit(f"{seed}:{salt}"), *keys)


def uniform(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a uniform pseudorandom value in [0, 1) per key."""
    return F.shiftrightunsigned(seeded_hash(seed, salt, *keys), 11) / float(2**53)


def weighted_choice(uniform_sample: Column, weights: Mapping[float, float]) -> Column:
    """Map a uniform sample to a key of ``weights``, with probability proportional to its weight."""
    total = sum(weights.values())
    *leading_values, last_value = weights
    choice = F.lit(last_value)
    for value, cumulative_weight in reversed(
        list(zip(leading_values, accumulate(weights.values())))
    ):
        choice = F.when(uniform_sample < cumulative_weight / total, value).otherwise(
            choice
        )
    return choice
