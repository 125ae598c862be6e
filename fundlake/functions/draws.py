"""Deterministic pseudorandom values derived from a seed and a row key.

``rand()`` depends on partitioning, so its values can change when a task is retried or the cluster is resized.
These hash-based values are reproducible across partitionings and recomputations.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_BITS = 53


def uniform(seed: int, salt: str, *keys: Column | str) -> Column:
    """Sample uniformly from ``[0, 1)``. Samples with different salts or keys are independent."""
    hash_value = F.xxhash64(F.lit(seed), F.lit(salt), *keys)
    return F.shiftrightunsigned(hash_value, 64 - _MANTISSA_BITS) / float(
        1 << _MANTISSA_BITS
    )


def normal(seed: int, salt: str, *keys: Column | str) -> Column:
    """Sample from the standard normal distribution using the Box-Muller transform."""
    radius = F.sqrt(-2 * F.log(1 - uniform(seed, f"{salt} radius", *keys)))
    return radius * F.cos(math.tau * uniform(seed, f"{salt} angle", *keys))


def uniform_to_int(sample: Column, low: Column, high: Column) -> Column:
    """Map a uniform sample to an integer between ``low`` and ``high``, inclusive."""
    return (low + F.floor(sample * (high - low + 1))).cast("int")
