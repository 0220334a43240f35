"""Deterministic pseudorandom values, derived by hashing a seed, a namespace and the row key.

Unlike ``rand()``, they are stable across row order, partitioning and task retries.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def random_rank(seed: int, namespace: str, *key_cols: Column | str) -> Column:
    """Return a uniformly distributed 64-bit integer. Distinct values of a single bigint key never collide."""
    return F.xxhash64(F.lit(f"{seed}:{namespace}"), *key_cols)


def uniform(seed: int, namespace: str, *key_cols: Column | str) -> Column:
    """Sample uniformly from the open interval (0, 1)."""
    return (
        F.shiftrightunsigned(random_rank(seed, namespace, *key_cols), 12) + 0.5
    ) / 2.0**52


def normal(seed: int, namespace: str, *key_cols: Column | str) -> Column:
    """Sample from the standard normal distribution using the Box-Muller transform."""
    radius = F.sqrt(F.log(uniform(seed, f"{namespace}:radius", *key_cols)) * -2.0)
    return radius * F.cos(
        uniform(seed, f"{namespace}:angle", *key_cols) * (2 * math.pi)
    )
