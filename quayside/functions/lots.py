"""Deterministic pseudorandom values hashed from row keys, stable across file layouts and task retries."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

RANDOM_HASH_RANGE = 1 << 63


def random_hash(key: Sequence[str], seed: int, salt: str) -> Column:
    """Hash a row's key to a uniform value in [0, :data:`RANDOM_HASH_RANGE`). Values are independent across salts."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(f"{salt}:{seed}"), *key), 1)
