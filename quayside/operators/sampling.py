"""Seeded samples, shuffles and batches that do not depend on row order or file layout."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quayside.functions.lots import random_hash
from quayside.functions.ratios import integer_divide
from quayside.operators.ordering import distributed_limit, slice_by_lot, with_position
from quayside.schema import BATCH_SIZE, SEED


def sample_exact(
    df: DataFrame, size: int, key: Sequence[str], seed: int = SEED
) -> DataFrame:
    """Sample ``size`` rows uniformly without replacement, or all rows if there are fewer. Scales to any ``size``."""
    hashed_df = df.withColumn("lot", random_hash(key, seed, "sample"))
    return distributed_limit(hashed_df, ["lot", *key], size, slice_by_lot).drop("lot")


def shuffle_into_batches(
    df: DataFrame, key: Sequence[str], batch_size: int = BATCH_SIZE, seed: int = SEED
) -> DataFrame:
    """Add ``shuffle_pos``, the row's position in a random permutation of the whole table, and ``batch_no``."""
    hashed_df = df.withColumn("lot", random_hash(key, seed, "shuffle"))
    shuffled_df = with_position(hashed_df, ["lot", *key], "shuffle_pos", slice_by_lot)
    return shuffled_df.drop("lot").withColumn(
        "batch_no", integer_divide("shuffle_pos", batch_size)
    )
