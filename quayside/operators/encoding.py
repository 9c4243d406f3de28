"""Feature encoding: standardisation, vocabulary indexing and sparse one-hot vectors."""

import math
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.cleaning import finite_or_zero, null_to_unknown
from quayside.operators.lookup import lookup_tokens
from quayside.operators.vocabulary import vocabulary_sizes
from quayside.schema import TEXT_FEATURES, WEIGHT

# Smallest divisor in standardisation, so that a constant feature stays finite.
MIN_STDDEV = 1e-7


class Moments(NamedTuple):
    """Mean and population variance of a feature; both are None if there were no rows."""

    mean: float | None
    variance: float | None

    def standardise(self, column: Column | str) -> Column:
        if self.mean is None:
            return F.lit(None).cast("double")
        return (finite_or_zero(column) - self.mean) / max(
            math.sqrt(self.variance), MIN_STDDEV
        )


def moments_agg(feature: str) -> Column:
    """Build an aggregate expression for the fields of :class:`Moments`, treating non-finite values as 0.

    The mean is clamped to [min, max] so that floating-point error cannot shift a constant feature's mean.
    """
    value = finite_or_zero(feature)
    mean = F.least(F.greatest(F.avg(value), F.min(value)), F.max(value))
    return F.struct(mean.alias("mean"), F.var_pop(value).alias("variance"))


def fit_moments(df: DataFrame, feature: str = WEIGHT) -> Moments:
    return Moments(*df.agg(moments_agg(feature)).first()[0])


def impute_features(df: DataFrame) -> DataFrame:
    """Impute model inputs: the unknown placeholder for null text and 0 for a non-finite weight."""
    return df.withColumns(
        {
            WEIGHT: finite_or_zero(WEIGHT),
            **{name: null_to_unknown(name) for name in TEXT_FEATURES},
        }
    )


def feature_to_token(feature: str) -> Column:
    """Cast a categorical feature to a string vocabulary token, mapping null to the unknown placeholder."""
    return null_to_unknown(F.col(feature).cast("string"))


def index_features(
    df: DataFrame,
    vocabulary: DataFrame,
    features: Sequence[str],
    row_key: Sequence[str],
) -> DataFrame:
    """Add each feature's vocabulary index as ``FEATURE_index``, using 0 for out-of-vocabulary values."""
    lookup_df = vocabulary.withColumnRenamed("token_index", "index")
    indexed = lookup_tokens(
        df,
        lookup_df,
        {name: feature_to_token(name) for name in features},
        "index",
        row_key=row_key,
    )
    return indexed.fillna(0, [f"{name}_index" for name in features])


class VectorLayout(NamedTuple):
    """Feature vector layout: the weight at index 0, then one block per text feature, out-of-vocabulary index first."""

    block_starts: dict[str, int]
    size: int

    @classmethod
    def of(cls, vocabulary: DataFrame) -> "VectorLayout":
        *offsets, size = accumulate(vocabulary_sizes(vocabulary).values(), initial=1)
        return cls(dict(zip(TEXT_FEATURES, offsets)), size)


def with_one_hot_indices(
    df: DataFrame, vocabulary: DataFrame, layout: VectorLayout, row_key: Sequence[str]
) -> DataFrame:
    """Add ``hot_slots``, the ascending sparse vector indices of the one-hot encoded text features."""
    indices = F.array(
        *(
            F.col(f"{name}_index") + offset
            for name, offset in layout.block_starts.items()
        )
    )
    return index_features(df, vocabulary, TEXT_FEATURES, row_key).select(
        *df.columns, indices.alias("hot_slots")
    )
