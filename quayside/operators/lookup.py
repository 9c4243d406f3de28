"""Lookup joins that choose between a broadcast and a shuffle based on the lookup table's measured size."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.lots import random_hash
from quayside.schema import SEED
from quayside.session import get_default_parallelism, get_shuffle_partitions
from quayside.workspace import materialize

# Session config key for the maximum number of bytes that the library broadcasts at once.
BROADCAST_LIMIT_SETTING = "spark.quayside.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 256 * 1024 * 1024
# Per-row overhead in a broadcast hash table, excluding the key and value.
_ROW_OVERHEAD_BYTES = 64
# Conservative size estimate for one row of per-group statistics.
_SUMMARY_ROW_BYTES = 4096
# Conservative size estimate for a narrow numeric row, including copies made while building a broadcast.
_NUMBER_ROW_BYTES = 512
# A token is a hot key if it appears at least this many times in the sample.
_HOT_KEY_SAMPLES = 100


def get_broadcast_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )


def select_within_limit(sizes: Mapping[str, int], limit: int) -> list[str]:
    """Select names, smallest first, while their total size stays within ``limit``."""
    selected = []
    for name in sorted(sizes, key=sizes.get):
        limit -= sizes[name]
        if limit >= 0:
            selected.append(name)
    return selected


def materialize_if_small(summary: DataFrame) -> DataFrame | None:
    """Materialize a narrow summary table if it fits the broadcast limit; otherwise return None."""
    max_rows = get_broadcast_limit(summary) // _SUMMARY_ROW_BYTES
    head = summary.limit(max_rows + 1).toArrow()
    return (
        summary.sparkSession.createDataFrame(head, summary.schema)
        if head.num_rows <= max_rows
        else None
    )


def join_summary(df: DataFrame, summary: DataFrame, on: Sequence[str]) -> DataFrame:
    """Join ``df`` to a narrow summary table with one row per group.

    A small summary is computed once and broadcast. A larger one uses a shuffle join and relies on
    adaptive query execution (AQE) to split skewed partitions.
    """
    small_summary = materialize_if_small(summary)
    return df.join(
        summary if small_summary is None else F.broadcast(small_summary), list(on)
    )


def join_aggregate(
    df: DataFrame, aggregate: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate on its grouping key, allowing AQE to split skewed partitions.

    AQE only handles skew when both join sides come directly from a shuffle. Passing the join key through
    a generator hides the aggregate's existing partitioning, forcing a cheap extra shuffle of its rows.
    """
    return df.join(aggregate.withColumn(on, F.explode(F.array(on))), on, how)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized, narrow numeric table if its estimated size fits the limit."""
    return (
        F.broadcast(df)
        if df.count() * _NUMBER_ROW_BYTES <= get_broadcast_limit(df)
        else df
    )


def select_broadcast_features(
    lookup_df: DataFrame, features: Collection[str], value_bytes: int | Column
) -> list[str]:
    """Measure a ``feature``/``token`` lookup table and select as many features as fit the broadcast limit together."""
    row_bytes = F.octet_length("token") + value_bytes + _ROW_OVERHEAD_BYTES
    feature_sizes = (
        lookup_df.filter(F.col("feature").isin(*features))
        .groupBy("feature")
        .agg(F.sum(row_bytes))
        .collect()
    )
    return select_within_limit(
        dict.fromkeys(features, 0) | dict(feature_sizes), get_broadcast_limit(lookup_df)
    )


def lookup_tokens(
    df: DataFrame,
    lookup_df: DataFrame,
    tokens: Mapping[str, Column],
    value_col: str,
    *,
    row_key: Sequence[str],
    value_bytes: int | Column = 8,
    may_broadcast: bool = True,
) -> DataFrame:
    """Look up ``value_col`` for each feature in ``tokens`` and add it as ``FEATURE_VALUE``; null if unmatched.

    ``lookup_df`` is a materialized table with one row per ``feature`` and ``token``. Features that fit
    the broadcast limit together share one broadcast. Each remaining feature uses a shuffle join in
    which only rows with hot tokens are salted, using ``row_key``. Set ``may_broadcast`` to False if
    the caller has already used up the broadcast limit.
    """
    broadcast_features = (
        select_broadcast_features(lookup_df, tokens, value_bytes)
        if tokens and may_broadcast
        else []
    )
    shuffle_tokens = {
        feature: token
        for feature, token in tokens.items()
        if feature not in broadcast_features
    }
    result = (
        _skew_join(df, lookup_df, shuffle_tokens, value_col, row_key)
        if shuffle_tokens
        else df
    )

    if broadcast_features:
        # Encoding the feature in the join key gives all joins the same build side, so Spark broadcasts it once.
        feature_position = F.array_position(F.lit(broadcast_features), F.col("feature"))
        shared_lookup = lookup_df.filter(
            F.col("feature").isin(broadcast_features)
        ).select(F.concat_ws(":", feature_position, "token"), value_col)
        for position, feature in enumerate(broadcast_features, start=1):
            entries = F.broadcast(shared_lookup.toDF("entry", f"{feature}_{value_col}"))
            join_condition = F.concat(F.lit(f"{position}:"), tokens[feature]) == F.col(
                "entry"
            )
            result = result.join(entries, join_condition, "left").drop("entry")
    return result


def lookup_tokens_sorted(
    df: DataFrame,
    lookup_df: DataFrame,
    tokens: Mapping[str, Column],
    value_col: str,
    *,
    row_key: Sequence[str],
    value_bytes: int | Column,
) -> DataFrame:
    """Look up wide values like :func:`lookup_tokens`, sorting each partition by ``tokens``.

    List the feature with the widest values first. Rows are shuffled and sorted before those values or
    any broadcast values are joined. Rows with that feature's hot tokens are range-partitioned across tasks.
    """
    first_feature, *other_features = tokens
    broadcast_features = select_broadcast_features(
        lookup_df, other_features, value_bytes
    )
    n_partitions = max(
        get_shuffle_partitions(df.sparkSession),
        get_default_parallelism(df.sparkSession),
    )
    sort_keys = [F.col("first_token"), *(tokens[feature] for feature in other_features)]

    def lookup_features(input_df: DataFrame, features: Sequence[str]) -> DataFrame:
        selected_tokens = {feature: tokens[feature] for feature in features}
        return lookup_tokens(
            input_df,
            lookup_df,
            selected_tokens,
            value_col,
            row_key=row_key,
            value_bytes=value_bytes,
        )

    def join_sorted(input_df: DataFrame, entries: DataFrame) -> DataFrame:
        # Without a generator in between, the optimiser drops a sort that comes before a join.
        sorted_df = input_df.sortWithinPartitions(*sort_keys).withColumn(
            "once", F.explode(F.lit([0]))
        )
        return sorted_df.join(entries, "first_token", "left").drop(
            "first_token", "once"
        )

    first_lookup = (
        lookup_df.filter(F.col("feature") == first_feature)
        .select("token", value_col)
        .toDF("first_token", f"{first_feature}_{value_col}")
    )
    hot_tokens = find_hot_tokens(
        df, {first_feature: tokens[first_feature]}, row_key
    ).select(F.col("token").alias("first_token"))
    hot_broadcast = F.broadcast(materialize(hot_tokens, "hot-tokens"))
    keyed_df = lookup_features(
        df, [feature for feature in other_features if feature not in broadcast_features]
    )
    keyed_df = keyed_df.withColumn("first_token", tokens[first_feature])
    hot_df = keyed_df.join(
        hot_broadcast, "first_token", "left_semi"
    ).repartitionByRange(n_partitions, *sort_keys, *row_key)
    cold_df = keyed_df.join(hot_broadcast, "first_token", "left_anti").repartition(
        n_partitions, "first_token"
    )
    hot_joined = join_sorted(
        hot_df,
        F.broadcast(first_lookup.join(hot_broadcast, "first_token", "left_semi")),
    )
    return lookup_features(
        hot_joined.union(join_sorted(cold_df, first_lookup.hint("merge"))),
        broadcast_features,
    )


def find_hot_tokens(
    df: DataFrame, tokens: Mapping[str, Column], row_key: Sequence[str]
) -> DataFrame:
    """Sample ``df`` to find each ``feature`` and ``token`` that would fill at least half a shuffle partition.

    A feature has at most about two hot tokens per partition. Sampling only affects load balance, never results.
    """
    n_samples = 2 * _HOT_KEY_SAMPLES * get_shuffle_partitions(df.sparkSession)
    sample = df.filter(
        random_hash(row_key, SEED, "hot") % max(df.count(), 1) < n_samples
    )
    sampled_tokens = sample.select(
        *(token.alias(feature) for feature, token in tokens.items())
    )
    counts = (
        sampled_tokens.unpivot([], list(tokens), "feature", "token")
        .groupBy("feature", "token")
        .count()
    )
    return counts.filter(F.col("count") >= _HOT_KEY_SAMPLES).drop("count")


def _skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    tokens: Mapping[str, Column],
    value_col: str,
    row_key: Sequence[str],
) -> DataFrame:
    """Look up hot tokens with a broadcast join and the rest with a shuffle join.

    Rows with hot tokens are salted so that they spread across partitions and pass through the shuffle
    join unmatched. Each lookup entry is shuffled once, with salt 0.
    """
    entries = lookup_df.select("feature", "token", value_col)
    hot_entries = materialize(
        find_hot_tokens(df, tokens, row_key).join(
            entries, ["feature", "token"], "left"
        ),
        "hot-tokens",
    )
    for feature, token in tokens.items():
        hot_lookup, full_lookup = (
            source.filter(F.col("feature") == feature).select("token", value_col)
            for source in (hot_entries, entries)
        )
        is_cold = F.col("hot_token").isNull() & token.isNotNull()
        salted_key = F.struct(
            token.alias("token"),
            F.when(is_cold, 0).otherwise(F.xxhash64(*row_key)).alias("salt"),
        )
        cold_lookup = full_lookup.select(
            F.struct("token", F.lit(0).cast("bigint").alias("salt")), value_col
        )
        df = (
            df.join(
                F.broadcast(hot_lookup.toDF("hot_token", "hot_value")),
                token == F.col("hot_token"),
                "left",
            )
            .join(
                cold_lookup.toDF("cold_token", "cold_value"),
                salted_key == F.col("cold_token"),
                "left",
            )
            .select(
                *df.columns,
                F.coalesce("hot_value", "cold_value").alias(f"{feature}_{value_col}"),
            )
        )
    return df
