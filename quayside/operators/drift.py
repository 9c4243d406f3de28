"""Daily feature drift between scoring requests and the model table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.cleaning import finite_or_zero
from quayside.operators.lookup import join_summary
from quayside.operators.ordering import running_sum, with_running_aggregates
from quayside.operators.vocabulary import unpivot_feature_tokens, count_tokens
from quayside.schema import WEIGHT
from quayside.workspace import Scratch, materialize, scratch_space

DAY_COLUMN = "request_day"

_SECONDS_PER_DAY = 86_400


def _total_variation_distances(
    instances: DataFrame, reference_df: DataFrame, daily_totals: DataFrame, n_rows: int
) -> DataFrame:
    """Compute total variation distance. Both distributions sum to 1, so summing the positive differences is enough."""
    counts = (
        unpivot_feature_tokens(instances, DAY_COLUMN)
        .groupBy(DAY_COLUMN, "feature", "token")
        .count()
    )
    freq_diff = F.col("count") / F.col("n_instances") - F.zeroifnull("n_rows") / n_rows
    return (
        join_summary(
            counts.join(count_tokens(reference_df), ["feature", "token"], "left"),
            daily_totals,
            [DAY_COLUMN],
        )
        .groupBy(DAY_COLUMN, "feature", "n_instances")
        .agg(F.sum(F.greatest(freq_diff, F.lit(0.0))).alias("distance"))
    )


def _ks_distances(
    instances: DataFrame,
    reference_df: DataFrame,
    daily_totals: DataFrame,
    n_rows: int,
    scratch: Scratch,
) -> DataFrame:
    """Compute the Kolmogorov-Smirnov statistic. The largest CDF gap is at, or just below, a weight seen that day."""
    weight = (finite_or_zero(WEIGHT) + 0.0).alias("weight")
    feature = F.lit(WEIGHT).alias("feature")
    daily_counts = scratch.store(
        instances.groupBy(DAY_COLUMN, weight).count(), "daily-weights"
    )
    all_weights = reference_df.select(feature, weight, F.lit(1).alias("n")).union(
        daily_counts.select(feature, "weight", F.lit(0))
    )
    reference_counts = scratch.store(
        all_weights.groupBy("feature", "weight").agg(F.sum("n").alias("n_rows")),
        "weights",
    )

    daily_cdfs = with_running_aggregates(
        daily_counts, {"up_to": running_sum("count")}, by=[DAY_COLUMN], order=["weight"]
    )
    reference_cdf = with_running_aggregates(
        reference_counts,
        {"rows_up_to": running_sum("n_rows")},
        by=["feature"],
        order=["weight"],
    )
    cdf_gaps = (
        F.abs(F.expr(f"({daily_expr}) / n_instances - ({reference_expr}) / {n_rows}"))
        for daily_expr, reference_expr in (
            ("up_to", "rows_up_to"),
            ("up_to - count", "rows_up_to - n_rows"),
        )
    )
    return (
        join_summary(
            daily_cdfs.join(reference_cdf, "weight"), daily_totals, [DAY_COLUMN]
        )
        .groupBy(DAY_COLUMN, "feature", "n_instances")
        .agg(F.max(F.greatest(*cdf_gaps)).alias("distance"))
    )


def compute_daily_drift(instances: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Compute a drift ``distance`` in [0, 1] for each feature and UTC day of ``received_at``.

    The distance is null if the reference table is empty. Missing values are imputed as they are for the
    model. Neither input is binned or sampled, and the reference values are never replicated per day.
    """
    n_rows = reference_df.count()
    day = F.date_from_unix_date(
        F.floor(F.unix_seconds("received_at") / _SECONDS_PER_DAY).cast("int")
    )
    with scratch_space(reference_df.sparkSession) as scratch:
        instances = scratch.store(instances.withColumn(DAY_COLUMN, day), "instances")
        distance_args = (
            instances,
            reference_df,
            instances.groupBy(DAY_COLUMN).agg(F.count("*").alias("n_instances")),
            max(n_rows, 1),
        )
        distances = _total_variation_distances(*distance_args).union(
            _ks_distances(*distance_args, scratch)
        )
        distance = F.when(F.lit(n_rows > 0), F.least("distance", F.lit(1.0)))
        return materialize(distances.withColumn("distance", distance), "drift")
