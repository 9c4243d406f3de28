"""Distribution statistics for the late scores: medians, quantiles, density and calibration."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.labels import predicted_flag
from quayside.functions.ratios import count_edges_below
from quayside.functions.scores import is_flag_evaluable
from quayside.operators.lookup import join_summary
from quayside.operators.ordering import running_sum, with_running_aggregates
from quayside.operators.splits import TRAIN, in_split
from quayside.schema import LATE_FLAG, LATE_SCORE, SCORE_GROUP_COLUMNS
from quayside.workspace import materialize

# Score bin width and kernel truncation radius, both in units of bandwidth. Together, binning and
# truncation introduce an error of less than 0.1% of the peak density.
_BIN_WIDTH = 0.04
_KERNEL_CUTOFF = 6


def _filter_valid_scores(scores: DataFrame) -> DataFrame:
    return scores.filter(is_flag_evaluable()).withColumn("score", F.col(LATE_SCORE))


def medians(scores: DataFrame, by: Sequence[str] = SCORE_GROUP_COLUMNS) -> DataFrame:
    """Compute the exact medians of the raw and thresholded scores per group and late flag.

    Spark's built-in exact percentile holds an entire group in one task. Locating the middle values
    with cumulative counts avoids that. The scores are scanned once.
    """
    keys = [*by, LATE_FLAG]
    score_counts = materialize(
        _filter_valid_scores(scores)
        .groupBy(*keys, "score")
        .agg(F.count("*").alias("ties")),
        "score-counts",
    )
    ranked = with_running_aggregates(
        score_counts, {"last_rank": running_sum("ties")}, by=keys, order=["score"]
    )
    n_predicted_late = F.sum(predicted_flag("score") * F.col("ties"))
    group_counts = score_counts.groupBy(*keys).agg(
        F.sum("ties").alias("n_rows"), n_predicted_late.alias("n_high")
    )
    median_hard = F.expr("max(sign(2 * n_high - n_rows) + 1) / 2")
    return (
        join_summary(ranked, group_counts, keys)
        .filter("2 * last_rank >= n_rows AND 2 * (last_rank - ties) <= n_rows")
        .groupBy(*keys, "n_rows")
        .agg(F.avg("score").alias("median_score"), median_hard.alias("median_hard"))
    )


def medians_with_train_baseline(scores: DataFrame) -> DataFrame:
    """Compute :func:`medians` per model and split, adding the ``train_median`` for the same model and late flag."""
    train_median = F.when(in_split(TRAIN), F.col("median_score"))
    model_flag_window = Window.partitionBy("model_name", LATE_FLAG)
    return medians(scores).withColumn(
        "train_median", F.max(train_median).over(model_flag_window)
    )


def approximate_quantiles(
    scores: DataFrame,
    by: Sequence[str] = SCORE_GROUP_COLUMNS,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate quantiles per group and late flag using mergeable sketches, with a rank error of 1/accuracy."""
    quantiles = F.percentile_approx(
        "score", [percentile / 100 for percentile in percentiles], accuracy
    )
    score_by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "quantiles")
    return (
        _filter_valid_scores(scores)
        .groupBy(*by, LATE_FLAG)
        .agg(F.count("*").alias("n_rows"), quantiles.alias("quantiles"))
        .select(
            "*", F.explode(score_by_percentile).alias("quantile_pct", "approx_score")
        )
        .select(*by, LATE_FLAG, "quantile_pct", "n_rows", "approx_score")
    )


def _build_kde_grids(
    scores: DataFrame, keys: Sequence[str], n_points: int
) -> DataFrame:
    """Compute each group's row count, bandwidth (Scott's rule), and grid ``origin`` and ``step``."""
    return (
        scores.groupBy(*keys)
        .agg(
            F.count("*").alias("n_rows"),
            F.min("score").alias("least"),
            (F.max("score") - F.min("score")).alias("span"),
            (F.pow(F.count("*"), -0.2) * F.stddev_samp("score")).alias("bandwidth"),
        )
        .filter("span > 0 AND bandwidth > 0")
        .selectExpr(
            *keys,
            "n_rows",
            "bandwidth",
            "least - span / 2 AS origin",
            f"2 * span / {n_points - 1} AS step",
        )
    )


def _bin_scores(scores: DataFrame, grid_columns: Sequence[str]) -> DataFrame:
    """Group scores into narrow bins and return each bin's count ``n`` and mean ``centre``.

    When the grid is coarse relative to the bandwidth, its points fall in the kernel tails, so the bins
    are narrowed to compensate.
    """
    bin_width = f"{_BIN_WIDTH} * bandwidth / greatest(1, step / (2 * bandwidth))"
    bins = scores.groupBy(
        *grid_columns, F.expr(f"floor((score - origin) / ({bin_width}))")
    )
    return bins.agg(
        F.count("*").alias("n"), F.expr("origin + avg(score - origin)").alias("centre")
    )


def _sum_kernels(
    bins: DataFrame, grid_columns: Sequence[str], n_points: int
) -> DataFrame:
    """Sum the kernel contributions as ``mass`` at each grid point within the cutoff radius of any bin."""
    radius = f"({_KERNEL_CUTOFF} * bandwidth + step)"
    first_point = f"greatest(0, ceil((centre - {radius} - origin) / step))"
    last_point = f"least({n_points - 1}, floor((centre + {radius} - origin) / step))"
    kernel = "exp(-pow((origin + point_no * step - centre) / bandwidth, 2) / 2)"
    bin_points = bins.selectExpr(
        "*", f"explode(sequence(int({first_point}), int({last_point}))) AS point_no"
    )
    return bin_points.groupBy(*grid_columns, "point_no").agg(
        F.expr(f"sum(n * {kernel})").alias("mass")
    )


def density(
    scores: DataFrame, by: Sequence[str] = SCORE_GROUP_COLUMNS, n_points: int = 1000
) -> DataFrame:
    """Compute a Gaussian kernel density estimate per group and late flag, on a grid spanning twice the score range.

    Scores are binned before the shuffle, and each bin contributes only to grid points within the cutoff
    radius, so the cost after the scan is nearly independent of the row count.
    """
    keys = [*by, LATE_FLAG]
    valid_scores = _filter_valid_scores(scores).select(*keys, "score")
    grids = _build_kde_grids(valid_scores, keys, n_points)
    bins = _bin_scores(join_summary(valid_scores, grids, keys), grids.columns)
    mass = F.zeroifnull(F.try_element_at("masses", "point_no"))
    return (
        _sum_kernels(bins, grids.columns, n_points)
        .groupBy(*grids.columns)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("point_no", "mass"))).alias(
                "masses"
            )
        )
        .selectExpr("*", f"explode(sequence(0, {n_points - 1})) AS point_no")
        .select(
            *keys,
            "point_no",
            F.expr("origin + point_no * step").alias("grid_x"),
            (mass / (F.col("n_rows") * F.col("bandwidth") * math.sqrt(math.tau))).alias(
                "density"
            ),
        )
    )


def calibration_curve(
    scores: DataFrame, by: Sequence[str] = SCORE_GROUP_COLUMNS, n_bins: int = 10
) -> DataFrame:
    """Compute the mean score and the fraction of late rows in equal-width, right-closed bins."""
    score_bin = F.greatest(count_edges_below("score", n_bins) - 1, F.lit(0))
    row_share = F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy(*by))
    return (
        _filter_valid_scores(scores)
        .groupBy(*by, score_bin.alias("score_bin"))
        .agg(
            F.count("*").alias("n_rows"),
            F.avg("score").alias("mean_score"),
            F.avg(LATE_FLAG).alias("late_share"),
        )
        .select(
            *by,
            "score_bin",
            "n_rows",
            row_share.alias("row_share"),
            "mean_score",
            "late_share",
        )
    )
