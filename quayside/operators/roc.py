"""Exact ROC curves and AUC.

A single scan of the table counts rows per distinct score. The counts are materialized and then
ranked in range buckets, so no single task has to sort a whole group.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.cleaning import null_to_unknown
from quayside.functions.labels import THRESHOLD, label_at, label_index
from quayside.functions.ratios import count_edges_below, rounded_ratio, widen_count
from quayside.functions.scores import is_class_evaluable, is_flag_evaluable
from quayside.operators.class_reports import append_summary_rows
from quayside.operators.lookup import join_summary
from quayside.operators.ordering import (
    BUCKET_COLUMN,
    running_count,
    running_sum,
    slice_by_range,
    with_running_aggregates,
)
from quayside.schema import (
    CLASS_SCORES,
    CLASSES,
    DELAY_CLASS,
    LATE_FLAG,
    LATE_SCORE,
    SCORE_GROUP_COLUMNS,
)
from quayside.workspace import materialize

# Number of evenly spaced thresholds for the approximate AUC; the outermost lie just outside [0, 1].
AUC_THRESHOLDS = 200
SEGMENT_COLUMNS = ("carrier_code", "port_of_unlading", "report_month")


def _binary_outcomes(scores: DataFrame) -> DataFrame:
    return scores.filter(is_flag_evaluable()).withColumns(
        {"score": F.col(LATE_SCORE), "positive": F.col(LATE_FLAG)}
    )


def _count_outcomes(outcomes: DataFrame, *keys: str) -> DataFrame:
    positive = F.col("positive")
    return outcomes.groupBy(*keys).agg(
        F.sum(positive).alias("positives"), F.sum(1 - positive).alias("negatives")
    )


def ranking_summary(outcomes: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute per-group AUC statistics from ``score`` and the binary label ``positive``.

    Each positive-negative pair adds two ``points`` if ranked correctly and one if tied; ``auc`` is
    ``points / max_points``. Pairs are counted without being generated. The result also includes
    ``positives``, ``negatives``, ``score_sum``, and ``tp`` and ``tn`` at the default threshold.
    """
    positives = F.col("positives")
    negatives = F.col("negatives")
    score = F.col("score")
    running_window = (
        Window.partitionBy(*by, BUCKET_COLUMN)
        .orderBy(score)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    bucket_stats = (
        slice_by_range(
            materialize(_count_outcomes(outcomes, *by, "score"), "score-counts"),
            [*by, "score"],
        )
        .dealt_out()
        .withColumn(
            "points",
            widen_count(positives)
            * (2 * F.sum(negatives).over(running_window) - negatives),
        )
        .groupBy(*by, BUCKET_COLUMN)
        .agg(
            *(F.sum(name).alias(name) for name in ("positives", "negatives", "points")),
            F.sum(score * (positives + negatives)).alias("score_sum"),
            F.sum(F.when(score > THRESHOLD, positives).otherwise(0)).alias("tp"),
            F.sum(F.when(score <= THRESHOLD, negatives).otherwise(0)).alias("tn"),
        )
    )
    preceding_negatives = (
        F.sum(negatives).over(Window.partitionBy(*by).orderBy(BUCKET_COLUMN))
        - negatives
    )
    return (
        bucket_stats.withColumn(
            "points", F.col("points") + 2 * widen_count(positives) * preceding_negatives
        )
        .groupBy(*by)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in (
                    "positives",
                    "negatives",
                    "points",
                    "score_sum",
                    "tp",
                    "tn",
                )
            )
        )
        .withColumn("max_points", 2 * widen_count(positives) * negatives)
        .withColumn("auc", F.expr("try_divide(double(points), double(max_points))"))
    )


def flag_auc(
    scores: DataFrame, by: Sequence[str] = SCORE_GROUP_COLUMNS, decimals: int = 5
) -> DataFrame:
    """Compute the late flag's AUC from raw scores and from scores thresholded to 0 or 1."""
    hard_points = widen_count("tp") * F.col("negatives") + widen_count("tn") * F.col(
        "positives"
    )
    return ranking_summary(_binary_outcomes(scores), by).select(
        *by,
        F.col("positives").alias("n_late"),
        F.col("negatives").alias("n_on_time"),
        rounded_ratio("points", "max_points", decimals).alias("auc"),
        rounded_ratio(hard_points, "max_points", decimals).alias("auc_hard"),
    )


def metrics_by_segment(
    scores: DataFrame,
    by: Sequence[str] = SCORE_GROUP_COLUMNS,
    segment_columns: Sequence[str] = SEGMENT_COLUMNS,
) -> DataFrame:
    """Compute the late rate, mean score, accuracy and AUC for each value of each segment column."""
    outcomes = (
        _binary_outcomes(scores)
        .withColumns(
            {
                name: null_to_unknown(F.col(name).cast("string"))
                for name in segment_columns
            }
        )
        .unpivot(
            [*by, "score", "positive"],
            list(segment_columns),
            "segment_column",
            "segment",
        )
    )
    keys = [*by, "segment_column", "segment"]
    return (
        ranking_summary(outcomes, keys)
        .withColumn("n_rows", F.col("positives") + F.col("negatives"))
        .selectExpr(
            *keys,
            "n_rows",
            "positives / n_rows AS late_share",
            "score_sum / n_rows AS mean_score",
            "(tp + tn) / n_rows AS accuracy",
            "auc",
        )
    )


def class_auc(
    scores: DataFrame,
    by: Sequence[str] = SCORE_GROUP_COLUMNS,
    classes: Sequence[str] = CLASSES,
) -> DataFrame:
    """Compute one-vs-rest AUC from each class's probabilities, with ``macro`` and ``weighted`` averages."""
    outcomes = (
        scores.filter(is_class_evaluable(classes))
        .withColumn("true_index", label_index(DELAY_CLASS, classes))
        .select(*by, "true_index", F.posexplode(CLASS_SCORES).alias("index", "score"))
        .withColumn("positive", F.expr("int(index = true_index)"))
    )
    class_metrics = ranking_summary(outcomes, [*by, "index"]).select(
        *by,
        label_at("index", classes).alias("class_label"),
        F.col("positives").alias("support"),
        "auc",
    )
    weighted_mean = "try_divide(sum(auc * support), sum(IF(auc IS NULL, 0, support)))"
    return append_summary_rows(
        class_metrics,
        by,
        {"class_label": "'macro'", "support": "sum(support)", "auc": "avg(auc)"},
        {"class_label": "'weighted'", "support": "sum(support)", "auc": weighted_mean},
    )


def roc_curve(scores: DataFrame, by: Sequence[str] = SCORE_GROUP_COLUMNS) -> DataFrame:
    """Return one ROC point per distinct score in descending order, after an initial point above the maximum score."""
    score_counts = materialize(
        _count_outcomes(
            _binary_outcomes(scores).withColumn("descent", -F.col("score")),
            *by,
            "descent",
        ),
        "roc",
    )
    group_totals = score_counts.groupBy(*by).agg(
        *(F.sum(name).alias(name) for name in ("positives", "negatives"))
    )
    aggregates = {
        "point_no": running_count(),
        "tp": running_sum("positives"),
        "fp": running_sum("negatives"),
    }
    points = with_running_aggregates(score_counts, aggregates, by=by, order=["descent"])
    point_expr = "struct(point_no, abs(descent) AS threshold, tp, fp)"
    origin_expr = (
        "struct(0L AS point_no, abs(descent) + 1 AS threshold, 0L AS tp, 0L AS fp)"
    )
    points = points.selectExpr(
        *by,
        f"inline(IF(point_no = 1, array({origin_expr}, {point_expr}), array({point_expr})))",
    )
    return join_summary(points, group_totals, by).selectExpr(
        *points.columns,
        "try_divide(tp, positives) AS tpr",
        "try_divide(fp, negatives) AS fpr",
    )


def auc_from_bins(
    scores: DataFrame,
    by: Sequence[str] = SCORE_GROUP_COLUMNS,
    n_thresholds: int = AUC_THRESHOLDS,
) -> DataFrame:
    """Approximate AUC with fixed bins. Only pairs in the same bin have unknown order, which determines ``max_error``."""
    binned = _binary_outcomes(scores).withColumn(
        "bin", F.greatest(count_edges_below("score", n_thresholds - 1), F.lit(1))
    )
    preceding_negatives = F.sum("negatives").over(
        Window.partitionBy(*by).orderBy("bin")
    ) - F.col("negatives")
    total_pairs = "double(sum(positives)) * sum(negatives)"
    return (
        _count_outcomes(binned, *by, "bin")
        .withColumn("below", preceding_negatives)
        .groupBy(*by)
        .agg(
            F.expr(
                f"try_divide(sum(positives * (below + negatives / 2)), {total_pairs})"
            ).alias("auc_binned"),
            F.expr(
                f"try_divide(sum(positives * (negatives / 2)), {total_pairs})"
            ).alias("max_error"),
        )
    )
