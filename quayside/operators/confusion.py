"""Confusion matrices for the late flag and the lateness classes.

Scores are first aggregated to a few cells per group, so window functions only run over those cells.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.labels import (
    THRESHOLD,
    argmax,
    label_at,
    label_index,
    predicted_flag,
)
from quayside.functions.ratios import (
    count_edges_below,
    rounded_ratio,
    divide_or_zero,
    widen_count,
)
from quayside.functions.scores import is_class_evaluable, is_flag_evaluable
from quayside.schema import (
    CLASS_SCORES,
    CLASSES,
    DELAY_CLASS,
    LATE_FLAG,
    LATE_SCORE,
    SCORE_GROUP_COLUMNS,
)

# Totals a cell can be normalised by: rows with its true label, rows with its predicted label, or all rows.
MARGINS = ("true", "pred", "all")

_PRECISION_AND_RECALL = (
    "try_divide(tp, tp + fp) AS late_precision",
    "try_divide(tp, tp + fn) AS late_recall",
)


def _confusion_count_columns(actual: Column, predicted: Column) -> list[Column]:
    return [
        F.count_if(actual & predicted).alias("tp"),
        F.count_if(~actual & predicted).alias("fp"),
        F.count_if(~actual & ~predicted).alias("tn"),
        F.count_if(actual & ~predicted).alias("fn"),
    ]


def binary_confusion_counts(
    scores: DataFrame,
    by: Sequence[str] = SCORE_GROUP_COLUMNS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Count true and false positives and negatives for the late flag, with late as the positive class."""
    counts = _confusion_count_columns(
        F.col(LATE_FLAG) == 1, predicted_flag(LATE_SCORE, threshold) == 1
    )
    return scores.filter(is_flag_evaluable()).groupBy(*by).agg(*counts)


def _unpivot_binary_counts(counts: DataFrame) -> DataFrame:
    """Unpivot each row of :func:`binary_confusion_counts` into four cells with row, column and grand totals."""
    stack_expr = """
        stack(4, 0, 0, 'TN', tn, tn + fp, tn + fn,
                 0, 1, 'FP', fp, tn + fp, fp + tp,
                 1, 0, 'FN', fn, fn + tp, tn + fn,
                 1, 1, 'TP', tp, fn + tp, fp + tp) AS (y_true, y_pred, outcome, n_rows, n_true, n_pred)
    """
    return counts.selectExpr("*", stack_expr, "tp + fp + tn + fn AS n_all")


def binary_confusion_matrix(
    scores: DataFrame,
    by: Sequence[str] = SCORE_GROUP_COLUMNS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the late flag's 2x2 confusion matrix, both as counts and normalised by true label."""
    cells = _unpivot_binary_counts(binary_confusion_counts(scores, by, threshold))
    return cells.select(
        *by,
        "y_true",
        "y_pred",
        "n_rows",
        divide_or_zero("n_rows", "n_true").alias("share_of_true"),
    )


def compute_binary_metrics(
    scores: DataFrame,
    by: Sequence[str] = SCORE_GROUP_COLUMNS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Compute the confusion counts, accuracy, precision, recall and F1. Undefined metrics are null."""
    return binary_confusion_counts(scores, by, threshold).selectExpr(
        "*",
        "(tp + tn) / (tp + fp + tn + fn) AS accuracy",
        *_PRECISION_AND_RECALL,
        "IF(tp > 0, 2 * tp / (2 * tp + fp + fn), NULL) AS late_f1",
    )


def sweep_thresholds(
    scores: DataFrame, by: Sequence[str] = SCORE_GROUP_COLUMNS
) -> DataFrame:
    """Compute confusion counts, precision and recall at thresholds in 1% steps, from one histogram per group."""
    label_counts = F.struct(
        F.sum(LATE_FLAG).alias("late"), F.sum(1 - F.col(LATE_FLAG)).alias("on_time")
    )
    group_window = Window.partitionBy(*by)
    cumulative_window = group_window.orderBy("threshold_pct")
    n_late, n_on_time = (
        F.expr(f"coalesce(try_element_at(bins, threshold_pct).{field}, 0)")
        for field in ("late", "on_time")
    )
    return (
        scores.filter(is_flag_evaluable())
        .groupBy(*by, count_edges_below(LATE_SCORE, 100).alias("bin"))
        .agg(label_counts.alias("tallies"))
        .groupBy(*by)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin", "tallies"))).alias("bins")
        )
        .selectExpr("*", "explode(sequence(0, 100)) AS threshold_pct")
        .select(
            *by,
            "threshold_pct",
            (
                F.sum(n_late).over(group_window) - F.sum(n_late).over(cumulative_window)
            ).alias("tp"),
            (
                F.sum(n_on_time).over(group_window)
                - F.sum(n_on_time).over(cumulative_window)
            ).alias("fp"),
            F.sum(n_on_time).over(cumulative_window).alias("tn"),
            F.sum(n_late).over(cumulative_window).alias("fn"),
        )
        .selectExpr("*", *_PRECISION_AND_RECALL)
    )


def one_vs_rest_counts(
    scores: DataFrame,
    by: Sequence[str] = SCORE_GROUP_COLUMNS,
    classes: Sequence[str] = CLASSES,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Compute one-vs-rest confusion counts for each class by thresholding its probability."""
    return (
        scores.filter(is_class_evaluable(classes))
        .withColumn("true_index", label_index(DELAY_CLASS, classes))
        .select(*by, "true_index", F.posexplode(CLASS_SCORES).alias("index", "score"))
        .groupBy(*by, "index")
        .agg(
            *_confusion_count_columns(
                F.col("true_index") == F.col("index"), F.col("score") > threshold
            )
        )
        .select(
            *by, label_at("index", classes).alias("class_label"), "tp", "fp", "fn", "tn"
        )
    )


def class_confusion_counts(
    scores: DataFrame,
    by: Sequence[str] = SCORE_GROUP_COLUMNS,
    classes: Sequence[str] = CLASSES,
) -> DataFrame:
    """Count rows for each observed pair of true and most probable class. Supports streaming DataFrames."""
    predicted = label_at(argmax(CLASS_SCORES), classes)
    return (
        scores.filter(is_class_evaluable(classes))
        .groupBy(
            *by,
            F.col(DELAY_CLASS).alias("true_class"),
            predicted.alias("predicted_class"),
        )
        .agg(F.count("*").alias("n_rows"))
    )


def with_margins(
    cells: DataFrame,
    by: Sequence[str] = SCORE_GROUP_COLUMNS,
    classes: Sequence[str] = CLASSES,
) -> DataFrame:
    """Fill missing cells with zero and add the row, column, diagonal and grand totals to each cell."""
    n_classes = len(classes)
    cell_index = label_index("true_class", classes) * n_classes + label_index(
        "predicted_class", classes
    )
    diagonal_count = F.expr("IF(true_class = predicted_class, n_rows, 0)")
    return (
        cells.groupBy(*by)
        .agg(
            F.map_from_entries(F.collect_list(F.struct(cell_index, "n_rows"))).alias(
                "filled"
            )
        )
        .selectExpr("*", f"explode(sequence(0, {n_classes * n_classes - 1})) AS place")
        .select(
            *by,
            label_at(F.expr(f"int(place DIV {n_classes})"), classes).alias(
                "true_class"
            ),
            label_at(F.col("place") % n_classes, classes).alias("predicted_class"),
            F.expr("coalesce(try_element_at(filled, place), 0)").alias("n_rows"),
        )
        .withColumns(
            {
                "n_true": F.sum("n_rows").over(Window.partitionBy(*by, "true_class")),
                "n_pred": F.sum("n_rows").over(
                    Window.partitionBy(*by, "predicted_class")
                ),
                "n_all": F.sum("n_rows").over(Window.partitionBy(*by)),
                "n_right": F.sum(diagonal_count).over(Window.partitionBy(*by)),
            }
        )
    )


def class_matrix(
    cells: DataFrame,
    by: Sequence[str] = SCORE_GROUP_COLUMNS,
    classes: Sequence[str] = CLASSES,
) -> DataFrame:
    """Build the full confusion matrix and its accuracy from :func:`class_confusion_counts`.

    Each count is also normalised by true class, by predicted class and by the grand total.
    """
    return with_margins(cells, by, classes).select(
        *by,
        "true_class",
        "predicted_class",
        "n_rows",
        *(
            divide_or_zero("n_rows", f"n_{margin}").alias(f"share_by_{margin}")
            for margin in MARGINS
        ),
        divide_or_zero("n_right", "n_all").alias("accuracy"),
    )


def _format_cell_label(
    heading: Column | None, with_count: bool, percent_of: str | None
) -> Column:
    if percent_of not in (*MARGINS, None):
        raise ValueError(
            f"cannot give a percentage of {percent_of!r}; choose from {MARGINS}"
        )
    lines = [] if heading is None else [heading]
    if with_count:
        lines.append(F.format_number("n_rows", 0))
    if percent_of:
        percent = F.coalesce(
            rounded_ratio(widen_count("n_rows") * 100, f"n_{percent_of}", 2), F.lit(0.0)
        )
        lines.append(F.format_string("%.2f%%", percent))
    return F.concat_ws("\n", *lines).alias("cell_label")


def build_class_chart_labels(
    cells: DataFrame,
    by: Sequence[str] = SCORE_GROUP_COLUMNS,
    classes: Sequence[str] = CLASSES,
    *,
    heading: Column | None = None,
    with_count: bool = True,
    percent_of: str | None = "true",
) -> DataFrame:
    """Build a chart label for every cell of the full matrix from :func:`class_confusion_counts`.

    Each label has optional lines for a heading, the count and a percentage. ``percent_of`` is one of
    :data:`MARGINS` or None. ``heading`` may reference the cell's columns.
    """
    cell_label = _format_cell_label(heading, with_count, percent_of)
    return with_margins(cells, by, classes).select(
        *by, "true_class", "predicted_class", cell_label
    )


def build_binary_chart_labels(
    scores: DataFrame,
    by: Sequence[str] = SCORE_GROUP_COLUMNS,
    threshold: float = THRESHOLD,
    *,
    with_count: bool = True,
    percent_of: str | None = "true",
) -> DataFrame:
    """Build cell labels headed TN, FP, FN or TP, and a ``caption``, for the late flag's confusion matrix chart.

    The caption has one line each for accuracy, precision, recall and F1. Undefined metrics are omitted.
    """
    metric_ratios = {
        "accuracy": ("tp + tn", "tp + fp + tn + fn"),
        "precision": ("tp", "tp + fp"),
        "recall": ("tp", "tp + fn"),
        "F1": ("2 * nullifzero(tp)", "2 * tp + fp + fn"),
    }
    caption_lines = (
        F.concat(
            F.lit(f"{name} "),
            F.format_number(
                rounded_ratio(F.expr(numerator), F.expr(denominator), 4), 4
            ),
        )
        for name, (numerator, denominator) in metric_ratios.items()
    )
    counts = binary_confusion_counts(scores, by, threshold).withColumn(
        "caption", F.concat_ws("\n", *caption_lines)
    )
    cell_label = _format_cell_label(F.col("outcome"), with_count, percent_of)
    return _unpivot_binary_counts(counts).select(
        *by, "y_true", "y_pred", cell_label, "caption"
    )
