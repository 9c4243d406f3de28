"""Per-class reports derived from a confusion matrix.

The reports take the output of :func:`quayside.operators.confusion.class_confusion_counts` rather than
scored rows, so they can share a single pass over the scores or use counts maintained by a streaming query.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.labels import label_index
from quayside.functions.ratios import divide_or_zero
from quayside.operators.confusion import with_margins
from quayside.schema import CLASSES, SCORE_GROUP_COLUMNS

# Macro is the mean per-class AUC, weighted is that mean weighted by support, and micro pools the class counts.
AUC_AVERAGES = {
    "macro": "avg(auc)",
    "weighted": "try_divide(sum(auc * n_true), sum(IF(auc IS NULL, 0, n_true)))",
    "micro": "(try_divide(sum(tp), sum(n_true)) + 1 - try_divide(sum(fp), sum(n_other))) / 2",
}

_METRIC_COLUMNS = ("precision_score", "recall_score", "f1_score")
# Summary rows of the report, with their metrics as SQL aggregates over the per-class rows.
_SUMMARY_AGGREGATES = {
    "accuracy": {"f1_score": "max(n_right) / sum(support)"},
    "macro avg": {name: f"avg({name})" for name in _METRIC_COLUMNS},
    "weighted avg": {
        name: f"sum({name} * support) / sum(support)" for name in _METRIC_COLUMNS
    },
}


def append_summary_rows(
    df: DataFrame, by: Sequence[str], *summaries: Mapping[str, str]
) -> DataFrame:
    """Append rows of SQL aggregates to each group, which should be small. Columns a summary omits are null."""
    column_types = {name: data_type for name, data_type in df.dtypes if name not in by}
    summary_rows = (
        F.struct(
            *(
                F.expr(
                    f"CAST({summary.get(name, 'NULL')} AS {column_types[name]}) AS {name}"
                )
                for name in column_types
            )
        )
        for summary in summaries
    )
    all_rows = F.concat(F.collect_list(F.struct(*column_types)), F.array(*summary_rows))
    return df.groupBy(*by).agg(all_rows.alias("lines")).select(*by, F.inline("lines"))


def _diagonal_cells(
    cells: DataFrame, by: Sequence[str], classes: Sequence[str]
) -> DataFrame:
    return with_margins(cells, by, classes).filter("true_class = predicted_class")


def classification_report(
    cells: DataFrame,
    by: Sequence[str] = SCORE_GROUP_COLUMNS,
    classes: Sequence[str] = CLASSES,
) -> DataFrame:
    """Compute precision, recall, F1 and support per class (0 where undefined), plus accuracy and averages."""
    class_metrics = _diagonal_cells(cells, by, classes).select(
        *by,
        F.col("true_class").alias("report_line"),
        divide_or_zero("n_rows", "n_pred").alias("precision_score"),
        divide_or_zero("n_rows", "n_true").alias("recall_score"),
        divide_or_zero(2 * F.col("n_rows"), F.col("n_pred") + F.col("n_true")).alias(
            "f1_score"
        ),
        F.col("n_true").alias("support"),
        "n_right",
    )
    summaries = (
        {
            "report_line": f"'{label}'",
            "support": "sum(support)",
            **_SUMMARY_AGGREGATES[label],
        }
        for label in _SUMMARY_AGGREGATES
    )
    return append_summary_rows(class_metrics, by, *summaries).drop("n_right")


def format_classification_reports(
    report: DataFrame,
    by: Sequence[str] = SCORE_GROUP_COLUMNS,
    classes: Sequence[str] = CLASSES,
) -> DataFrame:
    """Format each group's :func:`classification_report` as fixed-width ``text`` with two decimal places."""
    row_labels = [*classes, *_SUMMARY_AGGREGATES]
    line_format = f"%{max(map(len, row_labels))}s %10s%10s%10s%10s"
    formatted_metrics = [
        F.coalesce(F.format_number(name, 2), F.lit("")) for name in _METRIC_COLUMNS
    ]
    blank_line = F.when(
        F.col("report_line").isin(classes[0], "accuracy"), "\n"
    ).otherwise("")
    line = F.concat(
        blank_line,
        F.format_string(line_format, "report_line", *formatted_metrics, "support"),
    )
    lines = F.sort_array(
        F.collect_list(
            F.struct(label_index("report_line", row_labels), line.alias("line"))
        )
    )["line"]
    header = line_format % ("", "precision", "recall", "f1-score", "support")
    return report.groupBy(*by).agg(
        F.concat_ws("\n", F.lit(header), lines).alias("text")
    )


def hard_class_auc(
    cells: DataFrame,
    by: Sequence[str] = SCORE_GROUP_COLUMNS,
    classes: Sequence[str] = CLASSES,
    averages: Sequence[str] = ("macro",),
) -> DataFrame:
    """Compute each class's ROC point and AUC from predicted labels, plus rows for the requested :data:`AUC_AVERAGES`."""
    if unknown := set(averages) - set(AUC_AVERAGES):
        raise ValueError(
            f"unknown averages {sorted(unknown)}; choose from {list(AUC_AVERAGES)}"
        )
    counts = _diagonal_cells(cells, by, classes).selectExpr(
        *by,
        "string(true_class) AS class_label",
        "n_rows AS tp",
        "n_pred - n_rows AS fp",
        "n_true",
        "n_all - n_true AS n_other",
    )
    roc_points = counts.selectExpr(
        "*", "try_divide(tp, n_true) AS tpr", "try_divide(fp, n_other) AS fpr"
    )
    summaries = (
        {"class_label": f"'{name}'", "auc": AUC_AVERAGES[name]} for name in averages
    )
    report = append_summary_rows(
        roc_points.selectExpr("*", "(tpr + 1 - fpr) / 2 AS auc"), by, *summaries
    )
    return report.select(*by, "class_label", "tpr", "fpr", "auc")
