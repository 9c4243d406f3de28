"""Jobs that write evaluation reports for scored rows or a saved model."""

from collections.abc import Callable, Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.jobs.runs import merge_metrics
from quayside.models.base import Model
from quayside.operators import class_reports, confusion, distributions, losses, roc
from quayside.operators.splits import SPLIT_COLUMN, TEST, VAL, in_split
from quayside.schema import (
    CLASS_SCORES,
    CLASSES,
    LATE_SCORE,
    SCORE_GROUP_COLUMNS,
    TABLE_SCHEMAS,
)
from quayside.session import run_concurrently, repartition_if_needed
from quayside.sources.run_folders import now_ms
from quayside.sources.tables import write_table
from quayside.sources.versions import new_version
from quayside.workspace import materialize

# Report builders that take the scored rows and the class labels.
_SCORE_REPORTS: dict[str, Callable[..., DataFrame]] = {
    "evaluation": losses.evaluate,
    "evaluation_by_month": partial(
        losses.evaluate, by=(*SCORE_GROUP_COLUMNS, "report_month")
    ),
    "flag_confusion": lambda scores, classes: confusion.binary_confusion_matrix(scores),
    "roc_points": lambda scores, classes: roc.roc_curve(scores),
    "roc_auc": lambda scores, classes: roc.flag_auc(scores),
    "test_score_medians": lambda scores, classes: distributions.medians(
        scores.filter(in_split(TEST))
    ),
    "test_score_density": lambda scores, classes: distributions.density(
        scores.filter(in_split(TEST))
    ),
    "one_vs_rest": lambda scores, classes: confusion.one_vs_rest_counts(
        scores.filter(in_split(VAL, TEST)), classes=classes
    ),
    "class_auc_scores": roc.class_auc,
}
# Report builders that take the multiclass confusion counts, which are computed once and shared.
_CONFUSION_REPORTS: dict[str, Callable[..., DataFrame]] = {
    "class_confusion": confusion.class_matrix,
    "class_report": class_reports.classification_report,
    "class_auc_hard": class_reports.hard_class_auc,
}
REPORTS = (*_SCORE_REPORTS, *_CONFUSION_REPORTS)
# Default reports for a saved model: those common to all models, and those for each output head.
_HOLDOUT_REPORTS = ("evaluation", "evaluation_by_month")
_HEAD_REPORTS = {
    LATE_SCORE: ("flag_confusion", "roc_auc"),
    CLASS_SCORES: tuple(_CONFUSION_REPORTS),
}


def write_reports(
    scores: DataFrame,
    names: Collection[str],
    output_dir: str,
    classes: Sequence[str] = CLASSES,
) -> dict[str, DataFrame]:
    """Write the selected :data:`REPORTS` concurrently, one table per report name, and return them.

    The classification report is also written as text per model and split, to ``class_report_text``.
    """
    if unknown := set(names) - set(REPORTS):
        raise ValueError(f"unknown reports {sorted(unknown)}; choose from {REPORTS}")
    needs_counts = any(name in _CONFUSION_REPORTS for name in names)
    counts = (
        materialize(confusion.class_confusion_counts(scores, classes=classes), "cells")
        if needs_counts
        else None
    )

    def write_report(name: str) -> DataFrame:
        builder, source = (
            (_CONFUSION_REPORTS[name], counts)
            if name in _CONFUSION_REPORTS
            else (_SCORE_REPORTS[name], scores)
        )
        report_df = write_table(
            builder(source, classes=classes), f"{output_dir}/{name}"
        )
        if name == "class_report":
            text_df = class_reports.format_classification_reports(
                report_df, classes=classes
            )
            text_df.write.partitionBy(*SCORE_GROUP_COLUMNS).text(
                f"{output_dir}/class_report_text"
            )
        return report_df

    return dict(
        zip(
            names,
            run_concurrently(
                scores.sparkSession, *(partial(write_report, name) for name in names)
            ),
        )
    )


def write_scores(
    df: DataFrame, model: Model, model_name: str, key: Sequence[str], path: str
) -> DataFrame:
    """Score rows already assigned to splits and write them with the schema the reports expect.

    Scores are null for any head the model lacks. An input ``class_weight`` column is preserved.
    """
    scored_df = model.score(df, key).withColumn("model_name", F.lit(model_name))
    schema = {
        name: data_type
        for name, data_type in TABLE_SCHEMAS["scores"].items()
        if name != "row_id"
    }
    columns = (
        (
            F.col(name)
            if name in scored_df.columns
            else F.lit(None).cast(data_type).alias(name)
        )
        for name, data_type in {**schema, "class_weight": "double"}.items()
    )
    return write_table(scored_df.select(*key, *columns), path)


def publish_reports(
    scores: DataFrame, names: Collection[str], output_dir: str
) -> dict[str, DataFrame]:
    """Compute the selected :data:`REPORTS` from logged scores, publish them to ``reports``, and return them."""
    with new_version(scores.sparkSession, f"{output_dir}/reports") as version_dir:
        return write_reports(scores, names, version_dir)


def log_figures(metrics: DataFrame, output_dir: str, experiment_id: str) -> None:
    """Merge per-split metrics, such as ``class_loss_test``, into the metrics table with one run per model."""
    metadata = {
        "experiment_id": F.lit(experiment_id),
        "ts": F.lit(now_ms()),
        "step": F.lit(0),
    }
    metric_rows = (
        losses.unpivot_metrics(metrics)
        .withColumnRenamed("model_name", "run_id")
        .withColumns(metadata)
    )
    merge_metrics(metric_rows, output_dir)


def evaluate_and_log(
    scores: DataFrame, output_dir: str, experiment_id: str = "evaluation"
) -> DataFrame:
    """Publish losses and errors per model and split, and log them as metrics with one run per model."""
    evaluation = publish_reports(scores, ["evaluation"], output_dir)["evaluation"]
    log_figures(evaluation, output_dir, experiment_id)
    return evaluation


def evaluate_model(
    holdout: DataFrame,
    model: Model,
    key: Sequence[str],
    output_dir: str,
    *,
    model_name: str = "stored",
    reports: Collection[str] | None = None,
) -> dict[str, DataFrame]:
    """Score a full holdout set with a saved model, publish ``scores`` and reports to ``holdout``, and return them.

    The default reports depend on the model's output heads.
    """
    if reports is None:
        reports = (
            *_HOLDOUT_REPORTS,
            *(name for head in model.outputs for name in _HEAD_REPORTS[head]),
        )
    test_df = repartition_if_needed(holdout, key).withColumn(SPLIT_COLUMN, F.lit(TEST))
    with new_version(holdout.sparkSession, f"{output_dir}/holdout") as version_dir:
        scores = write_scores(test_df, model, model_name, key, f"{version_dir}/scores")
        return {
            "scores": scores,
            **write_reports(scores, reports, version_dir, model.classes),
        }
