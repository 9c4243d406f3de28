"""Queries that evaluate logged scores, per model and split."""

from pyspark.sql import DataFrame, SparkSession

from quayside.functions.labels import THRESHOLD
from quayside.jobs.evaluate import evaluate_and_log, publish_reports
from quayside.operators import class_reports, confusion, distributions, losses, roc
from quayside.sources.tables import read_table
from quayside.workspace import resolve_output_dir


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scores")


def _class_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return confusion.class_confusion_counts(_read_scores(spark, data_dir))


def evaluate_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute cross-entropy loss, accuracy and mean absolute error for both model heads."""
    return evaluate_and_log(
        _read_scores(spark, data_dir), resolve_output_dir(spark, output_dir)
    )


def binary_confusion(
    spark: SparkSession, data_dir: str, threshold: float = THRESHOLD
) -> DataFrame:
    """Compute the confusion matrix for the late flag."""
    return confusion.binary_confusion_matrix(
        _read_scores(spark, data_dir), threshold=threshold
    )


def binary_confusion_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cell labels and caption for a chart of the late flag's confusion matrix."""
    return confusion.build_binary_chart_labels(_read_scores(spark, data_dir))


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, precision, recall, F1 and confusion counts for the late flag."""
    return confusion.compute_binary_metrics(_read_scores(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall for the late flag across decision thresholds."""
    return confusion.sweep_thresholds(_read_scores(spark, data_dir))


def class_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay class confusion matrix, normalised by true class, predicted class and total."""
    return confusion.class_matrix(_class_confusion_counts(spark, data_dir))


def confusion_cell_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build cell labels for a chart of the class confusion matrix: count and percentage of the true class."""
    return confusion.build_class_chart_labels(_class_confusion_counts(spark, data_dir))


def one_vs_rest_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a one-vs-rest confusion matrix for each delay class."""
    return confusion.one_vs_rest_counts(_read_scores(spark, data_dir))


def class_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, plus accuracy and averages, and write a text report."""
    return publish_reports(
        _read_scores(spark, data_dir),
        ["class_report"],
        resolve_output_dir(spark, output_dir),
    )["class_report"]


def head_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often a model's binary and multiclass heads agree on whether a container is late."""
    return losses.compare_heads(_read_scores(spark, data_dir))


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare models pairwise, counting the rows that both, only one or neither predicts correctly."""
    return losses.compare_models(_read_scores(spark, data_dir))


def segment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and AUC for the late flag per carrier, per port and per month."""
    return roc.metrics_by_segment(_read_scores(spark, data_dir))


def roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curve for the late flag."""
    return roc.roc_curve(_read_scores(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact AUC for the late flag, from both raw and thresholded scores."""
    return roc.flag_auc(_read_scores(spark, data_dir))


def binned_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fast, binned AUC approximation monitored during training, with its error bound."""
    return roc.auc_from_bins(_read_scores(spark, data_dir))


def class_auc_hard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each class's ROC point and AUC from the predicted labels."""
    return class_reports.hard_class_auc(_class_confusion_counts(spark, data_dir))


def class_auc_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each class's exact AUC from the predicted probabilities."""
    return roc.class_auc(_read_scores(spark, data_dir))


def score_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median score for late and for on-time rows."""
    return distributions.medians_with_train_baseline(_read_scores(spark, data_dir))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate score quantiles for late and for on-time rows."""
    return distributions.approximate_quantiles(_read_scores(spark, data_dir))


def score_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate smoothed score density curves for late and for on-time rows."""
    return distributions.density(_read_scores(spark, data_dir))


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the calibration curve of predicted late probability against observed late rate."""
    return distributions.calibration_curve(_read_scores(spark, data_dir))
