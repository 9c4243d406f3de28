"""Class imbalance experiment: train the same model with several class weighting schemes."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.labels import predicted_flag
from quayside.jobs.recipes import Recipe
from quayside.jobs.train import train_variants
from quayside.operators.class_reports import AUC_AVERAGES, hard_class_auc
from quayside.operators.class_weights import WEIGHTINGS
from quayside.operators.confusion import class_confusion_counts
from quayside.operators.lookup import join_summary
from quayside.operators.splits import THREE_WAY_BY_CLASS, THREE_WAY_BY_FLAG
from quayside.schema import (
    CLASS_SCORES,
    DELAY_CLASS,
    LATE_FLAG,
    LATE_SCORE,
    SCORE_GROUP_COLUMNS,
    SHIPMENT_KEY,
)
from quayside.sources.feature_specs import FeatureSpec

_HEADS_AND_SPLITS = {
    LATE_FLAG: ((LATE_SCORE,), THREE_WAY_BY_FLAG),
    DELAY_CLASS: ((CLASS_SCORES,), THREE_WAY_BY_CLASS),
}


def _compute_hard_aucs(
    scores: DataFrame, target: str, classes: Sequence[str], averages: Sequence[str]
) -> DataFrame:
    """Compute hard-label AUCs per model and split, with one ``auc_AVERAGE`` column per averaging method."""
    if target == LATE_FLAG:
        label_cols = F.col(LATE_FLAG).alias("true_class"), predicted_flag(
            LATE_SCORE
        ).alias("predicted_class")
        confusion = scores.groupBy(*SCORE_GROUP_COLUMNS, *label_cols).agg(
            F.count("*").alias("n_rows")
        )
        classes = (0, 1)
    else:
        confusion = class_confusion_counts(scores, classes=classes)
    auc_cols = (
        F.max(F.when(F.col("class_label") == name, F.col("auc"))).alias(f"auc_{name}")
        for name in averages
    )
    return (
        hard_class_auc(confusion, classes=classes, averages=averages)
        .groupBy(*SCORE_GROUP_COLUMNS)
        .agg(*auc_cols)
    )


def compare_weightings(
    df: DataFrame,
    spec: FeatureSpec,
    target: str,
    runs_dir: str,
    *,
    weightings: Sequence[str] = WEIGHTINGS,
    averages: Sequence[str] = tuple(AUC_AVERAGES),
    experiment: str = "class weightings",
    key: Sequence[str] = tuple(SHIPMENT_KEY),
) -> DataFrame:
    """Train one late-flag or delay-class model per weighting on the same split, and log each as a run.

    Returns the scored rows of all runs, labelled by ``weighting`` and joined to the hard-label AUCs per run and split.
    """
    variants = [
        Recipe(name, *_HEADS_AND_SPLITS[target], weighting=name) for name in weightings
    ]
    compute_aucs = partial(
        _compute_hard_aucs, target=target, classes=spec.classes, averages=averages
    )
    runs = train_variants(df, spec, variants, runs_dir, experiment, key, compute_aucs)
    scores = reduce(DataFrame.union, (run.scores for run in runs.values()))
    return join_summary(
        scores, compute_aucs(scores), SCORE_GROUP_COLUMNS
    ).withColumnRenamed("model_name", "weighting")
