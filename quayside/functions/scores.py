"""Validity checks and per-row errors for evaluating scored rows."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.functions.labels import argmax, label_index, predicted_flag
from quayside.schema import CLASS_SCORES, CLASSES, DELAY_CLASS, LATE_FLAG, LATE_SCORE

# Probabilities are clipped to [EPSILON, 1 - EPSILON] before taking the log.
EPSILON = 1e-7


def has_late_score() -> Column:
    return F.col(LATE_SCORE).between(0, 1)


def has_class_scores(classes: Sequence[str] = CLASSES) -> Column:
    """Check for one score in [0, 1] per class. The check is unrolled per element so it supports codegen."""
    range_checks = (
        f"get({CLASS_SCORES}, {index}) BETWEEN 0 AND 1" for index in range(len(classes))
    )
    return F.expr(
        " AND ".join((f"array_size({CLASS_SCORES}) = {len(classes)}", *range_checks))
    )


def is_flag_evaluable() -> Column:
    return F.col(LATE_FLAG).isin(0, 1) & has_late_score()


def is_class_evaluable(classes: Sequence[str] = CLASSES) -> Column:
    """Check for a valid class label and class scores. A missing label never defaults to the first class."""
    return F.col(DELAY_CLASS).isin(*classes) & has_class_scores(classes)


def is_flag_correct() -> Column:
    return predicted_flag(LATE_SCORE) == F.col(LATE_FLAG)


def is_class_correct(classes: Sequence[str] = CLASSES) -> Column:
    return argmax(CLASS_SCORES) == label_index(DELAY_CLASS, classes)


def cross_entropy(true_class_prob: Column) -> Column:
    return -F.log(
        F.least(F.greatest(true_class_prob, F.lit(EPSILON)), F.lit(1 - EPSILON))
    )
