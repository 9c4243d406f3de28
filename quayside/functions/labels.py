"""Conversions between labels, label indices, one-hot arrays and model outputs."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.functions.cleaning import as_column
from quayside.schema import CLASSES, DELAY_CLASS, LATE_FLAG

# A score must exceed this value to predict "late".
THRESHOLD = 0.5


def is_labelled(classes: Iterable = CLASSES) -> Column:
    """Return whether a row has valid labels for both targets. Never null."""
    return (F.col(LATE_FLAG).isin(0, 1) & F.col(DELAY_CLASS).isin(*classes)).eqNullSafe(
        True
    )


def label_index(label: Column | str, labels: Iterable = CLASSES) -> Column:
    """Return the zero-based index of a label in ``labels``, or -1 if not found."""
    return (F.array_position(F.lit(list(labels)), as_column(label)) - 1).cast("int")


def label_at(index: Column | str, labels: Iterable = CLASSES) -> Column:
    return F.get(F.lit(list(labels)), index)


def one_hot(label: Column | str, labels: Iterable = CLASSES) -> Column:
    """One-hot encode a label. Null and unknown labels encode as all zeros."""
    column = as_column(label)
    return F.array(*(column.eqNullSafe(value) for value in labels)).cast("array<int>")


def from_one_hot(encoded: Column | str, labels: Iterable = CLASSES) -> Column:
    """Decode a one-hot array. All zeros decode to null, whereas argmax would pick the first label."""
    return label_at((F.array_position(encoded, 1) - 1).cast("int"), labels)


def argmax(values: Column | str) -> Column:
    """Return the zero-based index of the maximum value, taking the first on ties."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")


def predicted_flag(score: Column | str, threshold: float = THRESHOLD) -> Column:
    """Binarize a score, giving 1 strictly above the threshold. At 0.5 this equals rounding half to even."""
    return (as_column(score) > threshold).cast("int")
