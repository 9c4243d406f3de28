"""Predefined training recipes, each with its targets, split policy and reports."""

from dataclasses import dataclass, field

from quayside.models.fitting import Schedule
from quayside.operators.class_weights import BALANCED, UNWEIGHTED, WEIGHTINGS
from quayside.operators.splits import (
    LATEST_MONTHS,
    RELEASE_SPLIT,
    THREE_WAY_BY_CLASS,
    THREE_WAY_BY_FLAG,
    SplitPolicy,
)
from quayside.schema import CLASS_SCORES, LATE_SCORE


@dataclass(frozen=True)
class Recipe:
    """Configuration for a training job.

    ``outputs`` selects the heads. With ``chained``, the class head also takes the late score as input.
    ``weighting`` sets class weights based on the first head's label. Every run saves its test set as a
    table, and ``exports_test_rows`` also exports it as gzipped CSV.
    """

    name: str
    outputs: tuple[str, ...]
    split: SplitPolicy
    hidden: tuple[int, ...] = (64, 32)
    chained: bool = False
    schedule: Schedule = field(default_factory=Schedule)
    weighting: str = UNWEIGHTED
    reports: tuple[str, ...] = ()
    exports_test_rows: bool = False

    def __post_init__(self) -> None:
        if self.outputs not in (
            (LATE_SCORE,),
            (CLASS_SCORES,),
            (LATE_SCORE, CLASS_SCORES),
        ):
            raise ValueError(
                f"outputs must be {LATE_SCORE}, {CLASS_SCORES} or both in that order"
            )
        if self.chained and len(self.outputs) < 2:
            raise ValueError("a chained model needs both heads")
        if self.weighting not in WEIGHTINGS:
            raise ValueError(f"weighting must be one of {WEIGHTINGS}")


_BOTH_HEADS = (LATE_SCORE, CLASS_SCORES)
_FLAG_REPORTS = ("flag_confusion", "test_score_medians", "test_score_density")
_ROC_REPORTS = ("roc_points", "roc_auc")
_CLASS_REPORTS = ("class_confusion", "class_report", "class_auc_hard")

FINAL_CHAINED = Recipe(
    "chained_final",
    _BOTH_HEADS,
    RELEASE_SPLIT,
    chained=True,
    schedule=Schedule(epochs=8, decay=0.7),
    reports=_FLAG_REPORTS + _CLASS_REPORTS,
    exports_test_rows=True,
)
DEV_CHAINED = Recipe(
    "chained_dev",
    _BOTH_HEADS,
    THREE_WAY_BY_CLASS,
    chained=True,
    reports=_FLAG_REPORTS + _ROC_REPORTS + _CLASS_REPORTS,
)
TWO_HEADS = Recipe("two_heads", _BOTH_HEADS, THREE_WAY_BY_CLASS)
LATE_FLAG_ONLY = Recipe(
    "binary_dev", (LATE_SCORE,), THREE_WAY_BY_FLAG, reports=_FLAG_REPORTS + _ROC_REPORTS
)
DELAY_CLASS_ONLY = Recipe(
    "multiclass_dev",
    (CLASS_SCORES,),
    THREE_WAY_BY_CLASS,
    reports=(*_CLASS_REPORTS, "one_vs_rest"),
)
CLASS_WEIGHTED = Recipe(
    "binary_weighted",
    (LATE_SCORE,),
    THREE_WAY_BY_FLAG,
    weighting=BALANCED,
    reports=("flag_confusion",),
)
LATEST_MONTH = Recipe(
    "binary_by_month", (LATE_SCORE,), LATEST_MONTHS, reports=("roc_auc",)
)

_ALL = (
    FINAL_CHAINED,
    DEV_CHAINED,
    TWO_HEADS,
    LATE_FLAG_ONLY,
    DELAY_CLASS_ONLY,
    CLASS_WEIGHTED,
    LATEST_MONTH,
)
RECIPES = {recipe.name: recipe for recipe in _ALL}

# Candidate models for the late flag, simplest first.
LATE_FLAG_CANDIDATES = (
    Recipe("plain", (LATE_SCORE,), THREE_WAY_BY_FLAG, hidden=()),
    Recipe("deep", (LATE_SCORE,), THREE_WAY_BY_FLAG, hidden=(64, 32)),
)
