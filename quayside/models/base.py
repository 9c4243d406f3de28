"""The model interface used by the scoring jobs."""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame


class ModelError(ValueError):
    """Raised when a stored model is incomplete or inconsistent."""


class Model(Protocol):
    """A scoring model. ``outputs`` names its heads: the late score, the class scores or both."""

    outputs: tuple[str, ...]
    classes: tuple[str, ...]

    def score(self, rows: DataFrame, row_key: Sequence[str]) -> DataFrame:
        """Add the model's output columns to ``rows``, which are uniquely identified by ``row_key``.

        Null text is treated as the placeholder value, and missing or infinite numbers as 0. Rows with
        out-of-vocabulary values are still scored, and a row's outputs depend only on its features.
        """
