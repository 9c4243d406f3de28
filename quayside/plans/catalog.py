"""Registry of named queries for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from quayside.plans import (
    datasets,
    evaluation,
    features,
    preparation,
    runs,
    scoring,
    streams,
    training,
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the query modules by name, in pipeline order."""
    return {
        name: member
        for module in (
            preparation,
            features,
            datasets,
            training,
            evaluation,
            runs,
            scoring,
            streams,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
