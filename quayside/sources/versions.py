"""Versioned directories that support replacing or appending data without deleting anything.

Each write goes to a new ``version=N`` subdirectory, which becomes visible once its commit marker exists
and is immutable from then on. A rerun therefore replaces all of a job's outputs atomically, an interrupted
run replaces nothing, and readers of the previous version are unaffected. No renames are needed, which
makes this safe on object stores. Only one writer per directory is supported at a time.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from quayside.sources import files

# Path alias for the current version, as in ``out/scoring/@current/predictions``.
CURRENT_VERSION_ALIAS = "@current"

_VERSION_KEY = "version"
_COMMIT_MARKER = "_FINISHED"


def list_numbered_folders(spark: SparkSession, folder: str, key: str) -> dict[int, str]:
    """Return the paths of the ``key=N`` subdirectories, keyed by N in descending order."""
    prefix = f"{key}="
    names = (
        child for child in files.list_names(spark, folder) if child.startswith(prefix)
    )
    return dict(
        sorted(
            ((int(child.removeprefix(prefix)), f"{folder}/{child}") for child in names),
            reverse=True,
        )
    )


def list_committed_versions(spark: SparkSession, folder: str) -> Iterator[str]:
    """Return the paths of the committed versions, newest first."""
    version_dirs = list_numbered_folders(spark, folder, _VERSION_KEY).values()
    return (
        path for path in version_dirs if files.exists(spark, f"{path}/{_COMMIT_MARKER}")
    )


def get_current_version(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest committed version, or None if there is none."""
    return next(list_committed_versions(spark, folder), None)


@contextmanager
def new_version(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a new version path and commit it as the current version if the block exits without an error."""
    next_version = (
        max(list_numbered_folders(spark, folder, _VERSION_KEY), default=0) + 1
    )
    path = f"{folder}/{_VERSION_KEY}={next_version}"
    yield path
    files.write_text(spark, f"{path}/{_COMMIT_MARKER}", "")


def resolve_version_path(spark: SparkSession, path: str) -> str:
    """Resolve a ``@current`` path segment to the directory's current version."""
    folder, alias_segment, suffix = f"{path}/".partition(f"/{CURRENT_VERSION_ALIAS}/")
    if not alias_segment:
        return path
    version_dir = get_current_version(spark, folder)
    if version_dir is None:
        raise FileNotFoundError(f"{folder} has no finished version")
    return f"{version_dir}/{suffix}".rstrip("/")
