"""Shared scratch storage accessible to all executors."""

import functools
import tempfile
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from quayside.session import SMALL_ARROW_BATCHES, is_local, overridden
from quayside.sources import files
from quayside.sources.tables import write_table

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

# A job that materializes each step never rereads a completed step's shuffle files, so clean them up immediately.
_STEPWISE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    **SMALL_ARROW_BATCHES,
}

_command_scratch: list["Scratch"] = []


@functools.cache
def _create_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Create a per-process temporary directory that Python deletes on exit."""
    return tempfile.TemporaryDirectory(prefix="quayside-", ignore_cleanup_errors=True)


def shared_root(spark: SparkSession) -> str:
    """Return the cluster's shared directory. Only local sessions can fall back to a temporary directory."""
    root = (
        spark.conf.get(SHARED_DIR_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_DIR_CONFIG_KEY} to a folder that all executors can reach"
        )
    return _create_local_temp_dir().name


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a new path under the shared directory."""
    return output_dir or new_scratch_path(spark, "outputs")


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Truncate lineage by writing the rows to the shared directory, where they survive executor loss."""
    if _command_scratch:
        return _command_scratch[-1].store(rows, purpose)
    return write_table(rows, new_scratch_path(rows.sparkSession, purpose))


class Scratch:
    """Manages one job's intermediate tables. It only deletes directories that it created."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: dict[DataFrame, str] = {}

    def store(
        self, rows: DataFrame, purpose: str, *, vectors: Collection[str] = ()
    ) -> DataFrame:
        """Like :func:`materialize`, but for an intermediate table that the job's result does not read from.

        The columns named in ``vectors`` hold vector structs and are read back as Spark ML vectors.
        """
        path = new_scratch_path(self._spark, purpose)
        rows.write.parquet(path)
        fields = [
            StructField(field.name, VectorUDT()) if field.name in vectors else field
            for field in rows.schema
        ]
        materialized_df = self._spark.read.schema(StructType(fields)).parquet(path)
        self._folders[materialized_df] = path
        return materialized_df

    def release(self, *tables: DataFrame) -> None:
        """Delete tables returned by :meth:`store`. They must not be read afterwards."""
        for table in tables:
            files.remove(self._spark, self._folders.pop(table))

    def release_all(self) -> None:
        self.release(*self._folders)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[Scratch]:
    """Yield scratch space whose tables are deleted on exit. Materialize any result needed after the block."""
    scratch = Scratch(spark)
    try:
        with overridden(spark, _STEPWISE_SETTINGS):
            yield scratch
    finally:
        scratch.release_all()


@contextmanager
def whole_command(spark: SparkSession) -> Iterator[None]:
    """Scope a command that writes all its own outputs. Tables materialized inside the block are deleted on exit."""
    _command_scratch.append(Scratch(spark))
    try:
        yield
    finally:
        _command_scratch.pop().release_all()
