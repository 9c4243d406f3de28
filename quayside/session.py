"""Spark session setup and execution helpers."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Keep the last value of a duplicate JSON key. Otherwise, such requests need the slower fallback parse.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Recording the Python call site of every expression costs milliseconds per column operation.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs run many queries. Share generated code across them and the sessions used for caching and streaming.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

# For stages that send a lot of data to Python. Small batches let the JVM and Python run concurrently. Large
# batches also grow the workers' socket buffers to the kernel limit, where a lost packet can stall a task.
SMALL_ARROW_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "400k"}

_MAX_CONCURRENT_ACTIONS = 16


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults. On a cluster, let spark-submit set ``master``."""
    builder = SparkSession.builder.appName("quayside").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS_SETTING, None) is None:
        spark.conf.set(SHUFFLE_PARTITIONS_SETTING, get_default_parallelism(spark))
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_default_parallelism(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame and unpersist it on exit. Lost partitions are recomputed from their lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def repartition_if_needed(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Repartition a file-backed DataFrame by its unique ``key`` if the scan would leave most cores idle.

    Each Parquet row group is read by a single task, regardless of the processing cost. Tables with enough
    files or row groups already have sufficient parallelism and are not shuffled.
    """
    n_cores = get_default_parallelism(rows.sparkSession)
    if not 0 < len(rows.inputFiles()) < n_cores:
        return rows
    n_nonempty_partitions = len(
        rows.select(F.spark_partition_id()).distinct().take(n_cores)
    )
    return (
        rows.repartition(n_cores, *key) if 2 * n_nonempty_partitions < n_cores else rows
    )


def run_concurrently(
    spark: SparkSession,
    *actions: Callable[[], Any],
    max_workers: int = _MAX_CONCURRENT_ACTIONS
) -> list[Any]:
    """Run independent Spark actions, up to ``max_workers`` at a time, and return their results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
