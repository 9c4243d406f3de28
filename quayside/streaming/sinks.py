"""Streaming table sinks with exactly-once semantics across restarts."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from quayside.sources.ledger import Ledger
from quayside.sources.tables import read_folders
from quayside.sources.versions import (
    get_current_version,
    new_version,
    list_numbered_folders,
)

_BATCH_KEY = "batch"


@dataclass(frozen=True)
class AppendOnlyTable:
    """An append-only table backed by Spark's file sink, which hides rows from uncommitted batches."""

    name: str
    schema: str

    def writer(self, df: DataFrame, output_dir: str) -> DataStreamWriter:
        return df.writeStream.format("parquet").option(
            "path", f"{output_dir}/{self.name}"
        )

    def read(self, spark: SparkSession, output_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(f"{output_dir}/{self.name}")


def _write_batch_idempotently(
    df: DataFrame, table_dir: str, batch_id: int, write_fn: Callable[[str], object]
) -> None:
    """Write a batch unless it is already committed. A replayed batch is still evaluated to rebuild streaming state."""
    spark = df.sparkSession
    batch_dir = f"{table_dir}/{_BATCH_KEY}={batch_id}"
    if get_current_version(spark, batch_dir):
        df.write.mode("append").format("noop").save()
        return
    with new_version(spark, batch_dir) as version_dir:
        write_fn(version_dir)


def _list_committed_batches(
    spark: SparkSession, table_dir: str, batch_ids: Iterable[int] | None = None
) -> Iterator[tuple[int, str]]:
    """Yield the ID and path of each committed batch in ``batch_ids`` (by default all batches, newest first)."""
    for batch_id in (
        list_numbered_folders(spark, table_dir, _BATCH_KEY)
        if batch_ids is None
        else batch_ids
    ):
        if version_dir := get_current_version(
            spark, f"{table_dir}/{_BATCH_KEY}={batch_id}"
        ):
            yield batch_id, version_dir


@dataclass(frozen=True)
class BatchTable:
    """A ``foreachBatch`` append sink with one directory per batch. The latest batch's manifest lists them all."""

    name: str
    schema: str
    file_format: str = "parquet"

    def _as_of(
        self, spark: SparkSession, output_dir: str, before: int | None
    ) -> tuple[Ledger, str | None]:
        ledger = Ledger(
            spark, f"{output_dir}/{self.name}", self.schema, self.file_format
        )
        committed_batches = _list_committed_batches(
            spark, ledger.store, None if before is None else reversed(range(before))
        )
        return ledger, next((version_dir for _, version_dir in committed_batches), None)

    def write(self, df: DataFrame, output_dir: str, batch_id: int) -> None:
        ledger, previous_version_dir = self._as_of(
            df.sparkSession, output_dir, batch_id
        )
        _write_batch_idempotently(
            df, ledger.store, batch_id, partial(ledger.append, df, previous_version_dir)
        )

    def read(
        self, spark: SparkSession, output_dir: str, *, before: int | None = None
    ) -> DataFrame:
        """Read all committed batches, or only those with an ID less than ``before``."""
        ledger, version_dir = self._as_of(spark, output_dir, before)
        return ledger.read(version_dir)


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table holding the latest row per key of a streaming aggregation.

    Each batch writes only the rows it changed. Every ``snapshot_every`` batches, a full snapshot is
    written instead, and readers start from the latest snapshot.
    """

    name: str
    schema: str
    key: tuple[str, ...]
    snapshot_every: int = 32

    def writer(self, aggregated_df: DataFrame, output_dir: str) -> DataStreamWriter:
        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            output_df = batch_df.withColumn(
                "changed_in", F.lit(batch_id).cast("bigint")
            )
            if batch_id and batch_id % self.snapshot_every == 0:
                existing_df = self._since_snapshot(
                    output_df.sparkSession, output_dir, reversed(range(batch_id))
                )
                output_df = self._latest(existing_df.unionByName(output_df))
            _write_batch_idempotently(
                output_df,
                f"{output_dir}/{self.name}",
                batch_id,
                output_df.write.parquet,
            )

        return aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch)

    def read(self, spark: SparkSession, output_dir: str) -> DataFrame:
        return self._latest(self._since_snapshot(spark, output_dir)).drop("changed_in")

    def _since_snapshot(
        self,
        spark: SparkSession,
        output_dir: str,
        batch_ids: Iterable[int] | None = None,
    ) -> DataFrame:
        paths = []
        for batch_id, path in _list_committed_batches(
            spark, f"{output_dir}/{self.name}", batch_ids
        ):
            paths.append(path)
            if batch_id % self.snapshot_every == 0:
                break
        return read_folders(spark, paths, f"{self.schema}, changed_in bigint")

    def _latest(self, changes_df: DataFrame) -> DataFrame:
        value_struct = F.struct(
            *(name for name in changes_df.columns if name not in self.key)
        )
        latest_df = changes_df.groupBy(*self.key).agg(
            F.max_by(value_struct, "changed_in").alias("latest")
        )
        return latest_df.select(*self.key, "latest.*")
