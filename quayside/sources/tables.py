"""Read and write Parquet tables with explicit schemas.

Writers in this package never overwrite: writing to an existing path raises an error. To replace an
output, write a new version of its directory (see :mod:`quayside.sources.versions`).
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from quayside.schema import TABLE_SCHEMAS, to_ddl

# Tuned for long numeric arrays with subsequences that repeat across rows. The codec only detects repeats
# within a single page, and only with plain (non-dictionary) encoding.
REPEATED_LIST_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "9",
    "parquet.enable.dictionary": "false",
    "parquet.page.size": str(16 * 1024 * 1024),
    "parquet.block.size": str(64 * 1024 * 1024),
}


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a standard table from ``data_dir`` using its declared schema."""
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[table_name])).parquet(
        table_path(data_dir, table_name)
    )


def read_folders(
    spark: SparkSession,
    folders: Iterable[str],
    schema: str,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read several directories into one DataFrame, which is empty if ``folders`` is empty."""
    paths = list(folders)
    if not paths:
        # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins against it.
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.load(paths, file_format, schema, **options)


def write_table(
    df: DataFrame,
    path: str,
    *,
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write ``df`` to a new path as Parquet and return a DataFrame that reads it back."""
    df.write.options(**options or {}).partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
