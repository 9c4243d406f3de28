"""Readers for scoring requests stored as a Parquet or JSON Lines log, or as one request body per file."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from quayside.schema import TABLE_SCHEMAS, to_ddl

BODY_FILE_FORMAT = "bodies"
REQUEST_FORMATS = ("parquet", "json", BODY_FILE_FORMAT)

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def load_requests(
    reader: DataFrameReader | DataStreamReader, path: str, file_format: str
) -> DataFrame:
    """Load ``request_id``, ``received_at`` and ``body`` using a batch or streaming reader.

    If a body file's name starts with a number and a dot, as in ``17.json``, that number is the request
    ID. Otherwise the ID is the ``xxhash64`` of the file name.
    """
    if file_format != BODY_FILE_FORMAT:
        return (
            reader.schema(to_ddl(TABLE_SCHEMAS["requests"]))
            .format(file_format)
            .load(path)
        )
    file_name_expr = "substring_index(path, '/', -1)"
    return reader.load(path, "binaryFile", _FILE_SCHEMA).selectExpr(
        f"coalesce(try_cast(substring_index({file_name_expr}, '.', 1) AS bigint), xxhash64({file_name_expr})) AS request_id",
        "modificationTime AS received_at",
        r"regexp_replace(make_valid_utf8(string(content)), r'\A\x{FEFF}', '') AS body",
    )


def read_requests(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    return load_requests(spark.read, path, file_format)
