"""CSV import and export for tools outside Spark. Array columns are serialized as JSON strings."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.labels import from_one_hot, one_hot
from quayside.schema import CLASSES, DELAY_CLASS, MODEL_COLUMNS, SHIPMENT_KEY, to_ddl

# Escape quotes by doubling them and preserve whitespace. An explicit line separator stops the reader
# from auto-detecting one and then normalizing line breaks inside quoted values.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Gzipped multiline CSV is not splittable, so cap the file size to limit the work per read task.
_MAX_ROWS_PER_FILE = 1_000_000


def _is_array_type(data_type: str) -> bool:
    return data_type.startswith("array")


def _detect_line_separator(spark: SparkSession, path: str) -> str:
    """Detect the line separator (LF or Windows CRLF) from the header line."""
    header = spark.read.text(path, lineSep="\n").first()
    return "\r\n" if header and header.value.endswith("\r") else "\n"


def write_csv(df: DataFrame, path: str, *, compression: str = "gzip") -> None:
    """Write a DataFrame to a new directory as CSV files, each with a header."""
    json_columns = {
        column: F.to_json(column)
        for column, data_type in df.dtypes
        if _is_array_type(data_type)
    }
    writer = df.withColumns(json_columns).write.options(
        **_CSV_OPTIONS, maxRecordsPerFile=_MAX_ROWS_PER_FILE
    )
    writer.csv(path, compression=compression)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: Mapping[str, str],
    columns: Iterable[str] | None = None,
) -> DataFrame:
    """Read CSV files with the given ``schema`` and select ``columns`` (all by default).

    Empty strings are read as null. The read fails if a header does not match the schema or a value
    cannot be parsed as its type. A leading byte order mark and CRLF line endings are accepted.
    """
    csv_schema = {
        name: "string" if _is_array_type(data_type) else data_type
        for name, data_type in schema.items()
    }
    csv_options = _CSV_OPTIONS | {"lineSep": _detect_line_separator(spark, path)}
    reader = spark.read.options(
        **csv_options, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )

    def parse_column(name: str) -> Column:
        if _is_array_type(schema[name]):
            return F.from_json(name, schema[name], {"mode": "FAILFAST"}).alias(name)
        return F.col(name)

    return (
        reader.schema(to_ddl(csv_schema))
        .csv(path)
        .select(*map(parse_column, columns or schema))
    )


def write_holdout(df: DataFrame, path: str, classes: Iterable[str] = CLASSES) -> None:
    """Write the holdout set as CSV with the class label one-hot encoded."""
    write_csv(df.withColumn(DELAY_CLASS, one_hot(DELAY_CLASS, classes)), path)


def read_holdout(
    spark: SparkSession, path: str, key: Mapping[str, str] = SHIPMENT_KEY
) -> DataFrame:
    """Read the holdout set with both the one-hot array (``y_one_hot``) and the decoded class label."""
    df = read_csv(spark, path, {**key, **MODEL_COLUMNS, DELAY_CLASS: "array<int>"})
    return df.withColumnRenamed(DELAY_CLASS, "y_one_hot").withColumn(
        DELAY_CLASS, from_one_hot("y_one_hot")
    )
