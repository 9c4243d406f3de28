"""Directory listing and small-file I/O on any file system that Spark supports.

PySpark has no API for these operations, so all Hadoop FileSystem calls are isolated in this module.
"""

from collections.abc import Iterable, Iterator
from contextlib import closing

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a Spark path to a fully qualified URI that tasks can open with ``pyarrow.fs``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return (
        fs.makeQualified(hadoop_path)
        .toUri()
        .toASCIIString()
        .replace("s3a://", "s3://", 1)
    )


def list_names(
    spark: SparkSession, path: str, *, hidden: bool = False
) -> Iterator[str]:
    """Yield the names of a directory's direct children in arbitrary order, or the file name for a file.

    Yields nothing if the path does not exist. As in Spark's readers, names starting with ``_`` or ``.``
    are skipped unless ``hidden`` is true.
    """
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return
    entries = fs.listStatusIterator(hadoop_path)
    while entries.hasNext():
        name = entries.next().getPath().getName()
        if hidden or not name.startswith(("_", ".")):
            yield name


def concatenate_files(spark: SparkSession, sources: Iterable[str], target: str) -> None:
    """Concatenate files in order into a new file. Data is streamed, so only a buffer is held in memory."""
    target_fs, target_path = _get_fs_and_path(spark, target)
    with closing(target_fs.create(target_path, False)) as output_stream:
        for source in sources:
            source_fs, source_path = _get_fs_and_path(spark, source)
            with closing(source_fs.open(source_path)) as input_stream:
                input_stream.transferTo(output_stream)


def remove(spark: SparkSession, folder: str) -> None:
    """Delete a directory recursively. Use only for scratch directories created by the running job."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.delete(hadoop_path, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
