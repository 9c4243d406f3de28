"""File writers for JSON documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.sources import files
from quayside.sources.tables import write_table
from quayside.workspace import new_scratch_path


def write_documents(df: DataFrame, path: str) -> DataFrame:
    """Write only the ``document`` column to a new directory as JSON Lines and return the persisted rows.

    The table ``PATH_index`` stores the same JSON strings along with the other columns, such as IDs.
    """
    document_json = F.to_json("document", {"ignoreNullFields": "false"})
    index_df = write_table(df.withColumn("document", document_json), f"{path}_index")
    index_df.select("document").write.text(path)
    return index_df.withColumn(
        "document",
        F.from_json("document", df.schema["document"].dataType, {"mode": "FAILFAST"}),
    )


def write_json_files(json_df: DataFrame, path: str) -> None:
    """Write each row's JSON string to a separate file in a new directory."""
    json_df.write.option("maxRecordsPerFile", 1).text(path)


def write_json_file(lines_df: DataFrame, path: str) -> None:
    """Write ordered lines of JSON to one uncompressed file by concatenating part files written in parallel."""
    spark = lines_df.sparkSession
    staging_dir = new_scratch_path(spark, "document")
    lines_df.write.text(staging_dir, compression="none")
    part_files = sorted(
        files.list_names(spark, staging_dir),
        key=lambda name: (int(name.split("-")[1]), name),
    )
    files.concatenate_files(
        spark, (f"{staging_dir}/{part_file}" for part_file in part_files), path
    )
    files.remove(spark, staging_dir)
