"""Streaming data preparation that updates the model table and its vocabularies as files arrive."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.operators.preparation import (
    container_rows,
    on_container_ship,
    with_fingerprint,
)
from quayside.operators.vocabulary import unpivot_feature_tokens
from quayside.schema import BILL_READ_COLUMNS, MODEL_COLUMNS, to_ddl
from quayside.streaming.runtime import (
    AVAILABLE_NOW,
    StreamOptions,
    deduplicate_stream,
    start,
    read_file_stream,
)
from quayside.streaming.sinks import AppendOnlyTable, UpsertTable

MODEL_TABLE = AppendOnlyTable(
    "model_table", to_ddl({"container_pos": "int", **MODEL_COLUMNS})
)
VOCABULARY = UpsertTable(
    "vocabulary",
    "feature string, token string, n_rows bigint, first_month int, last_month int",
    ("feature", "token"),
)


def prepare_arriving_bills(
    spark: SparkSession,
    bills_path: str,
    output_dir: str,
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append each new bill's containers to :data:`MODEL_TABLE`. Deduplication state is 32 bytes per distinct bill."""
    bills_df = (
        read_file_stream(spark, bills_path, "bills", options)
        .select(*BILL_READ_COLUMNS)
        .filter(on_container_ship())
    )
    containers_df = container_rows(
        deduplicate_stream(with_fingerprint(bills_df), "fingerprint"), keep=()
    )
    return start(
        spark, MODEL_TABLE.writer(containers_df, output_dir), output_dir, options
    )


def count_arriving_tokens(
    spark: SparkSession,
    shipments_path: str,
    output_dir: str,
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Upsert the row count, first month and last month per feature and token into :data:`VOCABULARY`."""
    counts_df = (
        unpivot_feature_tokens(
            read_file_stream(spark, shipments_path, "shipments", options),
            "report_month",
        )
        .groupBy(*VOCABULARY.key)
        .agg(
            F.count("*").alias("n_rows"),
            F.min("report_month").alias("first_month"),
            F.max("report_month").alias("last_month"),
        )
    )
    return start(spark, VOCABULARY.writer(counts_df, output_dir), output_dir, options)
