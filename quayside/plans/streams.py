"""Queries that run a streaming job over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.models.stored_network import StoredNetwork
from quayside.sources.tables import read_table
from quayside.streaming import monitoring, preparation, scoring
from quayside.workspace import resolve_output_dir


def _source_glob(data_dir: str, table: str) -> str:
    """Return a glob for the table, since file streams need a directory or glob and a table may be a single file."""
    return f"{data_dir}/{{{table}.parquet}}"


def stream_prepare_bills(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Prepare incoming bills and append them to the model table, deduplicating across deliveries."""
    output_dir = resolve_output_dir(spark, output_dir)
    preparation.prepare_arriving_bills(
        spark, _source_glob(data_dir, "bills"), output_dir
    ).awaitTermination()
    return preparation.MODEL_TABLE.read(spark, output_dir)


def stream_vocabulary_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the count and the first and last month of each text feature's tokens."""
    output_dir = resolve_output_dir(spark, output_dir)
    preparation.count_arriving_tokens(
        spark, _source_glob(data_dir, "shipments"), output_dir
    ).awaitTermination()
    return preparation.VOCABULARY.read(spark, output_dir)


def score_request_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the request stream and return one response or rejection per request."""
    output_dir = resolve_output_dir(spark, output_dir)
    model = StoredNetwork.load(read_table(spark, data_dir, "model_weights"))
    scoring.start_scoring_stream(
        spark, _source_glob(data_dir, "requests"), model, output_dir
    ).awaitTermination()
    responses_df = scoring.RESPONSES.read(spark, output_dir).select(
        "request_id", F.lit("ok").alias("status"), "document.*"
    )
    rejections_df = scoring.REJECTIONS.read(spark, output_dir).select(
        "request_id", F.lit("rejected").alias("status")
    )
    return responses_df.unionByName(rejections_df, allowMissingColumns=True)


def stream_request_traffic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the scoring service's requests, rejections and instances per hour."""
    output_dir = resolve_output_dir(spark, output_dir)
    monitoring.count_hourly_traffic(
        spark, _source_glob(data_dir, "requests"), output_dir
    ).awaitTermination()
    return monitoring.HOURLY_TRAFFIC.read(spark, output_dir)


def stream_request_replies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the latency and validity of each remote model reply sent within one hour of its request."""
    output_dir = resolve_output_dir(spark, output_dir)
    sources = (_source_glob(data_dir, "requests"), _source_glob(data_dir, "replies"))
    monitoring.match_replies(spark, *sources, output_dir).awaitTermination()
    return monitoring.MATCHES.read(spark, output_dir)


def stream_class_confusion(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each model's confusion matrix counts as scored rows arrive."""
    output_dir = resolve_output_dir(spark, output_dir)
    monitoring.count_confusions(
        spark, _source_glob(data_dir, "scores"), output_dir
    ).awaitTermination()
    return monitoring.CONFUSION_COUNTS.read(spark, output_dir)
