"""Streaming job that scores request files as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quayside.models.base import Model
from quayside.operators.requests import parse_bodies, rejected
from quayside.operators.responses import BY_INSTANCE_TYPE, answer, document_by_instance
from quayside.session import cached
from quayside.streaming.runtime import (
    AVAILABLE_NOW,
    StreamOptions,
    deduplicate_stream,
    start,
    read_file_stream,
)
from quayside.streaming.sinks import BatchTable

RESPONSES = BatchTable(
    "responses", f"request_id bigint, document {BY_INSTANCE_TYPE}", "json"
)
REJECTIONS = BatchTable(
    "rejected_requests",
    "request_id bigint, received_at timestamp, verdict string, request_form string, body string",
)


def start_scoring_stream(
    spark: SparkSession,
    requests_path: str,
    model: Model,
    output_dir: str,
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Score each request once and write its ``request_id`` and ``document`` to :data:`RESPONSES` as a JSON line.

    Invalid requests are routed to :data:`REJECTIONS` with their body and rejection reason, without failing the stream.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(parse_bodies(batch_df)) as parsed_df:
            REJECTIONS.write(rejected(parsed_df), output_dir, batch_id)
            responses_df = answer(parsed_df, model).select(
                "request_id", document_by_instance(model.classes, model.outputs)
            )
            RESPONSES.write(responses_df, output_dir, batch_id)

    requests_df = deduplicate_stream(
        read_file_stream(spark, requests_path, "requests", options), "request_id"
    )
    return start(
        spark, requests_df.writeStream.foreachBatch(process_batch), output_dir, options
    )
