"""Streaming jobs that monitor the scoring service and model quality."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.operators.confusion import class_confusion_counts
from quayside.operators.lookup import broadcast_if_small
from quayside.operators.requests import instance_count, parse_bodies
from quayside.operators.responses import is_sound
from quayside.schema import LATE_SCORE, SCORE_GROUP_COLUMNS
from quayside.session import cached, overridden, run_concurrently
from quayside.streaming.runtime import (
    AVAILABLE_NOW,
    StreamOptions,
    deduplicate_stream,
    start,
    read_file_stream,
)
from quayside.streaming.sinks import BatchTable, UpsertTable

HOURLY_TRAFFIC = UpsertTable(
    "hourly_traffic",
    "hour_start timestamp, n_requests bigint, n_rejected bigint, n_instances bigint, max_instances int",
    ("hour_start",),
)
CONFUSION_COUNTS = UpsertTable(
    "confusion_counts",
    "model_name string, split_name string, true_class string, predicted_class string, n_rows bigint",
    (*SCORE_GROUP_COLUMNS, "true_class", "predicted_class"),
)
SEEN_REQUESTS = BatchTable("seen_requests", "request_id bigint, received_at timestamp")
PENDING_REPLIES = BatchTable(
    "early_replies",
    "request_id bigint, reply_id bigint, replied_at timestamp, n_predictions int",
)
MATCHES = BatchTable(
    "matches",
    "reply_id bigint, request_id bigint, received_at timestamp, latency_ms bigint, is_sound boolean, n_predictions int",
)


def count_hourly_traffic(
    spark: SparkSession,
    requests_path: str,
    output_dir: str,
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Upsert request, rejection and instance counts per UTC hour into :data:`HOURLY_TRAFFIC`."""
    requests_df = deduplicate_stream(
        read_file_stream(spark, requests_path, "requests", options), "request_id"
    )
    epoch_seconds = F.unix_seconds("received_at")
    hour_start = F.timestamp_seconds(
        epoch_seconds - F.pmod(epoch_seconds, F.lit(3600))
    ).alias("hour_start")
    traffic_df = (
        parse_bodies(requests_df)
        .select(hour_start, instance_count())
        .groupBy("hour_start")
        .agg(
            F.count("*").alias("n_requests"),
            F.count_if(F.col("n_instances").isNull()).alias("n_rejected"),
            F.zeroifnull(F.sum("n_instances")).alias("n_instances"),
            F.max("n_instances").alias("max_instances"),
        )
    )
    return start(
        spark, HOURLY_TRAFFIC.writer(traffic_df, output_dir), output_dir, options
    )


def count_confusions(
    spark: SparkSession,
    scores_path: str,
    output_dir: str,
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Upsert the non-zero cells of each model's confusion matrix into :data:`CONFUSION_COUNTS`."""
    counts_df = class_confusion_counts(
        read_file_stream(spark, scores_path, "scores", options)
    )
    return start(
        spark, CONFUSION_COUNTS.writer(counts_df, output_dir), output_dir, options
    )


def _match_batch(
    batch_df: DataFrame, batch_id: int, output_dir: str, max_latency: timedelta
) -> None:
    """Join a micro-batch's requests and replies by request ID, with each other and with earlier batches' state."""
    spark = batch_df.sparkSession
    request_ids_df = broadcast_if_small(batch_df.select("request_id").distinct())
    seen_requests_df, pending_replies_df = (
        table.read(spark, output_dir, before=batch_id).join(
            request_ids_df, "request_id", "left_semi"
        )
        for table in (SEEN_REQUESTS, PENDING_REPLIES)
    )
    new_requests_df = (
        batch_df.filter("reply_id IS NULL")
        .select(*seen_requests_df.columns)
        .distinct()
        .join(seen_requests_df, "request_id", "left_anti")
    )
    replies_df = batch_df.filter("reply_id IS NOT NULL").select(
        *pending_replies_df.columns
    )
    known_requests_df = seen_requests_df.union(new_requests_df)

    latency_us = F.unix_micros("replied_at") - F.unix_micros("received_at")
    joined_df = replies_df.join(known_requests_df, "request_id").union(
        pending_replies_df.join(new_requests_df, "request_id")
    )
    matches_df = joined_df.filter(
        latency_us.between(0, max_latency // timedelta(microseconds=1))
    ).select(
        "reply_id",
        "request_id",
        "received_at",
        F.floor(latency_us / 1000).alias("latency_ms"),
        F.col("n_predictions").isNotNull().alias("is_sound"),
        "n_predictions",
    )
    outputs = {
        MATCHES: matches_df,
        SEEN_REQUESTS: new_requests_df,
        PENDING_REPLIES: replies_df.join(known_requests_df, "request_id", "left_anti"),
    }
    run_concurrently(
        spark,
        *(
            partial(table.write, df, output_dir, batch_id)
            for table, df in outputs.items()
        ),
    )


def match_replies(
    spark: SparkSession,
    requests_path: str,
    replies_path: str,
    output_dir: str,
    options: StreamOptions = AVAILABLE_NOW,
    *,
    max_latency: timedelta = timedelta(hours=1),
) -> StreamingQuery:
    """Append each reply timestamped within ``max_latency`` after its request to :data:`MATCHES`.

    Either side may arrive first. Each request's ID and timestamp are stored once, and a reply is buffered
    only if it arrives before its request. Each micro-batch runs a regular batch join against those tables,
    so adaptive query execution can handle skew from requests with many replies.
    """
    requests_df = read_file_stream(spark, requests_path, "requests", options).select(
        "request_id", "received_at"
    )
    n_predictions = F.when(is_sound(), F.array_size(LATE_SCORE)).alias("n_predictions")
    replies_df = read_file_stream(spark, replies_path, "replies", options)
    events_df = replies_df.select(
        "request_id", "reply_id", "replied_at", n_predictions
    ).unionByName(requests_df, True)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with overridden(
            batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ), cached(batch_df):
            _match_batch(batch_df, batch_id, output_dir, max_latency)

    return start(
        spark, events_df.writeStream.foreachBatch(process_batch), output_dir, options
    )
