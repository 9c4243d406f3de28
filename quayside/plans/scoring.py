"""Queries that analyse scoring requests and run inference with the stored model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.jobs import score
from quayside.jobs.evaluate import evaluate_model
from quayside.jobs.export import export_requests
from quayside.models.stored_network import StoredNetwork, known_tokens
from quayside.operators import requests, responses
from quayside.operators.bill_reports import score_lateness_risk
from quayside.operators.drift import compute_daily_drift
from quayside.operators.vocabulary import unknown_token_report
from quayside.schema import SCORE_GROUP_COLUMNS
from quayside.sources.tables import read_table
from quayside.workspace import resolve_output_dir

_KEY = ("shipment_id",)


def _load_model(spark: SparkSession, data_dir: str) -> StoredNetwork:
    return StoredNetwork.load(read_table(spark, data_dir, "model_weights"))


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "requests")


def _read_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shipments")


def request_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode valid requests in any of the five formats into a single typed table of instances."""
    return requests.explode_instances(
        requests.parse_requests(_read_requests(spark, data_dir)), "request_form"
    )


def request_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each request's validation result and write accepted and rejected requests separately."""
    validated_df = score.validate_requests(
        _read_requests(spark, data_dir), resolve_output_dir(spark, output_dir)
    )
    return validated_df.select("request_id", "verdict", "request_form", "n_instances")


def request_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each valid request to columnar format, with one array per feature."""
    return requests.to_columns(requests.parse_requests(_read_requests(spark, data_dir)))


def request_unknown_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per feature, how much request traffic is out of vocabulary for the stored model."""
    vocabulary = known_tokens(read_table(spark, data_dir, "model_weights"))
    return unknown_token_report(request_instances(spark, data_dir), vocabulary)


def build_request_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build one request document per batch of the model table, and also write them as JSON files."""
    return export_requests(
        _read_shipments(spark, data_dir), resolve_output_dir(spark, output_dir)
    )


def stored_model_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each row of the model table with the stored model and return both outputs."""
    return score.score_table(
        _read_shipments(spark, data_dir),
        _load_model(spark, data_dir),
        _KEY,
        resolve_output_dir(spark, output_dir),
    )


def score_raw_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the delay risk of each raw container-ship bill with the stored model."""
    return score_lateness_risk(
        read_table(spark, data_dir, "bills"), _load_model(spark, data_dir)
    )


def score_request_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the batch scoring job and return predictions for all valid requests."""
    return score.score_requests(
        _read_requests(spark, data_dir),
        _load_model(spark, data_dir),
        resolve_output_dir(spark, output_dir),
    )


def holdout_spot_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, size: int = 2
) -> DataFrame:
    """Compare labels with the stored model's predictions on a random sample and report each head's error."""
    return score.spot_check(
        _read_shipments(spark, data_dir),
        _load_model(spark, data_dir),
        size,
        resolve_output_dir(spark, output_dir),
    )


def evaluate_stored_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the stored model's monthly losses and errors on the full model table to track degradation."""
    reports = evaluate_model(
        _read_shipments(spark, data_dir),
        _load_model(spark, data_dir),
        _KEY,
        resolve_output_dir(spark, output_dir),
    )
    return reports["evaluation_by_month"].drop(*SCORE_GROUP_COLUMNS)


def response_documents_by_target(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the stored model's response to each valid request, with one array of predictions per target."""
    responses_df = score.answer_by_target(
        _read_requests(spark, data_dir),
        _load_model(spark, data_dir),
        resolve_output_dir(spark, output_dir),
    )
    return responses_df.select(
        "request_id",
        F.col("document.statusCode").alias("status_code"),
        "document.body.*",
    )


def response_documents_by_instance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Format each valid remote model reply with a label header and one prediction per instance."""
    documents_df = score.document_replies(
        read_table(spark, data_dir, "replies"), resolve_output_dir(spark, output_dir)
    )
    return documents_df.select("reply_id", "request_id", "document.*")


def remote_prediction_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join each request's instances to the predictions returned by a remote model."""
    replies_df = read_table(spark, data_dir, "replies")
    return score.tabulate_replies(
        _read_requests(spark, data_dir),
        replies_df,
        resolve_output_dir(spark, output_dir),
    )


def replay_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay requests against the stored model and report differences from a remote model's logged replies."""
    parsed_df = requests.parse_requests(_read_requests(spark, data_dir))
    replies_df = read_table(spark, data_dir, "replies")
    return responses.replay(
        responses.with_fitting_reply(parsed_df, replies_df),
        _load_model(spark, data_dir),
    )


def request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's daily distribution drift in the requests relative to the model table."""
    instances_df = requests.explode_instances(
        requests.parse_requests(_read_requests(spark, data_dir)), "received_at"
    )
    return compute_daily_drift(instances_df, _read_shipments(spark, data_dir))
