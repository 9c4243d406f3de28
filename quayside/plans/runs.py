"""Queries on training run logs."""

from pyspark.sql import DataFrame, SparkSession

from quayside.jobs.runs import catalog_runs, load_metric_files, merge_metrics
from quayside.operators import run_history
from quayside.sources.tables import read_table
from quayside.workspace import resolve_output_dir


def load_run_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge metrics from the run directories into a stored copy of the metrics table and return it."""
    output_dir = resolve_output_dir(spark, output_dir)
    merge_metrics(read_table(spark, data_dir, "run_metrics"), output_dir)
    return load_metric_files(read_table(spark, data_dir, "run_files"), output_dir)


def run_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the name, status, duration and parameters of each run."""
    return catalog_runs(
        read_table(spark, data_dir, "run_files"), resolve_output_dir(spark, output_dir)
    )


def training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return learning curves for each run and metric, with axis limits for plotting."""
    return run_history.learning_curves(read_table(spark, data_dir, "run_metrics"))


def early_stopping_epochs(
    spark: SparkSession, data_dir: str, patience: int = run_history.PATIENCE
) -> DataFrame:
    """Simulate early stopping and return each run's stopping epoch, best epoch and number of epochs saved."""
    return run_history.replay_early_stopping(
        read_table(spark, data_dir, "run_metrics"), patience
    )


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the runs in each experiment by final validation loss."""
    return run_history.leaderboard(read_table(spark, data_dir, "run_metrics"))
