"""Fine-tuning job for a saved embedding network."""

from collections.abc import Sequence
from dataclasses import asdict
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.labels import is_labelled
from quayside.models.fine_tuning import (
    FineTuningConfig,
    fine_tune,
    init_new_token_embeddings,
    explode_tensors,
    assemble_tensors,
)
from quayside.models.stored_network import check_tensors
from quayside.sources.run_folders import start_run
from quayside.sources.tables import write_table
from quayside.workspace import scratch_space


class RefreshResult(NamedTuple):
    """``model_path`` points to the new tensor table; ``rows`` holds the same weights, one record per tensor row."""

    model_path: str
    rows: DataFrame


def refresh_network(
    weights: DataFrame,
    df: DataFrame,
    key: Sequence[str],
    cutoff_month: int,
    runs_dir: str,
    experiment: str = "refresh",
    config: FineTuningConfig = FineTuningConfig(),
) -> RefreshResult:
    """Add embeddings for unseen tokens to a saved network, fine-tune it, and log the result as a run.

    Only labelled rows before ``cutoff_month`` are used. The original network is not modified.
    Raises :class:`quayside.models.base.ModelError` if it is incomplete.
    """
    spark = df.sparkSession
    check_tensors(weights)
    train_df = df.filter(is_labelled() & (F.col("report_month") < cutoff_month))
    with start_run(spark, runs_dir, experiment, "refresh") as run, scratch_space(
        spark
    ) as scratch:
        base_weights = scratch.store(explode_tensors(weights), "tensor-rows")
        new_embeddings = scratch.store(
            init_new_token_embeddings(base_weights, train_df, scratch), "tensor-rows"
        )
        tokens_added = dict(
            sorted(new_embeddings.groupBy("tensor_name").count().collect())
        )
        run.log_params(
            {**asdict(config), "cut_month": cutoff_month, "tokens_added": tokens_added}
        )
        tuned_weights = fine_tune(
            base_weights.union(new_embeddings),
            train_df,
            key,
            config,
            scratch,
            run.log_metrics,
        )
        tensor_rows_df = write_table(tuned_weights, f"{run.artifacts}/tensor_rows")
        write_table(assemble_tensors(tensor_rows_df), run.model_path)
        return RefreshResult(run.model_path, tensor_rows_df)
