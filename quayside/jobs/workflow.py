"""Resumable pipeline from raw bills to predictions: prepare, train, score."""

import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quayside.jobs.prepare import prepare_period
from quayside.jobs.recipes import FINAL_CHAINED, Recipe
from quayside.jobs.score import score_requests
from quayside.jobs.train import train
from quayside.models.trained import load_model
from quayside.schema import CONTAINER_KEY, MODEL_COLUMNS, to_ddl
from quayside.sources import files
from quayside.sources.feature_specs import FeatureSpec
from quayside.sources.request_files import read_requests
from quayside.sources.run_folders import model_path
from quayside.sources.versions import get_current_version, new_version

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class WorkflowResult:
    run_id: str
    predictions: DataFrame


def _run_stage(
    spark: SparkSession,
    manifest_dir: str,
    inputs: list[str],
    stage_fn: Callable[[], dict],
) -> dict:
    """Run a stage unless its latest manifest has the same inputs, and return its output locations.

    The manifest (``receipt.json``) is committed after all outputs are written. Outputs are immutable and
    are the inputs of the next stage, so rerunning a stage also reruns all downstream stages.
    """
    if latest_version := get_current_version(spark, manifest_dir):
        manifest = json.loads(files.read_text(spark, f"{latest_version}/receipt.json"))
        if manifest["inputs"] == inputs:
            log.info("already finished: %s", latest_version)
            return manifest["outputs"]
    outputs = stage_fn()
    with new_version(spark, manifest_dir) as path:
        files.write_text(
            spark,
            f"{path}/receipt.json",
            json.dumps({"inputs": inputs, "outputs": outputs}, indent=2),
        )
    return outputs


def run_workflow(
    spark: SparkSession,
    bill_files: Sequence[str],
    requests_path: str,
    period: str,
    output_dir: str,
    *,
    recipe: Recipe = FINAL_CHAINED,
    experiment: str = "release",
) -> WorkflowResult:
    """Run the prepare, train and score stages, which exchange data only through files.

    A rerun with the same arguments resumes at the first incomplete stage. Inputs are identified
    by path, so new data needs a new path or a new period.
    """
    if len(recipe.outputs) < 2:
        raise ValueError(
            f"predictions need both heads, but recipe {recipe.name} has only {recipe.outputs}"
        )
    runs_dir = f"{output_dir}/runs"
    stages_dir = f"{output_dir}/stages"

    def prepare_stage() -> dict:
        result = prepare_period(spark, bill_files, period, output_dir)
        return {
            "table": result.table_path,
            "spec": result.spec_path,
            "vocabulary": result.vocabulary_path,
        }

    prepared = _run_stage(
        spark, f"{stages_dir}/prepare", [period, *sorted(bill_files)], prepare_stage
    )

    def train_stage() -> dict:
        df = spark.read.schema(to_ddl(CONTAINER_KEY | MODEL_COLUMNS)).parquet(
            prepared["table"]
        )
        spec = FeatureSpec.of_model_table(spark.read.parquet(prepared["vocabulary"]))
        run = train(df, spec, recipe, runs_dir, experiment, list(CONTAINER_KEY))
        return {"run_id": run.run_id}

    run_id = _run_stage(
        spark,
        f"{stages_dir}/train",
        [prepared["table"], repr(recipe), experiment],
        train_stage,
    )["run_id"]

    def score_stage() -> dict:
        model = load_model(spark, model_path(runs_dir, experiment, run_id))
        score_requests(read_requests(spark, requests_path), model, output_dir)
        return {"scoring": get_current_version(spark, f"{output_dir}/scoring")}

    scoring_dir = _run_stage(
        spark, f"{stages_dir}/score", [run_id, requests_path], score_stage
    )["scoring"]
    return WorkflowResult(run_id, spark.read.parquet(f"{scoring_dir}/predictions"))
