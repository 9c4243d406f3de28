"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import SparkSession

from quayside.jobs import evaluate, score
from quayside.jobs.cross_validate import N_FOLDS, cross_validate
from quayside.jobs.features import Embeddings, embed_table, publish_embeddings
from quayside.jobs.merge import merge_delivery
from quayside.jobs.prepare import BILL_INPUT_COLUMNS, prepare_period
from quayside.jobs.recipes import FINAL_CHAINED, RECIPES
from quayside.jobs.refresh import refresh_network
from quayside.jobs.runs import catalog_runs, import_runs, load_metric_files
from quayside.jobs.saved_runs import evaluate_run
from quayside.jobs.split import split_table
from quayside.jobs.train import train
from quayside.jobs.weighting import compare_weightings
from quayside.jobs.workflow import run_workflow
from quayside.models.trained import load_model
from quayside.operators.class_weights import TARGET_LABELS, WEIGHTINGS
from quayside.operators.run_files import NAME_TAG
from quayside.operators.splits import POLICIES, PredefinedSplit
from quayside.plans.catalog import named_queries
from quayside.session import get_session
from quayside.sources.bills import read_bills
from quayside.sources.feature_specs import read_spec
from quayside.sources.model_tables import read_model_table
from quayside.sources.request_files import REQUEST_FORMATS, read_requests
from quayside.sources.run_folders import read_run_files
from quayside.sources.tables import write_table
from quayside.sources.versions import new_version, resolve_version_path
from quayside.streaming import monitoring, preparation
from quayside.streaming.runtime import StreamOptions
from quayside.streaming.scoring import start_scoring_stream
from quayside.workspace import whole_command

# Streaming jobs other than scoring, with their input tables.
_STREAMS = {
    "model_table": (preparation.prepare_arriving_bills, ("bills",)),
    "vocabulary": (preparation.count_arriving_tokens, ("shipments",)),
    "traffic": (monitoring.count_hourly_traffic, ("requests",)),
    "matches": (monitoring.match_replies, ("requests", "replies")),
    "confusion": (monitoring.count_confusions, ("scores",)),
}

# An option without a default is required.
_OPTIONS = {
    "bills": {"nargs": "+", "help": "Parquet files or folders of bills of lading"},
    "period": {"help": "name of the data period, such as 201901-202212"},
    "blank-as-missing": {
        "action": "store_true",
        "default": False,
        "help": "read blank text as unknown",
    },
    "table": {"help": "model table as Parquet or CSV"},
    "policy": {"choices": POLICIES, "help": "how to split"},
    "spec": {"help": "feature specification"},
    "recipe": {
        "choices": RECIPES,
        "default": FINAL_CHAINED.name,
        "help": "what to train",
    },
    "keep-split": {
        "action": "store_true",
        "default": False,
        "help": "use the table's split, not the recipe's",
    },
    "experiment": {"default": "release", "help": "name under which runs are grouped"},
    "requests": {"help": "file or folder of scoring requests"},
    "format": {
        "choices": REQUEST_FORMATS,
        "default": "parquet",
        "help": "a request log, or one body per file",
    },
    "model": {"help": "model folder of a run, or Parquet table of tensors"},
    "reports": {
        "nargs": "+",
        "choices": evaluate.REPORTS,
        "default": None,
        "help": "if not the model's usual ones",
    },
    "size": {"type": int, "default": 2, "help": "rows to draw"},
    "keep": {"choices": _STREAMS, "help": "the table to keep current"},
    "inputs": {
        "nargs": "+",
        "help": "the folder to watch; for matches, that of requests and that of replies",
    },
    "interval": {
        "default": None,
        "help": "keep running at this pace, such as '30 seconds'",
    },
    "runs": {"help": "folder of experiments"},
    "run-id": {"help": "id of a training run"},
    "holdout": {
        "default": None,
        "help": "held-out table, if not the test rows that the run saved",
    },
    "name-tag": {"default": NAME_TAG, "help": "the tag that holds a run's name"},
    "weighting": {
        "choices": WEIGHTINGS,
        "default": None,
        "help": "class weights, if not the recipe's",
    },
    "target": {"choices": list(TARGET_LABELS), "help": "what to predict"},
    "folds": {"type": int, "default": N_FOLDS, "help": "number of folds"},
    "cut-month": {
        "type": int,
        "help": "train on the months before this one, as yyyymm",
    },
    "embeddings": {
        "default": None,
        "help": "saved embeddings to apply, instead of learning them from the table",
    },
    "name": {
        "choices": named_queries(),
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
    "data": {"help": "folder of the standard Parquet tables"},
    "output": {"help": "folder for the job's outputs"},
}
# Options that can reference another job's output through a path containing @current.
_VERSIONED_OPTIONS = ("table", "spec", "model", "requests", "holdout", "embeddings")


def _run_prepare(spark: SparkSession, args: Namespace) -> None:
    """Turn bills into a period's model table and feature specification."""
    prepare_period(
        spark,
        args.bills,
        args.period,
        args.output,
        blank_as_missing=args.blank_as_missing,
    )


def _run_merge(spark: SparkSession, args: Namespace) -> None:
    """Merge a delivery of bills into a model table stored by month."""
    merge_delivery(
        read_bills(spark, args.bills, BILL_INPUT_COLUMNS), f"{args.output}/merged_table"
    )


def _run_split(spark: SparkSession, args: Namespace) -> None:
    """Split a model table into training, validation and test rows."""
    df, key = read_model_table(spark, args.table)
    split_table(df, POLICIES[args.policy], key, args.output)


def _run_train(spark: SparkSession, args: Namespace) -> None:
    """Train a model, log it as a run and print where it is saved."""
    df, key = read_model_table(spark, args.table)
    recipe = (
        replace(RECIPES[args.recipe], split=PredefinedSplit())
        if args.keep_split
        else RECIPES[args.recipe]
    )
    recipe = replace(recipe, weighting=args.weighting or recipe.weighting)
    run = train(
        df,
        read_spec(spark, args.spec),
        recipe,
        f"{args.output}/runs",
        args.experiment,
        key,
    )
    print(run.model_path)


def _run_cross_validate(spark: SparkSession, args: Namespace) -> None:
    """Estimate the release model's quality on folds of whole bills, and log it as a run."""
    bills = read_bills(spark, args.bills, BILL_INPUT_COLUMNS)
    cross_validate(bills, f"{args.output}/runs", args.experiment, args.folds)


def _run_compare_weightings(spark: SparkSession, args: Namespace) -> None:
    """Train one model under each class weighting, and log each as a run."""
    df, key = read_model_table(spark, args.table)
    compare_weightings(
        df, read_spec(spark, args.spec), args.target, f"{args.output}/runs", key=key
    )


def _run_refresh(spark: SparkSession, args: Namespace) -> None:
    """Add new values to a stored network, train it further and print where the new one is saved."""
    df, key = read_model_table(spark, args.table)
    print(
        refresh_network(
            spark.read.parquet(args.model),
            df,
            key,
            args.cut_month,
            f"{args.output}/runs",
        ).model_path
    )


def _run_embed(spark: SparkSession, args: Namespace) -> None:
    """Turn a model table into dense input vectors."""
    df, key = read_model_table(spark, args.table)
    embeddings = (
        Embeddings.load(spark, args.embeddings)
        if args.embeddings
        else publish_embeddings(df, args.output)
    )
    embed_table(df, embeddings, key, args.output)


def _run_evaluate_run(spark: SparkSession, args: Namespace) -> None:
    """Evaluate the model of a logged run, and show its figures."""
    evaluate_run(spark, args.runs, args.run_id, args.output, args.holdout).figures.show(
        vertical=True
    )


def _run_evaluate(spark: SparkSession, args: Namespace) -> None:
    """Score a whole held-out table with a stored model and write its reports."""
    df, key = read_model_table(spark, args.table)
    evaluate.evaluate_model(
        df, load_model(spark, args.model), key, args.output, reports=args.reports
    )


def _run_check(spark: SparkSession, args: Namespace) -> None:
    """Show truth beside prediction for a sample of held-out rows."""
    df, key = read_model_table(spark, args.table)
    score.spot_check(
        df, load_model(spark, args.model), args.size, args.output, key=key
    ).show(truncate=False)


def _run_score(spark: SparkSession, args: Namespace) -> None:
    """Score requests and write the prediction table."""
    score.score_requests(
        read_requests(spark, args.requests, args.format),
        load_model(spark, args.model),
        args.output,
    )


def _run_serve(spark: SparkSession, args: Namespace) -> None:
    """Answer requests as their files arrive in a folder."""
    model = load_model(spark, args.model)
    options = StreamOptions(args.format, args.interval)
    start_scoring_stream(
        spark, args.requests, model, f"{args.output}/service", options
    ).awaitTermination()


def _run_follow(spark: SparkSession, args: Namespace) -> None:
    """Keep a table current as files arrive."""
    job, input_tables = _STREAMS[args.keep]
    if len(args.inputs) != len(input_tables):
        raise SystemExit(
            f"{args.keep} needs one input folder for each of: {', '.join(input_tables)}"
        )
    options = StreamOptions(interval=args.interval)
    job(
        spark, *args.inputs, f"{args.output}/live_{args.keep}", options
    ).awaitTermination()


def _run_workflow(spark: SparkSession, args: Namespace) -> None:
    """Prepare, train and score in one restartable run."""
    recipe = RECIPES[args.recipe]
    run_workflow(
        spark,
        args.bills,
        args.requests,
        args.period,
        args.output,
        recipe=recipe,
        experiment=args.experiment,
    )


def _run_catalog(spark: SparkSession, args: Namespace) -> None:
    """Load run folders into tables of runs, parameters and metrics."""
    run_files = read_run_files(spark, args.runs)
    catalog_runs(run_files, args.output)
    load_metric_files(run_files, args.output)


def _run_import_runs(spark: SparkSession, args: Namespace) -> None:
    """Import a tracker's folder tree as a snapshot of its runs, parameters, tags and metrics."""
    import_runs(spark, args.runs, args.output, args.name_tag)


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query, store its result and show its first rows."""
    query = named_queries()[args.name]
    query_kwargs = (
        {"output_dir": args.output}
        if "output_dir" in inspect.signature(query).parameters
        else {}
    )
    with new_version(spark, f"{args.output}/results/{args.name}") as version_dir:
        write_table(query(spark, args.data, **query_kwargs), version_dir).show()


_COMMANDS = {
    "prepare": (_run_prepare, ("bills", "period", "blank-as-missing")),
    "merge": (_run_merge, ("bills",)),
    "split": (_run_split, ("table", "policy")),
    "train": (
        _run_train,
        ("table", "spec", "recipe", "keep-split", "weighting", "experiment"),
    ),
    "cross-validate": (_run_cross_validate, ("bills", "folds", "experiment")),
    "compare-weightings": (_run_compare_weightings, ("table", "spec", "target")),
    "refresh": (_run_refresh, ("model", "table", "cut-month")),
    "embed": (_run_embed, ("table", "embeddings")),
    "evaluate-run": (_run_evaluate_run, ("runs", "run-id", "holdout")),
    "evaluate": (_run_evaluate, ("table", "model", "reports")),
    "check": (_run_check, ("table", "model", "size")),
    "score": (_run_score, ("requests", "format", "model")),
    "serve": (_run_serve, ("requests", "format", "model", "interval")),
    "follow": (_run_follow, ("keep", "inputs", "interval")),
    "workflow": (
        _run_workflow,
        ("bills", "requests", "period", "recipe", "experiment"),
    ),
    "catalog": (_run_catalog, ("runs",)),
    "import-runs": (_run_import_runs, ("runs", "name-tag")),
    "query": (_run_query, ("name", "data")),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="quayside", description="Sea-freight lateness jobs on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True)
    for name, (action, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for option in (*options, "output"):
            subparser.add_argument(
                f"--{option}",
                required="default" not in _OPTIONS[option],
                **_OPTIONS[option],
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quayside").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or get_session()
    for option in _VERSIONED_OPTIONS:
        if getattr(args, option, None):
            setattr(args, option, resolve_version_path(spark, getattr(args, option)))
    with whole_command(spark):
        args.action(spark, args)
