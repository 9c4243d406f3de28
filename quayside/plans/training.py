"""Queries that train a model on the model table and return its scored rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.jobs import recipes
from quayside.jobs.baseline import train_baseline
from quayside.jobs.cross_validate import cross_validate
from quayside.jobs.features import embed_table, publish_embeddings
from quayside.jobs.prepare import infer_period
from quayside.jobs.refresh import refresh_network
from quayside.jobs.saved_runs import evaluate_run, score_with_run
from quayside.jobs.train import keep_best, train, train_variants
from quayside.jobs.weighting import compare_weightings
from quayside.jobs.workflow import run_workflow
from quayside.operators.class_reports import AUC_AVERAGES
from quayside.operators.lookup import join_summary
from quayside.operators.splits import LATEST_MONTHS, SPLIT_COLUMN
from quayside.operators.vocabulary import count_tokens
from quayside.schema import (
    CLASS_SCORES,
    DELAY_CLASS,
    LATE_FLAG,
    LATE_SCORE,
    SCORE_GROUP_COLUMNS,
)
from quayside.session import (
    SMALL_ARROW_BATCHES,
    overridden,
    run_concurrently,
    repartition_if_needed,
)
from quayside.sources.feature_specs import FeatureSpec
from quayside.sources.tables import read_table, table_path
from quayside.workspace import resolve_output_dir

_KEY = ("shipment_id",)
_TWO_HEAD_COLUMNS = (
    *_KEY,
    SPLIT_COLUMN,
    LATE_FLAG,
    DELAY_CLASS,
    LATE_SCORE,
    CLASS_SCORES,
)


def _build_feature_spec(rows: DataFrame) -> FeatureSpec:
    return FeatureSpec.of_model_table(count_tokens(rows))


def _train(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    recipe: recipes.Recipe,
    spec: FeatureSpec | None = None,
) -> DataFrame:
    shipments_df = read_table(spark, data_dir, "shipments")
    runs_dir = f"{resolve_output_dir(spark, output_dir)}/runs"
    return train(
        shipments_df,
        spec or _build_feature_spec(shipments_df),
        recipe,
        runs_dir,
        experiment=recipe.name,
    ).scores


def train_final_chained(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the release model, with two chained heads, on 99% of the rows and save it with its test set."""
    return _train(spark, data_dir, output_dir, recipes.FINAL_CHAINED).select(
        *_TWO_HEAD_COLUMNS
    )


def train_dev_chained(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the chained model with a validation set, early stopping and full evaluation."""
    return _train(spark, data_dir, output_dir, recipes.DEV_CHAINED).select(
        *_TWO_HEAD_COLUMNS
    )


def train_two_heads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train two independent heads on a shared encoding."""
    return _train(spark, data_dir, output_dir, recipes.TWO_HEADS).select(
        *_TWO_HEAD_COLUMNS
    )


def train_late_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a binary classifier that predicts whether a container arrives late."""
    return _train(spark, data_dir, output_dir, recipes.LATE_FLAG_ONLY).select(
        *_KEY, SPLIT_COLUMN, LATE_FLAG, LATE_SCORE
    )


def train_delay_class_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a multiclass classifier that predicts a container's delay class."""
    return _train(spark, data_dir, output_dir, recipes.DELAY_CLASS_ONLY).select(
        *_KEY, SPLIT_COLUMN, DELAY_CLASS, CLASS_SCORES
    )


def train_class_weighted(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a late-flag model with class weights that balance the minority on-time class against the late class."""
    scores_df = _train(spark, data_dir, output_dir, recipes.CLASS_WEIGHTED)
    return scores_df.select(*_KEY, SPLIT_COLUMN, LATE_FLAG, "class_weight", LATE_SCORE)


def train_latest_month_holdout(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a late-flag model on earlier months only and test it on a later month."""
    train_df = read_table(spark, data_dir, "shipments").filter(
        LATEST_MONTHS.is_training()
    )
    scores_df = _train(
        spark, data_dir, output_dir, recipes.LATEST_MONTH, _build_feature_spec(train_df)
    )
    return scores_df.select(*_KEY, "report_month", SPLIT_COLUMN, LATE_FLAG, LATE_SCORE)


def select_late_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train plain and deep late-flag models on the same split and select the one with lower validation loss."""
    shipments_df = read_table(spark, data_dir, "shipments")
    output_dir = resolve_output_dir(spark, output_dir)
    runs = train_variants(
        shipments_df,
        _build_feature_spec(shipments_df),
        recipes.LATE_FLAG_CANDIDATES,
        f"{output_dir}/runs",
        "selection",
    )
    best_model_name = keep_best(runs, output_dir)
    plain_df, deep_df = (run.scores for run in runs.values())
    candidate = F.col("model_name")
    return plain_df.union(deep_df).select(
        candidate.alias("candidate"),
        *_KEY,
        SPLIT_COLUMN,
        LATE_FLAG,
        LATE_SCORE,
        (candidate == best_model_name).alias("selected"),
    )


def linear_late_baseline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a late-flag ridge logistic regression to its unique optimum on the training months and score all rows."""
    output_dir = resolve_output_dir(spark, output_dir)
    scores_df = train_baseline(
        read_table(spark, data_dir, "shipments"),
        LATEST_MONTHS.is_training(),
        _KEY,
        output_dir,
    )
    return scores_df.select(*_KEY, "in_training", LATE_SCORE)


def category_embeddings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Learn an embedding for every value of each text feature from the delay targets."""
    shipments_df = repartition_if_needed(read_table(spark, data_dir, "shipments"), _KEY)
    return publish_embeddings(
        shipments_df, resolve_output_dir(spark, output_dir)
    ).vectors


def embed_shipments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode each row as a dense model input from its standardised weight and text feature embeddings."""
    shipments_df = read_table(spark, data_dir, "shipments")
    output_dir = resolve_output_dir(spark, output_dir)
    return embed_table(
        shipments_df,
        publish_embeddings(repartition_if_needed(shipments_df, _KEY), output_dir),
        _KEY,
        output_dir,
    )


def evaluate_saved_classifiers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train late-flag and delay-class models, then reload each by run ID for test evaluation and request scoring."""
    shipments_df, output_dir = read_table(
        spark, data_dir, "shipments"
    ), resolve_output_dir(spark, output_dir)
    spec = _build_feature_spec(shipments_df)
    runs_dir = f"{output_dir}/runs"

    def score_and_evaluate(model_name: str, head: str, run_id: str) -> DataFrame:
        score_with_run(
            read_table(spark, data_dir, "requests"),
            runs_dir,
            run_id,
            f"{output_dir}/{model_name}",
        )
        scores_df, metrics_df = evaluate_run(
            spark, runs_dir, run_id, f"{output_dir}/{model_name}"
        )
        metric_exprs = (
            f"{head}_{metric} AS test_{metric}" for metric in ("loss", "accuracy")
        )
        columns = (
            f"'{model_name}' AS model_name",
            *_KEY,
            LATE_FLAG,
            DELAY_CLASS,
            LATE_SCORE,
            CLASS_SCORES,
            *metric_exprs,
        )
        return join_summary(scores_df, metrics_df, SCORE_GROUP_COLUMNS).selectExpr(
            *columns
        )

    def run_late_flag_pipeline() -> DataFrame:
        candidates = train_variants(
            shipments_df, spec, recipes.LATE_FLAG_CANDIDATES, runs_dir, "selection"
        )
        return score_and_evaluate(
            "late_flag", "binary", candidates[keep_best(candidates, output_dir)].run_id
        )

    def run_delay_class_pipeline() -> DataFrame:
        run = train(
            shipments_df,
            spec,
            recipes.DELAY_CLASS_ONLY,
            runs_dir,
            recipes.DELAY_CLASS_ONLY.name,
        )
        return score_and_evaluate("delay_class", "class", run.run_id)

    # Both training jobs override this setting. Set it here so it is restored regardless of which finishes first.
    with overridden(spark, SMALL_ARROW_BATCHES):
        late_flag_df, delay_class_df = run_concurrently(
            spark, run_late_flag_pipeline, run_delay_class_pipeline
        )
    return late_flag_df.union(delay_class_df)


def compare_class_weightings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare unweighted, balanced and inverse-weighted delay-class models on three averages of hard-label AUC."""
    shipments_df = read_table(spark, data_dir, "shipments")
    scores_df = compare_weightings(
        shipments_df,
        _build_feature_spec(shipments_df),
        DELAY_CLASS,
        f"{resolve_output_dir(spark, output_dir)}/runs",
    )
    auc_columns = (f"auc_{average}" for average in AUC_AVERAGES)
    return scores_df.select(
        "weighting",
        *_KEY,
        SPLIT_COLUMN,
        DELAY_CLASS,
        "class_weight",
        CLASS_SCORES,
        *auc_columns,
    )


def cross_validate_by_bill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the chained model's out-of-fold scores for each container in the raw bills, with folds grouped by bill."""
    runs_dir = f"{resolve_output_dir(spark, output_dir)}/runs"
    return cross_validate(
        read_table(spark, data_dir, "bills"), runs_dir, "cross-validation"
    )


def refresh_stored_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extend the stored model's vocabularies, fine-tune it on earlier months and return its tensor rows."""
    weights_df, shipments_df = (
        read_table(spark, data_dir, name) for name in ("model_weights", "shipments")
    )
    runs_dir = f"{resolve_output_dir(spark, output_dir)}/runs"
    return refresh_network(
        weights_df, shipments_df, _KEY, LATEST_MONTHS.val_month, runs_dir
    ).rows


def bills_to_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the end-to-end workflow: prepare the bills, train the release model and score the requests with it."""
    result = run_workflow(
        spark,
        [table_path(data_dir, "bills")],
        table_path(data_dir, "requests"),
        infer_period(read_table(spark, data_dir, "bills")),
        resolve_output_dir(spark, output_dir),
    )
    return result.predictions.select(
        "request_id", "instance_pos", "port_of_unlading", LATE_SCORE, CLASS_SCORES
    )
