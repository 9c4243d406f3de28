"""Loss and error metrics for scored rows, and comparisons between heads and between models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.labels import argmax, label_index, predicted_flag
from quayside.functions.scores import (
    is_class_evaluable,
    cross_entropy,
    is_flag_correct,
    is_flag_evaluable,
    has_class_scores,
    has_late_score,
)
from quayside.operators.splits import SPLIT_COLUMN, TRAIN
from quayside.schema import (
    CLASS_SCORES,
    CLASSES,
    DELAY_CLASS,
    LATE_FLAG,
    LATE_SCORE,
    SCORE_GROUP_COLUMNS,
    TABLE_SCHEMAS,
)


def evaluate(
    scores: DataFrame,
    by: Sequence[str] = SCORE_GROUP_COLUMNS,
    classes: Sequence[str] = CLASSES,
) -> DataFrame:
    """Compute cross-entropy, accuracy and mean absolute error metrics over each head's evaluable rows.

    ``exact_match_rate`` is the fraction of class probabilities that equal their one-hot target. It is
    not an accuracy, and is included for comparison with runs that logged it as one.
    """
    score, flag = F.col(LATE_SCORE), F.col(LATE_FLAG)

    def flag_mean(value: Column) -> Column:
        return F.avg(F.when(F.col("flag_usable"), value))

    def class_mean(value: Column) -> Column:
        return F.avg(F.when(F.col("class_usable"), value))

    def average_over_classes(template: str) -> Column:
        terms = (
            template.format(p=f"{CLASS_SCORES}[{i}]", y=f"int(true_index = {i})")
            for i in range(len(classes))
        )
        return F.expr(f"({' + '.join(terms)}) / {len(classes)}")

    return (
        scores.withColumns(
            {
                "flag_usable": is_flag_evaluable(),
                "class_usable": is_class_evaluable(classes),
                "true_index": label_index(DELAY_CLASS, classes),
            }
        )
        .groupBy(*by)
        .agg(
            F.count_if("flag_usable").alias("n_binary"),
            flag_mean(
                cross_entropy(F.when(flag == 1, score).otherwise(1 - score))
            ).alias("binary_loss"),
            flag_mean(is_flag_correct().cast("int")).alias("binary_accuracy"),
            flag_mean(F.abs(flag - score)).alias("binary_mae"),
            F.count_if("class_usable").alias("n_class"),
            class_mean(cross_entropy(F.get(CLASS_SCORES, "true_index"))).alias(
                "class_loss"
            ),
            class_mean(average_over_classes("abs({p} - {y})")).alias("class_mae"),
            class_mean(average_over_classes("int({p} = {y})")).alias(
                "exact_match_rate"
            ),
        )
        .withColumn(
            "total_loss",
            F.expr("coalesce(binary_loss + class_loss, binary_loss, class_loss)"),
        )
    )


def fill_missing_heads(scores: DataFrame) -> DataFrame:
    """Add a null score column for each head that the model lacks, to match the schema the reports expect."""
    missing_heads = (
        head for head in (LATE_SCORE, CLASS_SCORES) if head not in scores.columns
    )
    return scores.withColumns(
        {
            head: F.lit(None).cast(TABLE_SCHEMAS["scores"][head])
            for head in missing_heads
        }
    )


def unpivot_metrics(evaluation: DataFrame) -> DataFrame:
    """Unpivot per-split metrics into ``model_name``, ``metric`` (e.g. ``class_loss_test``) and ``metric_value``."""
    metric_cols = [
        name for name in evaluation.columns if name not in SCORE_GROUP_COLUMNS
    ]
    return (
        evaluation.unpivot(
            list(SCORE_GROUP_COLUMNS), metric_cols, "name", "metric_value"
        )
        .dropna(subset=["metric_value"])
        .select(
            "model_name",
            F.concat_ws("_", "name", SPLIT_COLUMN).alias("metric"),
            "metric_value",
        )
    )


def _agreement_counts(
    first: Column, second: Column, names: Sequence[str]
) -> list[Column]:
    cases = (first & second, first & ~second, ~first & second, ~first & ~second)
    return [F.count_if(case).alias(name) for case, name in zip(cases, names)]


def compare_heads(
    scores: DataFrame, by: Sequence[str] = SCORE_GROUP_COLUMNS
) -> DataFrame:
    """Count how often the flag head and the class head agree on whether a container is late."""
    counts = _agreement_counts(
        predicted_flag(LATE_SCORE) == 1,
        argmax(CLASS_SCORES) > 0,
        ("n_both", "n_flag_only", "n_class_only", "n_neither"),
    )
    score_diff = F.abs(F.col(LATE_SCORE) - (1 - F.get(CLASS_SCORES, 0)))
    return (
        scores.filter(has_late_score() & has_class_scores())
        .groupBy(*by)
        .agg(F.count("*").alias("n_rows"), *counts, F.avg(score_diff).alias("mean_gap"))
    )


def compare_models(scores: DataFrame) -> DataFrame:
    """Compare late flag correctness for each pair of models on the rows that both scored.

    One shuffle collects each row's predictions, deduplicated to at most one per model. The pairs
    are partially aggregated in the task that generates them, so they are never shuffled.
    """
    prediction = F.struct(
        "model_name",
        (F.col(SPLIT_COLUMN) != TRAIN).alias("held_out"),
        is_flag_correct().alias("is_right"),
        F.col(LATE_SCORE).alias("score"),
    )
    counts = _agreement_counts(
        F.col("a.is_right"),
        F.col("b.is_right"),
        ("n_both_right", "n_only_a", "n_only_b", "n_neither"),
    )
    return (
        scores.filter(is_flag_evaluable())
        .groupBy("row_id")
        .agg(F.sort_array(F.collect_set(prediction)).alias("verdicts"))
        .select("verdicts", F.posexplode("verdicts").alias("place", "a"))
        .selectExpr("a", "explode(slice(verdicts, place + 2, size(verdicts))) AS b")
        .groupBy(
            F.col("a.model_name").alias("model_a"),
            F.col("b.model_name").alias("model_b"),
            F.expr("a.held_out AND b.held_out").alias("held_out"),
        )
        .agg(
            F.count("*").alias("n_pairs"),
            *counts,
            F.expr("avg(abs(a.score - b.score))").alias("mean_gap"),
        )
    )
