"""Feature screening: estimate the predictive value of each text column in the raw bills."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.cleaning import clean_text
from quayside.functions.shipping import delay_class, late_flag
from quayside.operators.preparation import distinct_bills, on_container_ship
from quayside.operators.vocabulary import create_feature_names_df
from quayside.schema import BILL_COLUMNS, BILL_READ_COLUMNS
from quayside.workspace import materialize, scratch_space

SCREENED_COLUMNS = tuple(
    name
    for name, dtype in BILL_COLUMNS.items()
    if dtype == "string" and name not in ("container_id", "vessel_type")
)
# Pseudo-count, in bills, used to smooth each value's late rate towards the global rate.
SMOOTHING = 20.0

_COUNT_CONDITIONS = {
    "n_train": "trains",
    "late_train": "trains AND late",
    "n_test": "!trains",
    "late_test": "!trains AND late",
}


def _value_counts(bills: DataFrame, first_test_month: int) -> DataFrame:
    extra_columns = [name for name in SCREENED_COLUMNS if name not in BILL_READ_COLUMNS]
    eligible_bills = bills.filter(
        on_container_ship() & delay_class("arrival_date_delay").isNotNull()
    )
    return (
        distinct_bills(
            eligible_bills,
            *(F.min_by(name, "bill_id").alias(name) for name in extra_columns),
        )
        .select(
            (F.col("report_month") < first_test_month).alias("trains"),
            (late_flag("arrival_date_delay") == 1).alias("late"),
            *(clean_text(name).alias(name) for name in SCREENED_COLUMNS),
        )
        .unpivot(["trains", "late"], list(SCREENED_COLUMNS), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(
            *(
                F.count_if(F.expr(condition)).alias(name)
                for name, condition in _COUNT_CONDITIONS.items()
            )
        )
    )


def screen_columns(
    bills: DataFrame, first_test_month: int, smoothing: float = SMOOTHING
) -> DataFrame:
    """Compute each text column's test mean squared error, using each value's smoothed training late rate as the prediction.

    ``baseline_error`` is the error of the global training rate, ``n_values`` counts the column's distinct
    training values and ``seen_share`` is the fraction of test bills with a value seen in training.
    ``seen_share`` and both errors are null if either the training or the test set is empty.
    """
    spark = bills.sparkSession
    with scratch_space(spark) as scratch:
        # Values with equal counts have equal errors, so group them to keep the stored table small.
        grouped_by_counts = _value_counts(bills, first_test_month).groupBy(
            "column_name", *_COUNT_CONDITIONS
        )
        count_frequencies = scratch.store(grouped_by_counts.count(), "tallies")
        global_rate = count_frequencies.selectExpr(
            "try_divide(sum(count * late_train), sum(count * n_train))"
        ).first()[0]
        prior = F.lit(global_rate).cast("double")
        smoothed_rate = F.coalesce(
            F.try_divide(
                F.col("late_train") + smoothing * prior, F.col("n_train") + smoothing
            ),
            prior,
        )
        n_late = F.col("late_test")
        n_on_time = F.expr("n_test - late_test")
        is_seen = F.col("n_train") > 0
        metric_totals = {
            "seen_share": F.when(
                prior.isNotNull(), is_seen.cast("int") * F.col("n_test")
            ),
            "test_error": n_late * (1 - smoothed_rate) ** 2
            + n_on_time * smoothed_rate**2,
            "baseline_error": n_late * (1 - prior) ** 2 + n_on_time * prior**2,
        }
        n_test = F.expr("sum(count * n_test)")
        column_names_df = create_feature_names_df(spark, SCREENED_COLUMNS).toDF(
            "column_name"
        )
        grouped_by_column = count_frequencies.unionByName(
            column_names_df, allowMissingColumns=True
        ).groupBy("column_name")
        metrics_df = grouped_by_column.agg(
            F.sum(F.when(is_seen, F.col("count")).otherwise(0)).alias("n_values"),
            *(
                F.try_divide(F.sum(F.col("count") * total), n_test).alias(name)
                for name, total in metric_totals.items()
            ),
        )
        return materialize(metrics_df, "screened-columns")
