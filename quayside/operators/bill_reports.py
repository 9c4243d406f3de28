"""Reports computed directly from raw bills. Bills are not exploded when a container count is sufficient."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.cleaning import clean_text, nan_to_null
from quayside.functions.shipping import container_count, delay_class, late_flag
from quayside.models.base import Model
from quayside.operators.preparation import (
    container_rows,
    distinct_bills,
    modelled_bills,
    on_container_ship,
)
from quayside.schema import (
    CLASS_EDGES,
    CLASS_SCORES,
    CLASSES,
    CONTAINER_KEY,
    LATE_FLAG,
    LATE_SCORE,
)

_DELAY_COLUMN = "arrival_date_delay"


def _count_containers_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("n_containers")).otherwise(0))


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's data type and counts of populated and missing values, in a single pass."""
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(data_type).alias("data_type"),
            F.count(
                nan_to_null(name) if data_type in ("float", "double") else name
            ).alias("n_filled"),
        )
        for name, data_type in df.dtypes
    ]
    return (
        df.agg(F.count("*").alias("n_rows"), F.array(*profiles).alias("profiles"))
        .select("n_rows", F.inline("profiles"))
        .selectExpr(
            "column_name",
            "data_type",
            "n_rows",
            "n_filled",
            "n_rows - n_filled AS n_missing",
        )
    )


def count_rows_by_stage(bills: DataFrame) -> DataFrame:
    """Count the rows remaining after each preparation stage, per month."""
    is_labelled = on_container_ship() & delay_class(_DELAY_COLUMN).isNotNull()
    return (
        distinct_bills(bills, F.count("*").alias("n_rows"))
        .withColumn("n_containers", container_count("container_id"))
        .groupBy("report_month")
        .agg(
            F.sum("n_rows").alias("n_raw"),
            F.count("*").alias("n_distinct"),
            F.count_if(on_container_ship()).alias("n_container_ship"),
            _count_containers_where(on_container_ship()).alias("n_containers"),
            _count_containers_where(is_labelled).alias("n_labelled"),
        )
    )


def find_unlabelled_bills(bills: DataFrame) -> DataFrame:
    """Return the modelled bills whose delay does not map to a lateness class, with the reason."""
    delay = F.col(_DELAY_COLUMN)
    reason = (
        F.when(delay.isNull(), "missing")
        .when(delay <= CLASS_EDGES[0], "too_early")
        .otherwise("too_late")
    )
    return modelled_bills(bills.filter(delay_class(delay).isNull())).select(
        "bill_id",
        "report_month",
        _DELAY_COLUMN,
        reason.alias("reason"),
        late_flag(delay).alias(LATE_FLAG),
        container_count("container_id").alias("n_containers"),
    )


def lateness_by_port(bills: DataFrame) -> DataFrame:
    """Compute the fraction of late containers and container counts by class, per port of unlading and month."""
    label = F.col("label")
    return (
        modelled_bills(bills)
        .select(
            clean_text("port_of_unlading").alias("port_of_unlading"),
            "report_month",
            container_count("container_id").alias("n_containers"),
            late_flag(_DELAY_COLUMN).alias("late"),
            delay_class(_DELAY_COLUMN).alias("label"),
        )
        .groupBy("port_of_unlading", "report_month")
        .agg(
            F.count("*").alias("n_bills"),
            F.sum("n_containers").alias("n_containers"),
            (_count_containers_where(F.col("late") == 1) / F.sum("n_containers")).alias(
                "late_share"
            ),
            F.array(
                *(_count_containers_where(label == name) for name in CLASSES)
            ).alias("class_counts"),
            _count_containers_where(label.isNull()).alias("n_unlabelled"),
        )
    )


def lane_delay_quantiles(bills: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate the median and 90th percentile delay per shipping lane, with a rank error of 1/accuracy."""
    lane_columns = ("port_of_lading", "port_of_unlading")
    return (
        modelled_bills(bills.filter(delay_class(_DELAY_COLUMN).isNotNull()))
        .groupBy(*(clean_text(port).alias(port) for port in lane_columns))
        .agg(
            F.count("*").alias("n_bills"),
            F.percentile_approx(_DELAY_COLUMN, [0.5, 0.9], accuracy).alias("delays"),
        )
        .selectExpr(
            *lane_columns,
            "n_bills",
            "delays[0] AS median_delay",
            "delays[1] AS p90_delay",
        )
    )


def score_lateness_risk(bills: DataFrame, model: Model) -> DataFrame:
    """Score each container-ship bill's containers and return its mean and max late score and mean class scores."""
    containers = container_rows(
        bills.filter(on_container_ship()).dropDuplicates(["bill_id"])
    )
    return (
        model.score(containers, list(CONTAINER_KEY))
        .groupBy("bill_id")
        .agg(
            F.count("*").cast("int").alias("n_containers"),
            F.avg(LATE_SCORE).alias(LATE_SCORE),
            F.max(LATE_SCORE).alias(f"max_{LATE_SCORE}"),
            F.array(
                *(
                    F.avg(F.get(CLASS_SCORES, index))
                    for index in range(len(model.classes))
                )
            ).alias(CLASS_SCORES),
        )
    )
