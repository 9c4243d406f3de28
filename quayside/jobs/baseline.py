"""Training job for the linear baseline model."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.jobs.summary import report
from quayside.models.linear import fit_linear
from quayside.schema import LATE_FLAG, LATE_SCORE
from quayside.session import repartition_if_needed
from quayside.sources.tables import write_table
from quayside.sources.versions import new_version


def train_baseline(
    df: DataFrame, is_training: Column, key: Sequence[str], output_dir: str
) -> DataFrame:
    """Fit on the training rows, publish the coefficients to ``baseline``, and score all rows.

    ``in_training`` marks the rows used for fitting. If they do not include both classes, no model is
    fitted and every score is null.
    """
    spark = df.sparkSession
    flagged_df = df.withColumn(
        "in_training", (is_training & F.col(LATE_FLAG).isin(0, 1)).eqNullSafe(True)
    )
    model = fit_linear(flagged_df.filter("in_training"), key)
    with new_version(spark, f"{output_dir}/baseline") as version_dir:
        if model is None:
            report(spark, version_dir, {"iterations": 0, "objective": None})
            return flagged_df.withColumn(LATE_SCORE, F.lit(None).cast("double"))
        write_table(model.coefficients(), f"{version_dir}/coefficients")
        statistics = {
            "weight_mean": model.moments.mean,
            "weight_variance": model.moments.variance,
        }
        report(
            spark,
            version_dir,
            {
                "iterations": model.iterations,
                "objective": model.objective,
                **statistics,
            },
        )
        return model.score(repartition_if_needed(flagged_df, key), key)
