"""Score document quality with an additive model trained on labelled documents."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.additive_model import (
    AdditiveModel,
    BoostingConfig,
    fit_additive_model,
)
from quayside.llm.text_features import FEATURES, text_features
from quayside.models.arrays import list_array_to_matrix
from quayside.workspace import materialize

MAX_TRAINING_ROWS = 200_000


def extract_document_features(docs: DataFrame) -> DataFrame:
    """Materialize ``doc_id`` and text ``features`` for every row, so training and scoring share one scan of the texts."""
    return materialize(
        docs.select("doc_id", text_features("text").alias("features")), "text-features"
    )


def fit_quality_model(
    doc_features: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = MAX_TRAINING_ROWS,
    boosting: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Fit a model that predicts ``labels.quality`` from document features.

    Training uses at most ``max_rows`` labelled rows, sampled uniformly by a hash of ``doc_id``.
    Labels other than 0 and 1 and rows with a null id are ignored. Rows and labels are deduplicated,
    and a document with both labels is used as an example of each class.
    """
    valid_labels = (
        labels.select("doc_id", "quality")
        .filter(F.col("quality").isin(0, 1))
        .distinct()
    )
    examples = doc_features.join(valid_labels, "doc_id").distinct()
    hash_bucket = F.pmod(F.xxhash64("doc_id"), F.lit(max(examples.count(), 1)))
    sample = (
        examples.filter(hash_bucket < max_rows)
        .orderBy(hash_bucket, *examples.columns)
        .limit(max_rows)
        .toArrow()
    )
    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_additive_model(
        features.astype(np.float64), sample["quality"].to_numpy(), boosting
    )


def quality_score(model: AdditiveModel, features: Column | str) -> Column:
    """Return the probability of label 1. Null and empty texts are scored too, and identical texts get the same score."""

    def predict_proba(batch: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(list_array_to_matrix(batch)))

    return F.arrow_udf(predict_proba, "double")(features)
