"""Baseline model for the late flag: ridge logistic regression on the weight and one-hot encoded tokens.

The coefficients are kept in a Spark DataFrame, since there may be as many tokens as rows. Fitting
alternates between two steps until the coefficients converge:

1. Spark ML solves the objective exactly over the frequent tokens and one direction among the rare ones.
2. A single aggregation computes each token's Newton step and the next direction for the rare tokens.

Rare tokens barely interact, so two rounds are usually enough. The solver's dimensionality does not
depend on the number of rare tokens.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.vectors import sparse_vector_fields
from quayside.operators.encoding import Moments, moments_agg, feature_to_token
from quayside.operators.lookup import lookup_tokens
from quayside.operators.ordering import with_position
from quayside.operators.vocabulary import unpivot_feature_tokens, count_tokens
from quayside.schema import LATE_FLAG, LATE_SCORE, TEXT_FEATURES, WEIGHT
from quayside.session import repartition_if_needed
from quayside.workspace import Scratch, materialize, scratch_space

# The objective is the mean cross-entropy plus this factor times the sum of squared coefficients.
L2_PENALTY = 0.0005
# A token is frequent if it occurs in at least this fraction of rows, giving at most 20,000 per feature.
FREQUENT_SHARE = 0.00005
# Fitting has converged when no rare token's Newton step exceeds this.
MAX_STEP = 0.0002

_MAX_ROUNDS = 20
_MAX_ITERATIONS = 2000
_TOLERANCE = 1e-10
# Reserved indices at the start of the feature vector. The frequent tokens follow.
_WEIGHT_SLOT, _RARE_SLOT = 0, 1
_TOKEN_KEY = ["feature", "token"]


@dataclass(frozen=True)
class LinearModel:
    """A fitted baseline. ``by_token`` is a materialised table of ``feature``, ``token`` and ``coefficient``."""

    moments: Moments
    intercept: float
    weight_coefficient: float
    by_token: DataFrame
    iterations: int
    objective: float

    def score(self, rows: DataFrame, row_key: Sequence[str]) -> DataFrame:
        logit = (
            _standardised_weight(self.moments) * self.weight_coefficient
            + self.intercept
        )
        logit += sum(F.zeroifnull(f"{name}_coefficient") for name in TEXT_FEATURES)
        joined = lookup_tokens(
            rows, self.by_token, _token_columns(), "coefficient", row_key=row_key
        )
        return joined.select(*rows.columns, (1 / (1 + F.exp(-logit))).alias(LATE_SCORE))

    def coefficients(self) -> DataFrame:
        """Return the coefficients by feature and token. The weight and the intercept have a null token."""
        non_token_terms = {
            "feature": [WEIGHT, "(intercept)"],
            "coefficient": [self.weight_coefficient, self.intercept],
        }
        spark = self.by_token.sparkSession
        return self.by_token.unionByName(
            spark.createDataFrame(pa.table(non_token_terms)), allowMissingColumns=True
        )


def _token_columns() -> dict[str, Column]:
    return {name: feature_to_token(name) for name in TEXT_FEATURES}


def _standardised_weight(moments: Moments) -> Column:
    return moments.standardise(WEIGHT) if moments.variance else F.lit(0.0)


def _fit_restricted_model(
    training: DataFrame,
    row_key: Sequence[str],
    moments: Moments,
    tokens: DataFrame,
    scratch: Scratch,
) -> LinearModel:
    """Fit a free coefficient for each token with a ``slot``, and one shared multiplier of ``direction`` for the rest.

    The direction is scaled to unit length, so penalising the multiplier is equivalent to penalising
    the rare tokens' coefficients.
    """
    is_rare = F.col("slot").isNull()
    n_frequent, squared_norm = tokens.agg(
        F.count("slot"), F.sum(F.when(is_rare, F.col("direction") ** 2))
    ).first()
    n_features = _RARE_SLOT + 1 + n_frequent
    loading = F.when(
        is_rare, F.col("direction") / math.sqrt(squared_norm or 1)
    ).otherwise(1.0)
    entry = F.struct(
        F.coalesce("slot", F.lit(_RARE_SLOT)).alias("slot"), loading.alias("loading")
    )
    entries = tokens.select(*_TOKEN_KEY, entry.alias("entry"))

    entry_columns = [F.col(f"{name}_entry") for name in TEXT_FEATURES]
    rare_input = sum(
        F.when(entry["slot"] == _RARE_SLOT, entry["loading"]).otherwise(0.0)
        for entry in entry_columns
    )
    active_slots = F.sort_array(
        F.array_remove(F.array(*(entry["slot"] for entry in entry_columns)), _RARE_SLOT)
    )
    features = sparse_vector_fields(
        F.lit(n_features),
        F.concat(F.lit([_WEIGHT_SLOT, _RARE_SLOT]), active_slots),
        F.concat(
            F.array(_standardised_weight(moments), rare_input),
            F.array_repeat(F.lit(1.0), F.size(active_slots)),
        ),
    )
    joined = lookup_tokens(
        training, entries, _token_columns(), "entry", row_key=row_key, value_bytes=32
    )
    examples = scratch.store(
        joined.select(features.alias("features"), LATE_FLAG),
        "examples",
        vectors=["features"],
    )
    fitted = LogisticRegression(
        labelCol=LATE_FLAG,
        family="binomial",
        regParam=2 * L2_PENALTY,
        standardization=False,
        maxIter=_MAX_ITERATIONS,
        tol=_TOLERANCE,
    ).fit(examples)
    scratch.release(examples)
    if fitted.summary.totalIterations >= _MAX_ITERATIONS:
        raise RuntimeError(
            f"the baseline did not converge in {_MAX_ITERATIONS} iterations"
        )

    coefficients = fitted.coefficients.toArray()
    by_slot = training.sparkSession.createDataFrame(
        pa.table({"slot": np.arange(n_features), "solved": coefficients})
    )
    by_token = entries.select(*_TOKEN_KEY, "entry.*").join(F.broadcast(by_slot), "slot")
    return LinearModel(
        moments=moments,
        intercept=fitted.intercept,
        weight_coefficient=float(coefficients[_WEIGHT_SLOT]),
        by_token=scratch.store(
            by_token.selectExpr(*_TOKEN_KEY, "solved * loading AS coefficient"),
            "coefficients",
        ),
        iterations=fitted.summary.totalIterations,
        objective=fitted.summary.objectiveHistory[-1],
    )


def _compute_newton_steps(
    model: LinearModel, training: DataFrame, row_key: Sequence[str], n_rows: int
) -> DataFrame:
    """Compute each token's coordinate-wise Newton ``step``, and the updated coefficient as ``direction``."""
    scored = unpivot_feature_tokens(
        model.score(training, row_key), LATE_FLAG, LATE_SCORE
    )
    derivatives = scored.groupBy(*_TOKEN_KEY).agg(
        F.expr(f"sum({LATE_FLAG} - {LATE_SCORE}) / {n_rows} AS slope"),
        F.expr(f"sum({LATE_SCORE} * (1 - {LATE_SCORE})) / {n_rows} AS curvature"),
    )
    step = (F.col("slope") - 2 * L2_PENALTY * F.col("coefficient")) / (
        F.col("curvature") + 2 * L2_PENALTY
    )
    token_steps = derivatives.join(model.by_token, _TOKEN_KEY).withColumn("step", step)
    return token_steps.selectExpr(
        *_TOKEN_KEY, "step", "coefficient + step AS direction"
    )


def fit_linear(training: DataFrame, row_key: Sequence[str]) -> LinearModel | None:
    """Fit the baseline to convergence on rows labelled 0 or 1. Return None if either label is absent."""
    totals = training.agg(
        F.count("*"), F.count_if(F.col(LATE_FLAG) == 1), moments_agg(WEIGHT)
    )
    n_rows, n_late, weight_stats = totals.first()
    if n_late in (0, n_rows):
        return None
    training = repartition_if_needed(training, row_key)
    with scratch_space(training.sparkSession) as scratch:
        token_counts = scratch.store(
            count_tokens(training).filter("n_rows > 0"), "value-counts"
        )
        frequent_tokens = with_position(
            token_counts.filter(F.col("n_rows") >= n_rows * FREQUENT_SHARE),
            _TOKEN_KEY,
            "place",
        )
        slots = scratch.store(
            frequent_tokens.selectExpr(
                *_TOKEN_KEY, f"int(place) + {_RARE_SLOT + 1} AS slot"
            ),
            "slots",
        )
        tokens, iterations = (
            token_counts.withColumn("direction", F.lit(0.0)).join(
                slots, _TOKEN_KEY, "left"
            ),
            0,
        )
        for _ in range(_MAX_ROUNDS):
            model = _fit_restricted_model(
                training, row_key, Moments(*weight_stats), tokens, scratch
            )
            iterations += model.iterations
            tokens = scratch.store(
                _compute_newton_steps(model, training, row_key, n_rows).join(
                    slots, _TOKEN_KEY, "left"
                ),
                "steps",
            )
            if tokens.filter(
                F.col("slot").isNull() & (F.abs("step") > MAX_STEP)
            ).isEmpty():
                return replace(
                    model,
                    by_token=materialize(model.by_token, "coefficients"),
                    iterations=iterations,
                )
    raise RuntimeError(f"the baseline did not converge in {_MAX_ROUNDS} rounds")
