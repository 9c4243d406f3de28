"""Fine-tune a stored embedding network, keeping all of its weights in a Spark DataFrame.

The DataFrame has one row per tensor row. In each round, every shard of the training data is joined with
the layer weights and only the embedding rows it uses, and runs mini-batch gradient descent on them. The
results are then averaged across shards, weighted by the number of examples that used each tensor row.
The full network is never broadcast or collected, so the vocabularies can be arbitrarily large.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.cleaning import finite_or_zero
from quayside.functions.labels import label_index
from quayside.functions.lots import random_hash
from quayside.functions.scores import EPSILON
from quayside.models.arrays import matrix_to_list_array, list_array_to_matrix
from quayside.models.stored_network import EMBEDDINGS, NORM_EPSILON, forward
from quayside.operators.encoding import index_features
from quayside.operators.ordering import running_count, with_running_aggregates
from quayside.operators.vocabulary import count_tokens
from quayside.schema import (
    CLASS_SCORES,
    DELAY_CLASS,
    LATE_FLAG,
    LATE_SCORE,
    SEED,
    TEXT_FEATURES,
    WEIGHT,
)
from quayside.workspace import Scratch

_TENSOR_ROW_KEY = ["tensor_name", "row_no"]
# Per-head losses are returned as a pseudo-tensor with this name and averaged along with the real tensors.
_LOSSES_TENSOR_NAME = "(losses)"
_RESULT_SCHEMA = (
    "tensor_name string, row_no int, n_rows bigint, row_values array<double>"
)


@dataclass(frozen=True)
class FineTuningConfig:
    """Hyperparameters. Each round is one epoch, after which the learning rates are multiplied by ``decay``."""

    rounds: int = 4
    shard_rows: int = 100_000
    batch_rows: int = 128
    layer_rate: float = 0.02
    embedding_rate: float = 0.1
    decay: float = 0.6
    max_gradient: float = 2.0


def explode_tensors(weights: DataFrame) -> DataFrame:
    """Explode tensors into rows of ``tensor_name``, ``row_no``, ``token`` (embeddings only) and ``row_values``."""
    tokens = F.array_prepend(
        F.coalesce("tokens", F.array()), F.lit(None).cast("string")
    ).alias("token")
    zipped_rows = F.arrays_zip(tokens, F.col("matrix").alias("row_values"))
    return weights.select(
        "tensor_name", F.posexplode(zipped_rows).alias("row_no", "line")
    ).select(*_TENSOR_ROW_KEY, "line.*")


def assemble_tensors(tensor_rows: DataFrame) -> DataFrame:
    """Invert :func:`explode_tensors`. Each tensor becomes a single row, so it is assembled in a single task."""
    sorted_rows = F.sort_array(
        F.collect_list(F.struct("row_no", "token", "row_values"))
    )
    tokens = F.when(
        F.col("tensor_name").isin(*EMBEDDINGS.values()),
        F.expr("slice(lines.token, 2, size(lines))"),
    )
    grouped = tensor_rows.groupBy("tensor_name").agg(sorted_rows.alias("lines"))
    return grouped.select(
        "tensor_name", F.col("lines.row_values").alias("matrix"), tokens.alias("tokens")
    )


def init_new_token_embeddings(
    network: DataFrame, training: DataFrame, scratch: Scratch
) -> DataFrame:
    """Create embedding rows for new training tokens, numbered after the existing rows in code point order.

    Each is initialised from the out-of-vocabulary embedding, so adding them does not change any score.
    """
    training_tokens = (
        count_tokens(training)
        .filter("n_rows > 0")
        .selectExpr("feature || '/embedding' AS tensor_name", "token")
    )
    new_tokens = scratch.store(
        training_tokens.join(network, training_tokens.columns, "left_anti"),
        "new-tokens",
    )
    oov_embedding = F.max(F.when(F.col("row_no") == 0, F.col("row_values")))
    tensors = network.groupBy("tensor_name").agg(
        F.max("row_no").alias("last"), oov_embedding.alias("row_values")
    )
    ranked_tokens = with_running_aggregates(
        new_tokens, {"place": running_count()}, by=["tensor_name"], order=["token"]
    )
    columns = ("tensor_name", "int(last + place) AS row_no", "token", "row_values")
    embeddings = tensors.filter(F.col("tensor_name").isin(*EMBEDDINGS.values()))
    return ranked_tokens.join(F.broadcast(embeddings), "tensor_name").selectExpr(
        *columns
    )


def compute_gradients(
    tensors: Mapping[str, np.ndarray],
    inputs: np.ndarray,
    flags: np.ndarray,
    classes: np.ndarray,
) -> tuple[np.ndarray, dict[str, np.ndarray], np.ndarray]:
    """Return each head's mean cross-entropy, and the layer and input gradients of the total loss.

    The stored means and variances of the normalisation layers are treated as constants.
    """
    layer_inputs, grads = {}, {}
    outputs = forward(tensors, inputs, layer_inputs)
    targets = np.column_stack([flags, np.eye(outputs.shape[1] - 1)[classes]])
    logit_grads = (outputs - targets) / len(inputs)
    late_score = outputs[:, :1]

    def linear_backward(layer: str, grad: np.ndarray) -> np.ndarray:
        grads[f"{layer}/kernel"], grads[f"{layer}/bias"] = layer_inputs[
            layer
        ].T @ grad, grad.sum(axis=0)
        return grad @ tensors[f"{layer}/kernel"].T

    def dense_backward(layer: str, next_layer: str, grad: np.ndarray) -> np.ndarray:
        return linear_backward(
            layer, grad * (layer_inputs[next_layer][:, : grad.shape[1]] > 0)
        )

    def norm_backward(layer: str, grad: np.ndarray) -> np.ndarray:
        scaled_grad = grad / np.sqrt(tensors[f"{layer}/variance"] + NORM_EPSILON)
        grads[f"{layer}/gamma"] = (
            scaled_grad * (layer_inputs[layer] - tensors[f"{layer}/mean"])
        ).sum(axis=0)
        grads[f"{layer}/beta"] = grad.sum(axis=0)
        return scaled_grad * tensors[f"{layer}/gamma"]

    concat_grad = norm_backward(
        "norm_3", linear_backward(CLASS_SCORES, logit_grads[:, 1:])
    )
    late_grad = logit_grads[:, :1] + concat_grad[:, -1:] * late_score * (1 - late_score)
    hidden_grad = dense_backward(
        "dense_3", "norm_3", concat_grad[:, :-1]
    ) + linear_backward(LATE_SCORE, late_grad)
    norm_1_grad = dense_backward(
        "dense_1",
        "dense_2",
        dense_backward("dense_2", "norm_2", norm_backward("norm_2", hidden_grad)),
    )
    target_probs = np.column_stack(
        [1 - abs(outputs - targets)[:, 0], (outputs * targets)[:, 1:].sum(axis=1)]
    )
    return (
        -np.log(target_probs.clip(EPSILON)).mean(axis=0),
        grads,
        norm_backward("norm_1", norm_1_grad),
    )


def _train_shard(
    examples: pa.Table, tensor_rows: pa.Table, config: FineTuningConfig, round_no: int
) -> pa.Table:
    """Train on a shard for one epoch. Gradients are clipped by norm to guard against outliers in the weight feature."""
    examples, tensor_rows = examples.sort_by("lot"), tensor_rows.sort_by("row_no")
    rows_by_tensor = {
        name: tensor_rows.filter(pc.field("tensor_name") == name)
        for name in tensor_rows["tensor_name"].unique().to_pylist()
    }
    tensors = {
        name: list_array_to_matrix(rows["row_values"].combine_chunks()).copy()
        for name, rows in rows_by_tensor.items()
    }
    embedding_indices = {
        name: np.searchsorted(rows_by_tensor[name]["row_no"], examples[feature])
        for feature, name in EMBEDDINGS.items()
    }
    weight_feature = (
        examples[WEIGHT].to_numpy()[:, None] - tensors[f"{WEIGHT}/mean"]
    ) / tensors[f"{WEIGHT}/variance"] ** 0.5
    flags = examples[LATE_FLAG].to_numpy()
    classes = examples[DELAY_CLASS].to_numpy()
    offsets = np.cumsum([1, *(tensors[name].shape[1] for name in embedding_indices)])

    losses = np.zeros(2)
    permutation = np.random.default_rng([SEED, round_no]).permutation(len(examples))
    for batch in np.array_split(
        permutation, math.ceil(len(permutation) / config.batch_rows)
    ):
        inputs = np.hstack(
            [
                weight_feature[batch],
                *(
                    tensors[name][indices[batch]]
                    for name, indices in embedding_indices.items()
                ),
            ]
        )
        loss, grads, input_grads = compute_gradients(
            tensors, inputs, flags[batch], classes[batch]
        )
        grad_norm = math.sqrt(sum(np.vdot(grad, grad) for grad in grads.values()))
        scale = (
            config.decay**round_no
            * config.max_gradient
            / max(grad_norm, config.max_gradient)
        )
        for name, grad in grads.items():
            tensors[name] -= config.layer_rate * scale * grad
        for (name, indices), grad in zip(
            embedding_indices.items(), np.hsplit(input_grads, offsets)[1:]
        ):
            np.subtract.at(
                tensors[name], indices[batch], config.embedding_rate * scale * grad
            )
        losses += loss * len(batch) / len(permutation)

    results = [
        rows_by_tensor[name]
        .select([*_TENSOR_ROW_KEY, "n_rows"])
        .append_column("row_values", matrix_to_list_array(tensors[name]))
        for name in rows_by_tensor
    ]
    loss_row = {
        "tensor_name": [_LOSSES_TENSOR_NAME],
        "row_no": [0],
        "n_rows": [len(permutation)],
        "row_values": [losses],
    }
    trained = pa.concat_tables(results).filter(
        pc.field("tensor_name").isin([*grads, *embedding_indices])
    )
    return pa.concat_tables([trained, pa.table(loss_row, trained.schema)])


def _encode_training_examples(
    training: DataFrame, network: DataFrame, row_key: Sequence[str], shard_rows: int
) -> DataFrame:
    """Encode the training rows numerically, adding a pseudo-random sort key (``lot``) and a ``shard`` ID."""
    vocabulary = (
        network.filter("token IS NOT NULL")
        .groupBy(F.substring_index("tensor_name", "/", 1).alias("feature"), "token")
        .agg(F.min("row_no").alias("token_index"))
    )
    row_hash = random_hash(row_key, SEED, "shard")
    n_shards = training.count() // shard_rows + 1
    return index_features(training, vocabulary, TEXT_FEATURES, row_key).select(
        row_hash.alias("lot"),
        (row_hash % n_shards).alias("shard"),
        finite_or_zero(WEIGHT).alias(WEIGHT),
        *(F.col(f"{feature}_index").alias(feature) for feature in TEXT_FEATURES),
        LATE_FLAG,
        label_index(DELAY_CLASS).alias(DELAY_CLASS),
    )


def fine_tune(
    network: DataFrame,
    training: DataFrame,
    row_key: Sequence[str],
    config: FineTuningConfig,
    scratch: Scratch,
    on_round: Callable[[dict[str, float], int], None],
) -> DataFrame:
    """Train a network on labelled rows and return it in :func:`explode_tensors` format. Unused embedding rows are unchanged."""
    examples = scratch.store(
        _encode_training_examples(training, network, row_key, config.shard_rows),
        "examples",
    )
    usage_groups = examples.unpivot(
        "shard", list(TEXT_FEATURES), "feature", "row_no"
    ).groupBy("shard", "feature", "row_no")
    embedding_usage = usage_groups.count().selectExpr(
        "shard", "feature || '/embedding' AS tensor_name", "row_no", "count AS n_rows"
    )
    embedding_usage = scratch.store(embedding_usage, "used-rows")
    is_layer = ~F.col("tensor_name").isin(*EMBEDDINGS.values())
    layer_names = F.lit(
        network.filter(is_layer).agg(F.collect_set("tensor_name")).first()[0]
    )
    shard_sizes = examples.groupBy("shard").agg(F.count("*").alias("n_rows"))
    layer_usage = scratch.store(
        shard_sizes.withColumn("tensor_name", F.explode(layer_names)), "used-layers"
    )

    def train_round(current_network: DataFrame, round_no: int) -> DataFrame:
        tensor_rows = current_network.join(
            embedding_usage, _TENSOR_ROW_KEY
        ).unionByName(current_network.filter(is_layer).join(layer_usage, "tensor_name"))
        cogrouped = examples.groupBy("shard").cogroup(
            tensor_rows.drop("token").groupBy("shard")
        )
        trained = cogrouped.applyInArrow(
            lambda shard_examples, shard_tensors: _train_shard(
                shard_examples, shard_tensors, config, round_no
            ),
            _RESULT_SCHEMA,
        )
        weighted_mean = Summarizer.mean(
            array_to_vector(F.col("row_values")), F.col("n_rows").cast("double")
        )
        return scratch.store(
            trained.groupBy(*_TENSOR_ROW_KEY).agg(
                vector_to_array(weighted_mean).alias("row_values")
            ),
            "trained-rows",
        )

    updates = network.drop("token").limit(0)
    for round_no in range(config.rounds):
        updates, previous_updates = (
            train_round(_apply_tensor_updates(network, updates), round_no),
            updates,
        )
        if round_no:
            scratch.release(previous_updates)
        for (losses,) in (
            updates.filter(F.col("tensor_name") == _LOSSES_TENSOR_NAME)
            .select("row_values")
            .collect()
        ):
            head_losses = {
                f"{head}_loss": loss
                for head, loss in zip((LATE_SCORE, CLASS_SCORES), losses)
            }
            on_round({"loss": sum(losses), **head_losses}, round_no)
    return _apply_tensor_updates(network, updates)


def _apply_tensor_updates(network: DataFrame, updates: DataFrame) -> DataFrame:
    joined = network.join(
        updates.withColumnRenamed("row_values", "new_values"), _TENSOR_ROW_KEY, "left"
    )
    return joined.select(
        *_TENSOR_ROW_KEY,
        "token",
        F.coalesce("new_values", "row_values").alias("row_values"),
    )
