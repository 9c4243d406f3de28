"""A generalised additive model with pairwise interactions, fitted by cyclic boosting.

The log-odds are an intercept plus one table lookup per feature and per selected feature pair
(Lou, Caruana, Gehrke and Hooker, "Accurate Intelligible Models with Pairwise Interactions", 2013).
Boosting cycles through the terms and adds a tree of at most four leaves to each term's lookup table.
"""

import json
from collections.abc import Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np

Term = tuple[int, ...]


class BoostingConfig(NamedTuple):
    """Boosting hyperparameters: ``rounds`` passes over the features, then ``pair_rounds`` over the top ``n_pairs``."""

    n_bins: int = 32
    rounds: int = 80
    n_pairs: int = 8
    pair_rounds: int = 30
    learning_rate: float = 0.05
    leaf_penalty: float = 2.0


class AdditiveModel(NamedTuple):
    """A fitted model: bin edges per feature, and a log-odds lookup table per term with one axis per feature."""

    intercept: float
    edges: list[np.ndarray]
    tables: dict[Term, np.ndarray]

    def bins(self, features: np.ndarray) -> list[np.ndarray]:
        return [
            np.searchsorted(edges, values)
            for edges, values in zip(self.edges, features.T)
        ]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        bins = self.bins(features)
        logits = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            logits += table[tuple(bins[feature] for feature in term)]
        return _sigmoid(logits)

    def to_json(self) -> str:
        return json.dumps(
            {**self._asdict(), "tables": list(self.tables.items())},
            default=np.ndarray.tolist,
        )

    @classmethod
    def from_json(cls, text: str) -> "AdditiveModel":
        data = json.loads(text)
        tables = {tuple(term): np.array(table) for term, table in data["tables"]}
        return cls(data["intercept"], list(map(np.array, data["edges"])), tables)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Compute approximately equal-frequency bin edges, placed at midpoints between observed values."""
    distinct, counts = np.unique(values, return_counts=True)
    bin_ids = (np.cumsum(counts) - counts / 2) * n_bins // max(len(values), 1)
    return ((distinct[:-1] + distinct[1:]) / 2)[np.diff(bin_ids) > 0]


def _find_best_splits(
    histogram: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Find the best split for each row of bins, and return its gain and the Newton step for every bin.

    ``histogram`` holds the gradient and Hessian sums. A split after the last bin leaves the row unsplit.
    """
    left = histogram.cumsum(axis=2)
    right = left[:, :, -1:] - left
    left_step = left[0] / (left[1] + penalty)
    right_step = right[0] / (right[1] + penalty)
    gains = left[0] * left_step + right[0] * right_step
    split = gains.argmax(axis=1, keepdims=True)
    is_left = np.arange(histogram.shape[2]) <= split
    steps = np.where(
        is_left,
        np.take_along_axis(left_step, split, 1),
        np.take_along_axis(right_step, split, 1),
    )
    return gains.max(axis=1), steps


def _fit_row_first_tree(
    histogram: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Fit the best tree that splits a 2D histogram by row, then splits each side by column."""
    upper = histogram.cumsum(axis=1)
    upper_gains, upper_steps = _find_best_splits(upper, penalty)
    lower_gains, lower_steps = _find_best_splits(upper[:, -1:] - upper, penalty)
    split = (upper_gains + lower_gains).argmax()
    is_upper = np.arange(histogram.shape[1])[:, None] <= split
    return upper_gains[split] + lower_gains[split], np.where(
        is_upper, upper_steps[split], lower_steps[split]
    )


def _fit_best_tree(histogram: np.ndarray, penalty: float) -> tuple[float, np.ndarray]:
    """Fit the best depth-two tree over a term's bins, and return its gain and the step for every bin."""
    if histogram.ndim == 2:
        # Treat a single feature as paired with itself, which puts all samples on the diagonal.
        gain, steps = _fit_row_first_tree(
            histogram[:, :, None] * np.eye(histogram.shape[1]), penalty
        )
        return gain, steps.diagonal()
    gain, steps = _fit_row_first_tree(histogram, penalty)
    transposed_gain, transposed_steps = _fit_row_first_tree(
        histogram.swapaxes(1, 2), penalty
    )
    return (
        (gain, steps)
        if gain >= transposed_gain
        else (transposed_gain, transposed_steps.T)
    )


def fit_additive_model(
    features: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit a model to finite features and 0/1 labels with logistic loss. With no training rows, it predicts 0.5."""
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    model = AdditiveModel(
        intercept,
        [_compute_bin_edges(values, config.n_bins) for values in features.T],
        {},
    )
    bins = model.bins(features)
    logits = np.full(len(labels), intercept)

    def fit_tree(term: Term, probs: np.ndarray) -> tuple[float, np.ndarray]:
        shape = [len(model.edges[feature]) + 1 for feature in term]
        bin_ids = np.ravel_multi_index([bins[feature] for feature in term], shape)
        histogram = [
            np.bincount(bin_ids, weights, np.prod(shape))
            for weights in (labels - probs, probs * (1 - probs))
        ]
        return _fit_best_tree(np.reshape(histogram, (2, *shape)), config.leaf_penalty)

    def boost(terms: Sequence[Term], rounds: int) -> None:
        for term in [*terms] * rounds:
            step = config.learning_rate * fit_tree(term, _sigmoid(logits))[1]
            model.tables[term] = model.tables.get(term, 0) + step
            logits[:] += step[tuple(bins[feature] for feature in term)]

    feature_indices = range(features.shape[1])
    boost([(feature,) for feature in feature_indices], config.rounds)
    main_effect_probs = _sigmoid(logits)
    ranked_pairs = sorted(
        combinations(feature_indices, 2),
        key=lambda pair: -fit_tree(pair, main_effect_probs)[0],
    )
    boost(ranked_pairs[: config.n_pairs], config.pair_rounds)
    return model
