"""Sample per-dish table counts in a Pitman-Yor Chinese restaurant process.

With discount ``d`` and strength ``s``, a seating with ``t`` tables for each dish has probability
proportional to ``(s + d) ... (s + (T - 1) d)`` times the product of ``S(c, t) p**t`` over the dishes. Here
``T`` is the sum of all ``t``, ``c`` a dish's customer count, ``p`` its parent probability and ``S`` a
generalised Stirling number (Teh, "A Bayesian Interpretation of Interpolated Kneser-Ney", 2006).

The first factor is a gamma integral. Conditioned on its auxiliary variable ``x``, the dishes are independent,
with ``P(t)`` proportional to ``S(c, t) (d x p)**t``. A Gibbs sweep can therefore resample all dishes in
parallel on any number of machines. This module calls ``d x`` the restaurant weight and ``d x p`` the dish weight.
"""

from itertools import pairwise

import numpy as np

from quayside.llm.ragged import find_run_offsets

# Dishes with more customers are sampled from a saddle-point approximation of the same distribution.
MAX_EXACT_CUSTOMERS = 64

_BISECTIONS = 40
_MAX_TRIALS = 1e15


def sample_restaurant_weights(
    table_counts: np.ndarray, discount: float, strength: float, rng: np.random.Generator
) -> np.ndarray:
    return discount * rng.standard_gamma(strength / discount + table_counts)


def log_stirling_numbers(max_customers: int, discount: float) -> np.ndarray:
    """Return a matrix whose ``[c, t]`` entry is the log total weight of seating ``c`` customers at ``t`` tables."""
    log_stirling = np.full((max_customers + 1, max_customers + 1), -np.inf)
    np.fill_diagonal(log_stirling, 0)
    for n_customers in range(1, max_customers):
        table_counts = np.arange(1, n_customers + 1)
        existing_table_term = log_stirling[n_customers, table_counts] + np.log(
            n_customers - discount * table_counts
        )
        log_stirling[n_customers + 1, table_counts] = np.logaddexp(
            log_stirling[n_customers, table_counts - 1], existing_table_term
        )
    return log_stirling


def _sample_approx_table_counts(
    customer_counts: np.ndarray,
    dish_weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample table counts as one plus a binomial draw matching the saddle-point mean and variance.

    ``sum(S(c, t) z**t) / c!`` is the coefficient of ``r**c`` in ``exp(z (1 - (1 - r)**d) / d)``, whose
    saddle point solves ``z r (1 - r)**(d - 1) = c``. It is found by bisection on the log-odds of ``r``.
    """
    extra_customers = customer_counts - 1
    low = np.full(len(extra_customers), -50.0)
    high = np.full(len(extra_customers), 500.0)
    for _ in range(_BISECTIONS):
        log_odds = (low + high) / 2
        is_below = log_odds - discount * np.logaddexp(0, log_odds) < np.log(
            extra_customers / dish_weights
        )
        low = np.where(is_below, log_odds, low)
        high = np.where(is_below, high, log_odds)
    mean = -dish_weights * np.expm1(-discount * np.logaddexp(0, low)) / discount
    mean_minus_variance = extra_customers / (1 + (1 - discount) * np.exp(low))
    trials = np.clip(np.rint(mean**2 / mean_minus_variance), np.ceil(mean), _MAX_TRIALS)
    return 1 + np.minimum(
        rng.binomial(trials.astype(np.int64), mean / trials), extra_customers
    )


def sample_table_counts(
    customer_counts: np.ndarray,
    dish_weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample each dish's table count, between 1 and its customer count, given its weight."""
    dish_weights = np.maximum(dish_weights, 1e-100, dtype=np.float64)
    table_counts = np.ones_like(customer_counts)
    use_approx = customer_counts > MAX_EXACT_CUSTOMERS
    table_counts[use_approx] = _sample_approx_table_counts(
        customer_counts[use_approx], dish_weights[use_approx], discount, rng
    )

    log_stirling = log_stirling_numbers(MAX_EXACT_CUSTOMERS, discount)
    exact_indices = np.flatnonzero((customer_counts > 1) & ~use_approx)
    exact_indices = exact_indices[
        np.argsort(customer_counts[exact_indices].astype(np.uint8), kind="stable")
    ]
    for start, stop in pairwise(find_run_offsets(customer_counts[exact_indices])):
        dish_indices = exact_indices[start:stop]
        candidates = np.arange(1, customer_counts[dish_indices[0]] + 1)[:, None]
        log_weights = log_stirling[len(candidates), candidates] + candidates * np.log(
            dish_weights[dish_indices]
        )
        cum_weights = np.exp(log_weights - log_weights.max(axis=0)).cumsum(axis=0)
        table_counts[dish_indices] += (
            cum_weights < cum_weights[-1] * rng.random(len(dish_indices))
        ).sum(axis=0)
    return table_counts
