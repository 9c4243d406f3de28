"""Plan how to pack pieces into sequences using only their length histogram.

Based on Krell, Kosec, Perez and Fitzgibbon, "Efficient Sequence Packing without Cross-contamination"
(2021). Lengths are bucketed into classes, every pattern of a few classes that fills a sequence is
enumerated, and non-negative least squares gives each pattern's repeat count. The rounded repeats are
assigned exact lengths, and the residual pieces are packed best-fit. The cost depends on the sequence
length, not on the corpus size.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from operator import attrgetter
from typing import NamedTuple

import numpy as np

N_CLASSES = 128
MAX_PATTERN_PIECES = 4

_TOLERANCE = 1e-8


class SequenceLayout(NamedTuple):
    """A layout shared by ``repeats`` sequences, each with pieces of these ``lengths`` and ``room`` unused tokens."""

    lengths: tuple[int, ...]
    repeats: int
    room: int


def enumerate_patterns(
    total: int, max_parts: int, max_part_size: int
) -> Iterator[tuple[int, ...]]:
    """Yield non-increasing integer partitions of ``total`` with at most ``max_parts`` parts up to ``max_part_size``."""
    if total == 0:
        yield ()
        return
    for first in range(min(total, max_part_size), (total - 1) // max_parts, -1):
        for rest in enumerate_patterns(total - first, max_parts - 1, first):
            yield first, *rest


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Solve NNLS with the Lawson-Hanson active set method. Positive weights never outnumber the matrix rows."""

    def solve_least_squares(columns: np.ndarray) -> np.ndarray:
        return np.linalg.solve(columns.T @ columns, target @ columns)

    weights = np.zeros(matrix.shape[1])
    passive_set = np.zeros(0, np.int64)
    gradient_tolerance = _TOLERANCE * np.abs(target @ matrix).max(initial=0)
    for _ in range(3 * matrix.shape[1]):
        neg_gradient = (target - matrix[:, passive_set] @ weights[passive_set]) @ matrix
        neg_gradient[passive_set] = 0
        if neg_gradient.max() <= gradient_tolerance:
            break
        passive_set = np.append(passive_set, neg_gradient.argmax())
        while (trial := solve_least_squares(matrix[:, passive_set])).min() < 0:
            # Step towards the unconstrained optimum until a weight reaches zero, then drop it from the passive set.
            infeasible = np.flatnonzero(trial < 0)
            step_sizes = weights[passive_set[infeasible]] / (
                weights[passive_set[infeasible]] - trial[infeasible]
            )
            weights[passive_set] += step_sizes.min() * (trial - weights[passive_set])
            drop_index = infeasible[step_sizes.argmin()]
            weights[passive_set[drop_index]] = 0
            passive_set = np.delete(passive_set, drop_index)
        weights[passive_set] = trial
    return weights


def _solve_pattern_repeats(
    class_counts: np.ndarray, max_pieces: int
) -> list[tuple[tuple[int, ...], int]]:
    """Return length-class patterns with their rounded repeat counts, those with the longest pieces first."""
    capacity = len(class_counts) - 1
    patterns = [
        pattern
        for pattern in enumerate_patterns(capacity, max_pieces, capacity)
        if class_counts[[*pattern]].all()
    ]
    packing_matrix = (
        np.array(
            [np.bincount(pattern, minlength=capacity + 1) for pattern in patterns],
            float,
        )
        .reshape(-1, capacity + 1)
        .T
    )
    # Weight errors by length so that residual pieces are short and easy to pack.
    sizes = np.arange(capacity + 1)
    repeats = np.rint(
        non_negative_least_squares(
            packing_matrix * sizes[:, None], class_counts * sizes
        )
    )
    return [(pattern, int(count)) for pattern, count in zip(patterns, repeats) if count]


def _select_piece_lengths(
    pattern: tuple[int, ...], available: np.ndarray, length_to_class: np.ndarray
) -> tuple[int, ...]:
    """Select available lengths that match a pattern and best fill a sequence, or ``()`` if a class is exhausted.

    The leading pieces take the most frequent length in their class. The last two are chosen jointly,
    and the final one may come from an adjacent class.
    """
    available, selected, capacity = available.copy(), [], len(available) - 1
    for length_class in pattern[:-2]:
        counts_in_class = np.where(length_to_class == length_class, available, 0)
        if not counts_in_class.any():
            return ()
        selected.append(int(counts_in_class.argmax()))
        available[selected[-1]] -= 1

    next_lengths = np.flatnonzero(
        (length_to_class == pattern[len(selected)]) & (available > 0)
    )
    if len(pattern) == 1:
        return tuple(next_lengths[-1:].tolist())
    last_lengths = np.flatnonzero(
        (abs(length_to_class - pattern[-1]) <= 1) & (available > 0)
    )
    candidate_pairs = [
        (first + last, min(available[first], available[last]), first, last)
        for first in next_lengths.tolist()
        for last in last_lengths.tolist()
        if sum(selected) + first + last <= capacity
        and available[last] > (first == last)
    ]
    return (*selected, *max(candidate_pairs)[2:]) if candidate_pairs else ()


def fit_patterns(
    histogram: np.ndarray, max_pieces: int = MAX_PATTERN_PIECES
) -> tuple[list[SequenceLayout], np.ndarray]:
    """Fit packing patterns and return their layouts along with the histogram of residual pieces.

    ``histogram[n]`` counts the pieces of length ``n``, from 0 (always empty) to the sequence length.
    """
    available = histogram.copy()
    capacity = len(histogram) - 1
    n_classes = min(N_CLASSES, capacity)
    length_to_class = (np.arange(capacity + 1) * n_classes + capacity // 2) // capacity
    layouts = []
    for pattern, remaining_repeats in _solve_pattern_repeats(
        np.bincount(length_to_class, histogram), max_pieces
    ):
        while remaining_repeats and (
            lengths := _select_piece_lengths(pattern, available, length_to_class)
        ):
            repeats = min(
                remaining_repeats,
                *(
                    int(available[length]) // count
                    for length, count in Counter(lengths).items()
                ),
            )
            np.subtract.at(available, [*lengths], repeats)
            layouts.append(SequenceLayout(lengths, repeats, capacity - sum(lengths)))
            remaining_repeats -= repeats
    return layouts, available


def pack_residuals(
    layouts: list[SequenceLayout], residuals: np.ndarray
) -> list[SequenceLayout]:
    """Pack the residual pieces with best-fit decreasing, adding sequences as needed."""
    capacity = len(residuals) - 1
    by_free_space = attrgetter("room")
    layouts = sorted(layouts, key=by_free_space)
    for length in np.flatnonzero(residuals)[::-1].tolist():
        remaining = int(residuals[length])
        while remaining:
            index = bisect_left(layouts, length, key=by_free_space)
            best_fit = (
                layouts.pop(index)
                if index < len(layouts)
                else SequenceLayout((), remaining, capacity)
            )
            per_sequence = min(best_fit.room // length, remaining)
            repeats = min(best_fit.repeats, remaining // per_sequence)
            insort(
                layouts,
                SequenceLayout(
                    best_fit.lengths + (length,) * per_sequence,
                    repeats,
                    best_fit.room - length * per_sequence,
                ),
                key=by_free_space,
            )
            if best_fit.lengths and repeats < best_fit.repeats:
                insort(
                    layouts,
                    best_fit._replace(repeats=best_fit.repeats - repeats),
                    key=by_free_space,
                )
            remaining -= repeats * per_sequence
    return layouts


def plan_sequences(
    histogram: np.ndarray, max_pieces: int = MAX_PATTERN_PIECES
) -> list[SequenceLayout]:
    """Return layouts that hold exactly the pieces in the histogram, at most a few per possible length."""
    return pack_residuals(*fit_patterns(histogram, max_pieces))
