"""Shingle sets, their bottom-k sketches, and the comparison of both inside a task.

A set is the rising array of its shingles' 64-bit hashes, so its sketch is simply its first ``k`` values.
"""

import math
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from quayside.llm.ragged import (
    sizes_to_offsets,
    expand_ranges,
    search_sorted,
    sorted_distinct,
)
from quayside.llm.text import chain_hashes, split_words


class SimilarityConfig(NamedTuple):
    """Two texts are linked if their sets of shingles have a Jaccard similarity of ``percent`` or more.

    A pair exactly at that threshold is overlooked with a chance of at most ``miss_chance``, and a more
    similar one far less often.
    """

    percent: int = 80
    shingle_words: int = 5
    sketch_size: int = 128
    miss_chance: float = 1e-9

    def least_agreement(self) -> int:
        """How many values of a full union sketch must lie in both sets for a pair to be worth verifying."""
        size, share = self.sketch_size, self.percent / 100
        chances = (
            math.comb(size, n) * share**n * (1 - share) ** (size - n)
            for n in range(size)
        )
        return max(bisect_right(list(accumulate(chances)), self.miss_chance), 1)


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """The set of each text. Fewer words than a shingle has are one shingle together, and no words are none."""
    words = split_words(texts, fold_case=True)
    n_words = np.diff(words.bounds)
    # Zeros behind each text complete the single shingle of a short one.
    padded = np.insert(
        words.hashes()[words.ids], np.repeat(words.bounds[1:], shingle_words), 0
    )
    n_starts = len(padded) - shingle_words + 1
    shingles = reduce(
        chain_hashes, (padded[step : step + n_starts] for step in range(shingle_words))
    )
    counts = np.where(n_words > 0, np.maximum(n_words - shingle_words + 1, 1), 0)
    starts = sizes_to_offsets(n_words + shingle_words)
    return [
        sorted_distinct(shingles[start : start + count])
        for start, count in zip(starts, counts)
    ]


class SetComparer:
    """Compares one of some non-empty sets with many of the others at once."""

    def __init__(self, sets: Sequence[np.ndarray], similarity: SimilarityConfig):
        self._sets, self._similarity = sets, similarity
        self._values = np.concatenate(sets)
        self.sizes = np.array([len(values) for values in sets])
        self._starts = sizes_to_offsets(self.sizes)[:-1]

    def estimates(self, one: int, others: np.ndarray) -> np.ndarray:
        """Of the ``k`` smallest values in the union of two sketches, the share that lies in both."""
        k = self._similarity.sketch_size
        own = self._sets[one][:k]
        sizes = self.sizes[others].clip(max=k)
        starts = self._starts[others]
        owners, places = expand_ranges(starts, starts + sizes)
        own_below, is_shared = search_sorted(own, self._values[places])
        shared_before = sizes_to_offsets(is_shared)
        bounds = sizes_to_offsets(sizes)
        shared_below = shared_before[:-1] - shared_before[bounds[:-1]][owners]
        union_below = own_below + places - starts[owners] - shared_below
        union_sizes = len(own) + sizes - np.diff(shared_before[bounds])
        return np.bincount(
            owners[is_shared & (union_below < k)], minlength=len(others)
        ) / union_sizes.clip(max=k)

    def are_linked(self, one: int, others: np.ndarray) -> np.ndarray:
        """Whether the exact similarity of the full sets reaches the threshold."""
        owners, places = expand_ranges(
            self._starts[others], self._starts[others] + self.sizes[others]
        )
        shared = np.bincount(
            owners[search_sorted(self._sets[one], self._values[places])[1]],
            minlength=len(others),
        )
        return 100 * shared >= self._similarity.percent * (
            self.sizes[one] + self.sizes[others] - shared
        )


def find_spanning_edges(
    sets: Sequence[np.ndarray],
    components: np.ndarray,
    sides: np.ndarray,
    similarity: SimilarityConfig,
    least_estimate: float,
) -> Iterator[tuple[int, int]]:
    """Verified links, as places in ``sets``, that connect all that the links between different sides connect.

    Sets that are already in one of the ``components`` are not compared, so a group of near copies takes
    one comparison per member, and fewer links come out than there are sets.
    """
    comparer = SetComparer(sets, similarity)
    components = components.copy()
    by_size = np.argsort(comparer.sizes, kind="stable")
    # A set cannot reach the threshold with one that is too much larger.
    ends = np.searchsorted(
        similarity.percent * comparer.sizes[by_size],
        100 * comparer.sizes[by_size],
        side="right",
    )
    for place, one in enumerate(by_size):
        others = by_size[place + 1 : ends[place]]
        others = others[
            (components[others] != components[one]) & (sides[others] != sides[one])
        ]
        if len(others):
            others = others[comparer.estimates(one, others) >= least_estimate]
            others = others[comparer.are_linked(one, others)]
            reached, firsts = np.unique(components[others], return_index=True)
            yield from ((one, other) for other in others[firsts])
            components[np.isin(components, reached)] = components[one]
