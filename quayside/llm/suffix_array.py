"""Vectorised construction and search of suffix arrays over word ids."""

from typing import NamedTuple

import numpy as np

from quayside.llm.ragged import expand_ranges, find_run_offsets

# Sentinel in a query sequence: marks the end of an item or an out-of-vocabulary word.
NO_WORD = -1


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a sequence of non-negative symbols by prefix doubling.

    The first round sorts by as many symbols as fit in one integer. Each later round doubles the prefix
    length and sorts only the suffixes that are still tied.
    """
    size = len(text)
    symbol_bits = int(text.max(initial=0) + 1).bit_length()
    prefix_length = 63 // symbol_bits
    padded = np.concatenate([text + 1, np.zeros(prefix_length, np.int64)])
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys = keys << symbol_bits | padded[offset : offset + size]

    suffix_array = np.arange(size)
    tied = np.arange(size)
    rank = np.zeros(size + 1, np.int64)
    while len(tied):
        sort_order = np.argsort(keys)
        suffix_array[tied] = suffix_array[tied][sort_order]
        run_offsets = find_run_offsets(keys[sort_order])
        run_sizes = np.diff(run_offsets)
        rank[suffix_array[tied]] = np.repeat(tied[run_offsets[:-1]] + 1, run_sizes)
        tied = tied[np.repeat(run_sizes > 1, run_sizes)]
        keys = (
            rank[suffix_array[tied]] * (size + 1)
            + rank[np.minimum(suffix_array[tied] + prefix_length, size)]
        )
        prefix_length *= 2
    return suffix_array


class Matches(NamedTuple):
    """Maximal exact matches between the indexed text and the query: none can be extended in either direction."""

    text_starts: np.ndarray
    searched_starts: np.ndarray
    lengths: np.ndarray


def find_maximal_matches(
    text: np.ndarray,
    suffix_array: np.ndarray,
    query: np.ndarray,
    min_lengths: np.ndarray,
) -> Matches:
    """Binary-search for the maximal matches of each ``query`` suffix that meet that suffix's minimum length.

    Each suffix tracks the ``suffix_array`` interval matching its prefix so far and narrows it word by word.
    Entries that leave the interval match exactly as many words as were already compared. ``query`` must end
    with ``NO_WORD``, and ``text`` with a symbol that does not occur in ``query``.
    """

    def lower_bound(
        symbols: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            is_below = text[suffix_array[middle] + depth] < symbols[active]
            low[active[is_below]] = middle[is_below] + 1
            high[active[~is_below]] = middle[~is_below]
        return low

    matches = [np.zeros((3, 0), np.int64)]
    suffixes = np.flatnonzero(query != NO_WORD)
    low, high, depth = np.zeros_like(suffixes), np.full_like(suffixes, len(text)), 0
    while len(suffixes):
        symbols = query[suffixes + depth]
        new_low = lower_bound(symbols, depth, low, high)
        new_high = lower_bound(symbols + 1, depth, new_low, high)

        meets_min_length = depth >= min_lengths[suffixes]
        for start, stop in ((low, new_low), (new_high, high)):
            range_indices, ranks = expand_ranges(
                start[meets_min_length], stop[meets_min_length]
            )
            candidates = np.stack(
                [
                    suffix_array[ranks],
                    suffixes[meets_min_length][range_indices],
                    np.full_like(ranks, depth),
                ]
            )
            matches.append(
                candidates[:, text[candidates[0] - 1] != query[candidates[1] - 1]]
            )

        can_extend = new_low < new_high
        suffixes, low, high, depth = (
            suffixes[can_extend],
            new_low[can_extend],
            new_high[can_extend],
            depth + 1,
        )
    return Matches(*np.concatenate(matches, axis=1))
