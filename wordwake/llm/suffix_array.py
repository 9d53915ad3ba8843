"""Suffix array construction and vectorised multi-pattern search for one corpus shard."""

from collections.abc import Iterator

import numpy as np

from wordwake.llm.blocks import sizes_to_bounds, chunk_by_size, concat_ranges

# Number of symbols or occurrences processed per vectorised step.
_CELLS_PER_STEP = 2**20


class SuffixArray:
    """Suffix array over a sequence of non-negative symbols that ends with a unique sentinel.

    A pattern is a sequence in the same alphabet terminated by -1, which also represents unknown symbols.
    """

    def __init__(self, symbols: np.ndarray):
        self.symbols = symbols
        self._buckets = sizes_to_bounds(np.bincount(symbols))
        self.order = _sort_suffixes(self._buckets[symbols])

    def maximal_matches(
        self, pattern: np.ndarray, starts: np.ndarray, min_lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Search for the pattern's suffixes at `starts`, and yield arrays of (pattern offset, position, length).

        Yields every match that meets its suffix's minimum length and cannot be extended in either direction.
        """
        low = self._bisect(pattern, starts, min_lengths, past_equal=False)
        counts = self._bisect(pattern, starts, min_lengths, past_equal=True) - low
        for chunk in chunk_by_size(counts, _CELLS_PER_STEP):
            offsets = np.repeat(starts[chunk], counts[chunk])
            positions = self.order[concat_ranges(low[chunk], counts[chunk])]
            is_left_maximal = pattern[offsets - 1] != self.symbols[positions - 1]
            offsets = offsets[is_left_maximal]
            positions = positions[is_left_maximal]
            yield offsets, positions, self._agreement(
                positions, pattern, offsets, len(pattern) - offsets
            )

    def _bisect(
        self,
        pattern: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        past_equal: bool,
    ) -> np.ndarray:
        """Binary search for each pattern substring's lower bound, or its upper bound if `past_equal` is set."""
        low = self._buckets[np.maximum(pattern[starts], 0)]
        high = self._buckets[pattern[starts] + 1]
        pending = np.flatnonzero(low < high)
        while len(pending):
            middle = (low[pending] + high[pending]) // 2
            positions = self.order[middle]
            offsets = starts[pending]
            lcp = self._agreement(positions, pattern, offsets, lengths[pending])
            is_smaller = self.symbols[positions + lcp] < pattern[offsets + lcp]
            go_right = np.where(lcp == lengths[pending], past_equal, is_smaller)
            low[pending[go_right]], high[pending[~go_right]] = (
                middle[go_right] + 1,
                middle[~go_right],
            )
            pending = pending[low[pending] < high[pending]]
        return low

    def _agreement(
        self,
        positions: np.ndarray,
        pattern: np.ndarray,
        offsets: np.ndarray,
        max_lengths: np.ndarray,
    ) -> np.ndarray:
        """Return the longest common prefix (LCP) length at each position and pattern offset, up to `max_lengths`."""
        lengths = np.zeros(len(positions), np.int64)
        pending = np.arange(len(positions))
        width = 2
        while len(pending):
            steps = lengths[pending, None] + np.arange(width)
            corpus_symbols = self.symbols.take(
                positions[pending, None] + steps, mode="clip"
            )
            is_equal = corpus_symbols == pattern.take(
                offsets[pending, None] + steps, mode="clip"
            )
            all_equal = is_equal.all(axis=1)
            lengths[pending] += np.where(all_equal, width, is_equal.argmin(axis=1))
            pending = pending[all_equal & (lengths[pending] < max_lengths[pending])]
            width = min(2 * width, 2 + _CELLS_PER_STEP // (len(pending) + 1))
        return np.minimum(lengths, max_lengths)


def _sort_suffixes(ranks: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only those still tied (Larsson and Sadakane, 2007)."""
    size = len(ranks)
    order = np.arange(size)
    tied = np.arange(size)
    depth = 1
    while len(tied):
        suffixes = order[tied]
        keys = ranks[suffixes] * size + ranks.take(suffixes + depth, mode="clip")
        key_order = np.argsort(keys)
        order[tied] = suffixes = suffixes[key_order]
        is_boundary = np.concatenate([[True], np.diff(keys[key_order]) != 0, [True]])
        ranks[suffixes] = np.maximum.accumulate(np.where(is_boundary[:-1], tied, 0))
        tied = tied[~(is_boundary[:-1] & is_boundary[1:])]
        depth = 2 * depth
    return order
