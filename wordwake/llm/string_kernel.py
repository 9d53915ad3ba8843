"""The gap-weighted subsequence kernel (Lodhi et al., 2002) between words."""

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wordwake.llm.blocks import (
    Block,
    iter_blocks,
    sizes_to_bounds,
    bounds_to_group_ids,
    concat_ranges,
)

_BYTES_PER_STEP = 2**16


@dataclass(frozen=True)
class SubsequenceKernel:
    """String kernel that compares two words by their shared subsequences of `lengths` bytes.

    Words are padded with a space on each side. An occurrence may skip up to `max_gaps` bytes, and each skipped
    byte multiplies its weight by `decay`, so ``stuupid`` remains similar to ``stupid``.
    """

    lengths: tuple[int, ...] = (4, 6)
    max_gaps: int = 2
    decay: float = 0.6

    def occurrences(self, words: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word index, integer-packed subsequence and weight of every occurrence."""
        padded = np.insert(
            np.frombuffer(words.data, np.uint8),
            np.repeat(words.bounds, 2)[1:-1],
            ord(" "),
        )
        bounds = words.bounds + 2 * np.arange(len(words.bounds))
        word_ids = bounds_to_group_ids(bounds)
        remaining_bytes = bounds[1:][word_ids] - np.arange(len(padded))
        results = []
        for length in self.lengths:
            for width in range(length, length + self.max_gaps + 1):
                starts = np.flatnonzero(remaining_bytes >= width)
                columns = [
                    padded[starts + offset].astype(np.int64) for offset in range(width)
                ]
                packed_ends = (length << 8 | columns[0]) << 8 | columns[-1]
                window_word_ids = word_ids[starts]
                weights = np.full(len(starts), self.decay ** (width - length))
                for inner_columns in combinations(columns[1:-1], length - 2):
                    packed = packed_ends
                    for column in inner_columns:
                        packed = packed << 8 | column
                    results.append((window_word_ids, packed, weights))
        return tuple(map(np.concatenate, zip(*results)))


class Landmarks:
    """Landmark words for the Nystrom kernel approximation (Williams and Seeger, 2001)."""

    def __init__(self, kernel: SubsequenceKernel, words: list[bytes]):
        self.kernel = kernel
        self.words = pa.array(words, pa.binary())
        word_ids, subsequences, weights = kernel.occurrences(Block.of(self.words))
        order = np.argsort(subsequences, kind="stable")
        distinct, counts = np.unique(subsequences, return_counts=True)
        self._subsequences = pa.array(distinct)
        self._bounds = sizes_to_bounds(counts)
        self._owners = word_ids[order]
        self._weights = weights[order]

    def similarities(
        self, words: pa.BinaryArray, group_ids: np.ndarray, num_groups: int
    ) -> np.ndarray:
        """Compute the kernel between each word and each landmark, summed per group of words."""
        word_ids, subsequence_ids, weights = self._known_occurrences(Block.of(words))
        counts = np.diff(self._bounds)[subsequence_ids]
        postings = concat_ranges(self._bounds[subsequence_ids], counts)
        cells = (
            np.repeat(group_ids[word_ids], counts) * len(self.words)
            + self._owners[postings]
        )
        sums = np.bincount(
            cells,
            np.repeat(weights, counts) * self._weights[postings],
            num_groups * len(self.words),
        )
        return sums.reshape(num_groups, len(self.words)).astype(float)

    def whitening(self) -> np.ndarray:
        """Return the matrix that maps `similarities` to features whose dot products approximate the kernel."""
        eigvals, eigvecs = np.linalg.eigh(
            self.similarities(self.words, np.arange(len(self.words)), len(self.words))
        )
        return eigvecs[:, eigvals > 1e-6] / np.sqrt(eigvals[eigvals > 1e-6])

    def expansion(self, words: pa.BinaryArray, coefficients: np.ndarray) -> np.ndarray:
        """Compute ``similarities @ coefficients`` at a per-word cost independent of the number of landmarks."""
        subsequence_scores = np.bincount(
            bounds_to_group_ids(self._bounds),
            coefficients[self._owners] * self._weights,
        )
        scores = np.zeros(len(words))
        for rows, block in iter_blocks(words, _BYTES_PER_STEP):
            word_ids, subsequence_ids, weights = self._known_occurrences(block)
            scores[rows] = np.bincount(
                word_ids, weights * subsequence_scores[subsequence_ids], len(block)
            )
        return scores

    def _known_occurrences(
        self, words: Block
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        word_ids, subsequences, weights = self.kernel.occurrences(words)
        subsequence_ids = pc.index_in(subsequences, self._subsequences)
        matched = pc.indices_nonzero(subsequence_ids.is_valid()).to_numpy()
        return (
            word_ids[matched],
            subsequence_ids.drop_null().to_numpy(),
            weights[matched],
        )
