"""Minimizer-based suffix sampling, and comparison of the text around the sampled positions.

Each window of `window_size` bytes has an *anchor*: the position of its minimizer, the short byte n-gram with
the lowest hash in the window (Roberts et al., 2004). That n-gram is called the *head*. The anchor depends only
on the window's content, so identical windows have their anchors at the same offset, and only suffixes starting
at anchors need to be indexed: about one in ``window_size / 2``. A *stretch* (super-k-mer) is the substring
covered by consecutive windows that share an anchor.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from wordwake.llm.blocks import Block, binary_array

_MAX_HEAD_BYTES = 32
_WINDOWS_PER_STEP = 2**16
_CELLS_PER_STEP = 2**18
# Odd constants with well-mixed bits, one for each doubling of the hashed width.
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1], np.uint32
)


def head_bytes(window_size: int) -> int:
    """Return the head (minimizer) length for windows of `window_size` bytes."""
    return min(_MAX_HEAD_BYTES, (window_size + 1) // 2)


def split_into_stretches(block: Block, window_size: int) -> pa.RecordBatch:
    """Split the block's texts into stretches.

    Each row has the ``text`` index, the ``start`` and ``length`` within that text, the anchor's offset from the
    start (``lead``), the ``head`` and a 128-bit ``digest``. Periodic text produces runs of identical stretches.
    Each run is collapsed into one row, whose ``end`` is that of the last occurrence.
    """
    data = np.frombuffer(block.data + bytes(window_size), np.uint8)
    bounds = block.bounds
    chunk_starts = range(0, len(data) - window_size + 1, _WINDOWS_PER_STEP)
    chunk_bytes = _WINDOWS_PER_STEP + window_size - 1
    anchors = np.concatenate(
        [
            offset + _find_anchors(data[offset : offset + chunk_bytes], window_size)
            for offset in chunk_starts
        ]
    )

    is_boundary = np.concatenate([[True], anchors[1:] != anchors[:-1]])
    is_boundary[bounds] = is_boundary[np.maximum(bounds - window_size + 1, 0)] = True
    split_points = np.flatnonzero(is_boundary)
    starts, ends = split_points[:-1], split_points[1:] + window_size - 1
    text_ids = np.searchsorted(bounds, starts, "right") - 1
    starts, ends, text_ids = (
        values[ends <= bounds[text_ids + 1]] for values in (starts, ends, text_ids)
    )

    digests = [
        xxhash.xxh3_128_digest(block.data[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    digests = np.frombuffer(b"".join(digests), np.uint8).reshape(-1, 16)
    is_run_boundary = np.ones(len(starts) + 1, bool)
    is_run_boundary[1:-1] = (digests[1:] != digests[:-1]).any(axis=1) | (
        text_ids[1:] != text_ids[:-1]
    )
    is_run_start = is_run_boundary[:-1]
    is_run_end = is_run_boundary[1:]
    starts, text_ids = starts[is_run_start], text_ids[is_run_start]
    return pa.record_batch(
        {
            "text": text_ids,
            "head": _rows_as_binary(
                sliding_window_view(data, head_bytes(window_size))[anchors[starts]]
            ),
            "digest": _rows_as_binary(digests[is_run_start]),
            "start": starts - bounds[text_ids],
            "lead": anchors[starts] - starts,
            "length": ends[is_run_start] - starts,
            "end": ends[is_run_end] - bounds[text_ids],
        }
    )


def find_shared_spans(
    stretches: Block, anchor_offsets: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """For each stretch, return the start and end of the windows it shares with other stretches, or 0, 0 if none.

    The suffixes starting at the anchors and the reversed prefixes before them are sorted separately. Two stretches
    share the window starting ``shift`` bytes before the anchor if their reversed prefixes match on ``shift`` bytes
    and their suffixes match on the rest. All windows of a stretch overlap, so the shared ones form a single span.
    """
    n_stretches = len(stretches)
    padding = bytes(window_size)
    windows = sliding_window_view(
        np.frombuffer(padding + stretches.data + padding, np.uint8), window_size
    )
    anchors = stretches.bounds[:-1] + anchor_offsets
    classify_right = _prefix_classes(
        windows[anchors + window_size], stretches.bounds[1:] - anchors
    )
    classify_left = _prefix_classes(windows[anchors][:, ::-1], anchor_offsets)

    is_shared = np.zeros((window_size - head_bytes(window_size) + 1, n_stretches), bool)
    for shifts in np.array_split(
        np.arange(len(is_shared)), 1 + is_shared.size // _CELLS_PER_STEP
    ):
        sort_keys = (
            classify_right(window_size - shifts) * n_stretches + classify_left(shifts)
        ) * n_stretches + np.arange(n_stretches)
        class_ids, stretch_ids = np.divmod(np.sort(sort_keys, axis=1), n_stretches)
        rows, ranks = np.nonzero(class_ids[:, 1:] == class_ids[:, :-1])
        is_shared[shifts[rows], stretch_ids[rows, ranks]] = is_shared[
            shifts[rows], stretch_ids[rows, ranks + 1]
        ] = True
    min_shift = is_shared.argmax(axis=0)
    max_shift = len(is_shared) - 1 - is_shared[::-1].argmax(axis=0)
    has_match = is_shared.any(axis=0)
    return (anchor_offsets - max_shift) * has_match, (
        anchor_offsets - min_shift + window_size
    ) * has_match


def _find_anchors(data: np.ndarray, window_size: int) -> np.ndarray:
    """Return the anchor (minimizer position) of each window, breaking ties by the leftmost position."""
    head_length = head_bytes(window_size)
    hashes = data.astype(np.uint32)
    for level, multiplier in enumerate(
        _HASH_MULTIPLIERS[: head_length.bit_length() - 1]
    ):
        hashes = hashes[: -(2**level)] * multiplier + hashes[2**level :]
    hashes = hashes[: len(data) - head_length + 1] * _HASH_MULTIPLIERS[0]

    rolling_min = hashes.astype(np.int64) << 31 | np.arange(len(hashes))
    width = 1
    n_candidates = window_size - head_length + 1
    while width < n_candidates:
        step = min(width, n_candidates - width)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width = width + step
    return rolling_min & (2**31 - 1)


def _prefix_classes(
    rows: np.ndarray, lengths: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that, for each given prefix length, assigns the same class id to rows sharing that prefix."""
    rows = np.ascontiguousarray(rows * (np.arange(rows.shape[1]) < lengths[:, None]))
    order = np.lexsort((lengths, rows.view(f"S{rows.shape[1]}").ravel()))
    is_equal = rows[order[1:]] == rows[order[:-1]]
    lcp = np.minimum(
        np.where(is_equal.all(axis=1), rows.shape[1], is_equal.argmin(axis=1)),
        lengths[order[:-1]],
    )
    lcp, ranks = np.append(rows.shape[1], lcp), np.argsort(order)
    return lambda prefix_lengths: np.cumsum(lcp < prefix_lengths[:, None], axis=1).take(
        ranks, axis=1
    )


def _rows_as_binary(rows: np.ndarray) -> pa.BinaryArray:
    return binary_array(rows.tobytes(), np.arange(len(rows) + 1) * rows.shape[1])
