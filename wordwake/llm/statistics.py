"""Text statistics used by the quality rules and the quality classifier."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wordwake.llm.blocks import (
    WHITE_SPACE,
    Block,
    TextSegments,
    bounds_to_group_ids,
    map_text_blocks,
    struct_array,
)
from wordwake.llm.columns import with_struct_fields

REPEAT_WINDOW = 5
SHORT_WORD_BYTES = 3

# The byte values counted by each statistic. 0x80 to 0xBF are excluded as UTF-8 continuation bytes.
_BYTE_CLASSES = {
    "word_chars": bytes(
        byte
        for byte in range(256)
        if byte not in WHITE_SPACE and not 0x80 <= byte <= 0xBF
    ),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_stops": b".,;:",
    "n_exclamations": b"!?",
}

STATISTICS = (
    *_BYTE_CLASSES,
    "n_words",
    "n_short_words",
    "n_distinct_words",
    "n_top_word",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
)


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the `STATISTICS` columns, computed over the full ``text``, replacing existing columns of the same names.

    Words are split on ASCII whitespace, and blank lines are ignored. ``n_top_word`` is the count of the most
    frequent word, ``n_dup_lines`` counts lines that duplicate an earlier line, and ``n_repeat_words`` counts
    words covered by any 5-gram that occurs more than once in the text. All statistics are 0 for null text.
    """
    return with_struct_fields(
        docs,
        map_text_blocks(
            _compute_statistics, ", ".join(f"{name} long" for name in STATISTICS)
        ),
    )


def _compute_statistics(block: Block) -> pa.StructArray:
    def count_per_text(text_ids: np.ndarray) -> np.ndarray:
        return np.bincount(text_ids, minlength=len(block))

    bin_ids = np.repeat(
        np.arange(len(block)) * 256, np.diff(block.bounds)
    ) + np.frombuffer(block.data, np.uint8)
    histogram = np.bincount(bin_ids, minlength=256 * len(block)).reshape(-1, 256)

    words, lines = block.split(), block.split(b"\n")
    word_text_ids = bounds_to_group_ids(words.bounds)
    word_ids, text_by_word_id = _dictionary_encode_per_text(words)
    top_word_counts = np.zeros(len(block), np.int64)
    np.maximum.at(top_word_counts, text_by_word_id, np.bincount(word_ids))

    has_word = np.searchsorted(words.starts, lines.starts) < np.searchsorted(
        words.starts, lines.starts + lines.lengths
    )
    line_ids, text_by_line_id = _dictionary_encode_per_text(lines)
    n_lines = count_per_text(text_by_line_id[line_ids[has_word]])

    return struct_array(
        **{
            name: histogram[:, list(byte_values)].sum(axis=1)
            for name, byte_values in _BYTE_CLASSES.items()
        },
        n_words=words.counts,
        n_short_words=count_per_text(word_text_ids[words.lengths <= SHORT_WORD_BYTES]),
        n_distinct_words=count_per_text(text_by_word_id),
        n_top_word=top_word_counts,
        n_repeat_words=count_per_text(
            word_text_ids[
                _in_repeated_window(word_ids, words.bounds[1:][word_text_ids])
            ]
        ),
        n_lines=n_lines,
        n_dup_lines=n_lines
        - count_per_text(text_by_line_id[np.unique(line_ids[has_word])]),
    )


def _dictionary_encode_per_text(
    segments: TextSegments,
) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode segments by (text, value). Return each segment's id and the text index for each id."""
    ids, packed_keys = _dictionary_encode(
        bounds_to_group_ids(segments.bounds) << 32 | segments.numbered()[0]
    )
    return ids, packed_keys >> 32


def _in_repeated_window(word_ids: np.ndarray, text_ends: np.ndarray) -> np.ndarray:
    """Flag words covered by a repeated n-gram, extending n-grams one word at a time and pruning unique ones."""
    starts = np.flatnonzero(np.arange(len(word_ids)) + REPEAT_WINDOW <= text_ends)
    ngram_ids = word_ids[starts]
    for length in range(1, REPEAT_WINDOW + 1):
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        if length < REPEAT_WINDOW:
            ngram_ids, _ = _dictionary_encode(
                ngram_ids[is_repeated] << 32 | word_ids[starts + length]
            )
    is_covered = np.zeros(len(word_ids), bool)
    is_covered[starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return is_covered


def _dictionary_encode(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    encoded = pa.array(keys).dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary.to_numpy()
