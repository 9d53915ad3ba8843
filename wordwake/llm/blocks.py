"""Utilities for applying NumPy functions to a text column in size-bounded blocks of whole texts."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from wordwake.llm.executors import distribute_package

WHITE_SPACE = b" \t\n\v\f\r"

BLOCK_BYTES = 2**20


@dataclass(frozen=True)
class TextSegments:
    """The words or lines of a block. The segments of text ``i`` are ``values[bounds[i]:bounds[i + 1]]``."""

    values: pa.BinaryArray
    bounds: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of segments in each text."""
        return np.diff(self.bounds)

    def numbered(self) -> tuple[np.ndarray, pa.BinaryArray]:
        """Dictionary-encode the segments and return ``(indices, dictionary)``."""
        encoded = self.values.dictionary_encode()
        return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


@dataclass(frozen=True)
class Block:
    """Texts concatenated into one buffer. Text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Block":
        """Build a block from a string or binary array, which must not contain nulls."""
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        return cls(data[bounds[0] : bounds[-1]].to_pybytes(), bounds - bounds[0])

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def lowered(self) -> "Block":
        """Return a copy with ASCII letters lowercased."""
        return Block(self.data.lower(), self.bounds)

    def split(self, separators: bytes = WHITE_SPACE) -> TextSegments:
        """Split each text on any of the separator bytes, dropping empty segments."""
        in_segment = np.frombuffer(
            self.data.translate(bytes(byte not in separators for byte in range(256))),
            bool,
        )
        is_continuation = np.zeros(len(in_segment) + 1, bool)
        np.logical_and(in_segment[:-1], in_segment[1:], out=is_continuation[1:-1])
        is_continuation[self.bounds] = False
        starts = np.flatnonzero(in_segment & ~is_continuation[:-1])
        lengths = np.flatnonzero(in_segment & ~is_continuation[1:]) + 1 - starts
        values = binary_array(
            self.data.translate(None, separators), sizes_to_bounds(lengths)
        )
        return TextSegments(
            values, np.searchsorted(starts, self.bounds), starts, lengths
        )


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert group sizes to offsets: the start of each group, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def bounds_to_group_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def binary_array(data: bytes, bounds: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from `data`, using `bounds` as offsets."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def list_array(values: pa.Array | np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from `values`, using `bounds` as offsets."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build an Arrow struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def chunk_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose sizes sum to at most `max_size`. An oversized element gets its own slice."""
    bounds, start = sizes_to_bounds(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[slice, Block]]:
    """Split an array of texts into blocks, yielding ``(row_slice, block)`` pairs."""
    for row_slice in chunk_by_size(pc.binary_length(texts).to_numpy(), block_bytes):
        yield row_slice, Block.of(texts[row_slice])


def text_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def map_text_blocks(
    func: Callable[[Block], pa.Array], return_type: str, block_bytes: int = BLOCK_BYTES
) -> Column:
    """Apply `func` to blocks of the ``text`` column in an Arrow UDF. It must return one `return_type` value per text.

    Memory use scales with the block size, or with the longest text if that is larger.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for _, block in iter_blocks(texts, block_bytes):
                yield func(block)

    distribute_package(SparkSession.active())
    # Mark the UDF nondeterministic so the optimizer does not duplicate the call during predicate pushdown.
    return F.arrow_udf(process_batches, return_type).asNondeterministic()(text_bytes())
