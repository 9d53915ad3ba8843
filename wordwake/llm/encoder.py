"""Turning blocks of text into token ids with a ``tokenizers`` vocabulary."""

import os
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from wordwake.llm.blocks import Block, binary_array, chunk_by_size

_CACHE_BYTES = 16 * 2**20
_ENCODE_BATCH_BYTES = 2**16
_SPACING_PROBE = " It's  New York,\n\n1 000\t(x)\r\n中 文 é . "


class Encoder:
    """Encodes whole texts, without special tokens, and ends each with `end_id`.

    A tokenizer that drops white space gives a word the same ids wherever it stands. Then each distinct word
    is encoded once, and the most recent ones are remembered, which is several times faster.
    """

    def __init__(self, definition: str, end_id: int):
        self.definition, self.end_id = definition, end_id
        self.id_type = np.dtype(
            "<u2"
            if max(end_id, *self._tokenizer.get_vocab().values()) < 2**16
            else "<u4"
        )
        self._words = pa.array([], pa.binary())
        self._word_ids = self._tokenize(self._words)

    def __reduce__(self) -> tuple:
        return Encoder, (self.definition, self.end_id)

    def encode(self, block: Block) -> list[np.ndarray]:
        """The ids of each text."""
        if self._drops_white_space:
            words = block.split()
            numbers, distinct = words.numbered()
            pieces = self._recall(distinct).take(numbers)
            bounds = words.bounds
        else:
            pieces = self._tokenize(binary_array(block.data, block.bounds))
            bounds = np.arange(len(block) + 1)
        ends = pieces.offsets.to_numpy()[bounds[1:]]
        ids = np.insert(pieces.flatten().to_numpy(), ends, self.end_id).astype(
            self.id_type, copy=False
        )
        return np.split(ids, ends[:-1] + np.arange(1, len(block)))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _drops_white_space(self) -> bool:
        ids = self._tokenize(
            pa.array([_SPACING_PROBE, *_SPACING_PROBE.split()], pa.binary())
        )
        return ids[:1].flatten() == ids[1:].flatten()

    def _recall(self, words: pa.BinaryArray) -> pa.ListArray:
        places = pc.index_in(self._words, words)
        known = places.drop_null().to_numpy()
        unknown = np.delete(np.arange(len(words)), known)
        ids = pa.concat_arrays(
            [
                self._word_ids.filter(places.is_valid()),
                self._tokenize(words.take(unknown)),
            ]
        )
        ids = ids.take(np.argsort(np.concatenate([known, unknown])))

        recent = pa.concat_arrays([words, self._words.filter(places.is_null())])
        kept = np.searchsorted(
            np.cumsum(pc.binary_length(recent).to_numpy()), _CACHE_BYTES
        )
        recent_ids = pa.concat_arrays([ids, self._word_ids.filter(places.is_null())])
        self._words, self._word_ids = recent[:kept], recent_ids[:kept]
        return ids

    def _tokenize(self, texts: pa.BinaryArray) -> pa.ListArray:
        kind = pa.list_(pa.from_numpy_dtype(self.id_type))
        parts = [pa.array([], kind)]
        for some in chunk_by_size(
            pc.binary_length(texts).to_numpy(), _ENCODE_BATCH_BYTES
        ):
            decoded = [
                text.decode(errors="replace") for text in texts[some].to_numpy(False)
            ]
            encodings = self._tokenizer.encode_batch_fast(
                decoded, add_special_tokens=False
            )
            parts.append(pa.array([encoding.ids for encoding in encodings], kind))
        return pa.concat_arrays(parts)
