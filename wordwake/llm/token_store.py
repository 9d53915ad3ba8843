"""On-disk token id storage, with each document compressed independently using a shared zstandard dictionary.

A store is a folder containing:

- ``dictionary.zstd``, trained on serialized id arrays. It is empty if there were too few to train on.
- ``shards/*.bin``: a magic number, the dictionary's SHA-256, and then one zstandard frame per document.
  A frame holds little-endian unsigned 16-bit ids, or 32-bit ids for a larger vocabulary.
- ``index``, a Parquet table with each document's file, offset and size, so a single range read fetches it.
- ``manifest.json``, which is written last and lists the hashes, the id type and the shards in order.
"""

import hashlib
import json
import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordwake.llm.blocks import (
    iter_blocks,
    sizes_to_bounds,
    map_text_blocks,
    chunk_by_size,
    text_bytes,
)
from wordwake.llm.columns import bounded_sample
from wordwake.llm.encoder import Encoder
from wordwake.llm.executors import open_filesystem, distribute_package
from wordwake.sources.files import Folder

DICTIONARY_BYTES = 112 * 2**10
SAMPLE_DOCUMENTS = 2000

_MAGIC = b"WWTOKS01"
_COMPRESSION_LEVEL = 3
_BLOCK_BYTES = 8 * 2**20
_READ_BYTES = 2**20
# Longer texts are not sampled. They gain little from a dictionary, and excluding them bounds the sample size.
_SAMPLED_BYTES = 2**14
_INDEX_SCHEMA = "doc_id long, file string, offset long, n_bytes long, n_tokens long, start_in_file long"


class TokenStore:
    """Handle to a fully written token store. Use `write` to create one."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self.manifest = json.loads(self._folder.read_text("manifest.json"))
        self.dictionary = self._folder.read_bytes("dictionary.zstd")
        if (
            hashlib.sha256(self.dictionary).hexdigest()
            != self.manifest["dictionary_sha256"]
        ):
            raise ValueError(
                f"the dictionary in {path} is not the one that the store was written with"
            )

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        tokenizer_path: str,
        end_id: int,
        sample_documents: int = SAMPLE_DOCUMENTS,
        dictionary_bytes: int = DICTIONARY_BYTES,
        order: Column | None = None,
    ) -> "TokenStore":
        """Tokenize each text, append `end_id`, and write a new store sorted ascending by `order` (default ``doc_id``).

        Texts are never truncated. A null text is treated as empty and stores only the end id. Nulls sort first,
        duplicate rows are kept, and ties are broken by text hash. Other columns are ignored. Empty input produces
        an empty store. Only dictionary training uses a sample, of at most `sample_documents` short texts.

        Each task attempt writes its own file, and the index references only files from attempts that Spark
        committed, so the write tolerates executor loss.
        """
        spark = docs.sparkSession
        folder, (tokenizer_dir, _, filename) = Folder(
            spark, path
        ), tokenizer_path.rpartition("/")
        tokenizer_json = Folder(spark, tokenizer_dir or ".").read_text(filename)
        encoder = Encoder(tokenizer_json, end_id)
        encoder_bc = spark.sparkContext.broadcast(encoder)

        dictionary = _train_dictionary(
            docs, encoder_bc, sample_documents, dictionary_bytes
        )
        folder.write_bytes("dictionary.zstd", dictionary)
        shards_dir = Folder(spark, folder / "shards")
        shards_dir.create()
        uri = shards_dir.uri()

        # Duplicate rows tie on the sort key. Adding the input partition id lets the sort split large groups of them.
        partition_id = F.spark_partition_id().alias("split")
        doc_id = F.col("doc_id").cast("long")
        sort_key = (doc_id if order is None else order).alias("place")
        keyed_docs = docs.select(
            doc_id, text_bytes().alias("text"), sort_key, partition_id
        )
        keys = ["place", F.xxhash64("text"), "split"]
        ordered = (
            keyed_docs.repartitionByRange(*keys)
            .sortWithinPartitions(*keys)
            .select("doc_id", "text")
        )
        index = ordered.mapInArrow(
            lambda batches: _write_shard(batches, encoder_bc.value, dictionary, uri),
            _INDEX_SCHEMA,
        )
        index.write.parquet(folder / "index")

        token_counts = (
            spark.read.schema(_INDEX_SCHEMA)
            .parquet(folder / "index")
            .groupBy("file")
            .sum("n_tokens")
            .collect()
        )
        manifest = {
            "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
            "tokenizer_sha256": hashlib.sha256(tokenizer_json.encode()).hexdigest(),
            "id_type": encoder.id_type.str,
            "end_id": end_id,
            "shard_tokens": dict(sorted(token_counts)),
        }
        folder.write_text("manifest.json", json.dumps(manifest, indent=1))
        encoder_bc.unpersist()
        return cls(spark, path)

    def index(self) -> DataFrame:
        """Return each document's ``doc_id, file, offset, n_bytes, n_tokens`` and global token offset ``start``."""
        shards = self.manifest["shard_tokens"]
        shard_offsets = pa.table(
            {
                "file": pa.array(list(shards), pa.string()),
                "first": sizes_to_bounds(list(shards.values()))[:-1],
            }
        )
        index = self._spark.read.schema(_INDEX_SCHEMA).parquet(self._folder / "index")
        joined = index.join(
            F.broadcast(self._spark.createDataFrame(shard_offsets)), "file"
        )
        start = (F.col("first") + F.col("start_in_file")).alias("start")
        return joined.select("doc_id", "file", "offset", "n_bytes", "n_tokens", start)

    def read(self, predicate: Column | None = None) -> DataFrame:
        """Return the `index` rows matching `predicate`, with their ``ids`` as little-endian 32-bit integers.

        Only the frames of matching documents are fetched.
        """
        index = self.index() if predicate is None else self.index().filter(predicate)
        dictionary = self.dictionary
        id_type = self.manifest["id_type"]
        uri = f"{self._folder.uri()}/shards"
        distribute_package(self._spark)
        return index.mapInArrow(
            lambda batches: _read_frames(batches, dictionary, id_type, uri),
            f"{index.schema.toDDL()}, ids binary",
        )


def _train_dictionary(
    docs: DataFrame, encoder: Broadcast, sample_documents: int, dictionary_bytes: int
) -> bytes:
    short_texts = docs.select("text").filter(F.octet_length("text") <= _SAMPLED_BYTES)
    sample = bounded_sample(short_texts, sample_documents, docs.count())
    serialized = map_text_blocks(
        lambda block: pa.array([ids.tobytes() for ids in encoder.value.encode(block)]),
        "binary",
    )
    arrays = sorted(bytes(row[0]) for row in sample.select(serialized).collect())
    try:
        return zstandard.train_dictionary(
            dictionary_bytes, arrays, k=256, d=6, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Training fails when there are only a few short arrays, which need no dictionary anyway.
        return b""


def _build_header(dictionary: bytes) -> bytes:
    return _MAGIC + hashlib.sha256(dictionary).digest()


def _write_shard(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, dictionary: bytes, uri: str
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    compressor = zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_checksum=True,
        write_dict_id=False,
    )
    filename = f"{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.bin"
    token_offset = 0
    with open_filesystem(uri).open_output_stream(filename) as shard:
        shard.write(_build_header(dictionary))
        for batch in chain([first_batch], batches):
            for rows, block in iter_blocks(batch["text"], _BLOCK_BYTES):
                arrays = encoder.encode(block)
                frames = [compressor.compress(ids) for ids in arrays]
                n_tokens, n_bytes = (
                    np.array([len(item) for item in items])
                    for items in (arrays, frames)
                )
                entries = {
                    "doc_id": batch["doc_id"][rows],
                    "file": pa.repeat(filename, len(block)),
                    "offset": shard.tell() + sizes_to_bounds(n_bytes)[:-1],
                    "n_bytes": n_bytes,
                    "n_tokens": n_tokens,
                    "start_in_file": token_offset + sizes_to_bounds(n_tokens)[:-1],
                }
                shard.write(b"".join(frames))
                token_offset += n_tokens.sum()
                yield pa.record_batch(entries)


def _read_frames(
    batches: Iterator[pa.RecordBatch], dictionary: bytes, id_type: str, uri: str
) -> Iterator[pa.RecordBatch]:
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    filesystem = open_filesystem(uri)
    header = _build_header(dictionary)
    for run in chain.from_iterable(map(_split_contiguous_runs, batches)):
        with filesystem.open_input_file(run["file"][0].as_py()) as shard:
            if shard.read_at(len(header), 0) != header:
                raise ValueError(
                    f"{run['file'][0]} was not written with this store's dictionary"
                )
            for chunk in chunk_by_size(run["n_bytes"].to_numpy(), _READ_BYTES):
                bounds = sizes_to_bounds(run["n_bytes"][chunk].to_numpy())
                frames = shard.read_at(bounds[-1], run["offset"][chunk.start].as_py())
                arrays = (
                    decompressor.decompress(frames[start:end])
                    for start, end in zip(bounds, bounds[1:])
                )
                ids = [
                    np.frombuffer(array, id_type).astype("<u4").tobytes()
                    for array in arrays
                ]
                yield run[chunk].append_column("ids", pa.array(ids))


def _split_contiguous_runs(entries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split index entries into runs of frames that are contiguous within one file."""
    file_ids = entries["file"].dictionary_encode().indices.to_numpy()
    offsets = entries["offset"].to_numpy()
    gaps = (
        np.flatnonzero(
            (np.diff(file_ids) != 0)
            | (np.diff(offsets) != entries["n_bytes"].to_numpy()[:-1])
        )
        + 1
    )
    return (entries[start:end] for start, end in zip([0, *gaps], [*gaps, len(entries)]))
