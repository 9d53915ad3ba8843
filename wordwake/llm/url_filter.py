"""Classify URLs against allow/block lists stored as memory-mapped arrays of sorted digests."""

import math
import string
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordwake.llm.blocks import sizes_to_bounds, list_array, concat_ranges, struct_array
from wordwake.llm.columns import scratch_name, with_struct_fields
from wordwake.llm.executors import open_filesystem, distribute_package
from wordwake.operators.joins import Lookup
from wordwake.sources.files import Folder
from wordwake.workspace import materialize, new_folder

MAX_INDEX_BYTES = 16 * 2**30

_FILE_BYTES = 64 * 2**20
_ENTRY_OVERHEAD_BYTES = 13


class DigestFile(NamedTuple):
    """An index file with its minimum and maximum digest."""

    name: str
    least: int
    greatest: int


@dataclass(frozen=True)
class DigestIndex:
    """An index of hosts with path prefixes, range-partitioned into files sorted by 64-bit XXH64 digest.

    Each executor downloads the files of a `replicated` index to local disk once. Its tasks memory-map them and
    share the pages, so hundreds of millions of entries use no heap and the URLs are never shuffled.
    A larger index stays at `uri`, and the probes are sorted by digest so that a task reads one file at a time.
    A URL is probed once for each of the `shapes`: the distinct (host label count, path length) pairs of the entries.
    """

    uri: str
    files: tuple[DigestFile, ...]
    shapes: list[list[int]]
    digest_bits: int
    replicated: bool

    @classmethod
    def build(
        cls,
        rules: DataFrame,
        max_bytes: int = MAX_INDEX_BYTES,
        file_bytes: int = _FILE_BYTES,
        digest_bits: int = 64,
    ) -> "DigestIndex":
        """Build an index from ``host, path, verdict`` rules, replicating it if its size is at most `max_bytes`.

        A null path is treated as empty and matches every path; any other must start with ``/``. Rules without a
        host, or with a verdict other than ``allow`` or ``block``, are ignored. If duplicate rules conflict,
        ``block`` takes precedence.
        """
        spark = rules.sparkSession
        verdict = F.col("verdict")
        host = _ascii_lower(F.col("host"))
        path = F.coalesce("path", F.lit(""))
        entries = materialize(
            rules.filter(
                (host != "")
                & ((path == "") | path.startswith("/"))
                & verdict.isin("allow", "block")
            )
            .groupBy(host.alias("host"), path.alias("path"))
            .agg(F.bool_or(verdict == "block").alias("blocks"))
        )
        entry = F.concat("host", "path")
        size_bytes, shapes = entries.agg(
            F.coalesce(F.sum(F.octet_length(entry) + _ENTRY_OVERHEAD_BYTES), F.lit(0)),
            F.collect_set(F.array(F.size(F.split("host", r"\.")), F.length("path"))),
        ).first()

        distribute_package(spark)
        folder = Folder(spark, new_folder(spark, "url-index"))
        folder.create()
        uri = folder.uri()
        file_metadata = (
            entries.select(
                _digest(entry, digest_bits).alias("digest"),
                entry.alias("entry"),
                "blocks",
            )
            .repartitionByRange(max(1, math.ceil(size_bytes / file_bytes)), "digest")
            .sortWithinPartitions("digest")
            .mapInArrow(
                lambda batches: _write_file(batches, uri),
                "name string, least long, greatest long",
            )
        )
        files = tuple(DigestFile(*row) for row in file_metadata.collect())
        replicated = size_bytes <= max_bytes
        if replicated:
            for file in files:
                spark.sparkContext.addFile(f"{uri}/{file.name}")
        return cls(uri, files, sorted(shapes), digest_bits, replicated)

    def with_longest_fit(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the longest ``entry`` matching each row's ``host`` and ``path`` with its ``blocks`` flag, or null.

        Ties resolve to ``block``. If the index is not replicated, the probes are deduplicated before the lookup,
        so a host with most of the URLs does not cause skew.
        """
        if self.replicated:
            search = F.arrow_udf(
                self._mapped_search(),
                "array<struct<length: int, blocks: boolean, entry: string>>",
            )
            return df.withColumn(
                output_col,
                F.array_max(search(self._probes(F.col("host"), F.col("path")))),
            )

        join_key = scratch_name("address")
        df = df.withColumn(join_key, F.struct("host", "path"))
        address = F.col(join_key)
        addresses = materialize(df.select(join_key).distinct())
        probes = addresses.select(
            join_key, F.inline(self._probes(address["host"], address["path"]))
        )
        sorted_probes = probes.select("digest", "entry").distinct().orderBy("digest")
        matches = Lookup(
            materialize(
                sorted_probes.mapInArrow(
                    self._search_in_order, "entry string, blocks boolean"
                )
            )
        )
        longest = F.max(
            F.struct(F.length("entry").alias("length"), "blocks", "entry")
        ).alias(output_col)
        longest_matches = materialize(
            matches.join(probes, "entry").groupBy(join_key).agg(longest)
        )
        return Lookup(longest_matches).join(df, join_key, "left").drop(join_key)

    def _probes(self, host: Column, path: Column) -> Column:
        """Return the ``digest`` and text of every candidate ``entry`` that could match the host and path."""

        def build_probe(shape: Column) -> Column:
            domain = F.call_function("substring_index", host, F.lit("."), -shape[0])
            entry = F.concat(domain, F.substring(path, F.lit(1), shape[1]))
            return F.struct(
                _digest(entry, self.digest_bits).alias("digest"), entry.alias("entry")
            )

        shapes = F.from_json(F.lit(str(self.shapes)), "array<array<int>>")
        return F.transform(
            F.filter(shapes, lambda shape: shape[1] <= F.length(path)), build_probe
        )

    def _mapped_search(self) -> Callable[[Iterator[pa.Array]], Iterator[pa.Array]]:
        def search_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            shards = [
                pa.ipc.open_file(pa.memory_map(SparkFiles.get(file.name))).get_batch(0)
                for file in self.files
            ]
            for batch in batches:
                yield _filter_listed_candidates(batch, shards)

        return search_batches

    def _search_in_order(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        @lru_cache(maxsize=1)
        def read(file: DigestFile) -> pa.RecordBatch:
            with open_filesystem(self.uri).open_input_file(file.name) as source:
                return pa.ipc.open_file(source).get_batch(0)

        for batch in batches:
            digests = batch["digest"].to_numpy()
            starts = np.searchsorted(
                digests, [file.least for file in self.files], "left"
            )
            ends = np.searchsorted(
                digests, [file.greatest for file in self.files], "right"
            )
            found, blocked = _lookup_digests(
                digests, batch["entry"], map(read, compress(self.files, starts < ends))
            )
            yield pa.record_batch({"entry": batch["entry"], "blocks": blocked}).filter(
                found
            )


def classify_urls(
    pages: DataFrame, rules: DigestIndex, blocklist: DigestIndex | None = None
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the matching ``rule`` and ``listed`` entry, and a ``verdict``.

    An entry matches its host and all subdomains if its path is a prefix of the URL's path, and the longest match
    is used. The rules take precedence over the blocklist, and URLs that match neither are allowed.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#`` and is ASCII-lowercased; the path continues to
    ``?`` or ``#``. Both are empty if the URL is null or has no ``://``, so such URLs are allowed. Each row is
    classified independently on its full URL, so duplicates are kept and empty input gives empty output.
    Existing columns with the added names are overwritten.
    """
    url_pattern = r"://([^/?#]*)([^?#]*)"
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), url_pattern, group)
        for group in (1, 2)
    )
    pages = pages.withColumns({"host": _ascii_lower(host), "path": path})

    rule_col = scratch_name("rule")
    listed_col = scratch_name("listed")
    no_match = F.lit(None).cast("struct<blocks: boolean, entry: string>")
    pages = rules.with_longest_fit(pages, rule_col)
    pages = (
        blocklist.with_longest_fit(pages, listed_col)
        if blocklist
        else pages.withColumn(listed_col, no_match)
    )
    blocked = F.coalesce(F.col(rule_col)["blocks"], F.col(listed_col)["blocks"])
    classification = F.struct(
        F.col(rule_col)["entry"].alias("rule"),
        F.col(listed_col)["entry"].alias("listed"),
        F.when(blocked, "block").otherwise("allow").alias("verdict"),
    )
    return with_struct_fields(pages, classification).drop(rule_col, listed_col)


def _write_file(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    """Write a partition to a file unique to this task attempt, yielding its metadata only once it is complete."""
    if batches := list(batches):
        entries = pa.concat_batches(batches)
        file = f"digests-{uuid.uuid4().hex}.arrow"
        with open_filesystem(uri).open_output_stream(file) as sink, pa.ipc.new_file(
            sink, entries.schema
        ) as writer:
            writer.write_batch(entries)
        yield pa.record_batch(
            {
                "name": [file],
                "least": entries["digest"][:1],
                "greatest": entries["digest"][-1:],
            }
        )


def _filter_listed_candidates(
    candidates: pa.ListArray, shards: list[pa.RecordBatch]
) -> pa.ListArray:
    """Filter each URL's candidate entries to those present in an index shard."""
    probes = candidates.flatten()
    entries = probes.field("entry")
    found, blocked = _lookup_digests(probes.field("digest").to_numpy(), entries, shards)
    matches = struct_array(
        length=pc.utf8_length(entries), blocks=blocked, entry=entries
    ).filter(found)
    return list_array(
        matches,
        sizes_to_bounds(found)[sizes_to_bounds(candidates.value_lengths().to_numpy())],
    )


def _lookup_digests(
    digests: np.ndarray, entries: pa.Array, shards: Iterable[pa.RecordBatch]
) -> tuple[np.ndarray, np.ndarray]:
    """Return found and blocked masks for the digests, comparing entry strings to rule out hash collisions."""
    found, blocked = np.zeros((2, len(digests)), bool)
    for shard in shards:
        keys = shard["digest"].to_numpy()
        in_range = np.flatnonzero((keys[0] <= digests) & (digests <= keys[-1]))
        starts = np.searchsorted(keys, digests[in_range], "left")
        counts = np.searchsorted(keys, digests[in_range], "right") - starts
        probe_idx = np.repeat(in_range, counts)
        shard_rows = shard.take(concat_ranges(starts, counts))
        is_match = pc.equal(entries.take(probe_idx), shard_rows["entry"]).to_numpy(
            False
        )
        found[probe_idx[is_match]], blocked[probe_idx[is_match]] = (
            True,
            shard_rows["blocks"].to_numpy(False)[is_match],
        )
    return found, blocked


def _digest(entry: Column, bits: int) -> Column:
    return F.shiftright(F.xxhash64(entry), 64 - bits)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
