"""Incremental corpus index built from a logarithmic number of sparse suffix arrays (Bentley and Saxe, 1980)."""

import json
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordwake.llm import stretches
from wordwake.llm.blocks import iter_blocks, struct_array, text_bytes
from wordwake.llm.columns import document_key, scratch_name
from wordwake.llm.executors import distribute_package
from wordwake.sources.files import Folder

MIN_REPEAT_BYTES = 400

_OCCURRENCE_SCHEMA = (
    "struct<document: struct<doc_id: long, text_hash: long>,"
    " start: long, lead: long, length: long, end: long, digest: binary>"
)
_SUFFIXES_SCHEMA = f"head binary, salt long, copies long, place {_OCCURRENCE_SCHEMA}"
_KEY_COLUMNS = ["head", "salt"]


class SuffixIndex:
    """Persistent, single-writer index of the suffixes at the anchors (see `stretches`) of every added batch.

    A level is a suffix array over 1, 2, 4, ... batches: a Parquet table of occurrences, bucketed and sorted by
    suffix ``head``. All levels use the same bucketing, so they are joined and merged without a shuffle, and each
    suffix is rewritten only O(log n) times. An existing index keeps its stored `min_bytes` and `buckets`. For a
    new index, `buckets` defaults to the session's number of shuffle partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_bytes: int = MIN_REPEAT_BYTES,
        buckets: int | None = None,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._written: set[str] = set()
        if state_file := self._folder.last_match("state-*.json"):
            state = json.loads(self._folder.read_text(state_file))
        else:
            buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
            state = {
                "min_bytes": min_bytes,
                "buckets": buckets,
                "levels": {},
                "matches": [],
            }
        self.min_bytes: int = state["min_bytes"]
        self.levels: dict[str, int] = state["levels"]
        self._buckets = state["buckets"]
        self._matches = state["matches"]

    def add(self, batch: DataFrame) -> None:
        """Index a batch of documents, match it against the existing levels, and merge levels of equal size."""
        new_level = self._write_level(self._suffixes(batch))
        matches_dir = f"matches-{uuid.uuid4().hex}"
        self._merge_scan(new_level).write.parquet(
            self._folder / matches_dir, compression="zstd"
        )

        levels = dict(self.levels)
        merged_level = new_level
        num_batches = 1
        while num_batches in levels.values():
            smallest_level, _ = levels.popitem()
            merged_level = self._merge(smallest_level, merged_level)
            num_batches = 2 * num_batches
        levels[merged_level] = num_batches

        matches = [*self._matches, matches_dir]
        state = {
            "min_bytes": self.min_bytes,
            "buckets": self._buckets,
            "levels": levels,
            "matches": matches,
        }
        self._folder.write_text(f"state-{len(matches):08d}.json", json.dumps(state))
        self.levels, self._matches = levels, matches
        for stale_level in self._written - set(levels):
            self._folder.remove(stale_level)
        self._written &= set(levels)

    def matches(self) -> DataFrame:
        """Return one row per stretch whose ``head`` occurs more than once, with its ``document`` and position."""
        paths = [self._folder / name for name in self._matches]
        return (
            self._spark.read.schema(f"head binary, place {_OCCURRENCE_SCHEMA}")
            .parquet(*paths)
            .select("head", "place.*")
        )

    def _suffixes(self, batch: DataFrame) -> DataFrame:
        min_bytes = self.min_bytes
        distribute_package(self._spark)
        texts = batch.select(
            document_key().alias("document"), text_bytes().alias("text")
        )
        suffixes = texts.mapInArrow(
            lambda batches: _sample_suffixes(batches, min_bytes), _SUFFIXES_SCHEMA
        )
        return suffixes.repartition(self._buckets, *_KEY_COLUMNS)

    def _merge_scan(self, new_level: str) -> DataFrame:
        """Return new suffixes with a duplicate head, plus the previously unique suffixes that they match."""
        key_window = Window.partitionBy(*_KEY_COLUMNS)
        is_first = F.row_number().over(key_window.orderBy("copies")) == 1
        defaults = {"old": F.lit(0), "old_place": F.lit(None)}
        scan = self._read_level(new_level).withColumns(
            {"new": F.sum("copies").over(key_window), "first": is_first, **defaults}
        )
        for name in self.levels:
            level = self._heads(name).toDF(*_KEY_COLUMNS, "more", "other_place")
            updates = {
                "old": F.col("old") + F.zeroifnull("more"),
                "old_place": F.coalesce("old_place", "other_place"),
            }
            scan = (
                scan.join(level.hint("merge"), _KEY_COLUMNS, "left")
                .withColumns(updates)
                .drop("more", "other_place")
            )
        occurrences = F.array(
            "place", F.when(F.col("first") & (F.col("old") == 1), F.col("old_place"))
        )
        return (
            scan.filter(F.col("new") + F.col("old") > 1)
            .select("head", F.explode(occurrences).alias("place"))
            .dropna()
        )

    def _merge(self, older_level: str, newer_level: str) -> str:
        newer_heads = self._heads(newer_level).toDF(
            *_KEY_COLUMNS, "more", "other_place"
        )
        joined = self._heads(older_level).join(
            newer_heads.hint("merge"), _KEY_COLUMNS, "full"
        )
        copies = F.zeroifnull("copies") + F.zeroifnull("more")
        occurrence = F.coalesce("place", "other_place")
        return self._write_level(
            joined.select(
                *_KEY_COLUMNS, copies.alias("copies"), occurrence.alias("place")
            )
        )

    def _heads(self, name: str) -> DataFrame:
        """Aggregate a level to one row per key. All occurrences of a duplicate head are already saved as matches."""
        return (
            self._read_level(name)
            .groupBy(*_KEY_COLUMNS)
            .agg(F.sum("copies").alias("copies"), F.min("place").alias("place"))
        )

    def _write_level(self, suffixes: DataFrame) -> str:
        name = f"level-{uuid.uuid4().hex}"
        table = scratch_name("suffixes")
        writer = suffixes.write.bucketBy(self._buckets, *_KEY_COLUMNS).sortBy(
            *_KEY_COLUMNS
        )
        writer.saveAsTable(
            table, "parquet", path=f"{self._folder.uri()}/{name}", compression="zstd"
        )
        self._spark.sql(f"DROP TABLE {table}")
        self._written.add(name)
        return name

    def _read_level(self, name: str) -> DataFrame:
        """Read a level via an external table, since bucketing needs the catalog. Dropping it keeps the files."""
        table = scratch_name("suffixes")
        location = f"{self._folder.uri()}/{name}".replace("'", r"\'")
        self._spark.sql(
            f"CREATE TABLE {table} ({_SUFFIXES_SCHEMA}) USING parquet CLUSTERED BY (head, salt) SORTED BY (head, salt)"
            f" INTO {self._buckets} BUCKETS LOCATION '{location}'"
        )
        level = self._spark.table(table)
        self._spark.sql(f"DROP TABLE {table}")
        return level


def _sample_suffixes(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the sampled suffixes, each with the number of ``copies`` of its head in the record batch.

    One unsalted row per head is enough to join with occurrences elsewhere. The other rows already have a match,
    so they get a ``salt`` that spreads them across buckets and prevents skew from very common passages.
    """
    for batch in batches:
        splits = [
            (rows, stretches.split_into_stretches(block, min_bytes))
            for rows, block in iter_blocks(batch["text"])
        ]
        documents = batch["document"].take(
            np.concatenate(
                [rows.start + split["text"].to_numpy() for rows, split in splits]
            )
        )
        suffixes = pa.concat_batches([split for _, split in splits])
        fields = {
            name: suffixes[name]
            for name in ("start", "lead", "length", "end", "digest")
        }
        is_periodic = (
            fields["end"].to_numpy()
            > fields["start"].to_numpy() + fields["length"].to_numpy()
        )

        head_ids = suffixes["head"].dictionary_encode().indices.to_numpy()
        salts = np.arange(1, len(head_ids) + 1)
        salts[np.unique(head_ids, return_index=True)[1]] = 0
        copies = np.bincount(head_ids, 1 + is_periodic).astype(np.int64)[head_ids]
        yield pa.record_batch(
            {
                "head": suffixes["head"],
                "salt": salts,
                "copies": copies,
                "place": struct_array(document=documents, **fields),
            }
        )
