"""Benchmark contamination detection for training documents, using word-level suffix arrays."""

import math
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordwake.llm.blocks import (
    Block,
    list_array,
    map_text_blocks,
    concat_ranges,
    struct_array,
    text_bytes,
)
from wordwake.llm.columns import (
    total_span_length,
    document_key,
    let,
    merge_spans,
    scratch_name,
    span,
    with_struct_fields,
)
from wordwake.llm.suffix_array import SuffixArray
from wordwake.workspace import materialize

WINDOW_WORDS = 13
CONTAMINATION_THRESHOLD_PERCENT = 5
BENCHMARK_BLOCK_BYTES = 8 * 2**20

_SHARD_BYTES = 4 * 2**20
_SEPARATORS = bytes(
    byte for byte in range(128) if chr(byte) not in string.ascii_letters + string.digits
)
_MATCHES_SCHEMA = "n_words long, matches array<struct<start: long, length: long, item_id: string, item_start: long>>"


def with_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = WINDOW_WORDS,
    threshold_percent: int = CONTAMINATION_THRESHOLD_PERCENT,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Add columns describing each document's overlap with a benchmark of ``item_id, text`` rows.

    Words are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased. Added columns:

    - ``matches``: every maximal exact match of at least `window` words, or of an entire shorter item, with its
      ``start`` and ``length`` in document words, ``item_id`` and ``item_start``.
    - ``n_words``, ``n_hit`` (words covered by any match), ``longest_match`` and the sorted ``item_ids``.
    - ``contaminated``: true if matches cover at least one word and at least `threshold_percent` of the words.

    Null and empty texts have no words in either input. Each row is evaluated on its full text regardless of length
    or id, so duplicate rows are kept and empty input gives empty output. Benchmark items are deduplicated. Items
    with a null id still match but are omitted from ``item_ids``. An empty benchmark matches nothing. Existing
    columns with the same names are replaced.

    Each task builds suffix arrays over shards of its documents and binary-searches them for the benchmark's
    suffixes, so the corpus is not shuffled. The benchmark is measured and broadcast in blocks of about
    `block_bytes`; each additional block requires another scan of the corpus.
    """
    matched_df, result_col = _find_benchmark_matches(
        docs_df, benchmark_df, window, block_bytes
    )
    return with_struct_fields(
        matched_df, _summarize_matches(F.col(result_col), threshold_percent)
    ).drop(result_col)


def decontaminate(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = WINDOW_WORDS,
    threshold_percent: int = CONTAMINATION_THRESHOLD_PERCENT,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows that `with_contamination` flags as contaminated, leaving all columns unchanged."""
    matched_df, result_col = _find_benchmark_matches(
        docs_df, benchmark_df, window, block_bytes
    )
    return matched_df.filter(
        ~_summarize_matches(F.col(result_col), threshold_percent)["contaminated"]
    ).drop(result_col)


class _BenchmarkIndex:
    """A benchmark block encoded as word ids, with the offsets of the suffixes long enough to match."""

    def __init__(self, items: pa.Table, window: int):
        self.ids = items["item_id"].combine_chunks()
        words = Block.of(items["text"].combine_chunks()).lowered().split(_SEPARATORS)
        word_ids, self.vocabulary = words.numbered()
        self.words = np.insert(word_ids, words.bounds[1:], -1)
        self.bounds = words.bounds + np.arange(len(words.bounds))
        window_sizes = np.minimum(words.counts, window)
        suffix_counts = np.where(window_sizes > 0, words.counts - window_sizes + 1, 0)
        self.starts = concat_ranges(self.bounds[:-1], suffix_counts)
        self.min_lengths = np.repeat(window_sizes, suffix_counts)

    def find_in(self, shard: Block) -> pa.StructArray:
        words = shard.lowered().split(_SEPARATORS)
        word_ids, vocabulary = words.numbered()
        # End each document with a unique sentinel so matches cannot cross document boundaries.
        index = SuffixArray(
            np.insert(
                word_ids, words.bounds[1:], len(vocabulary) + np.arange(len(shard))
            )
        )
        bounds = words.bounds + np.arange(len(words.bounds))
        pattern = np.append(
            pc.index_in(self.vocabulary, vocabulary).fill_null(-1).to_numpy(), -1
        )[self.words]

        raw_matches = np.hstack(
            [
                np.empty((3, 0), np.int64),
                *index.maximal_matches(pattern, self.starts, self.min_lengths),
            ]
        )
        pattern_offsets, shard_offsets, lengths = raw_matches[
            :, np.argsort(raw_matches[1])
        ]
        item_indices = np.searchsorted(self.bounds, pattern_offsets, "right") - 1
        matches = struct_array(
            start=shard_offsets
            - bounds[np.searchsorted(bounds, shard_offsets, "right") - 1],
            length=lengths,
            item_id=self.ids.take(item_indices),
            item_start=pattern_offsets - self.bounds[item_indices],
        )
        return struct_array(
            n_words=words.counts,
            matches=list_array(matches, np.searchsorted(shard_offsets, bounds)),
        )


def _find_benchmark_matches(
    docs_df: DataFrame, benchmark_df: DataFrame, window: int, block_bytes: int
) -> tuple[DataFrame, str]:
    """Add a temporary ``n_words, matches`` struct column and return the DataFrame and the column's name."""
    items_df = benchmark_df.select(
        F.col("item_id").cast("string"), text_bytes().alias("text")
    ).distinct()
    total_bytes = items_df.agg(
        F.sum(F.octet_length("text") + F.octet_length(F.ifnull("item_id", F.lit(""))))
    ).first()[0]
    num_blocks = math.ceil((total_bytes or 1) / block_bytes)

    def match_block(block_id: int) -> Column:
        block_df = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_id
        )
        broadcast_index = docs_df.sparkSession.sparkContext.broadcast(
            _BenchmarkIndex(block_df.toArrow(), window)
        )
        return map_text_blocks(
            lambda shard: broadcast_index.value.find_in(shard),
            _MATCHES_SCHEMA,
            _SHARD_BYTES,
        )

    result_col = scratch_name("found")
    join_key = scratch_name("key")
    block_matches_col = scratch_name("more")
    matched_df = docs_df.withColumn(result_col, match_block(0))
    if num_blocks == 1:
        return matched_df, result_col

    matched_df = matched_df.withColumn(join_key, document_key())
    for block_id in range(1, num_blocks):
        hits_df = docs_df.select(
            document_key().alias(join_key),
            match_block(block_id)["matches"].alias(block_matches_col),
        )
        matched_df = matched_df.join(
            materialize(
                hits_df.filter(F.size(block_matches_col) > 0).dropDuplicates([join_key])
            ),
            join_key,
            "left",
        )
        matches = F.concat(
            F.col(result_col)["matches"], F.coalesce(block_matches_col, F.array())
        )
        matched_df = matched_df.withColumn(
            result_col, F.col(result_col).withField("matches", matches)
        ).drop(block_matches_col)
    return matched_df.drop(join_key), result_col


def _summarize_matches(match_result: Column, threshold_percent: int) -> Column:
    matches = match_result["matches"]
    spans = F.transform(
        matches, lambda match: span(match["start"], match["start"] + match["length"])
    )
    return let(
        total_span_length(merge_spans(spans)),
        lambda n_hit: F.struct(
            F.sort_array(matches).alias("matches"),
            match_result["n_words"].alias("n_words"),
            n_hit.alias("n_hit"),
            F.coalesce(F.array_max(matches["length"]), F.lit(0)).alias("longest_match"),
            F.sort_array(F.array_distinct(F.array_compact(matches["item_id"]))).alias(
                "item_ids"
            ),
            (
                (n_hit > 0)
                & (100 * n_hit >= threshold_percent * match_result["n_words"])
            ).alias("contaminated"),
        ),
    )
