"""Exact substring deduplication: remove every long passage that occurs more than once in a corpus."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordwake.llm.blocks import Block, chunk_by_size, struct_array, text_bytes
from wordwake.llm.columns import total_span_length, document_key, let, merge_spans, span
from wordwake.llm.executors import distribute_package
from wordwake.llm.stretches import find_shared_spans
from wordwake.llm.suffix_index import MIN_REPEAT_BYTES, SuffixIndex
from wordwake.workspace import materialize, new_folder

BATCHES = 4
CROWD = 50_000

_STRETCHES_PER_STEP = 2048
_WINDOWS_PER_RUN = 16
_SPANS = "document struct<doc_id: long, text_hash: long>, span struct<start: long, end: long>"


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_REPEAT_BYTES, batches: int = BATCHES
) -> DataFrame:
    """Index all documents in the given number of `batches`, then apply `remove_indexed_repeats`."""
    index = SuffixIndex(
        docs.sparkSession, new_folder(docs.sparkSession, "suffixes"), min_bytes
    )
    for batch_id in range(batches):
        index.add(docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == batch_id))
    return remove_indexed_repeats(docs, index)


def remove_indexed_repeats(
    docs: DataFrame, index: SuffixIndex, crowd: int = CROWD
) -> DataFrame:
    """Remove every byte covered by a substring of ``index.min_bytes`` bytes that also occurs at another position.

    `docs` must be all the documents added to the index. Each row is returned as ``doc_id, n_bytes, n_removed``,
    the removed ``spans`` and the ``kept`` bytes. All occurrences are removed, including overlapping ones and those
    within a single text. Matches never cross document boundaries. A removal may split a UTF-8 character.

    Null text is treated as empty, and long texts are not truncated. Each row is a separate document, even with a
    null or duplicate id, so duplicate rows count as repeats of each other. Other columns are ignored, and empty
    input gives empty output. `crowd` is the skew threshold: the maximum number of stretches with the same head
    that a single task compares. It does not affect the result.
    """
    texts = docs.select(document_key().alias("document"), text_bytes().alias("text"))
    full_spans, candidates = _split_full_and_partial_matches(index.matches())
    spans = full_spans.unionByName(
        _find_partial_repeats(candidates, texts, index.min_bytes, crowd)
    )
    spans_by_doc = spans.groupBy("document").agg(
        merge_spans(F.collect_set("span")).alias("spans")
    )
    removed_spans = F.coalesce("spans", F.array())
    return texts.join(
        _repartition_for_skew_join(spans_by_doc, "document"), "document", "left"
    ).select(
        F.col("document")["doc_id"].alias("doc_id"),
        F.length("text").cast("long").alias("n_bytes"),
        total_span_length(removed_spans).alias("n_removed"),
        removed_spans.alias("spans"),
        _remove_spans(F.col("text"), removed_spans).alias("kept"),
    )


def _split_full_and_partial_matches(matches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the spans of fully duplicated stretches and the locations of partial-match candidates.

    A head yields one candidate for each of its ``variants`` if it has several and at least one occurs only once.
    """
    copies = F.sum(
        F.when(F.col("end") > F.col("start") + F.col("length"), 2).otherwise(1)
    ).alias("copies")
    representative = F.min(F.struct("document", "start", "lead", "length")).alias(
        "example"
    )
    variants = materialize(
        matches.groupBy("head", "digest").agg(copies, representative)
    )
    full_matches = matches.join(
        variants.filter(F.col("copies") > 1), "digest", "left_semi"
    )

    head_stats = variants.groupBy("head").agg(
        F.count("*").alias("variants"), F.min("copies").alias("fewest")
    )
    candidate_heads = head_stats.filter(
        (F.col("variants") > 1) & (F.col("fewest") == 1)
    )
    candidates = variants.join(
        _repartition_for_skew_join(candidate_heads, "head"), "head"
    ).select("head", "variants", "example.*")
    return full_matches.select(
        "document", span(F.col("start"), F.col("end")).alias("span")
    ), materialize(candidates)


def _find_partial_repeats(
    places: DataFrame, texts: DataFrame, size: int, crowd: int
) -> DataFrame:
    """Find repeated spans within unique stretches by comparing stretches that share a head."""

    def fetch_stretches(candidates: DataFrame) -> DataFrame:
        stretch = F.substring(
            "text", (F.col("start") + 1).cast("int"), F.col("length").cast("int")
        )
        return texts.join(candidates, "document").select(
            "head", "document", "start", "lead", stretch.alias("stretch")
        )

    distribute_package(texts.sparkSession)
    members = F.collect_set(F.struct("document", "start", "lead", "stretch")).alias(
        "members"
    )
    groups = (
        fetch_stretches(places.filter(F.col("variants") <= crowd))
        .groupBy("head")
        .agg(members)
        .select("members")
    )
    spans = groups.mapInArrow(lambda batches: _compare_groups(batches, size), _SPANS)
    skewed_df = places.filter(F.col("variants") > crowd)
    return (
        spans
        if skewed_df.isEmpty()
        else spans.unionByName(_compare_runs(fetch_stretches(skewed_df), size))
    )


def _compare_groups(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunk_by_size(
            batch["members"].value_lengths().to_numpy(), _STRETCHES_PER_STEP
        ):
            documents, offsets, anchor_offsets, stretches = (
                batch["members"][chunk].flatten().flatten()
            )
            starts, ends = find_shared_spans(
                Block.of(stretches), anchor_offsets.to_numpy(), size
            )
            spans = struct_array(
                start=offsets.to_numpy() + starts, end=offsets.to_numpy() + ends
            )
            yield pa.record_batch({"document": documents, "span": spans}).filter(
                starts < ends
            )


def _compare_runs(stretches: DataFrame, size: int) -> DataFrame:
    """Find repeated spans for skewed heads by splitting stretches into short runs of windows spread across tasks.

    Runs are aligned to the anchor, so identical windows fall in runs with the same *core*: the bytes common to all
    windows in the run. Runs are then matched like stretches, using the core as the head. Only the runs at the
    boundaries of a passage still need a window-by-window comparison.
    """
    stretches = materialize(
        stretches.select("document", F.col("start").alias("origin"), "lead", "stretch")
    )
    width = min(_WINDOWS_PER_RUN, size)
    lead = F.col("lead").cast("int")
    core = F.col("core")
    last_window = F.length("stretch") - size
    core_offsets = F.sequence(lead % width, last_window + width - 1, F.lit(width))
    run_start = F.greatest(core - width + 1, F.lit(0))
    run_end = F.least(core, last_window) + size
    runs = stretches.withColumn("core", F.explode(core_offsets)).select(
        "document",
        _digest(core, F.lit(size - width + 1)).alias("head"),
        _digest(run_start, run_end - run_start).alias("digest"),
        (F.col("origin") + run_start).alias("start"),
        (F.col("origin") + run_end).alias("end"),
        run_start.alias("lead"),
        (run_end - run_start).alias("length"),
    )
    full_spans, candidates = _split_full_and_partial_matches(materialize(runs))
    joined_df = candidates.withColumn("origin", F.col("start") - lead).join(
        stretches.drop("lead"), ["document", "origin"]
    )
    boundary_runs = joined_df.withColumn(
        "stretch", F.substring("stretch", lead + 1, F.col("length"))
    )
    return full_spans.unionByName(_compare_windows(boundary_runs, size))


def _compare_windows(stretches: DataFrame, size: int) -> DataFrame:
    """Return the spans of individual windows that occur more than once in the given stretches."""
    windows = stretches.withColumn(
        "shift", F.explode(F.sequence(F.lit(0), F.length("stretch") - size))
    ).select(
        "document",
        span(
            F.col("start") + F.col("shift"), F.col("start") + F.col("shift") + size
        ).alias("span"),
        _digest(F.col("shift"), F.lit(size)).alias("window"),
    )
    windows = materialize(windows)
    duplicate_windows = windows.groupBy("window").count().filter(F.col("count") > 1)
    return windows.join(materialize(duplicate_windows), "window", "left_semi").drop(
        "window"
    )


def _digest(offset: Column, length: Column) -> Column:
    """Return the SHA-256 of a substring of ``stretch``, truncated to 128 bits."""
    return F.substring(
        F.unhex(F.sha2(F.substring("stretch", offset + 1, length), 256)), 1, 16
    )


def _repartition_for_skew_join(aggregated_df: DataFrame, key: str) -> DataFrame:
    """Discard the aggregation's partitioning, as Spark only splits skewed keys if the join shuffles both sides."""
    return aggregated_df.repartition(F.xxhash64(key))


def _remove_spans(text: Column, spans: Column) -> Column:
    """Return the bytes of `text` outside `spans`, which must be sorted and disjoint."""

    def extract_gaps(doc: Column) -> Column:
        starts = F.array_prepend(doc["spans"]["end"].cast("array<int>"), F.lit(0))
        ends = F.array_append(
            doc["spans"]["start"].cast("array<int>"), F.length(doc["text"])
        )
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(doc["text"], start + 1, end - start),
        )

    segments = let(F.struct(text.alias("text"), spans.alias("spans")), extract_gaps)
    # array_join only accepts strings, and casting between binary and string preserves the bytes.
    return F.array_join(segments.cast("array<string>"), "").cast("binary")
