"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002) and multi-index hashing (Norouzi, 2012)."""

from collections.abc import Sequence
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordwake.llm.blocks import (
    Block,
    sizes_to_bounds,
    list_array,
    bounds_to_group_ids,
    map_text_blocks,
    concat_ranges,
)
from wordwake.operators.components import connected_components
from wordwake.operators.joins import Lookup
from wordwake.workspace import materialize

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2

_SEED = 42
_FINGERPRINT_BITS = 64
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id, fingerprint, component_id`` for every row.

    Fingerprints are connected if their Hamming distance is at most `max_distance`, and ``component_id`` is the
    smallest id in the connected component. Null and blank texts have fingerprint 0 and are clustered like any
    other. Duplicate rows are preserved. ``component_id`` is null only if all ids in the component are null.
    Texts are not truncated, other columns are ignored, and empty input gives empty output.
    """
    fingerprints = materialize(
        docs.select(
            F.col("doc_id").alias("member"),
            fingerprint(shingle_words).alias("fingerprint"),
        )
    )
    # Both sides are materialized, so Spark can split a skewed fingerprint's rows across tasks.
    clustered_df = fingerprints.join(
        materialize(
            _find_component_representatives(fingerprints, max_distance).drop("own")
        ),
        "fingerprint",
    )
    return clustered_df.select(
        F.col("member").alias("doc_id"),
        "fingerprint",
        F.col("first").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicates` component, with all columns unchanged.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by a hash of the row.
    """
    row_hash = F.xxhash64(F.struct("*").cast("string")).alias("content")
    sort_key = [
        F.col("doc_id").isNull().alias("unnamed"),
        F.zeroifnull("doc_id").alias("number"),
        row_hash,
    ]
    fingerprints = docs.select(
        F.struct(*sort_key).alias("member"),
        fingerprint(shingle_words).alias("fingerprint"),
    )
    representatives = (
        _find_component_representatives(fingerprints, max_distance)
        .filter(F.col("own") == F.col("first"))
        .select("first.*")
    )
    keyed_df = docs.select(*sort_key, F.struct("*").alias("row")).dropDuplicates(
        representatives.columns
    )
    return keyed_df.join(representatives, representatives.columns).select("row.*")


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of ``text``: the bitwise majority vote over its shingles' XXH64 hashes.

    ASCII letters are lowercased, and words are split on ASCII whitespace. A text with fewer than `shingle_words`
    words forms a single shingle. Tied bits are set to 0.
    """

    def compute_simhash(block: Block) -> pa.Array:
        words = block.lowered().split()
        widths = np.minimum(words.counts, shingle_words)
        shingle_counts = np.where(widths > 0, words.counts - widths + 1, 0)
        text_ids = bounds_to_group_ids(sizes_to_bounds(shingle_counts))
        tokens = words.values.take(
            concat_ranges(
                concat_ranges(words.bounds[:-1], shingle_counts), widths[text_ids]
            )
        )
        shingles = pc.binary_join(
            list_array(tokens, sizes_to_bounds(widths[text_ids])), b" "
        ).to_numpy(False)
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(shingles)
        )
        bit_counts = [
            np.bincount(
                text_ids * 256 + byte_values, minlength=256 * len(block)
            ).reshape(-1, 256)
            @ _BYTE_TO_BITS
            for byte_values in hashes.view(np.uint8).reshape(-1, 8).T
        ]
        return pa.array(
            np.packbits(
                2 * np.hstack(bit_counts) > shingle_counts[:, None], bitorder="little"
            ).view("<i8")
        )

    return map_text_blocks(compute_simhash, "long")


def find_similar_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_HAMMING_DISTANCE,
    max_bucket_size: int | None = None,
) -> DataFrame:
    """Return all pairs ``a < b`` of distinct ``fingerprint`` values with a Hamming distance of at most `max_distance`.

    Each fingerprint is indexed in one table per segment. A matching pair differs by at most one bit in some segment,
    so probing that small Hamming ball finds it. Candidates are then verified against the full distance.

    Buckets with more than `max_bucket_size` fingerprints are not scanned. Their probes instead look up every value
    within the remaining distance, which finds the same pairs. The default threshold is the point where this becomes
    cheaper, so the work per fingerprint is bounded regardless of the number of near duplicates.
    """
    segments = _split_bit_segments(max_distance)
    fingerprint_col = F.col("fingerprint")

    def explode_buckets(radii: Sequence[int]) -> DataFrame:
        masks = [
            F.struct(
                _long_literal(_bitmask(bits)).alias("segment"),
                _long_literal(flip_mask).alias("flip"),
            )
            for bits, radius in zip(segments, radii)
            for flip_mask in _hamming_ball_masks(bits, radius)
        ]
        segment_value = fingerprint_col.bitwiseXOR(F.col("flip")).bitwiseAND(
            F.col("segment")
        )
        return fingerprints.select(
            fingerprint_col, F.inline(F.array(*masks))
        ).withColumn("value", segment_value)

    bucket_keys = ["segment", "value"]
    index_df = explode_buckets([0] * len(segments)).select(
        *bucket_keys, fingerprint_col.alias("other")
    )
    # For an even max_distance, if all other segments differ by two bits, the last must match exactly.
    probes = explode_buckets([1] * (len(segments) - 1) + [max_distance % 2])
    # Pairs are symmetric, so probing in one direction is enough.
    probes = probes.filter(F.col("flip").bitwiseAND(fingerprint_col) == F.col("flip"))

    if max_bucket_size is None:
        max_bucket_size = sum(
            comb(_FINGERPRINT_BITS - len(segments[0]), n_flipped)
            for n_flipped in range(max_distance + 1)
        )
    skewed_buckets = Lookup.stored(
        index_df.groupBy(*bucket_keys)
        .count()
        .filter(F.col("count") > max_bucket_size)
        .select(*bucket_keys)
    )
    is_similar = (fingerprint_col != F.col("other")) & (
        F.bit_count(fingerprint_col.bitwiseXOR(F.col("other"))) <= max_distance
    )
    pairs = skewed_buckets.join(probes, bucket_keys, "left_anti").join(
        skewed_buckets.join(index_df, bucket_keys, "left_anti"), bucket_keys
    )
    pairs = pairs.filter(is_similar).select(fingerprint_col, "other")
    if skewed_buckets.count:
        candidates = _enumerate_candidates(
            skewed_buckets.join(probes, bucket_keys, "left_semi"),
            segments,
            max_distance,
        ).filter(is_similar)
        pairs = pairs.unionByName(
            candidates.join(
                fingerprints.select(fingerprint_col.alias("other")),
                "other",
                "left_semi",
            )
        )
    return pairs.select(
        F.least(fingerprint_col, "other").alias("a"),
        F.greatest(fingerprint_col, "other").alias("b"),
    ).distinct()


def _enumerate_candidates(
    probes: DataFrame, segments: Sequence[range], max_distance: int
) -> DataFrame:
    """Generate every possible ``other`` fingerprint in each probed bucket that is within `max_distance`."""
    hamming_balls = [
        (
            _bitmask(bits),
            n_flipped,
            _hamming_ball_masks(
                [bit for bit in range(_FINGERPRINT_BITS) if bit not in bits],
                max_distance - n_flipped,
            ),
        )
        for bits in segments
        for n_flipped in (0, 1)
    ]
    masks_df = F.broadcast(
        probes.sparkSession.createDataFrame(
            hamming_balls, "segment long, spent int, rests array<long>"
        )
    )
    probes_with_masks = probes.withColumn("spent", F.bit_count("flip")).join(
        masks_df, ["segment", "spent"]
    )
    candidate = F.col("fingerprint").bitwiseXOR(F.col("flip")).bitwiseXOR(F.col("rest"))
    return probes_with_masks.withColumn("rest", F.explode("rests")).select(
        "fingerprint", candidate.alias("other")
    )


def _find_component_representatives(
    fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its smallest ``member`` (``own``) and its component's (``first``)."""
    distinct_df = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("member").alias("own"))
    )
    components = connected_components(
        find_similar_pairs(distinct_df, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    connected_df = materialize(distinct_df.join(components, "fingerprint"))
    representatives = Lookup(
        connected_df.groupBy("leader").agg(F.min("own").alias("first"))
    ).join(connected_df, "leader")
    all_fingerprints = distinct_df.join(
        representatives.select("fingerprint", "first"), "fingerprint", "left"
    )
    return all_fingerprints.withColumn("first", F.coalesce("first", "own"))


def _split_bit_segments(max_distance: int) -> list[range]:
    """Split the bits into the fewest segments such that a matching pair differs by at most one bit in some segment."""
    n_segments = max_distance // 2 + 1
    return [
        range(
            _FINGERPRINT_BITS * i // n_segments,
            _FINGERPRINT_BITS * (i + 1) // n_segments,
        )
        for i in range(n_segments)
    ]


def _hamming_ball_masks(bits: Sequence[int], radius: int) -> list[int]:
    return [
        _bitmask(flipped_bits)
        for distance in range(radius + 1)
        for flipped_bits in combinations(bits, distance)
    ]


def _bitmask(bits: Sequence[int]) -> int:
    """Return a signed 64-bit integer with the given bits set."""
    return sum(
        -(1 << bit) if bit == _FINGERPRINT_BITS - 1 else 1 << bit for bit in bits
    )


def _long_literal(value: int) -> Column:
    return F.lit(value).cast("long")
