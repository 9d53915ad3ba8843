"""Unsupervised topic modelling of posts.

A post of a dozen words usually has a single topic, so the model is a mixture of unigrams (Nigam et
al., 2000) rather than LDA, which is several times slower here and no better. It is fitted by
expectation-maximisation (EM) over all posts and all their terms.

Posts are partitioned into *blocks* and terms into the same number of *shards*. Each iteration shuffles
term counts from blocks to shards and term probabilities back, so a term is shuffled once per block rather
than once per post. Only the topic totals are collected to the driver. The loop uses RDDs because their
shuffle files can be released as soon as they have been read: only two shuffles are on disk at a time,
regardless of the number of iterations.
"""

import math
import sys
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from wordwake.functions.documents import evaluate_once
from wordwake.operators.counts import StopList
from wordwake.operators.ranking import TOP, leaderboard_order, top_k
from wordwake.sources.tables import replace_table
from wordwake.workspace import materialize, new_folder, temporary_steps

# Pickle this module's functions by value, so the executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SMOOTHING = 0.1
# Document frequency at which a term gets half weight. Rarer terms mostly reinforce their own posts' assignments.
_HALF_SAY_POSTS = 5

_POSTS_PER_TASK = 400_000
_OCCURRENCES_PER_BLOCK = 4_000_000

_BLOCKS = "message_ids array<bigint>, sizes binary, codes binary, hashes binary, vocabulary array<string>"
_MODEL = "term string, posts bigint, log_probability array<double>"
_ASSIGNMENTS = "message_id bigint, topic int, weight double"

# Post IDs, number of terms per post, those terms as vocabulary indices, and the vocabulary by shard.
Block = tuple[pa.Array, np.ndarray, np.ndarray, dict[int, pa.Array]]
# Terms, document frequencies, smoothed counts by topic, and the indices of each block's terms.
Shard = tuple[pa.Array, np.ndarray, np.ndarray, dict[int, np.ndarray]]


def learn_topics(
    posts: DataFrame,
    stop: StopList,
    output: str,
    topics: int = 20,
    iterations: int = 8,
    seed: int = 0,
) -> DataFrame:
    """Assign each flattened post with a usable term its most likely topic: ``message_id, topic, weight``.

    Terms containing ``#`` are excluded, and the model covers all remaining terms. It is saved under
    ``<output>/model``, and each topic's top ten terms under ``<output>/top_terms``.
    """
    spark = posts.sparkSession
    num_tasks = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(posts.count() / _POSTS_PER_TASK),
    )
    feature_terms = evaluate_once(
        F.filter("terms", lambda term: ~term.contains("#"))
    ).alias("terms")
    docs = (
        stop.term_lists(posts)
        .select(F.col("message_id").cast("long"), feature_terms)
        .filter(F.size("terms") > 0)
    )
    packed = (
        docs.coalesce(num_tasks)
        .mapInArrow(_pack_blocks, _BLOCKS)
        .withColumn("id", F.monotonically_increasing_id())
    )
    to_df = partial(spark.createDataFrame, verifySchema=False)
    assignments_path = new_folder(spark, "post-topics")

    with temporary_steps(spark):
        materialized = materialize(packed)
        block_ids = {
            row.id: block_id
            for block_id, row in enumerate(sorted(materialized.select("id").collect()))
        }
        num_shards = max(len(block_ids), 1)
        # The -1 sort key orders a block before the log probabilities from the shards.
        blocks = materialized.rdd.map(
            lambda row: (block_ids[row.id], (-1, _unpack_block(row, num_shards)))
        ).partitionBy(num_shards)
        blocks.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            seeded = materialized.withColumn(
                "draws", _random_topic_weights(topics, seed)
            ).rdd
            shards, totals = _aggregate_counts(
                seeded.flatMap(
                    lambda row: _initialize_counts(block_ids[row.id], row, num_shards)
                ),
                num_shards,
            )
            for _ in range(iterations):
                shards, totals = _aggregate_counts(
                    _infer_topic_distributions(blocks, shards, totals).flatMap(
                        _compute_expected_counts
                    ),
                    num_shards,
                )

            model = shards.values().flatMap(partial(_to_model_rows, totals=totals))
            replace_table(to_df(model, _MODEL), f"{output}/model")
            candidates = to_df(
                shards.values().flatMap(
                    partial(_to_model_rows, totals=totals, strongest=TOP)
                ),
                _MODEL,
            )
            term_scores = candidates.select(
                "term",
                F.posexplode("log_probability").alias("topic", "log_probability"),
            )
            top_terms = top_k(
                term_scores, ["topic"], leaderboard_order("term", "log_probability")
            )
            replace_table(top_terms, f"{output}/top_terms")

            posteriors = _infer_topic_distributions(blocks, shards, totals)
            to_df(
                posteriors.values().flatMap(_get_dominant_topics), _ASSIGNMENTS
            ).write.parquet(assignments_path)
        finally:
            blocks.unpersist()
        posteriors.cleanShuffleDependencies(blocking=True)
    return spark.read.schema(_ASSIGNMENTS).parquet(assignments_path)


def _random_topic_weights(topics: int, seed: int) -> Column:
    """Generate a pseudo-random integer in [0, 1000) for each term in a block and each topic.

    The values are joined into one string, which transfers to Python faster than an array.
    """

    def generate_weights(term: Column) -> Column:
        hashes = [
            F.xxhash64(term, F.lit(f"{seed} topic_{topic}")) for topic in range(topics)
        ]
        return F.concat_ws(
            " ", *[F.pmod(value, F.lit(1000)).cast("string") for value in hashes]
        )

    return F.array_join(F.transform("vocabulary", generate_weights), " ")


def _aggregate_counts(counts: RDD, num_shards: int) -> tuple[RDD, np.ndarray]:
    """Merge per-block counts into shards and compute topic totals, then clean up the upstream shuffle files."""
    shards = counts.groupByKey(num_shards).mapValues(_merge)
    totals = shards.values().map(lambda shard: shard[2].sum(axis=1)).sum()
    counts.cleanShuffleDependencies(blocking=True)
    return shards, totals


def _infer_topic_distributions(blocks: RDD, shards: RDD, totals: np.ndarray) -> RDD:
    """Pair each block with its posts' posterior topic distributions (E-step).

    The shards' shuffle files are cleaned up once the log probabilities have been written.
    """
    log_probs = shards.flatMap(
        partial(_compute_term_log_probs, totals=totals)
    ).partitionBy(blocks.getNumPartitions())
    log_probs.keys().take(1)
    shards.cleanShuffleDependencies(blocking=True)
    # Both RDDs are co-partitioned, so this needs no additional shuffle.
    return (
        blocks.union(log_probs)
        .groupByKey(blocks.getNumPartitions())
        .mapValues(_infer_block_topics)
    )


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, occurrences = [], 0
    for batch in batches:
        buffer.append(batch)
        occurrences += len(batch["terms"].flatten())
        if occurrences >= _OCCURRENCES_PER_BLOCK:
            yield _pack_block(pa.Table.from_batches(buffer))
            buffer, occurrences = [], 0
    if occurrences:
        yield _pack_block(pa.Table.from_batches(buffer))


def _pack_block(docs: pa.Table) -> pa.RecordBatch:
    """Pack posts into one row. The vocabulary is sorted by term hash, so each shard gets a contiguous range."""
    term_lists = docs["terms"].combine_chunks()
    terms = term_lists.flatten().dictionary_encode()
    hashes = np.array(
        [zlib.crc32(term.encode()) for term in terms.dictionary.to_pylist()], np.uint32
    )
    order = np.argsort(hashes, kind="stable")
    codes = np.argsort(order).astype(np.int32)[terms.indices.to_numpy()]
    return pa.record_batch(
        {
            "message_ids": pa.ListArray.from_arrays(
                [0, len(docs)], docs["message_id"].combine_chunks()
            ),
            "sizes": [term_lists.value_lengths().to_numpy().tobytes()],
            "codes": [codes.tobytes()],
            "hashes": [hashes[order].tobytes()],
            "vocabulary": pa.ListArray.from_arrays(
                [0, len(order)], terms.dictionary.take(order)
            ),
        }
    )


def _unpack_block(row: Row, num_shards: int) -> Block:
    shard_ids, starts = np.unique(
        np.frombuffer(row.hashes, np.uint32).astype(np.int64) * num_shards >> 32,
        return_index=True,
    )
    spans = zip(shard_ids.tolist(), starts, [*starts[1:], None])
    vocabulary = {
        shard_id: pa.array(row.vocabulary[start:end]) for shard_id, start, end in spans
    }
    sizes = np.frombuffer(row.sizes, np.int32)
    codes = np.frombuffer(row.codes, np.int32)
    return pa.array(row.message_ids, pa.int64()), sizes, codes, vocabulary


def _initialize_counts(number: int, row: Row, num_shards: int) -> Iterator[tuple]:
    """Initialize the counts by distributing each term's document frequency randomly across topics."""
    *_, codes, vocabulary = _unpack_block(row, num_shards)
    doc_freqs = np.bincount(codes)
    weights = np.fromstring(row.draws, np.int16, sep=" ").reshape(len(doc_freqs), -1).T
    return _split_by_shard(
        number, vocabulary, doc_freqs, doc_freqs * (weights / 500) / len(weights)
    )


def _compute_expected_counts(
    shared_out: tuple[int, tuple[Block, np.ndarray]],
) -> Iterator[tuple]:
    block_id, ((_, sizes, codes, vocabulary), posteriors) = shared_out
    codes = codes.astype(np.intp)
    counts = np.array(
        [
            np.bincount(codes, np.repeat(topic_probs, sizes))
            for topic_probs in posteriors
        ]
    )
    return _split_by_shard(block_id, vocabulary, np.bincount(codes), counts)


def _split_by_shard(
    number: int, vocabulary: dict[int, pa.Array], posts: np.ndarray, counts: np.ndarray
) -> Iterator[tuple]:
    end = 0
    for shard_id, terms in vocabulary.items():
        start, end = end, end + len(terms)
        yield shard_id, (number, terms, posts[start:end], counts[:, start:end])


def _merge(received: Iterable[tuple]) -> Shard:
    """Sum a shard's counts in block order, so floating-point rounding is deterministic across task retries."""
    block_ids, vocabularies, doc_freqs, counts = zip(
        *sorted(received, key=itemgetter(0))
    )
    terms = pa.concat_arrays(vocabularies).dictionary_encode()
    codes = terms.indices.to_numpy()
    sums = np.array(
        [
            np.bincount(codes, np.concatenate(topic_counts)) + _SMOOTHING
            for topic_counts in zip(*counts)
        ]
    )
    term_indices = np.split(
        codes, np.cumsum([len(vocabulary) for vocabulary in vocabularies])
    )
    return (
        terms.dictionary,
        np.bincount(codes, np.concatenate(doc_freqs)),
        sums,
        dict(zip(block_ids, term_indices)),
    )


def _compute_term_log_probs(
    shard: tuple[int, Shard], totals: np.ndarray
) -> Iterator[tuple]:
    """Compute the log probabilities of each block's terms, down-weighting rare terms."""
    shard_id, (_, doc_freqs, counts, term_indices) = shard
    log_probs = np.log(counts / totals[:, None]) * (
        doc_freqs / (doc_freqs + _HALF_SAY_POSTS)
    )
    return (
        (block_id, (shard_id, log_probs.take(indices, axis=1)))
        for block_id, indices in term_indices.items()
    )


def _infer_block_topics(received: Iterable[tuple]) -> tuple[Block, np.ndarray]:
    block, *shard_log_probs = (
        payload for _, payload in sorted(received, key=itemgetter(0))
    )
    _, sizes, codes, _ = block
    starts = np.cumsum(sizes) - sizes
    codes = codes.astype(np.intp)
    posteriors = np.empty((len(shard_log_probs[0]), len(sizes)))
    for scores, log_probs in zip(posteriors, zip(*shard_log_probs)):
        np.add.reduceat(np.concatenate(log_probs).take(codes), starts, out=scores)
    posteriors -= posteriors.max(axis=0)
    np.exp(posteriors, out=posteriors)
    posteriors /= posteriors.sum(axis=0)
    return block, posteriors


def _to_model_rows(
    shard: Shard, totals: np.ndarray, strongest: int | None = None
) -> Iterator[tuple]:
    """Convert a shard to model rows, optionally keeping only each topic's top `strongest` terms, including ties."""
    terms, doc_freqs, counts, _ = shard
    log_probs = np.log(counts / totals[:, None])
    if strongest:
        is_top_term = (
            log_probs >= np.sort(log_probs)[:, -strongest:].min(axis=1, keepdims=True)
        ).any(axis=0)
        terms, doc_freqs, log_probs = (
            terms.filter(is_top_term),
            doc_freqs[is_top_term],
            log_probs[:, is_top_term],
        )
    return zip(
        terms.to_pylist(),
        map(int, doc_freqs),
        (column.tolist() for column in log_probs.T),
    )


def _get_dominant_topics(shared_out: tuple[Block, np.ndarray]) -> Iterator[tuple]:
    (message_ids, *_), posteriors = shared_out
    weights = posteriors.max(axis=0)
    return zip(
        message_ids.to_pylist(),
        (posteriors == weights).argmax(axis=0).tolist(),
        weights.tolist(),
    )
