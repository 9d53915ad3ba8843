"""Word vectors by random indexing (Sahlgren, 2005), and nearest-neighbour search for keywords.

Every token has a fixed signature of pseudo-random signs, and its vector is the sum of the signatures of
the tokens it co-occurs with. This is a random projection of its row of the co-occurrence matrix, computed
without generating token pairs. Unlike Word2Vec, it does not need the vocabulary to fit on one machine.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from wordwake.functions.text import tokens
from wordwake.operators.counts import StopList
from wordwake.operators.joins import Lookup
from wordwake.operators.ranking import TOP, leaderboard_order, top_k
from wordwake.sources.tables import replace_table
from wordwake.workspace import materialize

# Each 64-bit hash of a token gives 64 dimensions.
_SIGNATURE_HASHES = 2
DIMENSIONS = 64 * _SIGNATURE_HASHES

# Approximate block sizes. Each task compares a block of keywords with a block of tokens.
_KEYWORDS_PER_BLOCK = 500
_TOKENS_PER_BLOCK = 10_000


def learn_related_words(
    posts: DataFrame,
    keywords: DataFrame,
    stop: StopList,
    output: str,
    min_posts: int = 20,
    k: int = TOP,
) -> DataFrame:
    """Compute word vectors, save them under ``<output>/vectors`` and return each keyword's `k` nearest words."""
    vectors = replace_table(
        compute_word_vectors(posts, stop, min_posts), f"{output}/vectors"
    )
    return find_nearest_words(vectors.read(), keywords, k)


def compute_word_vectors(
    posts: DataFrame, stop: StopList, min_posts: int = 20
) -> DataFrame:
    """Compute a ``vector`` for each ``token`` that occurs in at least `min_posts` flattened posts.

    Stop words are excluded and frequent context tokens are down-weighted. Each post's contribution is
    normalized by its length. Vectors are mean-centred to remove the component shared by all tokens.
    """
    occurrences = stop.remove_from(
        posts.select("message_id", F.explode(tokens("text")).alias("term"))
    )
    vocabulary = Lookup.stored(
        occurrences.groupBy("term").count().filter(F.col("count") >= min_posts)
    )
    hashes = [
        F.xxhash64(F.lit(seed), "term").alias(f"hash_{seed}")
        for seed in range(_SIGNATURE_HASHES)
    ]
    signature = F.struct(*hashes, (1 / F.sqrt("count")).cast("float").alias("weight"))
    docs = (
        vocabulary.join(occurrences, "term")
        .groupBy("message_id")
        .agg(F.collect_list(signature).alias("members"))
    )

    vector_sum = vector_to_array(Summarizer.sum(array_to_vector("sum")))
    sums = materialize(
        _sum_neighbour_signatures(docs.filter(F.size("members") > 1))
        .groupBy("hash_0")
        .agg(vector_sum.alias("sum"), F.sum("posts").alias("posts"))
    )
    by_dimension = sums.select(
        "posts", F.posexplode("sum").alias("dimension", "value")
    ).groupBy("dimension")
    means = by_dimension.agg((F.sum("value") / F.sum("posts")).alias("mean"))
    mean_vector = means.agg(
        F.sort_array(F.collect_list(F.struct("dimension", "mean")))["mean"]
    ).scalar()
    centred = F.zip_with(
        "sum",
        "average",
        lambda value, mean: (value / F.col("posts") - mean).cast("float"),
    )
    zero_vector = F.array_repeat(F.lit(0.0).cast("float"), DIMENSIONS)
    return (
        vocabulary.rows.select("term", hashes[0])
        .join(sums, "hash_0", "left")
        .withColumn("average", mean_vector)
        .select(
            F.col("term").alias("token"),
            F.coalesce(centred, zero_vector).alias("vector"),
        )
    )


def find_nearest_words(
    vectors: DataFrame, keywords: DataFrame, k: int = TOP
) -> DataFrame:
    """Find the `k` other tokens nearest to each keyword by cosine similarity: ``word, rank, related, similarity``.

    The search is exact. Both sides are partitioned into blocks, each block pair is scored with one matrix
    multiplication, and each task emits only the top candidates per keyword and block.
    """
    queries = materialize(
        keywords.withColumn("token", F.lower("word")).join(vectors, "token")
    )
    num_keyword_blocks = queries.count() // _KEYWORDS_PER_BLOCK + 1
    num_token_blocks = vectors.count() // _TOKENS_PER_BLOCK + 1

    def group_by_blocks(
        df: DataFrame,
        block_col: str,
        num_blocks: int,
        other_col: str,
        num_other_blocks: int,
    ) -> GroupedData:
        bucketed = df.withColumn(block_col, F.pmod(F.hash("token"), F.lit(num_blocks)))
        replicated = bucketed.withColumn(
            other_col, F.explode(F.sequence(F.lit(0), F.lit(num_other_blocks - 1)))
        )
        return replicated.groupBy("keyword_block", "token_block")

    def normalize_vectors(block: pa.Table) -> np.ndarray:
        matrix = (
            block["vector"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .astype(float)
            .reshape(-1, DIMENSIONS)
        )
        return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-30)

    def find_nearest_in_block(words: pa.Table, candidates: pa.Table) -> pa.Table:
        cosine = np.clip(
            normalize_vectors(words) @ normalize_vectors(candidates).T, -1, 1
        )
        # Take k + 1, because a keyword also matches itself.
        top_indices = np.argsort(-cosine, axis=1)[:, : k + 1]
        row = np.indices(top_indices.shape)[0].ravel()
        column = top_indices.ravel()
        matches = (
            words.select(["word", "token"])
            .take(row)
            .append_column("related", candidates["token"].take(column))
        )
        return matches.append_column("similarity", pa.array(cosine[row, column]))

    pairs = (
        group_by_blocks(
            queries,
            "keyword_block",
            num_keyword_blocks,
            "token_block",
            num_token_blocks,
        )
        .cogroup(
            group_by_blocks(
                vectors,
                "token_block",
                num_token_blocks,
                "keyword_block",
                num_keyword_blocks,
            )
        )
        .applyInArrow(
            find_nearest_in_block,
            "word string, token string, related string, similarity double",
        )
        .filter(F.col("token") != F.col("related"))
    )
    nearest = top_k(pairs, ["word"], leaderboard_order("related", "similarity"), k)
    return nearest.select("word", "rank", "related", "similarity")


def _sum_neighbour_signatures(docs: DataFrame) -> DataFrame:
    """For each batch and token, return its number of ``posts`` and the ``sum`` of its mean context signature in each."""

    def sum_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *hashes, weights = (
                column.to_numpy() for column in batch["members"].flatten().flatten()
            )
            post_idx = batch["members"].value_parent_indices().to_numpy()
            token_hashes, first_idx, token_idx = np.unique(
                hashes[0], return_index=True, return_inverse=True
            )
            bits = np.unpackbits(
                np.column_stack(hashes)[first_idx].view(np.uint8), axis=1
            )
            signatures = np.ascontiguousarray(
                np.where(bits.T, weights[first_idx], -weights[first_idx])
            )

            lengths = np.bincount(post_idx)
            doc_freqs = np.bincount(token_idx)
            post_starts = np.cumsum(lengths) - lengths
            token_starts = np.cumsum(doc_freqs) - doc_freqs
            length_norm = (1 / (lengths - 1)).astype(np.float32)
            posts_by_token = post_idx[np.argsort(token_idx, kind="stable")]
            # Each token gets the signature sum of every post it occurs in, minus its own contribution.
            sums = -signatures * np.bincount(token_idx, length_norm[post_idx]).astype(
                np.float32
            )
            for total, signature in zip(sums, signatures):
                post_sums = (
                    np.add.reduceat(signature[token_idx], post_starts) * length_norm
                )
                total += np.add.reduceat(post_sums[posts_by_token], token_starts)

            sum_vectors = pa.ListArray.from_arrays(
                np.arange(len(token_hashes) + 1) * DIMENSIONS, sums.T.ravel()
            )
            yield pa.record_batch(
                [token_hashes, doc_freqs, sum_vectors], names=["hash_0", "posts", "sum"]
            )

    return docs.select("members").mapInArrow(
        sum_signatures, "hash_0 long, posts long, sum array<float>"
    )
