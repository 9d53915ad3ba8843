"""Text scoring with a log-bilinear language model trained on the full corpus.

Texts are split on ASCII whitespace, with ASCII letters lowercased and one end token appended. The most frequent
words get their own symbols in the network. Every other word maps to the symbol of its *shape* bucket, a hash of its
first and last byte, and gets a share of that symbol's probability proportional to its smoothed count. Each bucket
reserves some mass for unseen words. The vocabulary is therefore never truncated, and the probabilities sum to 1.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordwake.llm.blocks import (
    Block,
    iter_blocks,
    sizes_to_bounds,
    list_array,
    bounds_to_group_ids,
    map_text_blocks,
    struct_array,
    text_bytes,
)
from wordwake.llm.columns import deterministic_uniform
from wordwake.llm.executors import distribute_package
from wordwake.llm.log_bilinear import LogBilinear
from wordwake.workspace import materialize

MAX_SYMBOL_WORDS = 4096
MAX_BROADCAST_WORDS = 2**18

_SMOOTHING = 0.5
_NUM_SHAPE_BUCKETS = 1024
_BROADCAST_WORD_BYTES = 64
_BLOCK_BYTES = 4 * 2**20
# Cumulative corpus fractions at which weights are averaged across tasks. Small early rounds align the replicas.
_AVERAGING_POINTS = (0, 1 / 16, 1 / 4, 1)

# Words are never empty, so the empty string represents the end token. Shape bucket 0 is reserved for it.
_END_SYMBOL = 0


@dataclass(frozen=True)
class Lexicon:
    """The vocabulary broadcast to every task: the most frequent `words`, their `counts` and the symbol `masses`."""

    words: pa.BinaryArray
    counts: np.ndarray
    ends: int
    masses: np.ndarray

    def read(self, block: Block, context_size: int) -> "Tokens":
        """Tokenize a block and return each token's symbol, context and corpus count."""
        words = block.lowered().split()
        ranks = (
            pc.index_in(words.values, self.words).fill_null(len(self.words)).to_numpy()
        )
        symbols = np.where(
            _NUM_SHAPE_BUCKETS + ranks < len(self.masses),
            _NUM_SHAPE_BUCKETS + ranks,
            _hash_word_shapes(words.values),
        )
        symbols = np.insert(symbols, words.bounds[1:], _END_SYMBOL)
        bounds = words.bounds + np.arange(len(words.bounds))

        contexts = np.empty((len(symbols), context_size), np.int32)
        for distance in range(context_size):
            # Pad with the end symbol so the context never extends into the previous text.
            in_same_text = (
                contexts[:, distance - 1] != _END_SYMBOL if distance else True
            )
            contexts[:, distance] = np.where(
                in_same_text, np.roll(symbols, distance + 1), _END_SYMBOL
            )
        counts = np.insert(
            np.append(self.counts, -1)[ranks], words.bounds[1:], self.ends
        )
        is_rare = ranks == len(self.words)
        rare_words = list_array(
            words.values.filter(is_rare), sizes_to_bounds(is_rare)[words.bounds]
        )
        return Tokens(symbols, contexts, counts, bounds, rare_words)


@dataclass(frozen=True)
class Tokens:
    """Per-token symbols, contexts and counts. The count is -1 for `rare` words, which are not in the lexicon."""

    symbols: np.ndarray
    contexts: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray
    rare: pa.ListArray


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: the `counts` table by ``word``, corpus totals, and the lexicon and network broadcast to tasks."""

    counts: DataFrame
    tokens: int
    distinct_tokens: int
    lexicon: Lexicon
    network: LogBilinear

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        context: int = 2,
        dimensions: int = 16,
        symbol_words: int = MAX_SYMBOL_WORDS,
        broadcast_words: int = MAX_BROADCAST_WORDS,
    ) -> "LanguageModel":
        """Count and train on all tokens in ``text``. Null texts are treated as empty, and rows are not deduplicated.

        Each task trains on its own partition, and Spark averages the weights (McDonald et al., 2010). At most
        `broadcast_words` counts are broadcast; this limit does not affect scores as long as it covers the
        `symbol_words`. Frequency ties are broken by byte order. An empty corpus gives an empty vocabulary.
        """
        distribute_package(docs_df.sparkSession)
        texts_df = docs_df.select(text_bytes().alias("text"))
        partial_counts_df = texts_df.mapInArrow(
            _count_words, "word binary, shape int, count long"
        )
        counts_df = materialize(
            partial_counts_df.groupBy("word", "shape").agg(
                F.sum("count").alias("count")
            )
        )

        # Bucket the counts on a log scale to bound the size of the collected summary.
        count_bucket = F.when(
            F.length("word").between(1, _BROADCAST_WORD_BYTES),
            F.floor(4 * F.log2("count")),
        ).otherwise(-1)
        agg_exprs = [F.count("*").alias("words"), F.sum("count").alias("tokens")]
        summary = (
            counts_df.groupBy("shape", count_bucket.alias("grade"))
            .agg(*agg_exprs)
            .toArrow()
            .to_pandas()
        )
        cumulative_words = summary.groupby("grade")["words"].sum().iloc[::-1].cumsum()
        cutoff_bucket = int(
            max(cumulative_words.index[cumulative_words > broadcast_words], default=-1)
        )
        frequent_words = (
            counts_df.where(count_bucket > cutoff_bucket)
            .toArrow()
            .sort_by([("count", "descending"), ("word", "ascending")])
        )

        top_words = frequent_words.slice(0, symbol_words).to_pandas()
        masses = np.bincount(
            summary["shape"],
            summary["tokens"] + _SMOOTHING * summary["words"],
            _NUM_SHAPE_BUCKETS,
        )
        masses = (
            masses
            - np.bincount(
                top_words["shape"], top_words["count"] + _SMOOTHING, _NUM_SHAPE_BUCKETS
            )
            + _SMOOTHING
        )
        num_end_tokens = int(summary["tokens"][summary["shape"] == _END_SYMBOL].sum())
        masses[_END_SYMBOL] = num_end_tokens + _SMOOTHING
        masses = np.concatenate([masses, top_words["count"] + _SMOOTHING])
        lexicon = Lexicon(
            frequent_words["word"].combine_chunks(),
            frequent_words["count"].to_numpy(),
            num_end_tokens,
            masses,
        )

        network = LogBilinear(masses, context, dimensions)
        training_lexicon = Lexicon(
            pa.array(top_words["word"], pa.binary()),
            top_words["count"].to_numpy(),
            num_end_tokens,
            masses,
        )
        for round_index, (low, high) in enumerate(pairwise(_AVERAGING_POINTS)):
            round_df = texts_df.where(
                (deterministic_uniform("text") >= low)
                & (deterministic_uniform("text") < high)
            )
            network.weights = _train_and_average_weights(
                round_df, training_lexicon, network, round_index
            )
        return cls(
            counts_df,
            int(summary["tokens"].sum()),
            int(summary["words"].sum()),
            lexicon,
            network,
        )

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Score each row's full, untruncated text and return ``doc_id, n_tokens, n_known, base_score, score``.

        ``score`` is the model's log10 probability, and ``base_score`` is the unigram log10 probability with add-0.5
        smoothing. A null text is treated as empty, so only its end token is scored. Duplicate rows and null ids are
        kept, other columns are ignored, and empty input gives empty output.

        Only words missing from the lexicon are joined with the counts table, so the join has no hot keys.
        """
        broadcast_model = docs_df.sparkSession.sparkContext.broadcast(
            (self.lexicon, self.network)
        )
        schema = "n_tokens long, n_known long, log_counts double, log_rates double, rare array<binary>"
        partial_scores = map_text_blocks(
            lambda block: _score_block(block, *broadcast_model.value),
            schema,
            _BLOCK_BYTES,
        )
        indexed_df = docs_df.select(
            "doc_id",
            partial_scores.alias("read"),
            F.monotonically_increasing_id().alias("row"),
        )
        partial_scores_df = materialize(indexed_df.select("doc_id", "read.*", "row"))

        rare_words_df = partial_scores_df.select(
            "row", F.explode("rare").alias("word")
        ).join(self.counts, "word", "left")
        log_count = F.log10(F.coalesce("count", F.lit(0)) + _SMOOTHING)
        rare_scores_df = rare_words_df.groupBy("row").agg(
            F.count("count").alias("more_known"), F.sum(log_count).alias("more_counts")
        )
        log_counts = F.col("log_counts") + F.coalesce("more_counts", F.lit(0))
        log_total = math.log10(self.tokens + _SMOOTHING * (self.distinct_tokens + 1))
        return partial_scores_df.join(rare_scores_df, "row", "left").select(
            "doc_id",
            "n_tokens",
            (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
            (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
            (log_counts + F.col("log_rates")).alias("score"),
        )


def _hash_word_shapes(words: pa.BinaryArray) -> np.ndarray:
    block = Block.of(words)
    word_bytes = np.frombuffer(block.data, np.uint8)
    first_byte = word_bytes[block.bounds[:-1]].astype(np.int32)
    last_byte = word_bytes[block.bounds[1:] - 1]
    return 1 + (first_byte * 131 + last_byte) % (_NUM_SHAPE_BUCKETS - 1)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = pa.chunked_array(
            [block.lowered().split().values for _, block in iter_blocks(batch["text"])]
        )
        words, counts = tokens.value_counts().flatten()
        yield pa.record_batch(
            {"word": words, "shape": _hash_word_shapes(words), "count": counts}
        )
        yield pa.record_batch(
            {
                "word": [b""],
                "shape": np.array([_END_SYMBOL], np.int32),
                "count": [len(batch)],
            }
        )


def _train_and_average_weights(
    texts_df: DataFrame, lexicon: Lexicon, network: LogBilinear, round_index: int
) -> np.ndarray:
    """Train a replica of the network on each partition and average the replicas, weighted by token count."""
    broadcast_model = texts_df.sparkSession.sparkContext.broadcast((lexicon, network))
    weight_cols = [f"weight_{i}" for i in range(network.weights.shape[1])]

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_lexicon, model = broadcast_model.value
        chunks = (
            local_lexicon.read(block, model.context)
            for batch in batches
            for _, block in iter_blocks(batch["text"])
        )
        seed = [round_index, TaskContext.get().partitionId()]
        weights, num_tokens = model.trained(
            ((chunk.contexts, chunk.symbols) for chunk in chunks), seed
        )
        if num_tokens:
            row_metadata = {
                "row": np.arange(len(weights)),
                "tokens": np.full(len(weights), num_tokens),
            }
            yield pa.record_batch(row_metadata | dict(zip(weight_cols, weights.T)))

    replicas_df = texts_df.mapInArrow(
        train_partition,
        ", ".join(
            ["row long", "tokens long", *[f"{name} float" for name in weight_cols]]
        ),
    )
    weighted_means = [
        (F.sum(F.col(name) * F.col("tokens")) / F.sum("tokens")).alias(name)
        for name in weight_cols
    ]
    averaged = replicas_df.groupBy("row").agg(*weighted_means).toArrow().sort_by("row")
    broadcast_model.unpersist()
    return (
        np.column_stack(averaged.select(weight_cols).columns).astype(np.float32)
        if len(averaged)
        else network.weights
    )


def _score_block(
    block: Block, lexicon: Lexicon, network: LogBilinear
) -> pa.StructArray:
    """Compute partial scores per text, leaving the counts of rare words to the caller.

    A token's probability is its smoothed count times a rate: its symbol's probability divided by the symbol's mass.
    """
    tokens = lexicon.read(block, network.context)
    log_rates = (
        network.log_probabilities(tokens.contexts, tokens.symbols)
        - np.log(lexicon.masses)[tokens.symbols]
    )
    log_counts = np.log10(np.where(tokens.counts < 0, 1, tokens.counts + _SMOOTHING))
    text_indices = bounds_to_group_ids(tokens.bounds)
    return struct_array(
        n_tokens=np.diff(tokens.bounds),
        n_known=np.bincount(text_indices[tokens.counts > 0], minlength=len(block)),
        log_counts=np.bincount(text_indices, log_counts),
        log_rates=np.bincount(text_indices, log_rates) / math.log(10),
        rare=tokens.rare,
    )
