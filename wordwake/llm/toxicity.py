"""Toxicity scoring with a support vector machine (SVM) over the subsequences in a sentence's words.

The kernel of two sentences is the sum of the subsequence kernel over their word pairs. A sentence's margin is
therefore a sum over its words, and each distinct word is evaluated once. A text is scored on its three most toxic
sentences, so surrounding clean text cannot dilute them, and on its sentence count, since longer texts are more
likely to contain a high-scoring sentence by chance.
"""

import math
import string
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordwake.llm.blocks import (
    Block,
    binary_array,
    sizes_to_bounds,
    list_array,
    bounds_to_group_ids,
    map_text_blocks,
    concat_ranges,
    struct_array,
)
from wordwake.llm.columns import bounded_sample, get_valid_labels
from wordwake.llm.solvers import fit_platt_scaling, sigmoid, fit_svm
from wordwake.llm.string_kernel import Landmarks, SubsequenceKernel
from wordwake.workspace import cached, materialize

EXAMPLES_PER_CLASS = 2000
NUM_LANDMARKS = 512

# Longer sentences and words are split into consecutive chunks.
_MAX_SENTENCE_WORDS = 12
_MAX_WORD_BYTES = 48

_BLOCK_BYTES = 8 * 2**20
_STEM_BYTES = (4, 6, _MAX_WORD_BYTES)
_SEED_STEMS = 20_000
_TOP_K_SENTENCES = 3
_HARSH_QUANTILE, _MILD_QUANTILE = 0.99, 0.1
_LONG_WORD_BYTES = 8
_PUNCTUATION = string.punctuation.encode()

_WordScorer = Callable[[pa.BinaryArray], np.ndarray]
# A sentence and its highest-scoring word.
_SentenceExample = tuple[bytes, bytes]


@dataclass(frozen=True)
class ToxicityModel:
    """A kernel expansion over landmarks, with Platt scaling (`slopes`, `offset`) to map `evidence` to log odds."""

    landmarks: Landmarks
    coefficients: np.ndarray
    bias: float = 0.0
    slopes: np.ndarray = field(default_factory=lambda: np.zeros(_TOP_K_SENTENCES + 1))
    offset: float = 0.0

    def word_scores(self, words: pa.BinaryArray) -> np.ndarray:
        """Return each word's contribution to the margin of its sentence."""
        return self.landmarks.expansion(words, self.coefficients)

    def evidence(self, top_sentences: pa.StructArray) -> np.ndarray:
        """Return each text's calibration features: log sentence count and top margins, saturated with tanh."""
        margins = (
            top_sentences.field("sums")
            .flatten()
            .to_numpy()
            .reshape(len(top_sentences), -1)
            + self.bias
        )
        return np.column_stack(
            [np.log1p(top_sentences.field("sentences")), np.tanh(margins)]
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column in [0, 1], computed over the full ``text``. A null text is treated as empty."""
        model_bc = docs.sparkSession.sparkContext.broadcast(self)

        def score_block(block: Block) -> pa.Array:
            model = model_bc.value
            features = model.evidence(
                _find_most_toxic_sentences(block, model.word_scores)
            )
            return pa.array(
                sigmoid((features * model.slopes).sum(axis=1) + model.offset)
            )

        return docs.withColumn(
            "score", map_text_blocks(score_block, "double", _BLOCK_BYTES)
        )


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    examples_per_class: int = EXAMPLES_PER_CLASS,
) -> DataFrame:
    """Train on at most `examples_per_class` documents per class, and return ``doc_id, score`` for every row.

    A score depends only on the full, untruncated text, so duplicate rows get the same score. A null text is treated
    as empty. Rows with a null id are scored but excluded from training. Other columns are ignored, and empty input
    produces empty output. See `get_valid_labels` for null, duplicate and conflicting labels, and `fit` for the
    fallback when there are too few.
    """
    labelled = materialize(
        get_valid_labels(labels, label_col).join(
            docs.select("doc_id").distinct(), "doc_id"
        )
    )
    counts = Counter(dict(labelled.groupBy("label").count().collect()))
    clean, toxic = (
        bounded_sample(
            labelled.filter(F.col("label") == n), examples_per_class, counts[n]
        )
        for n in (0, 1)
    )
    training_docs = docs.select("doc_id", "text").join(
        F.broadcast(clean.union(toxic)), "doc_id"
    )
    model = fit(
        training_docs.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    )

    # The classes were sampled at different rates, which shifts the log odds by a constant.
    clean_weight, toxic_weight = (
        max(counts[n] / examples_per_class, 1) for n in (0, 1)
    )
    model = replace(model, offset=model.offset + math.log(toxic_weight / clean_weight))
    return model.score(docs.select("doc_id", "text")).drop("text")


def fit(
    examples: DataFrame,
    kernel: SubsequenceKernel = SubsequenceKernel(),
    num_landmarks: int = NUM_LANDMARKS,
    cost: float = 0.01,
    num_passes: int = 2,
) -> ToxicityModel:
    """Train on a bounded sample of ``text, label``, where a text is a sentence or a whole document.

    Document labels are propagated to sentences as in multiple-instance learning (Andrews et al., 2002). Each pass
    selects the highest-scoring sentences of every text (see `_select_training_sentences`), assigns them the text's
    label, and refits. Clean sentences accumulate as hard negatives, and toxic ones are augmented by inserting a
    character into their highest-scoring word. If either class has no examples, every text scores the smoothed
    fraction of toxic examples, which is 0.5 for empty input.
    """
    spark = examples.sparkSession
    with cached(
        examples.select("text", "label").repartition(
            spark.sparkContext.defaultParallelism
        )
    ) as texts:
        num_texts, num_toxic = texts.agg(
            F.count("*"), F.count_if(F.col("label") == 1)
        ).first()
        if num_toxic in (0, num_texts):
            prior = math.log((num_toxic + 1) / (num_texts - num_toxic + 1))
            return ToxicityModel(Landmarks(kernel, []), np.zeros(0), offset=prior)

        word_scorer, negatives = _fit_stem_scorer(texts, num_toxic / num_texts), set()
        for _ in range(num_passes):
            positives, hard_negatives = _select_training_sentences(
                *_collect_most_toxic_sentences(texts, word_scorer)
            )
            negatives.update(hard_negatives)
            landmarks = Landmarks(
                kernel,
                _get_most_common_words([positives, negatives], num_landmarks // 2),
            )
            sentences = [
                sentence for sentence, _ in sorted(negatives) + positives
            ] + _obfuscate_examples(positives)
            whitening = landmarks.whitening()
            features = _compute_nystrom_features(spark, sentences, landmarks, whitening)
            weights, bias = fit_svm(
                features, np.arange(len(sentences)) >= len(negatives), cost
            )
            model = ToxicityModel(landmarks, whitening @ weights, bias)
            word_scorer = model.word_scores

        labels, top_sentences = _collect_most_toxic_sentences(texts, word_scorer)
    slopes, offset = fit_platt_scaling(model.evidence(top_sentences), labels)
    return replace(model, slopes=slopes, offset=offset)


def _split_sentences(block: Block) -> tuple[pa.BinaryArray, np.ndarray, np.ndarray]:
    """Return a block's words, with its sentence bounds and text bounds as word offsets.

    Words are lowercased and stripped of punctuation, and runs of single letters are joined, so ``I.D.I.O.T`` and
    ``i d i o t`` both normalize to ``idiot``. A sentence ends at a line break, or at ``.``, ``!`` or ``?``.
    """
    tokens = block.lowered().split()
    data = np.frombuffer(block.data + b" ", np.uint8)
    ends = tokens.starts + tokens.lengths
    ends_sentence = np.isin(data[ends - 1], list(b".!?")) | np.isin(
        data[ends], list(b"\r\n")
    )

    token_block = Block.of(tokens.values)
    punct_offsets = np.flatnonzero(
        np.frombuffer(
            token_block.data.translate(bytes(n in _PUNCTUATION for n in range(256))),
            bool,
        )
    )
    offsets = token_block.bounds - np.searchsorted(punct_offsets, token_block.bounds)
    lengths = np.diff(offsets)
    text_offsets = offsets[tokens.bounds]

    word_bounds = np.zeros(offsets[-1] + 1, bool)
    word_bounds[offsets] = True
    word_bounds[offsets[1:-1][(lengths[:-1] == 1) & (lengths[1:] == 1)]] = False
    word_bounds[text_offsets] = True
    word_bounds = _subdivide_bounds(np.flatnonzero(word_bounds), _MAX_WORD_BYTES)
    text_bounds = np.searchsorted(word_bounds, text_offsets)
    sentence_bounds = _subdivide_bounds(
        np.union1d(
            np.searchsorted(word_bounds, offsets[1:][ends_sentence]), text_bounds
        ),
        _MAX_SENTENCE_WORDS,
    )
    return (
        binary_array(token_block.data.translate(None, _PUNCTUATION), word_bounds),
        sentence_bounds,
        text_bounds,
    )


def _subdivide_bounds(bounds: np.ndarray, max_size: int) -> np.ndarray:
    """Insert split points into strictly increasing `bounds` so that no interval exceeds `max_size`."""
    oversized = np.flatnonzero(np.diff(bounds) > max_size)
    counts = (bounds[oversized + 1] - bounds[oversized] - 1) // max_size
    indices = np.repeat(oversized, counts)
    return np.insert(
        bounds,
        indices + 1,
        bounds[indices] + max_size * concat_ranges(np.ones_like(counts), counts),
    )


def _find_most_toxic_sentences(
    block: Block, word_scorer: _WordScorer
) -> pa.StructArray:
    """Find the highest-scoring sentences of each text.

    Each struct holds the text's sentence count (``sentences``) and, for each top sentence, its score (``sums``),
    normalized text (``wordings``) and highest-scoring word (``words``).
    """
    words, sentence_bounds, text_bounds = _split_sentences(block)
    encoded = words.dictionary_encode()
    scores = word_scorer(encoded.dictionary)[encoded.indices.to_numpy()]
    sentence_scores = np.add.reduceat(scores, sentence_bounds[:-1])
    text_bounds = np.searchsorted(sentence_bounds, text_bounds)

    ranked_ids = _argsort_within_groups(sentence_scores, text_bounds)
    counts = np.diff(text_bounds)
    ranks = np.arange(_TOP_K_SENTENCES)
    is_present = ranks < counts[:, None]
    top_ids = ranked_ids[(text_bounds[:-1, None] + ranks)[is_present]]
    top_scores = np.zeros(is_present.shape)
    top_scores[is_present] = sentence_scores[top_ids]

    word_ids = concat_ranges(
        sentence_bounds[top_ids], np.diff(sentence_bounds)[top_ids]
    )
    bounds = sizes_to_bounds(np.diff(sentence_bounds)[top_ids])
    top_bounds = sizes_to_bounds(is_present.sum(axis=1))
    return struct_array(
        sums=pa.array(list(top_scores)),
        sentences=counts,
        wordings=list_array(
            pc.binary_join(list_array(words.take(word_ids), bounds), b" "), top_bounds
        ),
        words=list_array(
            words.take(
                word_ids[_argsort_within_groups(scores[word_ids], bounds)[bounds[:-1]]]
            ),
            top_bounds,
        ),
    )


def _select_training_sentences(
    is_toxic: np.ndarray, top_sentences: pa.StructArray
) -> tuple[list[_SentenceExample], list[_SentenceExample]]:
    """Return deduplicated positive and negative training sentences, from toxic and clean texts respectively.

    Every text contributes its top sentence. A toxic text may also contribute lower-ranked ones; otherwise an insult
    that mostly co-occurs with a better-known one would never be learned. Since the scores are in-sample, outscoring
    nearly all clean texts is not enough: these sentences must also exceed the midpoint between the upper quantile
    of clean scores and the lower quantile of toxic scores.
    """
    scores = (
        top_sentences.field("sums").flatten().to_numpy().reshape(len(top_sentences), -1)
    )
    clean_upper = np.quantile(scores[~is_toxic, 0], _HARSH_QUANTILE)
    toxic_lower = np.quantile(scores[is_toxic, 0], _MILD_QUANTILE)
    is_selected = is_toxic[:, None] & (
        scores > max(clean_upper, (clean_upper + toxic_lower) / 2)
    )
    is_selected[:, 0] = True
    candidates = map(
        zip,
        top_sentences.field("wordings").to_pylist(),
        top_sentences.field("words").to_pylist(),
    )
    selected = [
        list(compress(pairs, mask)) or [(b"", b"")]
        for pairs, mask in zip(candidates, is_selected)
    ]
    positives, negatives = (
        sorted(set().union(*compress(selected, class_mask)))
        for class_mask in (is_toxic, ~is_toxic)
    )
    return positives, negatives


def _argsort_within_groups(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the indices that sort `values` in descending order within each group."""
    return np.lexsort((-values, bounds_to_group_ids(bounds)))


def _collect_most_toxic_sentences(
    texts: DataFrame, word_scorer: _WordScorer
) -> tuple[np.ndarray, pa.StructArray]:
    schema = "sums array<double>, sentences long, wordings array<binary>, words array<binary>"
    top_sentences_col = map_text_blocks(
        lambda block: _find_most_toxic_sentences(block, word_scorer),
        schema,
        _BLOCK_BYTES,
    )
    labels, top_sentences = (
        texts.select(F.col("label").eqNullSafe(1), top_sentences_col).toArrow().columns
    )
    return labels.to_numpy(), top_sentences.combine_chunks()


def _fit_stem_scorer(texts: DataFrame, base_rate: float) -> _WordScorer:
    """Fit an initial word scorer from how far the toxic rate of texts containing each stem exceeds `base_rate`."""

    def tokenize(block: Block) -> pa.ListArray:
        words, _, bounds = _split_sentences(block)
        return list_array(words, bounds)

    stems = F.flatten(
        F.transform(
            "words",
            lambda word: F.array(*[F.substring(word, 1, n) for n in _STEM_BYTES]),
        )
    )
    excess_rate = (F.sum("label") - base_rate * F.count("*")) / (F.count("*") + 4)
    seeds = (
        texts.select("label", map_text_blocks(tokenize, "array<binary>").alias("words"))
        .select(
            "label",
            F.explode(F.array_distinct(stems.cast("array<string>"))).alias("stem"),
        )
        .groupBy(F.col("stem").cast("binary").alias("stem"))
        .agg(F.greatest(excess_rate, F.lit(0)).alias("excess"))
        .orderBy(F.desc("excess"), "stem")
        .limit(_SEED_STEMS)
        .toArrow()
    )
    # The exponent lets one strongly predictive word outweigh a sentence of weakly predictive ones.
    vocab = seeds["stem"].combine_chunks()
    stem_scores = np.append(seeds["excess"].to_numpy() ** 8, 0)

    def score_words(words: pa.BinaryArray) -> np.ndarray:
        stem_ids = [
            pc.index_in(pc.binary_slice(words, 0, n), vocab).fill_null(-1).to_numpy()
            for n in _STEM_BYTES
        ]
        return stem_scores[np.array(stem_ids)].max(axis=0)

    return score_words


def _get_most_common_words(
    examples_by_class: list, words_per_class: int
) -> list[bytes]:
    counters = [
        Counter(word for _, word in sorted(examples)) for examples in examples_by_class
    ]
    return sorted(
        {
            word
            for counter in counters
            for word, _ in counter.most_common(words_per_class)
        }
    )


def _obfuscate_examples(examples: list[_SentenceExample]) -> list[bytes]:
    """Insert a noise byte into each sentence's highest-scoring word. In a long word it may replace a letter."""
    rng = np.random.default_rng(0)

    def obfuscate(word: bytes) -> bytes:
        position = rng.integers(1, max(len(word), 2))
        num_replaced = rng.integers(2) if len(word) >= _LONG_WORD_BYTES else 0
        return word[:position] + b"\xff" + word[position + num_replaced :]

    return [sentence.replace(word, obfuscate(word), 1) for sentence, word in examples]


def _compute_nystrom_features(
    spark: SparkSession,
    sentences: list[bytes],
    landmarks: Landmarks,
    whitening: np.ndarray,
) -> np.ndarray:
    def featurize(block: Block) -> pa.Array:
        words = block.split()
        features = (
            landmarks.similarities(
                words.values, bounds_to_group_ids(words.bounds), len(block)
            )
            @ whitening
        )
        return pa.array([row.tobytes() for row in features.astype(np.float32)])

    df = spark.createDataFrame(
        pa.table({"number": np.arange(len(sentences)), "text": sentences})
    )
    features = (
        df.select(
            "number", map_text_blocks(featurize, "binary", 2**14).alias("features")
        )
        .toArrow()
        .sort_by("number")
    )
    return np.frombuffer(
        Block.of(features["features"].combine_chunks()).data, np.float32
    ).reshape(len(sentences), -1)
