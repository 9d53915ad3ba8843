import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.helpers import rows
from tests.llm.corpora import (
    documents,
    sort_rows,
    lowered,
    numbered,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from wordwake.llm.language_model import LanguageModel
from wordwake.llm.log_bilinear import LogBilinear


def reference_unigram_scores(train_rows, eval_rows):
    def tokenize(text):
        return [*split_words(lowered(text)), None]

    counts = Counter(token for _, text, *_ in train_rows for token in tokenize(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)

    def score_tokens(tokens):
        log10_prob = sum(
            math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens
        )
        return len(tokens), sum(token in counts for token in tokens), log10_prob

    return [
        (*row[:-1], pytest.approx(row[-1]))
        for row in sort_rows(
            (doc_id, *score_tokens(tokenize(text))) for doc_id, text, *_ in eval_rows
        )
    ]


@pytest.fixture
def network():
    rng = np.random.default_rng(0)
    model = LogBilinear(
        rng.integers(1, 500, 30).astype(float), context=2, dimensions=4, classes=5
    )
    model.weights = rng.normal(size=model.weights.shape)
    return model


def test_probabilities_sum_to_one(network):
    for context in ([0, 0], [3, 29]):
        assert np.exp(
            network.log_probabilities(np.tile(context, (30, 1)), np.arange(30))
        ).sum() == pytest.approx(1)


def test_training_recovers_a_known_distribution():
    rng = np.random.default_rng(0)
    contexts = rng.integers(0, 6, (200_000, 2))
    symbols = np.where(
        rng.random(len(contexts)) < 0.7,
        (contexts[:, 1] + 1) % 6,
        rng.integers(0, 6, len(contexts)),
    )
    model = LogBilinear(
        np.bincount(symbols).astype(float), context=2, dimensions=8, classes=3
    )
    model.weights, n_examples = model.trained([(contexts, symbols)], [0])
    assert n_examples == len(symbols)
    probabilities = np.exp(
        model.log_probabilities(np.tile([4, 1], (6, 1)), np.arange(6))
    )
    assert probabilities == pytest.approx(
        [0.05, 0.05, 0.75, 0.05, 0.05, 0.05], abs=0.04
    )


@pytest.mark.parametrize("broadcast_words", [2**18, 20])
def test_counts_are_exact_regardless_of_broadcast_limit(spark, broadcast_words):
    train_rows = (
        numbered(generate_text(n, 80) for n in range(40)) + make_edge_case_rows()[::2]
    )
    eval_rows = (
        numbered([generate_text(n, 80) for n in range(30, 50)] + ["</s> <end> None"])
        + make_edge_case_rows()
    )
    model = LanguageModel.fit(
        documents(spark, train_rows), broadcast_words=broadcast_words
    )
    assert len(model.lexicon.words) <= broadcast_words
    scores = rows(
        model.score(
            with_conflicting_columns(documents(spark, eval_rows), "score word read")
        )
    )
    assert [row[:-1] for row in scores] == reference_unigram_scores(
        train_rows, eval_rows
    )
    assert all(-math.inf < row[-1] < 0 for row in scores)


def test_model_learns_word_order(spark):
    def make_cyclic_sequence(start):
        return [f"w{(start + step) % 20}" for step in range(60)]

    train_rows = numbered(
        f"{n} " + " ".join(make_cyclic_sequence(n)) for n in range(1500)
    )
    model = LanguageModel.fit(documents(spark, train_rows).repartition(2))
    texts = [
        " ".join(make_cyclic_sequence(3)),
        " ".join(random.Random(0).sample(make_cyclic_sequence(3), 60)),
    ]
    (*_, base_score, ordered_score), (*_, shuffled_base_score, shuffled_score) = rows(
        model.score(documents(spark, numbered(texts)))
    )
    assert base_score == pytest.approx(shuffled_base_score)
    assert shuffled_score < base_score < ordered_score - 30


def test_lexicon_mass_covers_vocabulary_and_one_oov_word_per_shape(spark):
    model = LanguageModel.fit(
        documents(spark, numbered(generate_text(n, 200) for n in range(20))),
        symbol_words=10,
    )
    n_oov_words = len(model.lexicon.masses) - 10 - 1
    assert model.lexicon.masses.sum() == model.tokens + 0.5 * (
        model.distinct_tokens + n_oov_words
    )


def test_empty_tables(spark):
    model = LanguageModel.fit(documents(spark, []))
    assert model.score(documents(spark, [])).count() == 0
    scores_df = model.score(documents(spark, numbered([None, "a"])))
    assert rows(scores_df, "n_tokens", "n_known", "base_score") == [
        (1, 0, 0),
        (2, 0, 0),
    ]
