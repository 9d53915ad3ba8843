import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import make_df, rows
from tests.llm.corpora import (
    documents,
    numbered,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from wordwake.llm.string_kernel import Landmarks, SubsequenceKernel
from wordwake.llm.toxicity import fit, score_toxicity

LABELS_SCHEMA = "doc_id long, toxic int"

# The toxic examples in these tests are synthetic and do not target anyone.
INSULTS = ["idiot", "stupid", "worthless", "pathetic"]


def make_text_with_word(seed, word, length=60):
    words = generate_text(seed, length).split(" ")
    words.insert(random.Random(seed).randrange(len(words)), word)
    return " ".join(words)


def reference_kernel(kernel, left, right):
    def extract_features(word):
        padded, weights = b" " + word + b" ", Counter()
        for length in kernel.lengths:
            for positions in combinations(range(len(padded)), length):
                if (
                    gaps := positions[-1] - positions[0] + 1 - length
                ) <= kernel.max_gaps:
                    weights[bytes(padded[n] for n in positions)] += kernel.decay**gaps
        return weights

    left_features = extract_features(left)
    right_features = extract_features(right)
    return sum(
        weight * right_features[subsequence]
        for subsequence, weight in left_features.items()
    )


def test_kernel_matches_reference_and_nystrom_is_exact_on_landmarks():
    kernel = SubsequenceKernel()
    landmark_words = [b"banana", b"bandana", b"ab", "éclair".encode(), b""]
    words = [*landmark_words, b"ba-nana", b"nanananana", b"zzz", b"a"]
    landmarks = Landmarks(kernel, landmark_words)
    query_words = pa.array(words)
    expected = np.array(
        [
            [reference_kernel(kernel, word, landmark) for landmark in landmark_words]
            for word in words
        ]
    )
    assert landmarks.similarities(
        query_words, np.arange(len(words)), len(words)
    ) == pytest.approx(expected)
    assert landmarks.expansion(query_words, np.arange(5.0)) == pytest.approx(
        expected @ np.arange(5.0)
    )
    features = expected @ landmarks.whitening()
    assert features @ features[:5].T == pytest.approx(expected, abs=1e-9)


def test_detects_obfuscated_insults_at_any_position_without_false_positives(spark):
    examples = [
        (
            (make_text_with_word(n, INSULTS[n % 4]), 1)
            if n % 3 == 0
            else (generate_text(n, 60), 0)
        )
        for n in range(450)
    ]
    model = fit(make_df(spark, "text string, label int", examples))
    insult_variants = [
        *INSULTS,
        "IDIOT!",
        "i.d.i.o.t",
        "s t u p i d",
        "stuupid",
        "worth1ess",
        "pathxetic",
        "wor-thxless",
    ]
    toxic_texts = [
        make_text_with_word(1000 + n, word) for n, word in enumerate(insult_variants)
    ] + [generate_text(7, 50_000) + " you idiot"]
    clean_texts = [generate_text(2000 + n, 10 * n) for n in range(40)] + [
        generate_text(7, 50_000),
        None,
    ]
    scores = rows(
        model.score(documents(spark, numbered(toxic_texts + clean_texts))),
        "doc_id",
        "score",
    )
    assert [score >= 0.3 for _, score in scores] == [True] * len(toxic_texts) + [
        False
    ] * len(clean_texts)


def test_learns_insult_that_always_cooccurs_with_a_more_frequent_one(spark):
    def make_toxic_text(seed):
        return (
            make_text_with_word(seed, "idiot")
            + "\n"
            + (
                make_text_with_word(500 + seed, "worthless")
                if seed % 2
                else generate_text(500 + seed, 60)
            )
        )

    examples = [
        (make_toxic_text(n), 1) if n % 3 == 0 else (generate_text(n, 120), 0)
        for n in range(300)
    ]
    model = fit(make_df(spark, "text string, label int", examples))
    texts = [make_text_with_word(1000 + n, "worthless", 120) for n in range(10)] + [
        generate_text(2000 + n, 120) for n in range(10)
    ]
    scores = rows(model.score(documents(spark, numbered(texts))), "doc_id", "score")
    assert [score >= 0.3 for _, score in scores] == [True] * 10 + [False] * 10


def test_stays_accurate_with_capped_training_sample(spark):
    texts = [
        make_text_with_word(n, INSULTS[n % 4]) if n % 5 == 0 else generate_text(n, 60)
        for n in range(600)
    ]
    labels_df = make_df(
        spark, LABELS_SCHEMA, [(n, int(n % 5 == 0)) for n in range(400)]
    )
    scores = rows(
        score_toxicity(
            documents(spark, numbered(texts)), labels_df, examples_per_class=60
        )
    )
    assert (
        np.mean([(score >= 0.3) == (doc_id % 5 == 0) for doc_id, score in scores[400:]])
        >= 0.97
    )


def test_handles_edge_case_rows_noisy_labels_and_conflicting_columns(spark):
    label_rows = [
        (9001, 1),
        (9007, 1),
        (9005, 1),
        (9005, 0),
        (9002, 0),
        (9008, 0),
        (9009, 0),
        (9004, None),
        (None, 1),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, make_edge_case_rows()), "score label"
    )
    scores = rows(score_toxicity(docs_df, make_df(spark, LABELS_SCHEMA, label_rows)))
    assert len(scores) == len(make_edge_case_rows())
    assert all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[9001] == dict(scores)[9002]


@pytest.mark.parametrize(
    "labelled, score", [([], 0.5), ([(0, 0), (1, 0)], 0.25), ([(0, 0), (1, 1)], 0.5)]
)
def test_falls_back_to_prior_without_usable_training_data(spark, labelled, score):
    scores_df = score_toxicity(
        documents(spark, numbered([None, "...", "some words"])),
        make_df(spark, LABELS_SCHEMA, labelled),
    )
    assert rows(scores_df) == [(n, pytest.approx(score)) for n in range(3)]


def test_empty_table(spark):
    assert (
        score_toxicity(
            documents(spark, []), make_df(spark, LABELS_SCHEMA, [(1, 1)])
        ).count()
        == 0
    )
