import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import make_df, rows
from tests.llm.corpora import (
    documents,
    numbered,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from wordwake.llm.quality_classifier import build_quality_features, fit, score_quality
from wordwake.llm.statistics import with_statistics

LABELS_SCHEMA = "doc_id long, quality int"


def text_of(n):
    """Generate the text for document `n`, applying one of three synthetic corruptions to every fourth document."""
    text = generate_text(n, 30 + n % 170)
    corrupted_texts = [
        text.upper().replace(" ", "!! "),
        text.replace(" ", " | "),
        f"{text[:20]} " * 30,
    ]
    return text if n % 4 else corrupted_texts[n % 3]


def test_classifies_held_out_documents_accurately(spark):
    labels_df = make_df(spark, LABELS_SCHEMA, [(n, int(n % 4 > 0)) for n in range(200)])
    scores = rows(
        score_quality(documents(spark, numbered(map(text_of, range(400)))), labels_df)
    )
    assert np.mean([(score >= 0.5) == (n % 4 > 0) for n, score in scores[200:]]) >= 0.98


def test_log_densities_match_gaussian_formula(spark):
    stats_df = with_statistics(
        documents(spark, numbered(map(text_of, range(120))))
    ).repartition(3)
    train_df = stats_df.withColumn("label", (F.col("doc_id") % 4 > 0).cast("int"))
    labels, features = map(
        np.array, zip(*train_df.select("label", build_quality_features()).collect())
    )
    covariances = [np.cov(features[labels == label].T, bias=True) for label in (0, 1)]
    pooled_cov = np.average(covariances, axis=0, weights=np.bincount(labels))
    for label, class_model in enumerate(
        fit(train_df, pooling=0.3, shrinkage=0.2).classes
    ):
        covariance = 0.8 * (
            0.7 * covariances[label] + 0.3 * pooled_cov
        ) + 0.2 * np.diag(features.var(axis=0) + 1e-4)
        centred = features - features[labels == label].mean(axis=0)
        mahalanobis_sq = np.einsum(
            "nd,de,ne->n", centred, np.linalg.inv(covariance), centred
        )
        assert class_model.log_density(features) == pytest.approx(
            -(mahalanobis_sq + np.linalg.slogdet(covariance)[1]) / 2
        )


def test_handles_edge_case_rows_invalid_labels_and_conflicting_columns(spark):
    valid_labels = [(9001, 0), (9007, 0), (9008, 1), (9008, 0), (9009, 1)]
    invalid_labels = [(9004, None), (None, 1), (5, 7)]
    labels_df = make_df(spark, LABELS_SCHEMA, valid_labels + invalid_labels)
    scores = rows(
        score_quality(
            with_conflicting_columns(
                documents(spark, make_edge_case_rows()), "score label features"
            ),
            labels_df,
        )
    )
    assert len(scores) == len(make_edge_case_rows())
    assert all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[9001] == pytest.approx(dict(scores)[9002])
    assert dict(scores)[9001] < 0.5 < dict(scores)[9008]


@pytest.mark.parametrize("labelled, score", [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, labelled, score):
    scores_df = score_quality(
        documents(spark, numbered(["a", "b c"])),
        make_df(spark, LABELS_SCHEMA, labelled),
    )
    assert rows(scores_df) == [(0, pytest.approx(score)), (1, pytest.approx(score))]


def test_empty_table(spark):
    assert (
        score_quality(
            documents(spark, []), make_df(spark, LABELS_SCHEMA, [(1, 1)])
        ).count()
        == 0
    )
