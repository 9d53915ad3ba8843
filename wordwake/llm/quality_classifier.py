"""Document quality classifier using regularised quadratic discriminant analysis (Friedman, 1989)."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordwake.llm.columns import get_valid_labels
from wordwake.llm.executors import distribute_package
from wordwake.llm.statistics import with_statistics
from wordwake.workspace import materialize


@dataclass(frozen=True)
class Gaussian:
    """Gaussian model of one class. `whitener` is the precomputed inverse of the covariance's Cholesky factor."""

    mean: np.ndarray
    whitener: np.ndarray

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log density of each row, up to an additive constant shared by both classes."""
        mahalanobis = np.square((features - self.mean) @ self.whitener.T).sum(axis=1)
        return np.log(np.diag(self.whitener)).sum() - mahalanobis / 2


@dataclass(frozen=True)
class Discriminant:
    """A fitted quality classifier.

    `prior` is the prior log odds of high quality. `classes` holds the low- and high-quality Gaussians, or None
    if either class had no training examples.
    """

    prior: float
    classes: tuple[Gaussian, Gaussian] | None

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of the high-quality class for each feature row."""
        log_odds = np.full(len(features), self.prior)
        if self.classes:
            low_quality, high_quality = self.classes
            log_odds += high_quality.log_density(features) - low_quality.log_density(
                features
            )
        return np.exp(-np.logaddexp(0, -log_odds))

    def score(self, stats_df: DataFrame) -> DataFrame:
        """Add a ``score`` column, from 0 to 1, to the output of `with_statistics`."""

        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                yield pa.array(self.probabilities(_to_matrix(batch)))

        distribute_package(stats_df.sparkSession)
        return stats_df.withColumn(
            "score", F.arrow_udf(score_batches, "double")(build_quality_features())
        )


def score_quality(
    docs: DataFrame, labels: DataFrame, label_col: str = "quality"
) -> DataFrame:
    """Train on the labelled documents and return ``doc_id, score`` for every row, scanning the texts once.

    Each score depends only on the full, untruncated text, so duplicate rows get the same score. Null text is
    treated as empty. Rows with a null id are scored but excluded from training. Other columns are ignored, and
    empty input gives empty output. See `get_valid_labels` for null, duplicate and conflicting labels, and `fit`
    for the behaviour with too few examples.
    """
    stats_df = materialize(with_statistics(docs.select("doc_id", "text")).drop("text"))
    model = fit(stats_df.join(get_valid_labels(labels, label_col), "doc_id"))
    return model.score(stats_df).select("doc_id", "score")


def fit(
    train_df: DataFrame, pooling: float = 0.1, shrinkage: float = 0.05
) -> Discriminant:
    """Fit the classifier on statistics with a ``label`` column. Only per-class moments are collected to the driver.

    Each class covariance is shrunk by `pooling` towards the pooled covariance, then by `shrinkage` towards the
    overall feature variances. This keeps it invertible even with few or identical examples. If either class has
    no examples, every text scores the smoothed fraction of high-quality examples (0.5 with no examples at all).
    """
    moments = _compute_class_moments(train_df)
    class_counts = [moments[label][0, 0] if label in moments else 0 for label in (0, 1)]
    prior = float(np.log((class_counts[1] + 1) / (class_counts[0] + 1)))
    if not all(class_counts):
        return Discriminant(prior, None)

    means, covariances = zip(
        *(_mean_and_covariance(moments[label]) for label in (0, 1))
    )
    pooled = np.average(covariances, axis=0, weights=class_counts)
    variances = np.diag(
        np.diag(_mean_and_covariance(moments[0] + moments[1])[1]) + 1e-4
    )

    def build_gaussian(mean: np.ndarray, covariance: np.ndarray) -> Gaussian:
        shrunk_cov = (1 - shrinkage) * (
            (1 - pooling) * covariance + pooling * pooled
        ) + shrinkage * variances
        return Gaussian(mean, np.linalg.inv(np.linalg.cholesky(shrunk_cov)))

    return Discriminant(prior, tuple(map(build_gaussian, means, covariances)))


def build_quality_features() -> Column:
    """Build approximately normal features: log transform for counts, arcsine square root for proportions."""

    def log_ratio(numerator: str, denominator: str) -> Column:
        return F.log1p(numerator) - F.log1p(denominator)

    def arcsine_proportion(count: Column, total_col: str) -> Column:
        return F.asin(F.sqrt(F.greatest(count, F.lit(0)) / (F.col(total_col) + 1)))

    return F.array(
        F.log1p("n_words"),
        log_ratio("word_chars", "n_words"),
        log_ratio("n_words", "n_lines"),
        *[
            arcsine_proportion(F.col(name), "word_chars")
            for name in (
                "n_symbols",
                "n_capitals",
                "n_digits",
                "n_stops",
                "n_exclamations",
            )
        ],
        arcsine_proportion(F.col("n_short_words"), "n_words"),
        arcsine_proportion(F.col("n_words") - F.col("n_distinct_words"), "n_words"),
        arcsine_proportion(F.col("n_top_word") - 1, "n_words"),
        arcsine_proportion(F.col("n_repeat_words"), "n_words"),
        arcsine_proportion(F.col("n_dup_lines"), "n_lines"),
    )


def _compute_class_moments(train_df: DataFrame) -> dict[int, np.ndarray]:
    """Return the sum of the outer products of ``(1, features)`` for each label."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch["label"].to_numpy()
            design = np.column_stack(
                [np.ones(len(batch)), _to_matrix(batch["features"])]
            )
            for label in np.unique(labels):
                sums = (design[labels == label].T @ design[labels == label]).ravel()
                yield pa.record_batch(
                    {
                        "label": np.full(len(sums), label),
                        "cell": np.arange(len(sums)),
                        "sum": sums,
                    }
                )

    distribute_package(train_df.sparkSession)
    cell_sums = (
        train_df.select("label", build_quality_features().alias("features"))
        .mapInArrow(compute_partial_sums, "label int, cell long, sum double")
        .groupBy("label", "cell")
        .sum("sum")
    )
    sums: dict[int, list[float]] = {}
    for label, _, value in sorted(cell_sums.collect()):
        sums.setdefault(label, []).append(value)
    return {
        label: np.reshape(values, (round(len(values) ** 0.5), -1))
        for label, values in sums.items()
    }


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean = moments[0, 1:] / moments[0, 0]
    return mean, moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean)


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)
