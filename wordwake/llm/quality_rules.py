"""Rule-based quality filtering using document statistics and per-host failure rates."""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordwake.llm.columns import scratch_name, with_struct_fields
from wordwake.llm.statistics import with_statistics
from wordwake.operators.joins import Lookup
from wordwake.workspace import materialize

# Lower and upper bounds on the prior's effective sample size, in documents.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1000.0


@dataclass(frozen=True)
class QualityThresholds:
    """Rule thresholds. The first two reject a document directly; the next two only affect its host's failure rate."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbol_percent: int = 10
    max_dup_line_percent: int = 30
    max_host_rate: float = 0.5

    def failures(self) -> dict[str, Column]:
        """Map each rule name to a condition that is true when a row of statistics violates the rule."""
        return {
            "too_short": F.col("n_words") < self.min_words,
            "repetitive": 100 * F.col("n_repeat_words")
            > self.max_repeat_percent * F.col("n_words"),
            "symbol_heavy": 100 * F.col("n_symbols")
            > self.max_symbol_percent * F.col("word_chars"),
            "repeats_lines": 100 * F.col("n_dup_lines")
            > self.max_dup_line_percent * F.col("n_lines"),
        }


def filter_by_quality(
    docs: DataFrame,
    host_col: str = "source",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that `with_quality_verdicts` marks as ``kept``, with all columns unchanged."""
    packed_df = docs.select(
        F.struct("*").alias("row"), "text", F.col(host_col).alias("host")
    )
    return (
        with_quality_verdicts(
            with_statistics(packed_df).drop("text"), "host", thresholds
        )
        .filter("kept")
        .select("row.*")
    )


def with_quality_verdicts(
    stats_df: DataFrame,
    host_col: str = "source",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add ``base_failed``, ``host_rate`` and ``kept`` to the output of `with_statistics`.

    A row is kept unless it is too short or too repetitive (``base_failed``), or its host is rejected by
    `compute_host_verdicts`. A row with a null host has a null ``host_rate`` and only the document-level rules
    apply. Null and empty texts are too short, and there is no maximum length. Duplicate rows are counted
    separately, a value exactly at a threshold passes, and empty input gives empty output. Existing columns with
    the added names are replaced. The input is materialized once, so drop unneeded columns first.
    """
    stats_df = materialize(stats_df)
    join_key = scratch_name("host")
    verdict_col = scratch_name("verdict")
    host_verdicts = compute_host_verdicts(stats_df, host_col, thresholds)
    host_lookup = Lookup(
        host_verdicts.select(
            F.col("host").alias(join_key),
            F.struct("rate", "rejected").alias(verdict_col),
        )
    )
    failures = thresholds.failures()
    base_failed = failures["too_short"] | failures["repetitive"]
    output_fields = F.struct(
        base_failed.alias("base_failed"),
        F.col(verdict_col)["rate"].alias("host_rate"),
        (~base_failed & ~F.col(verdict_col)["rejected"].eqNullSafe(True)).alias("kept"),
    )
    return with_struct_fields(
        host_lookup.join(
            stats_df.withColumn(join_key, F.col(host_col)), join_key, "left"
        ),
        output_fields,
    ).drop(join_key, verdict_col)


def compute_host_verdicts(
    stats_df: DataFrame,
    host_col: str = "source",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Aggregate by ``host``: ``documents``, failures per rule, ``failed`` (any rule), ``rate`` and ``rejected``.

    The rate is the posterior mean under a beta prior fitted to all hosts. A host with 2 failures out of 2 is
    therefore shrunk towards the overall rate more than one with 200 out of 200.
    """
    failures = thresholds.failures()
    host_counts = materialize(
        stats_df.filter(F.col(host_col).isNotNull())
        .groupBy(F.col(host_col).alias("host"))
        .agg(
            F.count("*").alias("documents"),
            *[
                F.count_if(condition).alias(name)
                for name, condition in failures.items()
            ],
            F.count_if(reduce(operator.or_, failures.values())).alias("failed"),
        )
    )
    alpha, beta = fit_beta_prior(host_counts)
    rate = (F.col("failed") + alpha) / (F.col("documents") + alpha + beta)
    return host_counts.withColumns(
        {"rate": rate, "rejected": rate > thresholds.max_host_rate}
    )


def fit_beta_prior(host_counts: DataFrame) -> tuple[float, float]:
    """Fit a beta distribution to the hosts' true failure rates by the method of moments (Kleinman, 1973).

    The variance of the observed rates in excess of sampling variance gives the within-host (intraclass)
    correlation, which equals ``1 / (alpha + beta + 1)``.
    """
    n_docs = F.col("documents").cast("double")
    n_failed = F.col("failed").cast("double")
    n_hosts, total_docs, sum_sq_docs, total_failed, weighted_sq_rates = host_counts.agg(
        F.count("*"),
        F.sum(n_docs),
        F.sum(n_docs * n_docs),
        F.sum(n_failed),
        F.sum(n_failed * n_failed / n_docs),
    ).first()
    mean = total_failed / total_docs if n_hosts else 0.0
    strength = _STRONGEST_PRIOR
    if 1 < n_hosts < total_docs and 0 < mean < 1:
        overdispersion = (weighted_sq_rates - total_docs * mean**2) / (
            mean * (1 - mean)
        ) - (n_hosts - 1)
        if overdispersion > 0:
            correlation = overdispersion / (
                total_docs - sum_sq_docs / total_docs - (n_hosts - 1)
            )
            strength = min(max(1 / correlation - 1, _WEAKEST_PRIOR), _STRONGEST_PRIOR)
    return mean * strength, (1 - mean) * strength
