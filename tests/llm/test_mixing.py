import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.helpers import make_df, get_physical_plan, rows
from tests.llm.corpora import documents, make_edge_case_rows, with_conflicting_columns
from wordwake.llm.mixing import (
    mix_sources,
    resample,
    compute_sampling_rates,
    compute_temperature_weights,
)

WEIGHTS_SCHEMA = "source string, weight double"


@pytest.fixture(scope="module")
def docs(spark):
    source = (
        F.when(F.col("id") < 30_000, "web")
        .when(F.col("id") < 39_000, "books")
        .when(F.col("id") < 39_999, "code")
    )
    return spark.range(40_000).select(
        F.col("id").alias("doc_id"), F.lit("text").alias("text"), source.alias("source")
    )


def test_source_shares_match_weights_and_copy_counts_are_poisson(spark, docs):
    mixed_df = mix_sources(
        docs,
        make_df(spark, WEIGHTS_SCHEMA, [("web", 3), ("books", 1), (None, 2)]),
        total=90_000,
    )
    source_counts = dict(mixed_df.groupBy("source").count().collect())
    assert source_counts == pytest.approx(
        {"web": 45_000, "books": 15_000, None: 30_000}, rel=0.03
    )

    copy_stats = (
        mixed_df.groupBy("doc_id")
        .agg(F.count("*").alias("n"), F.count_distinct("copy"), F.max("copy") + 1)
        .collect()
    )
    assert all(
        n == n_distinct == index_span for _, n, n_distinct, index_span in copy_stats
    )
    copy_histogram = Counter(row.n for row in copy_stats if row.doc_id < 30_000)
    for n in range(1, 7):
        assert copy_histogram[n] / 30_000 == pytest.approx(
            math.exp(-1.5) * 1.5**n / math.factorial(n), abs=0.008
        )
    assert not any(
        keyword in get_physical_plan(mixed_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_order_is_shuffled_and_depends_only_on_seed(docs):
    weights = compute_temperature_weights(docs.where("source is not null"))
    doc_ids = [row.doc_id for row in resample(docs, weights, 4000).collect()]
    assert sum(
        prev_id < next_id for prev_id, next_id in zip(doc_ids, doc_ids[1:])
    ) / len(doc_ids) == pytest.approx(0.5, abs=0.03)
    assert [
        row.doc_id for row in resample(docs.repartition(5), weights, 4000).collect()
    ] == doc_ids
    assert [
        row.doc_id for row in resample(docs, weights, 4000, seed=1).collect()
    ] != doc_ids


def test_handles_duplicate_invalid_and_unmatched_weights(spark, docs):
    weights = [
        ("web", 1),
        ("web", 2),
        ("code", 1),
        ("books", None),
        ("books", math.nan),
        (None, -1),
        ("absent", 5),
    ]
    rates = rows(
        compute_sampling_rates(docs, make_df(spark, WEIGHTS_SCHEMA, weights)),
        "source",
        "share",
        "rate",
    )
    assert rates == [
        (None, 0, 0),
        ("books", 0, 0),
        ("code", 0.25, 10_000 / 999),
        ("web", 0.75, 1),
    ]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs = with_conflicting_columns(
        documents(spark, make_edge_case_rows()), "rate copy weight shuffle_key"
    )
    mixed_df = resample(docs, compute_temperature_weights(docs, 1), total=200)
    assert mixed_df.columns == docs.columns
    comparison_cols = ["doc_id", F.md5("text"), "source", "copy"]
    assert set(mixed_df.select(*comparison_cols).collect()) == set(
        docs.select(*comparison_cols).collect()
    )


def test_empty_tables(spark, docs):
    assert (
        mix_sources(
            documents(spark, []), make_df(spark, WEIGHTS_SCHEMA, [("web", 1)])
        ).count()
        == 0
    )
    assert mix_sources(docs, make_df(spark, WEIGHTS_SCHEMA, [])).count() == 0
