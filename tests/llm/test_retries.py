"""Test that operators that write files or use random numbers are idempotent under task retries."""

from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from unittest.mock import patch

import pytest
from pyspark import TaskContext

from tests.helpers import rows
from wordwake.llm import queries
from wordwake.session import build_session

QUERIES = [
    queries.token_ids,
    queries.url_verdicts,
    queries.repeated_passages,
    queries.language_model_scores,
]


def run_calmly_and_with_losses(folder):
    """Return each query's baseline rows, rows with injected task failures, and retry count.

    Failures are injected at the end of each ``mapInArrow`` task's first attempt, after its work is done.
    """
    spark = build_session("local[4,2]", {"spark.sql.shuffle.partitions": "2"})
    spark.sparkContext.setLogLevel("OFF")
    retry_counter = spark.sparkContext.accumulator(0)
    df_class = type(spark.range(0))
    original_map_in_arrow = df_class.mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            if not TaskContext.get().attemptNumber():
                raise OSError("a loss that is made up for the test")
            retry_counter.add(1)

        return original_map_in_arrow(df, fail_first_attempt, schema)

    results = {}
    with spark:
        for query in QUERIES:
            baseline_rows, retries_before = (
                rows(query(spark, folder)),
                retry_counter.value,
            )
            with patch.object(df_class, "mapInArrow", flaky_map_in_arrow):
                results[query] = (
                    baseline_rows,
                    rows(query(spark, folder)),
                    retry_counter.value - retries_before,
                )
    return results


@pytest.fixture(scope="module")
def outcomes(data_dir):
    """Run the queries in a separate process, because the shared SparkSession never retries tasks."""
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        return pool.submit(
            run_calmly_and_with_losses, str(data_dir / "sf0.001")
        ).result()


def up_to_rounding(value):
    return pytest.approx(value, rel=1e-12) if isinstance(value, float) else value


@pytest.mark.parametrize("query", QUERIES)
def test_task_retries_do_not_change_results(outcomes, query):
    baseline_rows, retried_rows, retry_count = outcomes[query]
    assert baseline_rows and retry_count
    assert retried_rows == [tuple(map(up_to_rounding, row)) for row in baseline_rows]
