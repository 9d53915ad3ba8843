"""Check every catalog query against its reference SQL on sample data, edge cases and empty tables.

Query planning dominates the runtime on such small inputs, so the queries run concurrently.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.helpers import assert_matches_sql, settings, write_dataset
from wordwake.operators.joins import BROADCAST_BYTES_SETTING, HOT_KEY_ROWS_SETTING
from wordwake.plans.catalog import QUERIES

# Disable broadcasts, treat most keys as hot, and use a session time zone far from UTC.
STRESS_SETTINGS = {
    BROADCAST_BYTES_SETTING: "0",
    HOT_KEY_ROWS_SETTING: "5",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}


@pytest.fixture(scope="class")
def check_all(request, spark):
    """Return a function that runs this class's selected queries and maps each name to a row count future."""
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]

    def check_query(name, folder):
        query = QUERIES[name]
        result = query.run(spark, str(folder))
        return (
            assert_matches_sql(result, query.sql, folder)
            if query.sql
            else result.toArrow().num_rows
        )

    def run_queries(folder):
        with ThreadPoolExecutor(max_workers=6) as pool:
            return {
                name: pool.submit(check_query, name, folder)
                for name in reversed(query_names)
            }

    return run_queries


class TestOnSampleData:
    @pytest.fixture(scope="class")
    @staticmethod
    def outcomes(check_all, data_dir):
        return check_all(data_dir / "sf0.001")

    @pytest.mark.parametrize(
        "name", [name for name, query in QUERIES.items() if query.sql]
    )
    def test_matches_reference_sql(self, outcomes, name):
        assert outcomes[name].result() > 0


class TestOnEdgeCasesWithoutBroadcasts:
    @pytest.fixture(scope="class")
    @staticmethod
    def outcomes(check_all, spark, awkward_dir):
        with settings(spark, STRESS_SETTINGS):
            return check_all(awkward_dir)

    @pytest.mark.parametrize("name", QUERIES)
    def test_runs_and_matches_reference_sql(self, outcomes, name):
        assert outcomes[name].result() > 0


class TestOnEmptyTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def outcomes(check_all, tmp_path_factory):
        return check_all(write_dataset(tmp_path_factory.mktemp("empty")))

    @pytest.mark.parametrize("name", QUERIES)
    def test_returns_no_rows(self, outcomes, name):
        assert outcomes[name].result() == 0
