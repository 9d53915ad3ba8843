"""Tests for the physical plans and hot-key handling that the jobs rely on at scale."""

import re
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.helpers import get_physical_plan, rows, settings, make_words_df
from wordwake.operators.joins import (
    BROADCAST_BYTES_SETTING,
    HOT_KEY_ROWS_SETTING,
    Lookup,
    RepeatedJoin,
)
from wordwake.operators.matching import match_keywords
from wordwake.operators.ranking import rank_all
from wordwake.plans.catalog import QUERIES
from wordwake.workspace import materialize, shared_folder

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
NO_BROADCAST_SETTINGS = {
    BROADCAST_BYTES_SETTING: "0",
    HOT_KEY_ROWS_SETTING: "200",
    **NO_COALESCE_SETTINGS,
}


@pytest.fixture(scope="module")
def plan_of(spark, data_dir):
    return lambda name: get_physical_plan(
        QUERIES[name].run(spark, str(data_dir / "sf0.001"))
    )


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame of 30,000 rows, half of them with key 0."""
    return spark.range(30_000).withColumn(
        "key", F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id"))
    )


def count_plan_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def test_term_counts_shuffles_once_and_reads_only_text_column(plan_of):
    plan = plan_of("term_counts")
    assert count_plan_nodes(plan, "Exchange") == 1
    assert count_plan_nodes(plan, "BroadcastHashJoin") == 2
    assert "partial_count" in plan
    assert "ReadSchema: struct<text:string>" in plan


def test_keyword_matching_avoids_shuffle_and_tokenizes_once(plan_of):
    plan = plan_of("match_tracked_keywords")
    assert count_plan_nodes(plan, "Exchange") == 0
    assert plan.count("array_distinct(CASE WHEN (octet_length(text") == 1


def test_filtering_posts_by_keywords_avoids_shuffle(plan_of):
    assert "Exchange" not in plan_of("matching_posts")


def test_term_sets_and_sketches_are_each_shuffled_once(plan_of):
    assert count_plan_nodes(plan_of("approx_connection_breadth"), "Exchange") == 2


def test_payload_is_parsed_once_with_fallback_only_on_failure(plan_of):
    primary_parse, fallback_parse = (
        line for line in plan_of("reject_counts").splitlines() if "from_json(" in line
    )
    assert primary_parse.count("from_json(") == 1
    assert "explode(array(CASE WHEN isnull(_typed" in fallback_parse


def test_top_connections_limits_before_shuffle_and_prunes_nested_fields(plan_of):
    plan = plan_of("top_connections")
    assert "row_number(), 10, Partial" in plan
    assert (
        "ReadSchema: struct<text:string,place:struct<name:string,country_code:string>>"
        in plan
    )


def test_keyword_lookup_uses_predicate_pushdown(plan_of):
    assert plan_of("keyword_lookup").count("EqualTo(word,rain)") == 2


@pytest.mark.parametrize(
    "name", ["filter_bounding_boxes", "locate_unplaced_posts", "connection_lift"]
)
def test_spatial_and_whole_table_joins_are_not_nested_loops(plan_of, name):
    assert not re.search("NestedLoop|Cartesian|Python", plan_of(name))


def test_lookup_size_is_measured_in_bytes_not_rows(spark):
    wide_df = spark.range(4).withColumn("items", F.array(F.repeat(F.lit("x"), 1000)))
    with settings(spark, {BROADCAST_BYTES_SETTING: "2000"}):
        assert Lookup(spark.range(100)).is_small
        assert not Lookup(wide_df).is_small


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup = spark.range(0, 30_000, 3).select(
        F.col("id").alias("key"), F.lit("x").alias("value")
    )
    with_null_key = skewed.union(spark.range(1).select(F.lit(-1), F.lit(None)))
    with settings(spark, NO_BROADCAST_SETTINGS):
        assert rows(Lookup(lookup).join(with_null_key, "key", how)) == rows(
            with_null_key.join(lookup, "key", how)
        )


def test_hot_key_is_spread_across_partitions(spark, skewed):
    with settings(spark, NO_BROADCAST_SETTINGS), RepeatedJoin(
        skewed, "key"
    ) as repeated_join:
        lookup = Lookup(spark.range(30_000).toDF("key"))
        for joined in (lookup.join(skewed, "key"), repeated_join.join(lookup)):
            partition_sizes = [
                size
                for (size,) in rows(
                    joined.groupBy(F.spark_partition_id()).count(), "count"
                )
            ]
            assert sum(partition_sizes) == 30_000
            assert max(partition_sizes) < 7_500


def test_repeated_join_shuffles_large_side_only_once(spark, skewed):
    with settings(spark, NO_BROADCAST_SETTINGS), RepeatedJoin(
        skewed, "key"
    ) as repeated_join:
        plan = get_physical_plan(
            repeated_join.join(Lookup(spark.range(30_000).toDF("key")))
        )
    plan_above_cache = plan[
        plan.index("SortMergeJoin") : plan.index("InMemoryTableScan")
    ]
    assert "Exchange" not in plan_above_cache


def test_keyword_matching_preserves_duplicate_posts_without_broadcast(spark):
    posts = spark.range(500).select(F.lit("acid rain").alias("text"))
    with settings(spark, NO_BROADCAST_SETTINGS):
        assert match_keywords(posts, make_words_df(spark, "acid-rain")).count() == 500


def test_skewed_group_is_ranked_exactly_across_range_partitions(spark, skewed):
    with settings(spark, NO_COALESCE_SETTINGS):
        ranks = dict(rows(rank_all(skewed, "key", [F.desc("id")]), "id", "rank"))
    assert ranks == {n: 1 if n % 2 else (30_000 - n) // 2 for n in range(30_000)}


def test_materialize_writes_to_shared_folder(spark):
    assert all(
        shared_folder(spark) in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)
