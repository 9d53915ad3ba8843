"""Tests for streaming behaviour across micro-batches: restarts, retries, late data and keyword updates."""

from contextlib import contextmanager
from dataclasses import replace
from functools import cached_property, partial
from pathlib import Path
from time import sleep, time_ns
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.helpers import (
    at,
    make_delete_notice,
    flat_posts,
    make_df,
    make_messages_df,
    make_payload,
    rows,
    stop_list,
    make_words_df,
)
from wordwake.sources import schemas
from wordwake.sources.count_tables import (
    CountTables,
    ExpiringCountTables,
    ExpiringTable,
)
from wordwake.sources.files import Folder
from wordwake.sources.registry import KeywordRegistry
from wordwake.sources.tables import Table
from wordwake.sources.topics import FolderTopic
from wordwake.streaming import feed, intake, totals, tracking
from wordwake.streaming.chain import ReportChain
from wordwake.streaming.intake import consume_topic
from wordwake.streaming.keywords import AutoExpansion
from wordwake.streaming.replay import replay, replay_paced
from wordwake.streaming.runner import StreamOptions, start_batches, await_queries

HOUR, DAY = 3600, 86_400


@pytest.fixture
def raw(tmp_path):
    return FolderTopic(f"{tmp_path}/raw")


@pytest.fixture
def flat(tmp_path):
    return FolderTopic(f"{tmp_path}/flat", schemas.FLAT_POSTS)


@pytest.fixture
def options(tmp_path):
    return StreamOptions(f"{tmp_path}/checkpoint")


@pytest.fixture
def output(tmp_path):
    return f"{tmp_path}/output"


@pytest.fixture
def rain(spark):
    return make_words_df(spark, "rain")


@pytest.fixture
def registry(spark, tmp_path):
    return KeywordRegistry(spark, f"{tmp_path}/registry")


def request_words(registry: KeywordRegistry, words: str, time: float = 0) -> None:
    registry.register(
        make_df(
            registry.spark,
            schemas.KEYWORD_REQUESTS,
            [(registry.version(), at(time), True, words)],
        )
    )


@contextmanager
def crash_before_commit_of(table: str):
    """Inject a failure between a table's data write and its commit, and assert that the query fails."""
    write_text = Folder.write_text

    def failing_write_text(folder, name, text):
        if f"/{table}/" in folder.path:
            raise OSError("the machine went down")
        write_text(folder, name, text)

    with patch.object(Folder, "write_text", failing_write_text), pytest.raises(
        StreamingQueryException, match="went down"
    ):
        yield


def test_running_job_picks_up_new_keyword(spark, raw, options, registry, output):
    request_words(registry, "rain")
    interval_options = StreamOptions(options.checkpoint, interval="100 milliseconds")
    query = tracking.track_raw(
        spark, raw, interval_options, registry=registry, output=output
    )
    try:
        raw.publish(make_messages_df(spark, [make_payload("rain and wind #before")]))
        query.processAllAvailable()
        request_words(registry, "wind", time=5)
        raw.publish(
            make_messages_df(spark, [make_payload("rain and wind #after")], time=10)
        )
        query.processAllAvailable()
    finally:
        query.stop()
    connections = rows(CountTables(spark, output).connections.read())
    assert connections == [
        ("rain", "after", 1),
        ("rain", "before", 1),
        ("wind", "after", 1),
    ]


def test_retried_batch_is_counted_once_with_original_keywords(
    spark, raw, options, registry, output
):
    start_job = partial(
        tracking.track_raw, spark, raw, options, registry=registry, output=output
    )
    request_words(registry, "rain")
    raw.publish(
        make_messages_df(spark, [make_payload("rain and wind #storm"), "not json"])
    )
    with crash_before_commit_of("places"):
        await_queries(start_job())
    request_words(registry, "wind")
    await_queries(start_job())
    counts = rows(CountTables(spark, output).read())
    assert counts == [
        ("connection", "rain", "storm", 1),
        ("place", "rain", "oslo, no", 1),
    ]
    assert rows(tracking.reject_table(spark, output).read(), "reason", "messages") == [
        ("not_json", 1),
        ("usable", 1),
    ]


def test_late_post_merges_two_sessions(spark, flat, options, registry, output):
    request_words(registry, "rain")
    tables = ExpiringCountTables(spark, output)

    def ingest_and_get_totals(*times):
        flat.publish(flat_posts(spark, [(time, "rain", "Oslo") for time in times]))
        await_queries(
            tracking.track_clean(
                spark,
                flat,
                options,
                registry=registry,
                stop=stop_list(spark),
                tables=tables,
            )
        )
        return rows(tables.read(), "kind", "total")

    assert ingest_and_get_totals(0, 2000) == [("connection", 1), ("place", 1)]
    assert ingest_and_get_totals(1000) == [("connection", 3), ("place", 3)]


def test_key_expires_with_one_removal_record_when_any_post_advances_event_time(
    spark, flat, options, rain, output
):
    places = ExpiringTable(spark, output, "place", prompt=True)
    start_job = partial(
        totals.expiring_counts, spark, flat, options, keywords=rain, places=places
    )
    flat.publish(flat_posts(spark, [(0, "rain", "Oslo"), (1199, "rain", "Oslo")]))
    await_queries(start_job())
    assert (rows(places.read()), rows(places.removals.read())) == (
        [("rain", "oslo", 2, at(1199))],
        [],
    )
    assert (places.read(now=at(2398)).count(), places.read(now=at(2399)).count()) == (
        1,
        0,
    )

    flat.publish(flat_posts(spark, [(2399, "sun", None)]))
    with crash_before_commit_of("live"):
        await_queries(start_job())
    assert rows(places.history(), "total", "expired") == [(2, False)]
    await_queries(start_job())
    assert (rows(places.read()), rows(places.removals.read())) == (
        [],
        [("rain", "oslo", at(0), at(1199), 2)],
    )


def test_late_post_retracts_removal_record_and_key_expires_between_sweeps(
    spark, flat, options, rain, output
):
    places = ExpiringTable(spark, output, "place", prompt=True)
    start_job = partial(
        totals.expiring_counts, spark, flat, options, keywords=rain, places=places
    )

    def ingest_and_get_live_and_removed(*posts, crash=False):
        flat.publish(flat_posts(spark, [(time, text, "Oslo") for time, text in posts]))
        if crash:
            with crash_before_commit_of("live"):
                await_queries(start_job())
        await_queries(start_job())
        return rows(places.read(), "total"), rows(places.removals.read(), "total")

    assert ingest_and_get_live_and_removed(
        (0, "rain"), (1201, "rain"), (2400, "sun")
    ) == ([(1,)], [(1,)])
    parts_after_sweep = set(places.manifest().parts)
    assert ingest_and_get_live_and_removed((1199, "rain"), crash=True) == ([(3,)], [])
    assert ingest_and_get_live_and_removed((2401, "sun")) == ([], [(3,)])
    assert parts_after_sweep < set(places.manifest().parts)


def test_running_totals_recover_from_crash_and_include_late_posts(
    spark, flat, options, rain, output
):
    start_job = partial(
        totals.running_counts,
        spark,
        flat,
        options,
        keywords=rain,
        stop=stop_list(spark),
        output=output,
    )
    flat.publish(flat_posts(spark, [(DAY, "rain", None)]))
    with crash_before_commit_of("output"):
        await_queries(start_job())
    await_queries(start_job())
    flat.publish(flat_posts(spark, [(0, "rain", None)]))
    await_queries(start_job())
    assert rows(totals.running_counts_table(spark, output).read()) == [
        ("rain", "rain", 2, at(0), at(DAY))
    ]


def test_delete_notices_retract_posts_once_regardless_of_arrival_order(
    spark, raw, options, rain, output
):
    counts = totals.RetractingCounts(rain, output)
    raw.publish(
        make_messages_df(
            spark,
            [
                make_payload("rain", id_str="1"),
                make_payload("rain"),
                make_delete_notice("2"),
            ],
        )
    )
    await_queries(counts.start(raw, options))
    assert rows(counts.places.read(), "total", "deleted") == [(2, 0)]

    raw.publish(
        make_messages_df(
            spark,
            [
                make_delete_notice("1"),
                make_delete_notice("2"),
                make_payload("rain", id_str="2"),
            ],
        )
    )
    with crash_before_commit_of("places"):
        await_queries(counts.start(raw, options))
    await_queries(counts.start(raw, options))
    raw.publish(
        make_messages_df(
            spark, [make_delete_notice("1"), make_payload("rain", id_str="1")]
        )
    )
    await_queries(counts.start(raw, options))
    assert rows(counts.places.read(), "total", "deleted") == [(1, 3)]


@pytest.mark.parametrize(
    "published",
    [False, True],
    ids=["crash before publishing", "crash after publishing"],
)
def test_posts_are_deduplicated_across_crashes_and_days(
    spark, raw, options, output, published
):
    class CrashingTopic(FolderTopic):
        def publish(self, *args):
            if published:
                super().publish(*args)
            raise OSError("the machine went down")

    deduplicated_topic = FolderTopic(output)
    start_job = partial(
        feed.pass_on_once, spark, raw, options, posts=deduplicated_topic
    )
    raw.publish(
        make_messages_df(
            spark,
            [
                make_payload("a", id_str="1"),
                make_payload("a again", id_str="1"),
                make_payload("no id"),
            ],
        )
    )
    with pytest.raises(StreamingQueryException, match="went down"):
        await_queries(start_job(posts=CrashingTopic(output)))
    await_queries(start_job())
    raw.publish(
        make_messages_df(
            spark,
            [make_payload("a later", id_str="1"), make_payload("no id")],
            first_id=4,
            time=30 * DAY,
        )
    )
    await_queries(start_job())
    assert rows(deduplicated_topic.read(spark), "message_id") == [(1,), (3,), (5,)]


def test_archive_is_incremental_and_partitioned_by_arrival_day(
    spark, raw, options, output
):
    for first_id, time in ((1, DAY), (2, DAY - 1)):
        raw.publish(make_messages_df(spark, ["same"], first_id, time))
        await_queries(feed.archive(spark, raw, options, folder=output))
    await_queries(feed.archive(spark, raw, options, folder=output))
    days = rows(feed.read_archive(spark, output), "message_id", "arrival_day")
    assert days == [(1, at(DAY).date()), (2, at(0).date())]


def test_term_entering_leaderboard_includes_earlier_counts(
    spark, flat, options, registry, output
):
    request_words(registry, "Rain")
    leaderboard = tracking.Leaderboard(registry, stop_list(spark), output, k=1)

    def ingest_and_get_top_terms(*texts):
        flat.publish(flat_posts(spark, [(1, text, None) for text in texts]))
        await_queries(leaderboard.start(flat, options))
        return rows(leaderboard.leaders.read(), "term", "total")

    assert ingest_and_get_top_terms("rain wind", "rain wind hail") == [("wind", 2)]
    assert ingest_and_get_top_terms("rain hail", "rain hail") == [("hail", 3)]


def test_batch_updates_only_its_own_keys_regardless_of_state_size(
    spark, raw, flat, options, registry, rain, output
):
    request_words(registry, "rain")
    leaderboard = tracking.Leaderboard(registry, stop_list(spark), output)
    counts = totals.RetractingCounts(rain, output)
    for batch_size in (500, 1):
        flat.publish(
            flat_posts(spark, [(1, f"rain w{n}", None) for n in range(batch_size)])
        )
        raw.publish(
            make_messages_df(
                spark, [make_payload("rain", id_str=str(n)) for n in range(batch_size)]
            )
        )
        queries = [
            *leaderboard.start(flat, options.stage("board")),
            counts.start(raw, options.stage("deletes")),
        ]
        await_queries(queries)
    for progress in (query.lastProgress for query in queries[1:]):
        assert progress.numInputRows <= 3
        assert sum(state.numRowsUpdated for state in progress.stateOperators) == 1
        assert sum(state.numRowsTotal for state in progress.stateOperators) >= 500


def test_auto_expansion_adds_keywords_at_first_midnight_even_after_empty_day(
    spark, flat, options, rain, registry, output
):
    expansion = AutoExpansion(rain, stop_list(spark), registry, output)
    flat.publish(flat_posts(spark, [(5, "rain wind", None)]))
    await_queries(expansion.start(flat, options))
    assert rows(registry.tracked_words()) == []

    flat.publish(
        flat_posts(spark, [(2 * DAY, "wind farm", None), (2 * DAY, "rain hail", None)])
    )
    with crash_before_commit_of("added_counts"):
        await_queries(expansion.start(flat, options))
    await_queries(expansion.start(flat, options))
    assert rows(expansion.added_words()) == [("wind", at(DAY), 1, 2)]
    assert rows(expansion.connections().filter("word = 'wind'"), "term") == [
        ("farm",),
        ("wind",),
    ]


def test_replay_delivers_each_message_once_in_order_and_deletes_temp_topic(spark):
    posts_df = flat_posts(
        spark, [(time, "rain", None) for time in (299.9, 0, 99.9, 200, 0, 10**8)]
    )
    batches, topic_paths = [], set()

    def start_job(topic, options):
        topic_paths.add(topic.path)
        return start_batches(
            topic.stream(spark),
            lambda batch_df, _: batches.append(rows(batch_df, "message_id")),
            options,
        )

    replay(posts_df, start_job, runs=3)
    assert batches == [[(2,), (5,)], [(3,), (4,)], [(1,), (6,)]]
    assert not any(Path(path).exists() for path in topic_paths)


def test_slow_start_does_not_run_two_batches_in_one_trigger_interval(
    spark, monkeypatch
):
    class SlowStart(intake._Intake):
        @cached_property
        def _interval_millis(self):
            sleep(4 - time_ns() / 10**9 % 4)
            return 4000

    def start_job(topic, options):
        return consume_topic(
            spark, topic, lambda *_: intervals.append(time_ns() // (4 * 10**9)), options
        )

    intervals = []
    monkeypatch.setattr(intake, "_Intake", SlowStart)
    replay_paced(make_messages_df(spark, ["same"] * 8), start_job, rate=1, seconds=4)
    assert len(intervals) == len(set(intervals)) == 2


def test_intake_cap_splits_large_file_and_persists_across_retry(spark, raw, options):
    backlog_df = (
        spark.range(20_500)
        .select("id", F.timestamp_seconds(-F.col("id")))
        .toDF("message_id", "arrived_at")
    )
    raw.publish(backlog_df.coalesce(1))
    batch_stats = {}

    def record_batch(batch_df, transaction_id, crash_at=None):
        if len(batch_stats) == crash_at:
            raise OSError("the machine went down")
        batch_stats[transaction_id] = tuple(
            batch_df.agg(F.count("*"), F.max("message_id")).first()
        )

    with pytest.raises(StreamingQueryException, match="went down"):
        await_queries(
            consume_topic(
                spark,
                raw,
                partial(record_batch, crash_at=2),
                replace(options, intake_cap=1000),
            )
        )
    await_queries(consume_topic(spark, raw, record_batch, options))
    assert list(batch_stats.values()) == [
        (min(remaining, 1000), remaining - 1) for remaining in range(20_500, 0, -1000)
    ]


def test_intake_cap_applies_to_file_sink_job_and_can_be_removed(
    spark, raw, options, output
):
    def ingest_and_get_batch_sizes(cap, first_id):
        raw.publish(make_messages_df(spark, ["same"] * 3, first_id).coalesce(1))
        queries = feed.archive(
            spark, raw, replace(options, intake_cap=cap), folder=output
        )
        await_queries(queries)
        return [progress.numInputRows for progress in queries[-1].recentProgress]

    assert (
        ingest_and_get_batch_sizes(2, first_id=1),
        ingest_and_get_batch_sizes(None, first_id=4),
    ) == ([2, 1], [3])
    assert rows(feed.read_archive(spark, output), "message_id") == [
        (n,) for n in range(1, 7)
    ]


def test_intake_cap_is_rejected_for_job_started_without_one(
    spark, raw, options, output
):
    raw.publish(make_messages_df(spark, ["once"]))
    await_queries(feed.archive(spark, raw, options, folder=output))
    with pytest.raises(ValueError, match="began without an intake cap"):
        feed.archive(spark, raw, replace(options, intake_cap=2), folder=output)


def test_report_chain_resumes_from_failed_stage(spark, raw, options, rain, output):
    chain = ReportChain(rain, stop_list(spark, "the"), output)
    raw.publish(
        make_messages_df(
            spark, [make_payload("the Rain"), make_delete_notice("1"), "not json"]
        )
    )
    with crash_before_commit_of("places"):
        chain.run(raw, options)
    chain.run(raw, options)
    assert rows(chain.report.read()) == [
        ("connection", "rain", 1, "rain", 1),
        ("place", "rain", 1, "oslo, no", 1),
    ]
    assert rows(chain.set_aside.read(spark), "message_id", "kind") == [
        (2, "notice"),
        (3, "broken"),
    ]
