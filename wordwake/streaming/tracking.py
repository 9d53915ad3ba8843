"""Streaming count jobs that match posts against a keyword registry, which may change while they run.

The registry is checked for changes before every batch. A post counts toward the words tracked at
its arrival time, so the totals do not depend on batch boundaries.
"""

from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordwake.operators.counts import (
    StopList,
    hashtag_counts,
    place_counts,
    place_mentions,
    explode_post_terms,
    term_counts,
)
from wordwake.operators.matching import Matcher
from wordwake.operators.posts import parse_raw, reject_counts, usable_posts
from wordwake.operators.ranking import TOP, top_items
from wordwake.sources import schemas
from wordwake.sources.count_tables import CountTables, ExpiringCountTables, totals_table
from wordwake.sources.registry import KeywordRegistry
from wordwake.sources.tables import TransactionId, Table
from wordwake.sources.topics import FolderTopic, Topic
from wordwake.streaming.intake import consume_topic
from wordwake.streaming.runner import (
    StreamOptions,
    arrival_time_range,
    run_writes_concurrently,
    start,
    await_queries,
)
from wordwake.workspace import cached, checkpoint


def reject_table(spark: SparkSession, output: str) -> Table:
    """Return the table in which `track_raw` counts messages by day and reject reason."""
    schema = "arrival_day date, reason string, messages bigint"
    return totals_table(spark, f"{output}/rejects", schema, ["messages"])


def track_raw(
    spark: SparkSession,
    feed: Topic,
    options: StreamOptions,
    *,
    registry: KeywordRegistry,
    output: str,
    ranked: bool = False,
) -> StreamingQuery:
    """Maintain cumulative hashtag and place counts of raw JSON posts in the `CountTables` at `output`.

    Invalid messages never fail the job; they are counted in `reject_table`. With `ranked`, every batch also
    refreshes the tables' ranked views.
    """
    tables = CountTables(spark, output)
    rejects = reject_table(spark, output)
    matcher = _KeywordMatcher(registry)

    def update_counts(batch: DataFrame, txn_id: TransactionId) -> None:
        version = matcher.version_for(tables, txn_id)
        with (
            cached(
                parse_raw(batch).select("arrived_at", "reject_reason", "text", "place")
            ) as parsed,
            cached(matcher.matches(usable_posts(parsed), version)) as matches,
        ):
            run_writes_concurrently(
                spark,
                lambda: tables.connections.upsert(
                    hashtag_counts(matches), txn_id, registry_version=version
                ),
                lambda: tables.places.upsert(
                    place_counts(matches), txn_id, registry_version=version
                ),
                lambda: rejects.upsert(reject_counts(parsed), txn_id),
            )
            if ranked:
                tables.refresh_views(matches)

    return consume_topic(spark, feed, update_counts, options)


def track_clean(
    spark: SparkSession,
    posts: Topic,
    options: StreamOptions,
    *,
    registry: KeywordRegistry,
    stop: StopList,
    tables: ExpiringCountTables,
) -> StreamingQuery:
    """Maintain word and place counts of flattened posts, expiring each key after a period of inactivity."""
    matcher = _KeywordMatcher(registry)
    connections = tables.connections
    places = tables.places

    def update_counts(batch: DataFrame, txn_id: TransactionId) -> None:
        if (time_range := arrival_time_range(batch)) is None:
            return
        version = matcher.version_for(tables, txn_id)
        with cached(matcher.matches(batch, version)) as matches:
            run_writes_concurrently(
                spark,
                lambda: connections.upsert(
                    explode_post_terms(matches, stop),
                    time_range,
                    txn_id,
                    registry_version=version,
                ),
                lambda: places.upsert(
                    place_mentions(matches),
                    time_range,
                    txn_id,
                    registry_version=version,
                ),
            )

    return consume_topic(spark, posts, update_counts, options)


class Leaderboard:
    """The top `k` words that co-occur with each tracked keyword, maintained by two queries.

    The first matches the posts and publishes each batch's counts. The second sums those in the state store,
    updating only the batch's (word, term) pairs, and overwrites `leaders` after each batch. Totals only increase,
    so only the current top `k` and the updated pairs need ranking, regardless of the size of the history.
    """

    def __init__(
        self, registry: KeywordRegistry, stop: StopList, output: str, k: int = TOP
    ):
        self._spark = registry.spark
        self._tracked = _KeywordMatcher(registry)
        self._stop = stop
        self._k = k
        self._increments = FolderTopic(
            f"{output}/increments", schemas.CONNECTIONS, "parquet"
        )
        self.leaders = Table(
            registry.spark,
            f"{output}/leaders",
            "word string, rank int, term string, total bigint",
        )

    def start(self, posts: Topic, options: StreamOptions) -> list[StreamingQuery]:
        """Start consuming a topic of flattened posts."""
        count_query = consume_topic(
            self._spark, posts, self._count, options.stage("count")
        )
        if not options.interval:
            await_queries(count_query)
        totals = (
            self._increments.stream(self._spark)
            .groupBy("word", "term")
            .agg(F.sum("total").alias("total"))
        )
        rank_query = start(
            totals.writeStream.outputMode("update").foreachBatch(self._rank),
            options.stage("rank"),
        )
        return [count_query, rank_query]

    def _count(self, batch: DataFrame, txn_id: TransactionId) -> None:
        self._increments.publish(
            term_counts(self._tracked.matches(batch), self._stop, include_self=False),
            txn_id,
        )

    def _rank(self, updated_totals: DataFrame, _: int) -> None:
        candidates = updated_totals.unionByName(self.leaders.read().drop("rank"))
        latest = candidates.groupBy("word", "term").agg(F.max("total").alias("total"))
        self.leaders.replace(top_items(latest, "term", self._k))


class _KeywordMatcher:
    """Match posts against a registry, rebuilding the index only when the registry version changes."""

    def __init__(self, registry: KeywordRegistry):
        self._registry = registry
        self._matcher = lru_cache(maxsize=1)(
            lambda version: Matcher.of(checkpoint(registry.periods(version)))
        )

    def matches(self, posts: DataFrame, version: int | None = None) -> DataFrame:
        matcher = self._matcher(
            self._registry.version() if version is None else version
        )
        return matcher.tracked_matches(posts).select(
            "word", "arrived_at", "text", "place"
        )

    def version_for(
        self, tables: CountTables | ExpiringCountTables, txn_id: TransactionId
    ) -> int:
        """Return the latest registry version, or the one a partially committed batch used, to keep tables consistent."""
        for manifest in (tables.connections.manifest(), tables.places.manifest()):
            if manifest.holds(txn_id):
                return manifest.notes["registry_version"]
        return self._registry.version()
