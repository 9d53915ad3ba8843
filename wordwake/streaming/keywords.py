"""Update the keyword registry from explicit requests and by automatic expansion from posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordwake.functions.times import DAY, MICROS_PER_SECOND, add_seconds, floor_time
from wordwake.operators.counts import (
    POST_COUNT_SENTINEL,
    StopList,
    pretokenize_posts,
    term_counts,
)
from wordwake.operators.keywords import automatic_requests
from wordwake.operators.matching import Matcher, match_tracked
from wordwake.operators.ranking import TOP, leaderboard_order, top_k
from wordwake.sources import schemas
from wordwake.sources.count_tables import totals_table
from wordwake.sources.registry import KeywordRegistry
from wordwake.sources.tables import TransactionId, Table
from wordwake.sources.topics import Topic
from wordwake.streaming.intake import consume_topic
from wordwake.streaming.runner import StreamOptions
from wordwake.workspace import materialize


def register_requests(
    spark: SparkSession,
    requests: Topic,
    options: StreamOptions,
    *,
    registry: KeywordRegistry,
) -> StreamingQuery:
    """Add the words of every request on the keyword topic to the registry."""
    return consume_topic(spark, requests, registry.register, options)


class AutoExpansion:
    """Count connections for seed words, and at each UTC midnight start tracking their top connections as well.

    An added word is registered as an automatic request and is not backfilled: only posts from that midnight
    onward count for it. Day boundaries are based on the posts' arrival times. A late post may change the words
    selected at an earlier midnight. Words are then added or withdrawn accordingly and their counts recomputed
    from the stored texts, so the result is independent of delivery order.
    """

    def __init__(
        self,
        seeds: DataFrame,
        stop: StopList,
        registry: KeywordRegistry,
        output: str,
        k: int = TOP,
    ):
        spark = seeds.sparkSession
        self._seeds = seeds
        self._stop = stop
        self._registry = registry
        self._k = k
        self._seed_matcher = Matcher.of(seeds)
        self._posts = Table(
            spark, f"{output}/posts", "arrived_at timestamp, text string"
        )
        self._seed_counts = totals_table(
            spark, f"{output}/seed_counts", f"day_end bigint, {schemas.CONNECTIONS}"
        )
        # This table also stores each word's post count, under the term POST_COUNT_SENTINEL.
        self._added_counts = Table(
            spark,
            f"{output}/added_counts",
            schemas.CONNECTIONS,
            merge={"total": F.sum},
            cancels="total",
        )

    def start(self, posts: Topic, options: StreamOptions) -> StreamingQuery:
        """Start consuming a topic of flattened posts."""
        return consume_topic(self._seeds.sparkSession, posts, self._count, options)

    def added_words(self) -> DataFrame:
        """Return each added word with ``added_at`` and its counts of ``posts`` and distinct ``connections`` since then."""
        words = (
            self._added_periods()
            .groupBy("word")
            .agg(F.min("valid_from").alias("added_at"))
        )
        is_post_count = F.col("term") == POST_COUNT_SENTINEL
        summary = (
            self._added_counts.read()
            .groupBy("word")
            .agg(
                F.sum(F.when(is_post_count, F.col("total"))).alias("posts"),
                F.count_if(~is_post_count).alias("connections"),
            )
        )
        return words.join(summary, "word", "left").fillna(0)

    def connections(self) -> DataFrame:
        """Return ``word, term, total`` for the seeds and the added words."""
        seed_totals = (
            self._seed_counts.read()
            .groupBy("word", "term")
            .agg(F.sum("total").alias("total"))
        )
        return seed_totals.union(
            self._added_counts.read().filter(F.col("term") != POST_COUNT_SENTINEL)
        )

    def _count(self, batch: DataFrame, txn_id: TransactionId) -> None:
        # The added words' counts are written last, so a retry still reads the manifest metadata from before this batch.
        manifest = self._added_counts.manifest()
        if manifest.holds(txn_id):
            return
        day_end = F.unix_seconds(add_seconds(floor_time("arrived_at", DAY), DAY)).alias(
            "day_end"
        )
        posts = batch.select("arrived_at", "text", day_end)
        if not (batch_days := posts.agg(F.collect_set("day_end")).first()[0]):
            return
        self._posts.upsert(posts, txn_id)
        self._seed_counts.upsert(
            term_counts(self._seed_matcher.matches(posts), self._stop, by=["day_end"]),
            txn_id,
        )

        known_days = manifest.notes.get("day_ends", [])
        day_ends = sorted({*known_days, *batch_days})
        # A day without posts cannot change the rankings, so its midnight cutoff is skipped.
        if pending_cutoffs := [
            cutoff
            for cutoff in day_ends[:-1]
            if cutoff >= min(batch_days + known_days[-1:])
        ]:
            self._choose_words(pending_cutoffs, txn_id)

        previous = manifest.notes.get("registry_version", 0)
        current = self._registry.version()
        counts = self._counts(posts, self._added_periods(previous))
        if current != previous:
            counts = counts.union(self._recount(current, previous, sign=1)).union(
                self._recount(previous, current, sign=-1)
            )
        self._added_counts.upsert(
            self._added_counts.merged(counts),
            txn_id,
            registry_version=current,
            day_ends=day_ends,
        )

    def _choose_words(self, cutoffs: list[int], txn_id: TransactionId) -> None:
        """Reconcile the automatic requests at each midnight cutoff with the seeds' top terms as of that time."""
        cumulative_totals = (
            self._seed_counts.read()
            .withColumn("midnight", F.explode(F.lit(cutoffs)))
            .filter(F.col("day_end") <= F.col("midnight"))
            .groupBy("word", "midnight", "term")
            .agg(F.sum("total").alias("total"))
        )
        top_terms = top_k(
            cumulative_totals, ["word", "midnight"], leaderboard_order("term"), self._k
        )
        candidates = top_terms.select(
            F.col("term").alias("word"),
            F.timestamp_seconds("midnight").alias("sent_at"),
        )
        selected = materialize(
            candidates.distinct().join(self._seeds, "word", "left_anti")
        )

        is_at_cutoff = F.unix_micros("sent_at").isin(
            [cutoff * MICROS_PER_SECOND for cutoff in cutoffs]
        )
        is_withdrawn = F.col("ended.reset_at").eqNullSafe(F.col("sent_at"))
        existing = self._registry.entries().filter(
            is_at_cutoff & ~F.col("typed") & ~is_withdrawn
        )
        if not (
            stale := existing.join(selected, selected.columns, "left_anti")
        ).isEmpty():
            self._registry.withdraw(stale)
        if not (
            missing := selected.join(existing, selected.columns, "left_anti")
        ).isEmpty():
            # Re-registering a withdrawn word requires a new request id.
            new_id = F.xxhash64("request_id", F.lit(txn_id.number))
            self._registry.register(
                automatic_requests(missing, F.col("sent_at")).withColumn(
                    "request_id", new_id
                )
            )

    def _recount(self, version: int, other_version: int, sign: int) -> DataFrame:
        """Return signed term counts over the stored posts for periods in `version` but not in `other_version`."""
        periods = materialize(
            self._added_periods(version).subtract(self._added_periods(other_version))
        )
        start_micros = periods.agg(F.unix_micros(F.min("valid_from"))).first()[0]
        posts = self._posts.read().filter(
            F.col("arrived_at") >= F.timestamp_micros(F.lit(start_micros))
        )
        return self._counts(posts, periods).withColumn("total", sign * F.col("total"))

    def _counts(self, posts: DataFrame, periods: DataFrame) -> DataFrame:
        return term_counts(
            match_tracked(pretokenize_posts(posts), periods),
            self._stop,
            mark_posts=True,
        )

    def _added_periods(self, version: int | None = None) -> DataFrame:
        periods = self._registry.periods(version)
        return periods.filter(
            (F.col("degree") > 0) & ~F.col("valid_to").eqNullSafe(F.col("valid_from"))
        )
