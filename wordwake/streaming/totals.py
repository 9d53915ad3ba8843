"""Running totals for a fixed set of keywords: cumulative, expiring, or with retractions for deleted posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordwake.operators.counts import StopList, place_mentions, explode_post_terms
from wordwake.operators.matching import Matcher, match_keywords
from wordwake.operators.posts import parse_raw, usable_posts
from wordwake.sources import schemas
from wordwake.sources.count_tables import ExpiringTable, totals_table
from wordwake.sources.tables import TransactionId, Table
from wordwake.sources.topics import Topic
from wordwake.streaming.intake import consume_topic, start_topic_stream
from wordwake.streaming.runner import (
    Queries,
    StreamOptions,
    arrival_time_range,
    start_batches,
    start_upserts,
)
from wordwake.workspace import cached

# A post's deliveries are salted across this many buckets of join state; its delete notice is replicated to each.
_DELIVERY_SALT_BUCKETS = 16


def running_counts_table(spark: SparkSession, path: str) -> Table:
    """Return the output table of `running_counts`. Totals only increase, so a key's largest total is its latest."""
    schema = f"{schemas.CONNECTIONS}, first_seen timestamp, last_seen timestamp"
    return Table(
        spark,
        path,
        schema,
        merge={"total": F.max, "first_seen": F.min, "last_seen": F.max},
    )


def running_counts(
    spark: SparkSession,
    posts: Topic,
    options: StreamOptions,
    *,
    keywords: DataFrame,
    stop: StopList,
    output: str,
) -> Queries:
    """Maintain non-expiring connection totals in the state store, and upsert those updated by each batch."""

    def start_query(stream: DataFrame) -> StreamingQuery:
        totals = (
            explode_post_terms(match_keywords(stream, keywords), stop)
            .groupBy("word", "term")
            .agg(
                F.count("*").alias("total"),
                F.min("arrived_at").alias("first_seen"),
                F.max("arrived_at").alias("last_seen"),
            )
        )
        return start_upserts(totals, running_counts_table(spark, output), options)

    return start_topic_stream(spark, posts, start_query, options)


def expiring_counts(
    spark: SparkSession,
    posts: Topic,
    options: StreamOptions,
    *,
    keywords: DataFrame,
    places: ExpiringTable,
) -> StreamingQuery:
    """Maintain place counts that expire after inactivity. Every post advances event time, even if it does not match."""
    matcher = Matcher.of(keywords)

    def update_counts(batch: DataFrame, txn_id: TransactionId) -> None:
        if time_range := arrival_time_range(batch):
            places.upsert(place_mentions(matcher.matches(batch)), time_range, txn_id)

    return consume_topic(spark, posts, update_counts, options)


class RetractingCounts:
    """Place counts over the raw feed that retract a post when its delete notice arrives.

    ``total`` counts active posts and ``deleted`` counts retracted ones. A stream-stream join matches mentions with
    notices in either arrival order, so a batch looks up only its own ids in the state store.
    """

    def __init__(self, keywords: DataFrame, output: str):
        self._spark = keywords.sparkSession
        self._matcher = Matcher.of(keywords)
        schema = f"{schemas.PLACES}, deleted bigint"
        self.places = totals_table(
            self._spark, f"{output}/places", schema, ["total", "deleted"]
        )

    def start(self, feed: Topic, options: StreamOptions) -> Queries:
        """Start consuming a topic that contains both posts and notices."""

        def start_query(messages: DataFrame) -> StreamingQuery:
            return start_batches(
                self._changes(parse_raw(messages)), self._apply, options
            )

        return start_topic_stream(self._spark, feed, start_query, options)

    def _changes(self, parsed: DataFrame) -> DataFrame:
        salt = F.pmod(F.hash("message_id"), F.lit(_DELIVERY_SALT_BUCKETS)).alias(
            "slice"
        )
        mentions = self._matcher.matches(usable_posts(parsed)).select(
            "id_str", salt, "word", "place"
        )
        notices = (
            parsed.select(F.col("deletes").alias("id_str")).dropna().dropDuplicates()
        )
        all_salts = F.explode(F.sequence(F.lit(0), F.lit(_DELIVERY_SALT_BUCKETS - 1)))
        retractions = mentions.join(
            notices.withColumn("slice", all_salts), ["id_str", "slice"]
        )
        return mentions.withColumns(
            {"total": F.lit(1), "deleted": F.lit(0)}
        ).unionByName(
            retractions.withColumns({"total": F.lit(-1), "deleted": F.lit(1)})
        )

    def _apply(self, deltas: DataFrame, txn_id: TransactionId) -> None:
        with cached(self.places.merged(deltas)) as net_deltas:
            # Force evaluation even if the table already has this batch: Spark commits its state only as rows are read.
            net_deltas.count()
            self.places.upsert(net_deltas, txn_id)
