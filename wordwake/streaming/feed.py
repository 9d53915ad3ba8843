"""Streaming jobs that ingest, archive, clean and deduplicate the live feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordwake.functions.times import utc_day
from wordwake.operators.joins import Lookup
from wordwake.operators.posts import classify_feed, clean_messages, decode_feed
from wordwake.sources import schemas
from wordwake.sources.archive import Archive
from wordwake.sources.tables import TransactionId
from wordwake.sources.topics import Topic
from wordwake.streaming.intake import consume_topic, start_topic_stream
from wordwake.streaming.runner import Queries, StreamOptions, start, start_batches
from wordwake.workspace import cached

QUARANTINED_MESSAGES = f"{schemas.MESSAGES}, kind string"


def collect(
    spark: SparkSession,
    feed: Topic,
    options: StreamOptions,
    *,
    posts: Topic,
    set_aside: Topic,
) -> StreamingQuery:
    """Route the feed's posts unchanged to `posts`, and its notices and malformed messages to `set_aside`."""

    def route_batch(batch: DataFrame, txn_id: TransactionId) -> None:
        with cached(classify_feed(batch).drop("document")) as messages:
            posts.publish(messages.filter(F.col("kind") == "post").drop("kind"), txn_id)
            set_aside.publish(messages.filter(F.col("kind") != "post"), txn_id)

    return consume_topic(spark, feed, route_batch, options)


def archive(
    spark: SparkSession, source: Topic, options: StreamOptions, *, folder: str
) -> Queries:
    """Copy every message, valid or not, to Parquet files partitioned by UTC ``arrival_day``."""

    def start_query(messages: DataFrame) -> StreamingQuery:
        dated = messages.withColumn("arrival_day", utc_day("arrived_at"))
        return start(
            dated.writeStream.format("parquet")
            .partitionBy("arrival_day")
            .option("path", folder),
            options,
        )

    return start_topic_stream(spark, source, start_query, options)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read the messages committed by `archive`, excluding purged ones."""
    return Archive(spark, folder).read()


def start_clean_stream(
    spark: SparkSession, folder: str, options: StreamOptions, *, cleaned: Topic
) -> StreamingQuery:
    """Stream an archive's new files and publish their posts in flattened form, excluding purged posts."""
    messages = (
        Archive(spark, folder).stream(options.files_per_batch).drop("arrival_day")
    )
    return start(
        cleaned.writer(clean_messages(messages).withColumnRenamed("time", "time_ms")),
        options,
    )


def pass_on_once(
    spark: SparkSession,
    feed: Topic,
    options: StreamOptions,
    *,
    posts: Topic,
    corrections: Topic | None = None,
) -> Queries:
    """Deduplicate posts by ``id_str``, with no watermark, and publish them to `posts`. Posts without an id are all kept.

    The earliest delivery seen so far is published. If an earlier one arrives late, it goes to `corrections`
    so that no consumer counts the post twice, and `earliest_deliveries` uses it in place of the published one.

    Spark's built-in deduplication would keep an arbitrary delivery within a batch. Instead, the state store holds
    each post's earliest delivery without its payload, and each batch contains the messages unioned with the ids
    of the deliveries that have just become the earliest.
    """

    def publish_batch(batch: DataFrame, txn_id: TransactionId) -> None:
        with cached(batch):
            first_ids = Lookup(
                batch.select(F.col("first_id").alias("message_id"), "is_new").dropna()
            )
            deliveries = batch.filter(F.col("first_id").isNull()).drop(
                "first_id", "is_new"
            )
            earliest = first_ids.join(deliveries, "message_id").distinct()
            posts.publish(earliest.filter("is_new").drop("is_new"), txn_id)
            if corrections:
                corrections.publish(
                    earliest.filter(~F.col("is_new")).drop("is_new"), txn_id
                )

    def start_query(messages: DataFrame) -> StreamingQuery:
        combined = messages.unionByName(
            _aggregate_earliest_deliveries(messages), allowMissingColumns=True
        )
        return start_batches(combined, publish_batch, options, output_mode="update")

    return start_topic_stream(spark, feed, start_query, options)


def earliest_deliveries(posts: DataFrame, corrections: DataFrame) -> DataFrame:
    """Decode the output of `pass_on_once` and return each post's earliest delivery, regardless of batching."""
    published, updates = (
        decode_feed(df).withColumn("_id", F.col("document.id_str"))
        for df in (posts, corrections)
    )
    earliest = Lookup(
        updates.groupBy("_id").agg(
            F.min(F.struct("arrived_at", "message_id", "payload")).alias("first")
        )
    )
    unchanged = earliest.select("_id").join(published, "_id", "left_anti").drop("_id")
    return unchanged.unionByName(decode_feed(earliest.rows.select("first.*")))


def _aggregate_earliest_deliveries(messages: DataFrame) -> DataFrame:
    fallback_key = F.when(F.col("document.id_str").isNull(), F.col("message_id"))
    # In a streaming query, current_timestamp() is the batch timestamp, which stays the same across retries.
    return (
        classify_feed(messages)
        .filter(F.col("kind") == "post")
        .withColumn("batch", F.current_timestamp())
        .groupBy("document.id_str", fallback_key)
        .agg(
            F.min(F.struct("arrived_at", "message_id", "batch")).alias("first"),
            F.min("batch").alias("since"),
        )
        .filter(F.col("first.batch") == F.current_timestamp())
        .select(
            F.col("first.message_id").alias("first_id"),
            (F.col("since") == F.col("first.batch")).alias("is_new"),
        )
    )
