"""Ingestion queries that collect, archive, parse and publish posts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordwake.jobs import archives
from wordwake.operators import posts
from wordwake.plans import shared_sql as sql
from wordwake.sources import schemas
from wordwake.sources.archive import Archive
from wordwake.sources.dataset import Dataset
from wordwake.sources.topics import FolderTopic, Topic
from wordwake.streaming import feed
from wordwake.streaming.replay import replay
from wordwake.streaming.runner import StreamOptions, await_queries
from wordwake.workspace import new_folder

# Default filter words for `extract_topic_subset`.
SUBSET_WORDS = ("rain", "Goal", "#vote")


def collect_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the feed through the collector and return the posts published to the post topic."""
    output_dir = new_folder(spark, "collect")
    posts_topic = FolderTopic(f"{output_dir}/posts")
    quarantine = FolderTopic(f"{output_dir}/set_aside", feed.QUARANTINED_MESSAGES)
    replay(
        Dataset(spark, folder)["feed_messages"],
        partial(feed.collect, spark, posts=posts_topic, set_aside=quarantine),
    )
    fields = map(posts.document_field, ["id_str", "created_at", "text"])
    return posts.decode_feed(posts_topic.read(spark)).select("message_id", *fields)


COLLECT_FEED_SQL = f"""{sql.WITH_DEFINITIONS}
SELECT message_id, id_str, doc ->> '$.created_at' AS created_at, doc ->> '$.text' AS text FROM feed WHERE is_post
"""


def archive_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the feed over several incremental runs and return all archived messages."""
    archive_dir = new_folder(spark, "archive")
    replay(
        Dataset(spark, folder)["feed_messages"],
        partial(feed.archive, spark, folder=archive_dir),
    )
    return feed.read_archive(spark, archive_dir).select(
        "message_id", "arrival_day", "arrived_at", "payload"
    )


ARCHIVE_FEED_SQL = f"""
SELECT message_id, {sql.utc("arrived_at")}::DATE AS arrival_day, {sql.utc("arrived_at")} AS arrived_at, payload
FROM feed_messages
"""


def purge_deleted_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the feed incrementally, purging deleted posts after each run, and return the remaining messages."""
    archive_dir = new_folder(spark, "purge")
    archive = Archive(spark, archive_dir)

    def archive_and_purge(topic: Topic, options: StreamOptions) -> None:
        await_queries(feed.archive(spark, topic, options, folder=archive_dir))
        archive.purge()

    replay(Dataset(spark, folder)["feed_messages"], archive_and_purge)
    return archive.read().select("message_id", "arrival_day", "arrived_at", "payload")


PURGE_DELETED_POSTS_SQL = f"""{sql.WITH_DEFINITIONS},
named AS (
    SELECT message_id, arrived_at, {sql.json_string_at("$.id_str")} AS post,
           {sql.json_string_at("$.delete.status.id_str")} AS deletes
    FROM feed)
SELECT message_id, named.arrived_at::DATE AS arrival_day, named.arrived_at, payload
FROM named JOIN feed_messages USING (message_id)
WHERE named.deletes IS NOT NULL OR NOT EXISTS (FROM named AS notices WHERE notices.deletes = named.post)
"""


def stream_unique_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the feed stream and return each post's earliest delivery from the output topics."""
    output = new_folder(spark, "unique")
    unique, corrections = (
        FolderTopic(f"{output}/{name}", file_format="parquet")
        for name in ("posts", "corrections")
    )
    job = partial(feed.pass_on_once, spark, posts=unique, corrections=corrections)
    replay(Dataset(spark, folder)["feed_messages"], job)
    fields = map(posts.document_field, ["id_str", "text"])
    earliest_df = feed.earliest_deliveries(unique.read(spark), corrections.read(spark))
    return earliest_df.select("message_id", "arrived_at", *fields)


STREAM_UNIQUE_POSTS_SQL = f"""{sql.WITH_DEFINITIONS}
SELECT message_id, arrived_at, id_str, doc ->> '$.text' AS text FROM feed WHERE is_post
QUALIFY id_str IS NULL OR row_number() OVER (PARTITION BY id_str ORDER BY arrived_at, message_id) = 1
"""


def parse_raw_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each feed message into its text, place and posting time, or a reject reason."""
    parsed_df = posts.parse_raw(Dataset(spark, folder)["feed_messages"])
    return parsed_df.select("message_id", "reject_reason", "text", "place", "posted_at")


_REJECT_REASON = """
CASE WHEN doc IS NULL THEN 'not_json' WHEN text IS NULL THEN 'no_text' WHEN label IS NULL THEN 'no_place' END"""

PARSE_RAW_POSTS_SQL = f"""{sql.WITH_DEFINITIONS}
SELECT message_id, reject_reason, lower(text) AS text, place, {sql.posting_time("time_ms")} AS posted_at
FROM (SELECT message_id, {_REJECT_REASON} AS reject_reason FROM feed) LEFT JOIN usable USING (message_id)
"""


def reject_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count valid and rejected feed messages by day and reject reason."""
    return posts.with_daily_share(
        posts.reject_counts(posts.parse_raw(Dataset(spark, folder)["feed_messages"]))
    )


REJECT_COUNTS_SQL = f"""{sql.WITH_DEFINITIONS}
SELECT *, messages / sum(messages) OVER (PARTITION BY arrival_day) AS share
FROM (
    SELECT arrived_at::DATE AS arrival_day, coalesce({_REJECT_REASON}, 'usable') AS reason, count(*) AS messages
    FROM feed GROUP BY ALL)
"""


def clean_archived_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Convert archived posts to the flat ASCII format that the clean job expects, dropping invalid posts."""
    cleaned_df = posts.clean_archived(Dataset(spark, folder)["archived_posts"])
    return cleaned_df.withColumn(
        "hashtags", F.array_join("hashtags", " ")
    ).withColumnRenamed("time", "time_ms")


CLEAN_ARCHIVED_POSTS_SQL = f"""{sql.WITH_DEFINITIONS}
SELECT text, coalesce(array_to_string({sql.hashtags("text")}, ' '), '') AS hashtags, label AS place, time_ms
FROM (
    SELECT {sql.ascii_only("text")} AS text, timestamp_ms AS time_ms,
           {sql.ascii_only("place.name || ', ' || place.country_code")} AS label
    FROM placed_posts)
WHERE NOT {sql.has_dangling_hash("text")}
"""


def extract_topic_subset(
    spark: SparkSession, folder: str, words: tuple[str, ...] = SUBSET_WORDS
) -> DataFrame:
    """Write the flat posts that contain any of ``words`` to a topic and read them back."""
    subset_topic = FolderTopic(new_folder(spark, "subset"), schemas.FLAT_POSTS)
    archives.extract_subset(
        spark, words, Dataset(spark, folder).as_topic("flat_posts"), subset_topic
    )
    return subset_topic.read(spark).select("message_id", "text", "place", "time_ms")


EXTRACT_TOPIC_SUBSET_SQL = """
SELECT message_id, text, place, time_ms FROM flat_posts
WHERE contains(text, 'rain') OR contains(text, 'Goal') OR contains(text, '#vote')
"""


def publish_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Publish archived posts as JSON and read them back as a consumer would."""
    topic = FolderTopic(new_folder(spark, "published"), archives.PUBLISHED_POSTS_SCHEMA)
    archives.publish_posts(Dataset(spark, folder)["archived_posts"], topic)
    return topic.read(spark).select(
        "id_str",
        "text",
        "timestamp_ms",
        F.col("place.name").alias("place_name"),
        "place.country_code",
        F.get("coordinates.coordinates", 0).alias("longitude"),
        F.get("coordinates.coordinates", 1).alias("latitude"),
    )


PUBLISH_POSTS_SQL = """
SELECT post_id::VARCHAR AS id_str, text, timestamp_ms, place.name AS place_name, place.country_code,
       coordinates.coordinates[1] AS longitude, coordinates.coordinates[2] AS latitude
FROM archived_posts
"""


def compact_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate archived posts, rewrite them partitioned by posting date and read them back."""
    compacted = archives.compact_archive(
        Dataset(spark, folder)["archived_posts"], new_folder(spark, "compacted")
    )
    return compacted.read().select(
        "post_id", "post_day", "text", F.col("place.name").alias("place_name"), "copies"
    )


COMPACT_ARCHIVE_SQL = f"""
SELECT post_id, coalesce(strftime({sql.posting_time("timestamp_ms")}, '%Y-%m-%d'), 'unknown') AS post_day,
       text, place.name AS place_name, count(*) AS copies
FROM archived_posts GROUP BY ALL
"""


def post_times(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each archived post's two time fields as timestamps and derive its hour label."""
    return posts.posting_times(Dataset(spark, folder)["archived_posts"])


POST_TIMES_SQL = rf"""{sql.WITH_DEFINITIONS}
SELECT *, strftime(coalesce(posted_at, created_ts), '%Y-%m-%d %H') AS hour_label
FROM (
    SELECT post_id, {sql.posting_time("timestamp_ms")} AS posted_at,
           CASE WHEN regexp_full_match(
               created_at, '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) [A-Z][a-z]{{2}} \d\d \d\d:\d\d:\d\d [+-]\d{{4}} \d{{4}}')
           THEN {sql.utc("try_strptime(created_at[5:], '%b %d %H:%M:%S %z %Y')")} END AS created_ts
    FROM unique_posts)
"""


def extract_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """Extract hashtags from each archived post's text and compare them with the list supplied by the feed."""
    return posts.hashtag_audit(Dataset(spark, folder)["archived_posts"])


EXTRACT_HASHTAGS_SQL = f"""{sql.WITH_DEFINITIONS}
SELECT post_id, coalesce(array_to_string(found, ' '), '') AS tags, len(found)::INT AS tag_count, dangling,
       len([tag FOR tag IN found IF NOT coalesce(list_contains(listed, tag), false)])::INT AS unlisted
FROM (
    SELECT post_id, {sql.hashtags("text")} AS found, {sql.has_dangling_hash("text")} AS dangling,
           [tag.text FOR tag IN entities.hashtags] AS listed
    FROM unique_posts WHERE contains(text, '#'))
"""
