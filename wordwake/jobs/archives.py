"""Post archive maintenance: cleaning, subset extraction, compaction and publishing."""

import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wordwake.functions.times import from_epoch_millis, utc_day
from wordwake.operators.posts import (
    FLAT_FIELDS,
    clean_messages,
    filter_posts_containing,
    filter_messages_containing,
)
from wordwake.sources import schemas
from wordwake.sources.tables import Table, replace_table
from wordwake.sources.text_files import read_lines
from wordwake.sources.topics import FolderTopic, Topic

PUBLISHED_POSTS_SCHEMA = f"{schemas.ARCHIVED_POSTS}, id_str string"
UNKNOWN_DAY = "unknown"

_log = logging.getLogger(__name__)


class LineReport(NamedTuple):
    """Input and output line counts for a job."""

    lines_read: int
    lines_kept: int


def get_cleaned_posts_topic(folder: str) -> FolderTopic:
    """Return the JSON Lines topic that `clean_archive` writes to."""
    return FolderTopic(folder, FLAT_FIELDS)


def clean_archive(
    spark: SparkSession, source: str | list[str], output: str
) -> LineReport:
    """Flatten the raw JSON Lines posts under `source` and append them to `output`, dropping invalid lines."""
    return _copy_lines(spark, source, clean_messages, get_cleaned_posts_topic(output))


def extract_matching_lines(
    spark: SparkSession, substrings: Sequence[str], source: str | list[str], output: str
) -> LineReport:
    """Append the JSON lines whose text contains any of the substrings to `output`, verbatim."""
    output_topic = FolderTopic(output, "payload string", "text")
    return _copy_lines(
        spark,
        source,
        lambda messages: filter_messages_containing(messages, substrings),
        output_topic,
    )


def extract_subset(
    spark: SparkSession, substrings: Sequence[str], source: Topic, output: Topic
) -> None:
    """Copy the posts whose text contains any of the substrings, leaving all fields unchanged."""
    output.publish(filter_posts_containing(source.read(spark), substrings))


def compact_archive(posts: DataFrame, output: str) -> Table:
    """Deduplicate archived posts by ``post_id`` and overwrite `output`, partitioned by ``post_day``.

    ``copies`` records each post's original row count, even across repeated compactions. Duplicates are
    combined map-side before the shuffle. The write is range-partitioned, so each task covers few days
    and a high-volume day is spread over many tasks.
    """
    copy_count = F.col("copies") if "copies" in posts.columns else F.lit(1)
    day = F.coalesce(
        utc_day(from_epoch_millis(F.col("timestamp_ms"))).cast("string"),
        F.lit(UNKNOWN_DAY),
    )
    content = F.struct(*posts.drop("post_id", "copies", "post_day").columns)
    deduplicated = (
        posts.groupBy("post_id")
        .agg(F.first(content).alias("content"), F.sum(copy_count).alias("copies"))
        .select("post_id", "content.*", "copies")
    )
    partitioned = deduplicated.withColumn("post_day", day).repartitionByRange(
        "post_day", "post_id"
    )
    return replace_table(partitioned, output, partition_by=["post_day"])


def publish_posts(posts: DataFrame, topic: Topic) -> None:
    """Publish archived posts with all fields, adding ``id_str`` for consumers without 64-bit integers."""
    topic.publish(posts.withColumn("id_str", F.col("post_id").cast("string")))


def _copy_lines(
    spark: SparkSession,
    source: str | list[str],
    transform: Callable[[DataFrame], DataFrame],
    output: Topic,
) -> LineReport:
    input_metrics = Observation()
    output_metrics = Observation()
    lines = read_lines(spark, source, "payload").observe(
        input_metrics, F.count("*").alias("lines")
    )
    output.publish(
        transform(lines).observe(output_metrics, F.count("*").alias("lines"))
    )
    report = LineReport(input_metrics.get["lines"], output_metrics.get["lines"])
    _log.info("read %d lines and kept %d", *report)
    return report
