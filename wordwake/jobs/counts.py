"""Jobs that build and update the count tables from stored posts."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordwake.functions.times import MICROS_PER_SECOND, utc_day
from wordwake.operators.counts import StopList, place_counts, term_counts
from wordwake.operators.expiry import COUNT_TTL_SECONDS, merge_expiring
from wordwake.operators.matching import match_keywords
from wordwake.operators.ranking import ranked_view
from wordwake.sources.count_tables import CountTables
from wordwake.sources.tables import TransactionId, Table, replace_table
from wordwake.workspace import cached, materialize


def rebuild(
    posts: DataFrame, keywords: DataFrame, stop: StopList, location: str
) -> CountTables:
    """Drop and recreate both count tables at `location`, then populate them from all posts."""
    tables = CountTables(posts.sparkSession, location)
    tables.recreate()
    with cached(match_keywords(posts.select("text", "place"), keywords)) as matches:
        tables.connections.replace(term_counts(matches, stop))
        tables.places.replace(place_counts(matches))
    return tables


def merge_daily_counts(
    posts: DataFrame, keywords: DataFrame, stop: StopList, connections: Table
) -> None:
    """Add the co-occurrence counts of flattened posts to `connections`, with one upsert per UTC arrival date.

    Counts are computed in one pass and materialized, partitioned by day. The table tracks which days
    have been committed, so the job is idempotent and can be rerun after an interruption.
    """
    dated_posts = posts.select("text", utc_day("arrived_at").alias("day"))
    daily_counts = materialize(
        term_counts(match_keywords(dated_posts, keywords), stop, by=["day"]),
        partition_by=["day"],
    )
    for day in sorted(daily_counts.agg(F.collect_set("day")).first()[0]):
        connections.upsert(
            daily_counts.filter(F.col("day") == day), TransactionId(f"day-{day}")
        )


def merge_expiring_batch(
    counts: DataFrame, table: Table, batch_time: datetime, ttl: int = COUNT_TTL_SECONDS
) -> None:
    """Delete rows that have expired by `batch_time`, then merge in a batch of counts with that write time.

    The timestamp is used as the transaction ID, so replaying a batch is a no-op.
    """
    keys = counts.drop("total").columns
    merged = merge_expiring(table.read(), counts, keys, F.lit(batch_time), ttl)
    table.replace(
        merged, TransactionId("batch", int(batch_time.timestamp() * MICROS_PER_SECOND))
    )


def write_ranked_view(counts: DataFrame, item_col: str, output: str) -> Table:
    """Write a count table sorted by word and rank, so that single-word lookups can skip row groups."""
    return replace_table(
        ranked_view(counts, item_col).sortWithinPartitions("word", "rank"), output
    )
