"""Derive tracked keywords and their tracking periods from keyword requests and resets.

A request contains any number of words; phrases are not supported. Each word of a request is an
*entry*, which stays active until the first reset at or after it. Words keep their original case.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordwake.functions.text import words
from wordwake.functions.times import add_seconds
from wordwake.operators.expiry import sessionize
from wordwake.operators.matching import is_within, match_keywords, match_tracked
from wordwake.operators.ranking import rank_all

# How long a word is tracked after its last request, when keywords expire automatically.
KEYWORD_TTL_SECONDS = 600


def explode_requests(requests: DataFrame) -> DataFrame:
    """Explode requests into one row per word: ``request_id, sent_at, typed, position, word``."""
    return requests.select(
        "request_id",
        "sent_at",
        "typed",
        F.posexplode(words("words")).alias("position", "word"),
    )


def automatic_requests(discovered_words: DataFrame, sent_at: Column) -> DataFrame:
    """Build a tracking request for each ``word``, marked as job-generated rather than user-entered."""
    return discovered_words.select(
        F.xxhash64("word", sent_at).alias("request_id"),
        sent_at.alias("sent_at"),
        F.lit(False).alias("typed"),
        F.col("word").alias("words"),
    )


def with_ending_reset(entries: DataFrame, resets: DataFrame) -> DataFrame:
    """Add ``ended``, the ``reset_at`` and ``reset_id`` of the reset that ends each entry; null if active.

    Resets are issued manually, so the collected list is small and does not grow with post volume.
    """
    all_resets = resets.agg(F.collect_list(F.struct("reset_at", "reset_id"))).scalar()
    later_resets = F.filter(
        "_resets", lambda reset: reset["reset_at"] >= F.col("sent_at")
    )
    return (
        entries.withColumn("_resets", all_resets)
        .withColumn("ended", F.array_min(later_resets))
        .drop("_resets")
    )


def tracking_periods(entries: DataFrame) -> DataFrame:
    """Return each word's tracking periods: ``word, valid_from, valid_to, degree``.

    Requesting an already tracked word does not open a new period, so posts are not double-counted.
    The degree is 0 if a user entered the word in that period and 1 if it was only added automatically.
    """
    return (
        entries.groupBy("word", F.col("ended.reset_at").alias("valid_to"))
        .agg(
            F.min("sent_at").alias("valid_from"),
            F.when(F.bool_or("typed"), 0).otherwise(1).alias("degree"),
        )
        .select("word", "valid_from", "valid_to", "degree")
    )


def active_entries(entries: DataFrame) -> DataFrame:
    """Return the entries that have not been ended by a reset."""
    return entries.filter(F.col("ended").isNull())


def distinct_words(entries: DataFrame) -> DataFrame:
    """Return the distinct ``word`` values in the entries."""
    return entries.select("word").distinct()


def list_typed_keywords(entries: DataFrame) -> DataFrame:
    """Return active user-entered words, numbered by first entry: ``entry_no, word, first_sent_at``."""
    first_entries = (
        active_entries(entries)
        .filter("typed")
        .groupBy("typed", "word")
        .agg(F.min(F.struct("sent_at", "request_id", "position")).alias("first"))
    )
    return rank_all(first_entries, "typed", [F.asc("first")]).select(
        F.col("rank").cast("int").alias("entry_no"),
        "word",
        F.col("first.sent_at").alias("first_sent_at"),
    )


def count_reset_keywords(entries: DataFrame, resets: DataFrame) -> DataFrame:
    """Count the distinct words stopped by each reset, and how many of those were user-entered."""
    stopped_counts = entries.groupBy(F.col("ended.reset_id").alias("reset_id")).agg(
        F.count_distinct("word").alias("words_stopped"),
        F.count_distinct(F.when(F.col("typed"), F.col("word"))).alias("typed_stopped"),
    )
    return resets.join(stopped_counts, "reset_id", "left").fillna(
        0, ["words_stopped", "typed_stopped"]
    )


def expiring_periods(entries: DataFrame, ttl: int = KEYWORD_TTL_SECONDS) -> DataFrame:
    """Return tracking periods that end `ttl` seconds after a word's last request instead of at a reset."""
    return sessionize(entries, ["word"], ttl, time="sent_at").select(
        "word",
        F.col("first_seen").alias("valid_from"),
        add_seconds("last_seen", ttl).alias("valid_to"),
    )


def posts_per_period(posts: DataFrame, periods: DataFrame) -> DataFrame:
    """Add ``posts``, the number of posts that mentioned each period's word during that period."""
    post_counts = (
        match_tracked(posts, periods)
        .groupBy("word", "valid_from")
        .agg(F.count("*").alias("posts"))
    )
    return periods.join(post_counts, ["word", "valid_from"], "left").fillna(
        {"posts": 0}
    )


def tracking_coverage(posts: DataFrame, periods: DataFrame) -> DataFrame:
    """Count each word's posts before its first request, while tracked, and while paused.

    ``before_posts`` and ``paused_posts`` are what a backfill from stored posts would add to the live counts.
    """
    periods_by_word = periods.groupBy("word").agg(
        F.min("valid_from").alias("first_requested"),
        F.collect_list(F.struct("valid_from", "valid_to")).alias("periods"),
    )
    arrived_at = F.col("arrived_at")
    is_before_tracking = arrived_at < F.col("first_requested")
    is_tracked = F.exists(
        "periods",
        lambda period: is_within(arrived_at, period["valid_from"], period["valid_to"]),
    )
    counts = (
        match_keywords(posts, periods_by_word)
        .select("word", is_before_tracking.alias("before"), is_tracked.alias("live"))
        .groupBy("word")
        .agg(
            F.count_if("before").alias("before_posts"),
            F.count_if("live").alias("live_posts"),
            F.count_if(~F.col("before") & ~F.col("live")).alias("paused_posts"),
        )
    )
    return periods_by_word.drop("periods").join(counts, "word", "left").fillna(0)
