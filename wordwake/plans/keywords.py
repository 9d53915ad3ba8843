"""Keyword registry queries: registration, resets, expiry and expansion."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordwake.jobs import keywords as jobs
from wordwake.operators import keywords
from wordwake.plans import shared_sql as sql
from wordwake.sources import schemas
from wordwake.sources.dataset import Dataset
from wordwake.sources.registry import KeywordRegistry
from wordwake.sources.topics import FolderTopic
from wordwake.streaming.keywords import register_requests
from wordwake.streaming.replay import replay
from wordwake.workspace import new_folder


def register_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Build the registry from the request stream and return each keyword's tracking periods."""
    data = Dataset(spark, folder)
    registry = KeywordRegistry(spark, new_folder(spark, "registry"))
    registry.reset(data["keyword_resets"])
    replay(
        data["keyword_requests"],
        partial(register_requests, spark, registry=registry),
        time="sent_at",
    )
    return registry.periods()


REGISTER_KEYWORDS_SQL = f"{sql.WITH_DEFINITIONS} FROM periods"


def reset_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Register all requests, apply the resets and count the keywords deactivated by each reset."""
    data = Dataset(spark, folder)
    registry = KeywordRegistry(spark, new_folder(spark, "registry"))
    registry.register(data["keyword_requests"])
    jobs.apply_resets(registry, data["keyword_resets"])
    return keywords.count_reset_keywords(registry.entries(), registry.resets())


RESET_KEYWORDS_SQL = f"""{sql.WITH_DEFINITIONS}
SELECT reset_id, reset_at, count(DISTINCT word) AS words_stopped,
       count(DISTINCT word) FILTER (typed) AS typed_stopped
FROM resets LEFT JOIN (
    SELECT word, typed, (SELECT min(reset_id) FROM resets WHERE reset_at = valid_to) AS reset_id FROM entries
) USING (reset_id)
GROUP BY ALL
"""


def list_typed_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Export the keywords that users entered since the last reset as text, and return them numbered in entry order."""
    return jobs.write_typed_list(
        Dataset(spark, folder).entries(), new_folder(spark, "typed")
    )


LIST_TYPED_KEYWORDS_SQL = f"""{sql.WITH_DEFINITIONS}
SELECT row_number() OVER (ORDER BY sent_at, request_id, position)::INT AS entry_no, word, sent_at AS first_sent_at
FROM (
    FROM entries WHERE typed AND valid_to IS NULL
    QUALIFY row_number() OVER (PARTITION BY word ORDER BY sent_at, request_id, position) = 1)
"""


def expire_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Return the active periods of user-entered keywords under a ten-minute TTL, with post counts."""
    data = Dataset(spark, folder)
    typed_df = keywords.explode_requests(data["keyword_requests"]).filter("typed")
    return keywords.posts_per_period(
        data["flat_posts"], keywords.expiring_periods(typed_df)
    )


EXPIRE_KEYWORDS_SQL = f"""{sql.WITH_DEFINITIONS}
SELECT *, (
    SELECT count(*) FROM flat_matches m
    WHERE m.word = span.word AND arrived_at >= valid_from AND arrived_at < valid_to) AS posts
FROM (
    SELECT word, min(sent_at) AS valid_from, max(sent_at) + INTERVAL 600 SECOND AS valid_to
    FROM {sql.sessionize("(FROM entries WHERE typed)", "word", 600, "sent_at")} GROUP BY word, run) span
"""


def backfill_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Count the posts that each keyword matched while tracked and the posts that a backfill would add."""
    data = Dataset(spark, folder)
    return keywords.tracking_coverage(
        data["flat_posts"], keywords.tracking_periods(data.entries())
    )


BACKFILL_KEYWORDS_SQL = f"""{sql.WITH_DEFINITIONS}, live AS {sql.tracked_matches("flat_matches")}
SELECT word, first_requested,
       (SELECT count(*) FROM flat_matches m WHERE m.word = k.word AND arrived_at < first_requested) AS before_posts,
       (SELECT count(*) FROM live WHERE live.word = k.word) AS live_posts,
       (SELECT count(*) FROM flat_matches m ANTI JOIN live USING (message_id, word)
        WHERE m.word = k.word AND arrived_at >= first_requested) AS paused_posts
FROM (SELECT word, min(sent_at) AS first_requested FROM entries GROUP BY word) k
"""


def expand_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the top connections of user-entered keywords to the keyword topic and read them back."""
    data = Dataset(spark, folder)
    output_dir = new_folder(spark, "expansion")
    requests_topic = FolderTopic(f"{output_dir}/requests", schemas.KEYWORD_REQUESTS)
    added_words = jobs.expand(
        data["stored_connections"],
        data.seeds(),
        requests_topic,
        f"{output_dir}/added_words",
    )
    return (
        requests_topic.read(spark)
        .select(F.col("words").alias("word"))
        .join(added_words.read(), "word")
    )


EXPAND_KEYWORDS_SQL = f"""{sql.WITH_DEFINITIONS}
SELECT term AS word, count(*) AS sources, max(total) AS best_total
FROM top_stored SEMI JOIN seeds USING (word) WHERE term NOT IN (FROM seeds) GROUP BY term
"""


def expand_frontier(spark: SparkSession, folder: str) -> DataFrame:
    """Expand tracked keywords three hops along the stored top connections and return each word with its degree."""
    data = Dataset(spark, folder)
    tracked_df = keywords.distinct_words(keywords.active_entries(data.entries()))
    requests_topic = FolderTopic(
        new_folder(spark, "requests"), schemas.KEYWORD_REQUESTS
    )
    return jobs.expand_frontier(data["stored_connections"], tracked_df, requests_topic)


EXPAND_FRONTIER_SQL = f"""{sql.WITH_DEFINITIONS},
walk(word, degree) AS (
    SELECT word, 0 FROM entries WHERE valid_to IS NULL
    UNION SELECT term, degree + 1 FROM walk JOIN top_stored USING (word) WHERE degree < 3)
SELECT word, min(degree) AS degree FROM walk GROUP BY word
"""
