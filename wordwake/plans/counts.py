"""Queries that count keyword co-occurrences and maintain the count tables."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordwake.functions.text import counted_hashtags
from wordwake.functions.times import HOUR
from wordwake.jobs import counts as jobs
from wordwake.operators import counts
from wordwake.operators.expiry import live_counts, snapshots
from wordwake.operators.matching import Matcher, match_keywords
from wordwake.operators.posts import placed_posts
from wordwake.plans import shared_sql as sql
from wordwake.sources import schemas
from wordwake.sources.count_tables import CountTables, totals_table
from wordwake.sources.dataset import Dataset
from wordwake.sources.tables import replace_table
from wordwake.workspace import new_folder

# Default reference time for queries on stored counts: midnight at the end of the sample datasets.
MERGE_INSTANT = datetime(2024, 3, 2, tzinfo=timezone.utc)


def post_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return each flat post's distinct terms, excluding stop words."""
    dataset = Dataset(spark, folder)
    return counts.explode_post_terms(
        dataset["flat_posts"].select("message_id", "text"), dataset.stop_list()
    )


POST_TERMS_SQL = f"SELECT message_id, term FROM {sql.with_terms('flat_posts')}"


def term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Build the first-degree connection graph by counting the flat posts that contain each keyword-term pair."""
    dataset = Dataset(spark, folder)
    return counts.term_counts(
        match_keywords(dataset["flat_posts"], dataset.keywords()), dataset.stop_list()
    )


TERM_COUNTS_SQL = f"{sql.WITH_DEFINITIONS} FROM term_totals"


def place_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the flat posts that mention each keyword in each place."""
    dataset = Dataset(spark, folder)
    return counts.place_counts(
        match_keywords(dataset["flat_posts"], dataset.keywords())
    )


PLACE_COUNTS_SQL = f"{sql.WITH_DEFINITIONS} FROM place_totals"


def hashtag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count lowercased hashtags per keyword in the archived posts that have a place."""
    dataset = Dataset(spark, folder)
    matches = match_keywords(
        placed_posts(dataset["archived_posts"]), dataset.keywords()
    )
    return counts.hashtag_counts(matches).withColumnRenamed("term", "tag")


HASHTAG_COUNTS_SQL = f"""{sql.WITH_DEFINITIONS}
SELECT word, tag, count(*) AS total
FROM (SELECT word, unnest({sql.counted_tags("lower(text)")}) AS tag FROM {sql.matches("placed_posts")})
GROUP BY ALL
"""


def cased_hashtag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count hashtags case-sensitively, from the flat posts' hashtag arrays and the archived posts' text."""
    dataset = Dataset(spark, folder)
    matcher = Matcher.of(dataset.keywords())
    stored_counts = counts.tag_counts(
        matcher.matches(dataset["flat_posts"]), F.col("hashtags")
    )
    text_counts = counts.tag_counts(
        matcher.matches(dataset["archived_posts"]), counted_hashtags("text")
    )
    combined = stored_counts.select(F.lit("stored"), "*").union(
        text_counts.select(F.lit("text"), "*")
    )
    return combined.toDF("origin", "word", "tag", "total")


CASED_HASHTAG_COUNTS_SQL = f"""{sql.WITH_DEFINITIONS}
SELECT origin, word, tag, count(*) AS total
FROM (
    SELECT 'stored' AS origin, word, unnest(hashtags) AS tag FROM flat_matches
    UNION ALL SELECT 'text', word, unnest({sql.counted_tags("text")}) FROM {sql.matches("archived_posts")})
WHERE tag IS NOT NULL GROUP BY ALL
"""


def counts_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Return snapshots of the expiring place counts at each hour boundary."""
    dataset = Dataset(spark, folder)
    mentions = counts.place_mentions(
        match_keywords(dataset["flat_posts"], dataset.keywords())
    )
    return snapshots(mentions, ["word", "place"], every=HOUR)


COUNTS_AS_OF_SQL = f"""{sql.WITH_DEFINITIONS}
SELECT as_of, word, place, max(so_far) AS total, max(arrived_at) AS last_seen
FROM (
    SELECT *, count(*) OVER (PARTITION BY word, place, run ORDER BY arrived_at) AS so_far,
           date_trunc('hour', arrived_at - INTERVAL 1 MICROSECOND) + INTERVAL 1 HOUR AS as_of
    FROM {sql.sessionize("flat_places", "word, place")})
WHERE as_of < arrived_at + INTERVAL 1200 SECOND GROUP BY ALL
"""


def expiring_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the unexpired connection counts as of the last post's arrival, in batch mode."""
    dataset = Dataset(spark, folder)
    posts = dataset["flat_posts"].select("arrived_at", "text")
    pairs = counts.explode_post_terms(
        match_keywords(posts, dataset.keywords()), dataset.stop_list()
    )
    return live_counts(
        pairs, ["word", "term"], now=posts.agg(F.max("arrived_at")).scalar()
    )


EXPIRING_TERM_COUNTS_SQL = f"""{sql.WITH_DEFINITIONS}
SELECT word, term, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen, count(*) AS total
FROM {sql.sessionize("flat_pairs", "word, term")} GROUP BY word, term, run
HAVING last_seen + INTERVAL 1200 SECOND > (SELECT max(arrived_at) FROM flat)
"""


def rebuild_count_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Drop working copies of both stored count tables, rebuild them from the posts and return the result."""
    dataset = Dataset(spark, folder)
    location = new_folder(spark, "counts")
    tables = CountTables(spark, location)
    tables.connections.replace(dataset["stored_connections"])
    tables.places.replace(dataset["stored_places"])
    return jobs.rebuild(
        dataset["flat_posts"], dataset.keywords(), dataset.stop_list(), location
    ).read()


REBUILD_COUNT_TABLES_SQL = f"""{sql.WITH_DEFINITIONS}
SELECT 'connection' AS kind, word, term AS item, total FROM term_totals
UNION ALL SELECT 'place', * FROM place_totals
"""


def merge_connection_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the flat posts' daily counts into a working copy of the stored connections and return the diff."""
    dataset = Dataset(spark, folder)
    table = totals_table(spark, new_folder(spark, "connections"), schemas.CONNECTIONS)
    table.replace(dataset["stored_connections"].fillna({"total": 0}))
    jobs.merge_daily_counts(
        dataset["flat_posts"], dataset.keywords(), dataset.stop_list(), table
    )
    return counts.diff_counts(
        dataset["stored_connections"], table.read(), ["word", "term"]
    )


MERGE_CONNECTION_COUNTS_SQL = f"""{sql.WITH_DEFINITIONS}
SELECT word, term, coalesce(s.total, 0) + coalesce(t.total, 0) AS total, coalesce(t.total, 0) AS added,
       CASE WHEN s.word IS NULL THEN 'inserted' WHEN t.word IS NULL THEN 'kept' ELSE 'updated' END AS change
FROM stored_connections s FULL JOIN term_totals t USING (word, term)
"""


def merge_expiring_place_counts(
    spark: SparkSession, folder: str, at: datetime = MERGE_INSTANT
) -> DataFrame:
    """Drop expired rows from a working copy of the stored places, then upsert all flat posts' counts as one batch."""
    table = replace_table(
        Dataset(spark, folder)["stored_places"], new_folder(spark, "places")
    )
    jobs.merge_expiring_batch(place_counts(spark, folder), table, at)
    return table.read()


MERGE_EXPIRING_PLACE_COUNTS_SQL = f"""{sql.WITH_DEFINITIONS}
SELECT word, place, coalesce(s.total, 0) + coalesce(t.total, 0) AS total,
       CASE WHEN t.word IS NULL THEN written_at ELSE TIMESTAMP '2024-03-02' END AS written_at
FROM (
    FROM (SELECT * REPLACE ({sql.utc("written_at")} AS written_at) FROM stored_places)
    WHERE written_at > TIMESTAMP '2024-03-02' - INTERVAL 1200 SECOND
) s FULL JOIN place_totals t USING (word, place)
"""
