"""Queries that match posts against keywords."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordwake.functions.text import words
from wordwake.functions.word_boundaries import boundary_tokens
from wordwake.operators import matching
from wordwake.operators.keywords import tracking_periods
from wordwake.plans import shared_sql as sql
from wordwake.sources.dataset import Dataset


def match_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row for each flat post and requested keyword that it mentions."""
    data = Dataset(spark, folder)
    return matching.match_keywords(data["flat_posts"], data.keywords()).select(
        "message_id", "word"
    )


MATCH_KEYWORDS_SQL = f"{sql.WITH_DEFINITIONS} SELECT message_id, word FROM flat_matches"


def match_word_boundaries(spark: SparkSession, folder: str) -> DataFrame:
    """Match archived posts against keywords using full Unicode word boundaries."""
    data = Dataset(spark, folder)
    matches_df = matching.match_keywords(
        data["archived_posts"], data.keywords(), boundary_tokens
    )
    return matches_df.select("post_id", "word").distinct()


def match_multilingual_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Match multilingual posts against keywords, including scripts written without spaces."""
    data = Dataset(spark, folder)
    keywords_df = (
        data["multilingual_keywords"]
        .select(F.explode(words("words")).alias("word"))
        .distinct()
    )
    matches_df = matching.match_keywords(
        data["multilingual_posts"], keywords_df, boundary_tokens
    )
    return matches_df.select("post_id", "word").distinct()


def matching_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the flat posts that mention any keyword, each with its matched keywords."""
    data = Dataset(spark, folder)
    posts_df = matching.matching_posts(
        data["flat_posts"].select("message_id", "text", "place"), data.keywords()
    )
    return posts_df.withColumns(
        {"words": F.array_join("words", " "), "word_count": F.size("words")}
    )


MATCHING_POSTS_SQL = f"""{sql.WITH_DEFINITIONS}
SELECT message_id, text, place, string_agg(word, ' ' ORDER BY word) AS words, count(*)::INT AS word_count
FROM flat_matches GROUP BY ALL
"""


def match_tracked_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Match each flat post against the keywords tracked at its arrival time."""
    data = Dataset(spark, folder)
    matches_df = matching.match_tracked(
        data["flat_posts"], tracking_periods(data.entries())
    )
    return matches_df.select(
        "message_id", "word", F.col("valid_from").alias("tracked_since")
    )


MATCH_TRACKED_KEYWORDS_SQL = f"""{sql.WITH_DEFINITIONS}
SELECT message_id, word, valid_from AS tracked_since FROM {sql.tracked_matches("flat_matches")}
"""


def match_stored_queries(spark: SparkSession, folder: str) -> DataFrame:
    """Count the flat posts matching each stored query, with the first and last match times."""
    data = Dataset(spark, folder)
    return matching.query_hits(data["flat_posts"], data["stored_queries"])


MATCH_STORED_QUERIES_SQL = f"""{sql.WITH_DEFINITIONS}
SELECT query_id, word, coalesce(posts, 0) AS posts, first_seen, last_seen
FROM stored_queries LEFT JOIN (
    SELECT word, count(*) AS posts, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
    FROM {sql.matches("flat", "(SELECT DISTINCT word FROM stored_queries)")} GROUP BY word
) USING (word)
"""
