"""Queries that measure association between keywords, terms, tags and places."""

from pyspark.sql import DataFrame, SparkSession

from wordwake.operators import association
from wordwake.plans import shared_sql as sql
from wordwake.sources.dataset import Dataset


def connection_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the lift of each frequent keyword-term pair, to separate distinctive terms from common ones."""
    dataset = Dataset(spark, folder)
    return association.connection_lift(
        dataset["flat_posts"], dataset.keywords(), dataset.stop_list()
    )


CONNECTION_LIFT_SQL = f"""{sql.WITH_DEFINITIONS}
SELECT word, term, total AS together, word_posts, term_posts,
       total * (SELECT count(text) FROM flat) / (word_posts * term_posts) AS lift
FROM term_totals
JOIN (SELECT word, count(*) AS word_posts FROM flat_matches GROUP BY word) USING (word)
JOIN (SELECT term, count(*) AS term_posts FROM {sql.with_terms("flat")} GROUP BY term) USING (term)
WHERE total >= 5
"""


def place_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how overrepresented each keyword is in each place, normalized by the place's post volume."""
    dataset = Dataset(spark, folder)
    return association.place_affinity(dataset["flat_posts"], dataset.keywords())


PLACE_AFFINITY_SQL = f"""{sql.WITH_DEFINITIONS},
used AS (SELECT lower(place) AS place FROM flat WHERE text IS NOT NULL AND place IS NOT NULL)
SELECT word, place, total AS posts, place_posts, word_posts,
       (total / place_posts) / (word_posts / (SELECT count(*) FROM used)) AS affinity
FROM place_totals
JOIN (SELECT place, count(*) AS place_posts FROM used GROUP BY place) USING (place)
JOIN (SELECT word, count(*) AS word_posts FROM flat_places GROUP BY word) USING (word)
WHERE total >= 3
"""


def keyword_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the Jaccard similarity of keyword pairs from the posts that mention them."""
    dataset = Dataset(spark, folder)
    return association.keyword_overlap(dataset["flat_posts"], dataset.keywords())


KEYWORD_OVERLAP_SQL = f"""{sql.WITH_DEFINITIONS},
mentions AS (SELECT message_id, word, count(*) OVER (PARTITION BY word) AS posts FROM flat_matches)
SELECT *, together / (posts_a + posts_b - together) AS jaccard
FROM (
    SELECT a.word AS word_a, b.word AS word_b, count(*) AS together, a.posts AS posts_a, b.posts AS posts_b
    FROM mentions a JOIN mentions b ON a.message_id = b.message_id AND a.word < b.word GROUP BY ALL)
"""


def hashtag_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Build the hashtag co-occurrence graph over all flat posts, to discover tags worth tracking."""
    return association.hashtag_graph(Dataset(spark, folder)["flat_posts"])


HASHTAG_GRAPH_SQL = """
WITH tagged AS (
    SELECT *, count(*) OVER (PARTITION BY tag) AS posts
    FROM (SELECT DISTINCT message_id, lower(unnest(hashtags)) AS tag FROM flat_posts))
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS together, a.posts AS posts_a, b.posts AS posts_b
FROM tagged a JOIN tagged b ON a.message_id = b.message_id AND a.tag < b.tag GROUP BY ALL
"""


def mutual_connections(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pairs of stored words that are in each other's top ten connections."""
    return association.mutual_connections(Dataset(spark, folder)["stored_connections"])


MUTUAL_CONNECTIONS_SQL = f"""{sql.WITH_DEFINITIONS}
SELECT a.word AS word_a, b.word AS word_b, a.total AS total_ab, a.rank AS rank_ab,
       b.total AS total_ba, b.rank AS rank_ba
FROM top_stored a JOIN top_stored b ON a.term = b.word AND b.term = a.word AND a.word < b.word
"""


def similar_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten stored words for each requested keyword, by cosine similarity of their connections."""
    dataset = Dataset(spark, folder)
    return association.similar_words(dataset["stored_connections"], dataset.keywords())


SIMILAR_KEYWORDS_SQL = f"""{sql.WITH_DEFINITIONS},
profiles AS (
    SELECT word, term, total::HUGEINT AS weight, sqrt(sum(total::HUGEINT * total) OVER (PARTITION BY word)) AS norm
    FROM stored_connections WHERE total > 0 AND word <> term)
SELECT word, row_number() OVER (PARTITION BY word ORDER BY round(similarity, 9) DESC, other_word DESC)::INT AS rank,
       other_word, similarity, shared_terms
FROM (
    SELECT a.word, b.word AS other_word, sum(a.weight * b.weight) / max(a.norm * b.norm) AS similarity,
           count(*) AS shared_terms
    FROM profiles a JOIN profiles b ON a.term = b.term AND a.word <> b.word
    WHERE a.word IN (FROM keywords) GROUP BY ALL)
QUALIFY rank <= 10
"""
