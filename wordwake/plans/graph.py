"""Queries that traverse the connection graph or the reply threads."""

from pyspark.sql import DataFrame, SparkSession

from wordwake.operators import centrality, communities, components, threads, traversal
from wordwake.plans import shared_sql as sql
from wordwake.sources.dataset import Dataset


def connection_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each reachable word's distance in hops from the nearest typed keyword."""
    dataset = Dataset(spark, folder)
    return traversal.degrees_of_separation(
        dataset["stored_connections"], dataset.typed_keywords()
    )


CONNECTION_DEGREES_SQL = f"""{sql.WITH_DEFINITIONS},
search(word, degree, origin) USING KEY (word) AS (
    SELECT word, 0, word FROM typed_keywords
    UNION ALL
    SELECT term, min(degree) + 1, min(origin) FROM search JOIN stored_connections USING (word)
    WHERE total > 0 AND term NOT IN (SELECT word FROM recurring.search) GROUP BY term)
FROM search
"""


def snowball_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Expand the typed keywords by three hops of top connections, recounting each hop from the flat posts."""
    dataset = Dataset(spark, folder)
    return traversal.snowball(
        dataset["flat_posts"], dataset.typed_keywords(), dataset.stop_list()
    )


def _hop_sql(hop: int) -> str:
    pairs = sql.with_terms(
        sql.matches("flat", f"(FROM known_{hop - 1} WHERE degree = {hop - 1})")
    )
    totals = f"(SELECT word, term, count(*) AS total FROM {pairs} GROUP BY ALL)"
    return f"""known_{hop} AS MATERIALIZED (SELECT word, min(degree) AS degree FROM (
        FROM known_{hop - 1} UNION ALL SELECT term, {hop} FROM {sql.top_ten(totals, "term")}) GROUP BY word)"""


SNOWBALL_KEYWORDS_SQL = f"""{sql.WITH_DEFINITIONS},
known_0 AS (SELECT word, 0 AS degree FROM typed_keywords), {_hop_sql(1)}, {_hop_sql(2)}, {_hop_sql(3)}
SELECT word, degree, count(message_id) AS posts
FROM known_3 LEFT JOIN {sql.matches("flat", "known_3")} USING (word) GROUP BY ALL
"""


def connection_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the PageRank of each word in the stored connection graph."""
    return centrality.pagerank(Dataset(spark, folder)["stored_connections"])


CONNECTION_PAGERANK_SQL = """
WITH RECURSIVE
edges AS MATERIALIZED (
    SELECT word, term, total / sum(total) OVER (PARTITION BY word) AS share
    FROM stored_connections WHERE total > 0 AND word <> term),
nodes AS MATERIALIZED (
    SELECT word, count(*) OVER () AS n FROM (SELECT word FROM edges UNION SELECT term FROM edges)),
scores(step, word, score) AS (
    SELECT 0, word, 1::DOUBLE / n FROM nodes
    UNION ALL
    SELECT step + 1, word, 0.15 / n + 0.85 * (
        coalesce(received, 0) + (SELECT coalesce(sum(score), 0) FROM scores ANTI JOIN edges USING (word)) / n)
    FROM scores JOIN nodes USING (word) LEFT JOIN (
        SELECT term AS word, sum(score * share) AS received FROM scores JOIN edges USING (word) GROUP BY term
    ) USING (word)
    WHERE step < 20)
SELECT word, score FROM scores WHERE step = 20
"""


def topic_components(spark: SparkSession, folder: str) -> DataFrame:
    """Group the stored words into topics: the connected components of their mutual top-ten connections."""
    return components.topic_components(Dataset(spark, folder)["stored_connections"])


TOPIC_COMPONENTS_SQL = f"""{sql.WITH_DEFINITIONS},
links AS MATERIALIZED (
    SELECT a.word, a.term FROM top_stored a JOIN top_stored b ON a.term = b.word AND b.term = a.word),
reach(word, topic) AS (
    SELECT word, word FROM stored_connections
    UNION SELECT term, topic FROM reach JOIN links USING (word) WHERE topic < term)
SELECT *, count(*) OVER (PARTITION BY topic) AS topic_size
FROM (SELECT word, min(topic) AS topic FROM reach GROUP BY word)
"""


def topic_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Detect densely connected communities among the stored words."""
    return communities.topic_communities(Dataset(spark, folder)["stored_connections"])


def reply_cascades(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the replies, at any depth, to each root post that mentions a keyword."""
    dataset = Dataset(spark, folder)
    return threads.reply_cascades(dataset["archived_posts"], dataset.keywords())


REPLY_CASCADES_SQL = f"""{sql.WITH_DEFINITIONS},
roots AS (FROM unique_posts p ANTI JOIN unique_posts parent ON p.reply_to_id = parent.post_id),
thread(root_id, post_id, user_id, depth) AS (
    SELECT post_id, post_id, user_id, 0 FROM roots
    UNION ALL
    SELECT root_id, p.post_id, p.user_id, depth + 1 FROM thread JOIN unique_posts p ON reply_to_id = thread.post_id)
SELECT word, root_id, count(*) AS replies, count(DISTINCT thread.user_id) AS repliers, max(depth) AS depth
FROM thread JOIN {sql.matches("roots")} m ON m.post_id = root_id WHERE depth > 0 GROUP BY ALL
"""
