"""Queries for the results page: top-ten rankings, lookups, chart series and second-degree connections."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordwake.jobs.counts import write_ranked_view
from wordwake.jobs.exports import export_report, export_series
from wordwake.operators import reports
from wordwake.operators.counts import union_count_tables, term_counts
from wordwake.operators.expiry import drop_expired
from wordwake.operators.matching import match_keywords
from wordwake.operators.posts import clean_archived
from wordwake.operators.ranking import top_items
from wordwake.plans import counts
from wordwake.plans import shared_sql as sql
from wordwake.sources.dataset import Dataset
from wordwake.workspace import materialize, new_folder


def top_connections(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each keyword's ten most frequent terms from the raw archive: clean, match, count and rank."""
    data = Dataset(spark, folder)
    matches_df = match_keywords(clean_archived(data["archived_posts"]), data.keywords())
    return top_items(term_counts(matches_df, data.stop_list()), "term")


TOP_CONNECTIONS_SQL = f"""{sql.WITH_DEFINITIONS},
clean AS (FROM (SELECT {sql.ascii_only("text")} AS text FROM placed_posts) WHERE NOT {sql.has_dangling_hash("text")}),
totals AS (SELECT word, term, count(*) AS total FROM {sql.with_terms(sql.matches("clean"))} GROUP BY ALL)
FROM {sql.top_ten("totals", "term")}
"""


def top_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten hashtags that co-occur most often with each keyword."""
    return top_items(counts.hashtag_counts(spark, folder), "tag")


TOP_HASHTAGS_SQL = f"FROM {sql.top_ten(f'({counts.HASHTAG_COUNTS_SQL})', 'tag')}"


def top_places(spark: SparkSession, folder: str) -> DataFrame:
    """Return each keyword's top ten places by mention count, with their share of its posts."""
    return reports.top_with_share(counts.place_counts(spark, folder), "place")


TOP_PLACES_SQL = f"""{sql.WITH_DEFINITIONS}
SELECT *, total / (SELECT count(*) FROM flat_places p WHERE p.word = best.word) AS share
FROM {sql.top_ten("place_totals", "place")} best
"""


def second_degree_connections(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user-entered keyword's top ten terms and each term's own top ten, counted from the flat posts."""
    top_df = materialize(top_items(counts.term_counts(spark, folder), "term"))
    return reports.join_second_degree(
        reports.filter_by_keywords(top_df, Dataset(spark, folder).typed_keywords()),
        top_df,
    )


SECOND_DEGREE_CONNECTIONS_SQL = f"""{sql.WITH_DEFINITIONS}, best AS {sql.top_ten("term_totals", "term")}
SELECT a.*, coalesce(b.rank, 0) AS rank2, b.term AS term2, b.total AS total2
FROM best a LEFT JOIN best b ON b.word = a.term WHERE a.word IN (FROM typed_keywords)
"""


def keyword_lookup(spark: SparkSession, folder: str, word: str = "rain") -> DataFrame:
    """Return all stored connection and place counts for one keyword."""
    data = Dataset(spark, folder)
    counts_df = union_count_tables(data["stored_connections"], data["stored_places"])
    return reports.filter_by_keyword(counts_df, word).select("kind", "item", "total")


KEYWORD_LOOKUP_SQL = """
SELECT 'connection' AS kind, term AS item, total::BIGINT AS total FROM stored_connections WHERE word = 'rain'
UNION ALL SELECT 'place', place, total FROM stored_places WHERE word = 'rain'
"""


def unexpired_top_tens(
    spark: SparkSession, folder: str, at: datetime = counts.MERGE_INSTANT
) -> DataFrame:
    """Return each stored keyword's top ten terms and places, excluding rows that have expired as of ``at``."""
    data = Dataset(spark, folder)
    connections, places = (
        drop_expired(data[table], F.lit(at))
        for table in ("stored_connections", "stored_places")
    )
    return union_count_tables(
        top_items(connections, "term"), top_items(places, "place")
    )


def _unexpired_sql(table: str) -> str:
    return f"(FROM {table} WHERE {sql.utc('written_at')} > TIMESTAMP '2024-03-02' - INTERVAL 1200 SECOND)"


UNEXPIRED_TOP_TENS_SQL = f"""
SELECT 'connection' AS kind, word, rank, term AS item, total
FROM {sql.top_ten(_unexpired_sql("stored_connections"), "term")}
UNION ALL SELECT 'place', * FROM {sql.top_ten(_unexpired_sql("stored_places"), "place")}
"""


def ranked_count_views(spark: SparkSession, folder: str) -> DataFrame:
    """Write both stored count tables as views ranked within each keyword and read them back."""
    data = Dataset(spark, folder)
    output_dir = new_folder(spark, "views")
    connections_view = write_ranked_view(
        data["stored_connections"], "term", f"{output_dir}/connections"
    )
    places_view = write_ranked_view(
        data["stored_places"], "place", f"{output_dir}/places"
    )
    return union_count_tables(connections_view.read(), places_view.read())


RANKED_COUNT_VIEWS_SQL = f"""
SELECT 'connection' AS kind, word, term AS item, total, rank::BIGINT AS rank
FROM {sql.ranked("stored_connections", "term")}
UNION ALL SELECT 'place', word, place, total, rank FROM {sql.ranked("stored_places", "place")}
"""


def connection_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stored keyword's top ten connections as a JSON chart series."""
    return _exported_series(Dataset(spark, folder)["stored_connections"], "term")


def place_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stored keyword's top ten places as a JSON chart series."""
    return _exported_series(Dataset(spark, folder)["stored_places"], "place")


def _exported_series(counts_df: DataFrame, item_col: str) -> DataFrame:
    series_df = export_series(
        counts_df, item_col, new_folder(counts_df.sparkSession, "series")
    ).read()
    return series_df.select(
        "word",
        F.size("data").alias("entries"),
        F.to_json(F.struct("data")).alias("series"),
    )


_SERIES = """
SELECT word, count(*)::INT AS entries,
       to_json({'data': list({'name': item, 'y': total, 'drilldown': 'null'} ORDER BY rank)})::VARCHAR AS series"""

CONNECTION_SERIES_SQL = f"""{_SERIES}
FROM {sql.top_ten("stored_connections", "term")} best(word, rank, item, total) GROUP BY word
"""

PLACE_SERIES_SQL = f"""{_SERIES}
FROM {sql.top_ten("stored_places", "place")} best(word, rank, item, total) GROUP BY word
"""


def keyword_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the results page's three charts as JSON for each keyword that users entered since the last reset."""
    data = Dataset(spark, folder)
    report = export_report(
        data["stored_connections"],
        data["stored_places"],
        data.seeds(),
        new_folder(spark, "report"),
    )
    chart_cols = [
        F.to_json(name).alias(name) for name in ("places", "connections", "drilldown")
    ]
    return report.read().select("word", *chart_cols)


KEYWORD_REPORT_SQL = f"""{sql.WITH_DEFINITIONS},
place_charts AS (
    SELECT word, list({{'name': place, 'y': total, 'drilldown': 'null'}} ORDER BY rank) AS places
    FROM {sql.top_ten("stored_places", "place")} GROUP BY word),
children AS (
    SELECT word AS parent, list({{'term': term, 'count': total}} ORDER BY rank) AS data
    FROM top_stored GROUP BY word),
connection_charts AS (
    SELECT word, list({{'name': term, 'y': total, 'drilldown': term}} ORDER BY rank) AS connections,
           list({{'name': term, 'id': term, 'data': coalesce(data, [])}} ORDER BY rank) AS drilldown
    FROM top_stored LEFT JOIN children ON parent = term GROUP BY word)
SELECT word, coalesce(to_json(COLUMNS(['places', 'connections', 'drilldown']))::VARCHAR, '[]')
FROM seeds LEFT JOIN place_charts USING (word) LEFT JOIN connection_charts USING (word)
"""
