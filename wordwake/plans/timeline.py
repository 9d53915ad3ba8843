"""Time-series queries for keyword trends, peaks and geographic spread."""

from pyspark.sql import DataFrame, SparkSession

from wordwake.operators import timeline
from wordwake.operators.matching import match_keywords
from wordwake.plans import shared_sql as sql
from wordwake.sources.dataset import Dataset


def trending_connections(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten connections with the largest day-over-day increase for each keyword and day."""
    data = Dataset(spark, folder)
    return timeline.trending_connections(
        data["flat_posts"], data.keywords(), data.stop_list()
    )


TRENDING_CONNECTIONS_SQL = f"""{sql.WITH_DEFINITIONS},
daily AS (SELECT word, term, arrived_at::DATE AS arrival_day, count(*) AS total FROM flat_pairs GROUP BY ALL)
SELECT word, arrival_day,
       row_number() OVER (PARTITION BY word, arrival_day ORDER BY total - previous DESC, term DESC)::INT AS rank,
       term, total, previous
FROM (
    SELECT a.*, coalesce(b.total, 0) AS previous
    FROM daily a LEFT JOIN daily b ON a.word = b.word AND a.term = b.term AND a.arrival_day = b.arrival_day + 1)
WHERE total > previous AND arrival_day > (SELECT min(arrived_at)::DATE FROM flat)
QUALIFY rank <= 10
"""


def reaction_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each keyword's peak hour, peak post count and the hours taken to fall to half that count."""
    data = Dataset(spark, folder)
    return timeline.reaction_peaks(
        timeline.hourly_mentions(match_keywords(data["flat_posts"], data.keywords()))
    )


REACTION_PEAKS_SQL = f"""{sql.WITH_DEFINITIONS},
hourly AS (SELECT word, date_trunc('hour', arrived_at) AS hour, count(*) AS n FROM flat_matches GROUP BY ALL),
peaks AS (
    SELECT word, sum(n)::BIGINT AS posts, first(hour ORDER BY n DESC, hour) AS peak_hour, max(n) AS peak_posts,
           unnest(range(-1, count(*) + 1)) AS later
    FROM hourly GROUP BY word)
SELECT p.word, posts, peak_hour, peak_posts, max(coalesce(n, 0)) FILTER (later = -1) AS before_posts,
       (min(later) FILTER (later > 0 AND coalesce(n, 0) <= peak_posts / 2))::INT AS hours_to_half
FROM peaks p LEFT JOIN hourly h ON h.word = p.word AND h.hour = peak_hour + to_hours(later)
GROUP BY ALL
"""


def keyword_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly counts of new and cumulative places for each keyword."""
    data = Dataset(spark, folder)
    return timeline.keyword_spread(match_keywords(data["flat_posts"], data.keywords()))


KEYWORD_SPREAD_SQL = f"""{sql.WITH_DEFINITIONS}
SELECT *, (sum(new_places) OVER (PARTITION BY word ORDER BY hour_start))::BIGINT AS places_so_far
FROM (
    SELECT word, date_trunc('hour', arrived_at) AS hour_start, count(*) AS posts, count(DISTINCT place) AS places,
           count(DISTINCT place) FILTER (arrived_at = first_seen) AS new_places
    FROM (SELECT *, min(arrived_at) OVER (PARTITION BY word, place) AS first_seen FROM flat_places)
    GROUP BY ALL)
"""
