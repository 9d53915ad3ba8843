"""Geospatial queries on the archived posts."""

from pyspark.sql import DataFrame, SparkSession

from wordwake.operators import geography
from wordwake.plans import shared_sql as sql
from wordwake.sources.dataset import Dataset

# West, south, east, north.
WHOLE_WORLD = (-180.0, -90.0, 180.0, 90.0)

_WITH_POSITIONS = f"""{sql.WITH_DEFINITIONS},
positions AS (
    SELECT *, coalesce(len(xy) = 2 AND xy[1] BETWEEN -180 AND 180 AND xy[2] BETWEEN -90 AND 90, false) AS exact,
           xy[1] AS lon, xy[2] AS lat,
           list_min([c[1] FOR c IN corners]) AS west, list_min([c[2] FOR c IN corners]) AS south,
           list_max([c[1] FOR c IN corners]) AS east, list_max([c[2] FOR c IN corners]) AS north
    FROM (
        SELECT *, coordinates.coordinates AS xy, flatten(place.bounding_box.coordinates) AS corners
        FROM unique_posts))"""


def filter_bounding_boxes(spark: SparkSession, folder: str) -> DataFrame:
    """Match posts to each requested bounding box by exact coordinates if present, otherwise by place overlap."""
    dataset = Dataset(spark, folder)
    return geography.posts_in_boxes(dataset["archived_posts"], dataset["feed_boxes"])


FILTER_BOUNDING_BOXES_SQL = f"""{_WITH_POSITIONS}
SELECT box_id, post_id, CASE WHEN exact THEN 'point' ELSE 'place' END AS matched_by
FROM positions p JOIN feed_boxes b ON CASE
    WHEN exact THEN lon BETWEEN b.west AND b.east AND lat BETWEEN b.south AND b.north
    ELSE greatest(p.west, b.west) <= least(p.east, b.east) AND greatest(p.south, b.south) <= least(p.north, b.north)
         AND p.west IS NOT NULL AND p.south IS NOT NULL END
"""


def geotagged_posts(
    spark: SparkSession, folder: str, box: tuple[float, ...] = WHOLE_WORLD
) -> DataFrame:
    """Return the posts a subscription to `box` delivers, including duplicates; defaults to all geotagged posts."""
    return geography.within_box(Dataset(spark, folder)["archived_posts"], *box).select(
        "post_id", "text"
    )


GEOTAGGED_POSTS_SQL = f"""{_WITH_POSITIONS}
SELECT post_id, text FROM archived_posts WHERE post_id IN (
    SELECT post_id FROM positions WHERE exact OR (west <= 180 AND east >= -180 AND south <= 90 AND north >= -90))
"""


def keyword_heat_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Count each keyword's posts per one-degree grid cell."""
    dataset = Dataset(spark, folder)
    return geography.heat_grid(dataset["archived_posts"], dataset.keywords())


KEYWORD_HEAT_GRID_SQL = f"""{_WITH_POSITIONS}
SELECT word, floor(x)::INT AS cell_lon, floor(y)::INT AS cell_lat, count(*) AS posts,
       count(*) FILTER (exact) AS exact_posts
FROM (
    SELECT word, exact, if(exact, lon, (west + east) / 2) AS x, if(exact, lat, (south + north) / 2) AS y
    FROM {sql.matches("positions")})
WHERE x BETWEEN -180 AND 180 AND y BETWEEN -90 AND 90 GROUP BY ALL
"""


def locate_unplaced_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Reverse geocode each post with coordinates but no place to the smallest known place that contains it."""
    posts = Dataset(spark, folder)["archived_posts"]
    return geography.reverse_geocode_posts(posts, geography.place_extents(posts))


LOCATE_UNPLACED_POSTS_SQL = f"""{_WITH_POSITIONS},
known AS (
    SELECT place.id AS id, min(west) AS w, min(south) AS s, max(east) AS e, max(north) AS n
    FROM positions WHERE place.id IS NOT NULL GROUP BY ALL)
SELECT post_id, first(id ORDER BY round((e - w) * (n - s), 10), id) AS place_id, count(id) AS candidates
FROM positions LEFT JOIN known ON lon BETWEEN w AND e AND lat BETWEEN s AND n
WHERE exact AND place IS NULL GROUP BY post_id
"""


def country_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Count each keyword's posts and distinct authors per place, per country and overall."""
    dataset = Dataset(spark, folder)
    return geography.country_rollup(dataset["archived_posts"], dataset.keywords())


COUNTRY_ROLLUP_SQL = f"""{sql.WITH_DEFINITIONS},
found AS (
    SELECT DISTINCT word, post_id, user_id, place.country_code, place.name FROM {sql.matches("placed_posts")})
SELECT word, level, country_code, place_name, count(*) AS posts, count(DISTINCT user_id) AS authors
FROM (
    SELECT word, 'place' AS level, country_code, name AS place_name, user_id FROM found
    UNION ALL SELECT word, 'country', country_code, '', user_id FROM found
    UNION ALL SELECT word, 'all', '', '', user_id FROM found)
GROUP BY ALL
"""


def place_label_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find labels shared by different places, which causes their counts to be merged."""
    return geography.label_collisions(Dataset(spark, folder)["archived_posts"])


PLACE_LABEL_COLLISIONS_SQL = f"""{sql.WITH_DEFINITIONS},
labelled AS (
    SELECT DISTINCT post_id, place.id, place.name,
           lower({sql.ascii_only("place.name || ', ' || place.country_code")}) AS label
    FROM placed_posts WHERE place.id IS NOT NULL)
SELECT label AS place, count(DISTINCT id) AS place_ids, count(DISTINCT name) AS names, count(*) AS posts,
       first(id ORDER BY id_posts DESC, id) AS main_place_id, max(id_posts) AS main_posts
FROM (SELECT *, count(*) OVER (PARTITION BY label, id) AS id_posts FROM labelled)
GROUP BY label HAVING place_ids > 1
"""
