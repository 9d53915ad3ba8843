"""Geospatial operators for archived posts. Spatial joins are implemented as equi-joins on grid cells."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordwake.functions.documents import evaluate_once
from wordwake.functions.geo import (
    BBOX_SIDES,
    bbox_centre,
    polygon_bbox,
    bboxes_intersect,
    make_bbox,
    parse_point,
)
from wordwake.functions.text import place_label
from wordwake.operators.joins import Lookup
from wordwake.operators.matching import match_keywords

_BOX_CELL_DEGREES = 10
# Known places are indexed on grids with a cell size of 4**level degrees: from about 100 m to a hemisphere.
_GRID_BASE = 4.0
_GRID_LEVELS = range(-5, 5)


def within_box(
    posts: DataFrame, west: float, south: float, east: float, north: float
) -> DataFrame:
    """Filter posts to a bounding box, by exact point if present and otherwise by place overlap."""
    box = make_bbox(F.lit(west), F.lit(south), F.lit(east), F.lit(north))
    return (
        posts.withColumn("_area", evaluate_once(_post_extent()))
        .filter(bboxes_intersect(F.col("_area"), box))
        .drop("_area")
    )


def posts_in_boxes(posts: DataFrame, boxes: DataFrame) -> DataFrame:
    """Join posts to boxes using the `within_box` rules, returning ``box_id, post_id, matched_by``.

    A post and a box may share several cells. To avoid duplicates, each pair is emitted only from
    the cell containing the south-west corner of their intersection.
    """
    area = F.col("area")
    box = F.col("box")
    cell_size = F.lit(_BOX_CELL_DEGREES)
    matched_by = F.when(_exact_point().isNotNull(), "point").otherwise("place")
    post_extents = posts.select(
        "post_id",
        matched_by.alias("matched_by"),
        evaluate_once(_post_extent()).alias("area"),
    )
    box_cells = _explode_grid_cells(
        boxes.select("box_id", make_bbox(*map(F.col, BBOX_SIDES)).alias("box")),
        box,
        cell_size,
    )
    is_reference_cell = (
        F.col("x") == _cell_index(F.greatest(area["west"], box["west"]), cell_size)
    ) & (F.col("y") == _cell_index(F.greatest(area["south"], box["south"]), cell_size))
    return (
        Lookup(box_cells)
        .join(_explode_grid_cells(post_extents.distinct(), area, cell_size), ["x", "y"])
        .filter(bboxes_intersect(area, box) & is_reference_cell)
        .select("box_id", "post_id", "matched_by")
    )


def place_extents(posts: DataFrame) -> DataFrame:
    """Return each ``place_id`` with ``area``, the bounding box of its vertices across all posts."""
    polygons = posts.select(
        F.col("place.id").alias("place_id"), _rings().alias("rings")
    ).dropna()
    vertices = polygons.select("place_id", F.explode("rings").alias("ring")).select(
        "place_id", F.explode("ring").alias("corner")
    )
    lon, lat = F.get("corner", 0), F.get("corner", 1)
    area = make_bbox(F.min(lon), F.min(lat), F.max(lon), F.max(lat))
    return vertices.groupBy("place_id").agg(area.alias("area")).dropna()


def reverse_geocode_posts(posts: DataFrame, places: DataFrame) -> DataFrame:
    """Assign the smallest known enclosing place to each post that has a point but no place.

    Each place is indexed on the finest grid whose cells are at least as large as the place, so it
    covers at most four cells, and a point is only compared with places about the size of the probed
    cell. Identical extents are indexed once, and identical points, such as the many at (0, 0), are
    looked up once.
    """
    area = F.col("area")
    lon = F.col("lon")
    lat = F.col("lat")
    width = area["east"] - area["west"]
    height = area["north"] - area["south"]
    unclamped_level = F.ceil(
        F.log(
            _GRID_BASE, F.greatest(width, height, F.lit(_GRID_BASE ** _GRID_LEVELS[0]))
        )
    )
    level = F.least(
        F.greatest(unclamped_level, F.lit(_GRID_LEVELS[0])), F.lit(_GRID_LEVELS[-1])
    ).cast("int")
    cell_size = F.pow(F.lit(_GRID_BASE), "level")
    areas = places.groupBy("area").agg(
        F.min("place_id").alias("place_id"), F.count("*").alias("places")
    )
    spatial_index = Lookup.stored(
        _explode_grid_cells(areas.withColumn("level", level), area, cell_size)
    )

    posts_to_geocode = (
        posts.filter(F.col("place").isNull())
        .select("post_id", _exact_point().alias("point"))
        .dropna()
        .select("post_id", "point.*")
        .distinct()
    )
    probes = (
        posts_to_geocode.select("lon", "lat")
        .distinct()
        .withColumn("level", F.explode(F.lit(list(_GRID_LEVELS))))
        .withColumns(
            {"x": _cell_index(lon, cell_size), "y": _cell_index(lat, cell_size)}
        )
    )
    smallest_place_id = F.min(F.struct(F.round(width * height, 10), "place_id"))[
        "place_id"
    ]
    geocoded_points = (
        spatial_index.join(probes, ["level", "x", "y"])
        .filter(bboxes_intersect(area, make_bbox(lon, lat, lon, lat)))
        .groupBy("lon", "lat")
        .agg(smallest_place_id.alias("place_id"), F.sum("places").alias("candidates"))
    )
    return (
        Lookup.stored(geocoded_points)
        .join(posts_to_geocode, ["lon", "lat"], "left")
        .select("post_id", "place_id", F.zeroifnull("candidates").alias("candidates"))
    )


def heat_grid(posts: DataFrame, keywords: DataFrame) -> DataFrame:
    """Count distinct posts per keyword and one-degree cell. Posts without a point use their place's centre."""
    position = F.coalesce("point", bbox_centre(F.col("area")))
    return (
        match_keywords(posts, keywords)
        .select(
            "word",
            "post_id",
            _exact_point().alias("point"),
            evaluate_once(polygon_bbox(_rings())).alias("area"),
        )
        .select(
            "word",
            "post_id",
            F.floor(position["lon"]).cast("int").alias("cell_lon"),
            F.floor(position["lat"]).cast("int").alias("cell_lat"),
            F.col("point").isNotNull().alias("exact"),
        )
        .dropna()
        .distinct()
        .groupBy("word", "cell_lon", "cell_lat")
        .agg(F.count("*").alias("posts"), F.count_if("exact").alias("exact_posts"))
    )


def country_rollup(posts: DataFrame, keywords: DataFrame) -> DataFrame:
    """Count distinct posts and authors per keyword at the ``place``, ``country`` and ``all`` levels."""
    posts_with_place = posts.select(
        "post_id",
        "user_id",
        "text",
        "place.country_code",
        F.col("place.name").alias("place_name"),
    ).dropna(subset=["country_code", "place_name"])
    group_cols = ["word", "country_code", "place_name"]
    level = (
        F.when(F.col("country_code").isNull(), "all")
        .when(F.col("place_name").isNull(), "country")
        .otherwise("place")
    )
    return (
        match_keywords(posts_with_place, keywords)
        .drop("text")
        .distinct()
        .groupingSets([group_cols[:1], group_cols[:2], group_cols], *group_cols)
        .agg(F.count("*").alias("posts"), F.count_distinct("user_id").alias("authors"))
        .select(
            "word",
            level.alias("level"),
            "country_code",
            "place_name",
            "posts",
            "authors",
        )
        .fillna("", ["country_code", "place_name"])
    )


def label_collisions(posts: DataFrame) -> DataFrame:
    """Find labels shared by multiple place ids, due to identical names or stripped non-ASCII characters."""
    label_counts = (
        posts.select("post_id", "place.id", "place.name", "place.country_code")
        .dropna()
        .distinct()
        .groupBy(
            F.lower(place_label("name", "country_code")).alias("place"), "id", "name"
        )
        .agg(F.count("*").alias("posts"))
    )
    name_stats = label_counts.groupBy("place").agg(
        F.count_distinct("name").alias("names"), F.sum("posts").alias("posts")
    )
    id_stats = (
        label_counts.groupBy("place", "id")
        .agg(F.sum("posts").alias("posts"))
        .groupBy("place")
        .agg(
            F.count("*").alias("place_ids"),
            F.min(F.struct(-F.col("posts"), "id"))["id"].alias("main_place_id"),
            F.max("posts").alias("main_posts"),
        )
    )
    return (
        id_stats.filter(F.col("place_ids") > 1)
        .join(name_stats, "place")
        .select("place", "place_ids", "names", "posts", "main_place_id", "main_posts")
    )


def _exact_point() -> Column:
    return parse_point(F.col("coordinates.coordinates"))


def _rings() -> Column:
    return F.col("place.bounding_box.coordinates")


def _post_extent() -> Column:
    """Return a post's exact point as a zero-area bounding box, falling back to its place's extent."""
    lon = _exact_point()["lon"]
    lat = _exact_point()["lat"]
    return F.coalesce(make_bbox(lon, lat, lon, lat), polygon_bbox(_rings()))


def _cell_index(degrees: Column, cell_size: Column) -> Column:
    """Return the grid index of a coordinate. Values outside [-180, 180] are clamped to the outermost cells."""
    return F.floor(
        F.least(F.greatest(degrees, F.lit(-180.0)), F.lit(180.0)) / cell_size
    )


def _explode_grid_cells(df: DataFrame, bbox: Column, cell_size: Column) -> DataFrame:
    """Explode each row into one row per grid cell ``x, y`` that its bounding box intersects."""
    return (
        df.filter(bbox.isNotNull())
        .withColumn(
            "x",
            F.explode(
                F.sequence(
                    _cell_index(bbox["west"], cell_size),
                    _cell_index(bbox["east"], cell_size),
                )
            ),
        )
        .withColumn(
            "y",
            F.explode(
                F.sequence(
                    _cell_index(bbox["south"], cell_size),
                    _cell_index(bbox["north"], cell_size),
                )
            ),
        )
    )
