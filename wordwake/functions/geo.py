"""Points and bounding boxes in degrees. Coordinates do not wrap around the antimeridian.

A bounding box is a struct of inclusive ``west``, ``south``, ``east`` and ``north`` bounds.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

BBOX_SIDES = ("west", "south", "east", "north")


def make_point(lon: Column, lat: Column) -> Column:
    """Return a struct of ``lon`` and ``lat``, or null if either coordinate is out of range."""
    in_range = lon.between(-180, 180) & lat.between(-90, 90)
    return F.when(in_range, F.struct(lon.alias("lon"), lat.alias("lat")))


def parse_point(coordinates: Column) -> Column:
    """Return the point for an array of exactly one valid longitude and latitude, else null."""
    return F.when(
        F.size(coordinates) == 2,
        make_point(F.get(coordinates, 0), F.get(coordinates, 1)),
    )


def make_bbox(west: Column, south: Column, east: Column, north: Column) -> Column:
    """Return a bounding box, or null if any bounds are missing or inverted."""
    bounds = [
        bound.alias(name) for bound, name in zip((west, south, east, north), BBOX_SIDES)
    ]
    return F.when((west <= east) & (south <= north), F.struct(*bounds))


def polygon_bbox(rings: Column) -> Column:
    """Return the minimum bounding box of a polygon's rings, ignoring nulls at any nesting level."""
    vertices = F.flatten(F.array_compact(rings))
    lons = F.transform(vertices, lambda vertex: F.get(vertex, 0))
    lats = F.transform(vertices, lambda vertex: F.get(vertex, 1))
    return make_bbox(
        F.array_min(lons), F.array_min(lats), F.array_max(lons), F.array_max(lats)
    )


def bbox_centre(bbox: Column) -> Column:
    """Return the centre point of a bounding box."""
    return make_point(
        (bbox["west"] + bbox["east"]) / 2, (bbox["south"] + bbox["north"]) / 2
    )


def bboxes_intersect(bbox_a: Column, bbox_b: Column) -> Column:
    """Return whether two bounding boxes overlap or touch."""
    return (
        (bbox_a["west"] <= bbox_b["east"])
        & (bbox_b["west"] <= bbox_a["east"])
        & (bbox_a["south"] <= bbox_b["north"])
        & (bbox_b["south"] <= bbox_a["north"])
    )
