"""Test the geography, association, timeline and saved query operators against hand-computed results."""

import pytest

from tests.helpers import at, flat_posts, make_df, rows, stop_list, make_words_df
from wordwake.operators import association, geography, timeline
from wordwake.operators.matching import match_keywords, query_hits
from wordwake.sources import schemas

HOUR, DAY = 3600, 86_400


def make_post(
    post_id, point=None, bbox=None, name="Oslo", country="NO", place_id=None, user=1
):
    west, south, east, north = bbox or (None,) * 4
    polygon = {
        "coordinates": [[[west, south], [east, south], [east, north], [west, north]]]
    }
    place = {
        "id": place_id or name,
        "name": name,
        "country_code": country,
        "bounding_box": polygon,
    }
    point_geometry = point and {"coordinates": point}
    return {
        "post_id": post_id,
        "text": "rain",
        "user_id": user,
        "coordinates": point_geometry,
        "place": bbox and place,
    }


@pytest.fixture
def rain(spark):
    return make_words_df(spark, "rain")


@pytest.fixture
def archive(spark):
    return lambda *posts: make_df(spark, schemas.ARCHIVED_POSTS, posts)


@pytest.fixture
def weather(spark):
    posts = [
        ("rain wind", "Oslo"),
        ("rain wind", "OSLO"),
        ("rain", "Rome"),
        ("wind", "Rome"),
        ("sun", "Rome"),
    ]
    return flat_posts(
        spark,
        [
            (n, text, place)
            for n, (text, place) in enumerate([*posts, ("sun wind", "Rome")])
        ],
    )


def test_bbox_match_prefers_point_over_place_and_includes_boundary(spark, archive):
    posts_df = archive(
        make_post(1, [10, 5]),
        make_post(2, [11, 5], (0, 0, 5, 5)),
        make_post(3, None, (10, 10, 30, 30)),
        make_post(4),
    )
    boxes_df = make_df(
        spark, schemas.FEED_BOXES, [(1, 0, 0, 10, 10), (2, 11, 0, 40, 40)]
    )
    actual = rows(geography.posts_in_boxes(posts_df, boxes_df))
    assert actual == [
        (1, 1, "point"),
        (1, 3, "place"),
        (2, 2, "point"),
        (2, 3, "place"),
    ]
    assert rows(geography.within_box(posts_df, 0, 0, 10, 10), "post_id") == [(1,), (3,)]


def test_reverse_geocoding_selects_smallest_enclosing_place(archive):
    posts_with_place = make_post(1, None, (0, 0, 20, 20), "land"), make_post(
        2, None, (4, 4, 5, 5), "town"
    )
    posts_df = archive(*posts_with_place, make_post(3, [4.5, 5]), make_post(4, [6, 5]))
    geocoded_df = geography.reverse_geocode_posts(
        posts_df, geography.place_extents(posts_df)
    )
    assert rows(geocoded_df, "post_id", "place_id") == [(3, "town"), (4, "land")]


def test_heat_grid_floors_coordinates_and_uses_place_centroid(archive, rain):
    posts_df = archive(
        make_post(1, [-0.5, 2.9]),
        make_post(1, [-0.5, 2.9]),
        make_post(2, None, (-3, 2, 2, 3)),
        make_post(3, [0, 3]),
    )
    assert rows(
        geography.heat_grid(posts_df, rain), "cell_lon", "cell_lat", "posts"
    ) == [(-1, 2, 2), (0, 3, 1)]


def test_rollup_counts_distinct_authors_at_each_level(archive, rain):
    bbox = (0, 0, 1, 1)
    posts_df = archive(
        make_post(1, None, bbox),
        make_post(2, None, bbox, "Bergen"),
        make_post(3, None, bbox, "Rome", "IT", user=2),
    )
    rollup_df = geography.country_rollup(posts_df, rain)
    expected = [
        ("all", 3, 2),
        ("country", 1, 1),
        ("country", 2, 1),
        *[("place", 1, 1)] * 3,
    ]
    assert rows(rollup_df, "level", "posts", "authors") == expected


def test_place_labels_collide_after_lowercasing_and_stripping_non_ascii(archive):
    places = [
        ("Oslo", "a"),
        ("OSLO", "b"),
        ("東京", "c"),
        ("大阪", "d"),
        ("Bergen", "e"),
    ]
    posts_df = archive(
        *[
            make_post(n, None, (0, 0, 1, 1), name, place_id=place_id)
            for n, (name, place_id) in enumerate(places)
        ]
    )
    assert rows(geography.label_collisions(posts_df), "place", "posts") == [
        (", no", 2),
        ("oslo, no", 2),
    ]


def test_computes_lift_place_affinity_and_jaccard_overlap(spark, weather, rain):
    lift_df = association.connection_lift(
        weather, rain, stop_list(spark), min_together=2
    )
    assert rows(lift_df) == [
        ("rain", "rain", 3, 3, 3, 2.0),
        ("rain", "wind", 2, 3, 4, 1.0),
    ]
    affinity_df = association.place_affinity(weather, rain, min_posts=1)
    assert rows(affinity_df) == [
        ("rain", "oslo", 2, 2, 3, 2.0),
        ("rain", "rome", 1, 4, 3, 0.5),
    ]
    overlap_df = association.keyword_overlap(
        weather, make_words_df(spark, "rain wind sun")
    )
    assert rows(overlap_df) == [
        ("rain", "wind", 2, 3, 4, 0.4),
        ("sun", "wind", 1, 2, 4, 0.2),
    ]


def test_cosine_similarity_excludes_self_pairs(spark, rain):
    connections = [
        ("rain", "rain", 99),
        ("rain", "a", 3),
        ("rain", "b", 4),
        ("hail", "b", 7),
        ("sun", "c", 1),
    ]
    similarity_df = association.similar_words(
        make_df(spark, schemas.CONNECTIONS, connections), rain
    )
    assert rows(similarity_df) == [("rain", 1, "hail", pytest.approx(0.8), 1)]


def test_trends_compare_with_previous_day_only(spark, rain):
    events = [
        (0, "rain wind hail"),
        (DAY, "rain wind"),
        (DAY, "rain wind"),
        (2 * DAY, "rain hail"),
    ]
    posts_df = flat_posts(spark, [(seconds, text, None) for seconds, text in events])
    assert rows(
        timeline.trending_connections(posts_df, rain, stop_list(spark, "rain")).drop(
            "word"
        )
    ) == [
        (at(DAY).date(), 1, "wind", 2, 1),
        (at(2 * DAY).date(), 1, "hail", 1, 0),
    ]


def test_earliest_tied_peak_is_selected_and_ends_at_empty_hour(spark):
    counts = [
        ("rain", 0, 1),
        ("rain", 1, 8),
        ("rain", 2, 8),
        ("rain", 3, 4),
        ("wind", 0, 3),
        ("wind", 2, 3),
    ]
    hourly_df = make_df(
        spark,
        "word string, hour_start timestamp, posts long",
        [(word, at(hour * HOUR), count) for word, hour, count in counts],
    )
    assert rows(timeline.reaction_peaks(hourly_df)) == [
        ("rain", 21, at(HOUR), 8, 1, 2),
        ("wind", 6, at(0), 3, 0, 1),
    ]


def test_place_counts_as_new_only_on_first_occurrence(spark, rain):
    events = [(0, "Oslo"), (1, "oslo"), (2 * HOUR, "Oslo"), (2 * HOUR, "Rome")]
    spread_df = timeline.keyword_spread(
        match_keywords(
            flat_posts(spark, [(seconds, "rain", place) for seconds, place in events]),
            rain,
        )
    )
    assert rows(spread_df) == [
        ("rain", at(0), 2, 1, 1, 1),
        ("rain", at(2 * HOUR), 2, 2, 1, 2),
    ]


def test_multi_token_saved_query_matches_each_post_once(spark, weather):
    queries_df = make_df(
        spark,
        schemas.STORED_QUERIES,
        enumerate(["RAIN", "rain-wind", "sun/hail", "hail", "!!!"]),
    )
    assert rows(
        query_hits(weather, queries_df), "query_id", "posts", "first_seen", "last_seen"
    ) == [
        (0, 3, at(0), at(2)),
        (1, 5, at(0), at(5)),
        (2, 2, at(4), at(5)),
        (3, 0, None, None),
        (4, 0, None, None),
    ]
