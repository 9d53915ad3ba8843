"""Test counting on a small hand-computed example, from raw posts to second-degree connections."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import at, make_df, make_payload, rows, stop_list, make_words_df
from wordwake.operators import counts, expiry, reports
from wordwake.operators.matching import match_keywords, match_tracked
from wordwake.operators.posts import (
    clean_messages,
    parse_raw,
    reject_counts,
    usable_posts,
)
from wordwake.operators.ranking import top_items
from wordwake.sources import schemas


@pytest.fixture(scope="module")
def feed(spark):
    posts = [
        (0, make_payload("Rain in the city #Storm")),
        (600, make_payload("rain, rain and wind #storm #storm", "São Paulo", "BR")),
        (1799, make_payload("rainbow over the city")),
        (1800, make_payload("wind and RAIN")),
        (1900, make_payload("rain again #")),
        (2000, make_payload("rain", place=None)),
        (2100, make_payload("wind farm", "Bergen")),
    ]
    return make_df(
        spark,
        schemas.MESSAGES,
        [
            (message_id, at(seconds), payload)
            for message_id, (seconds, payload) in enumerate(posts, 1)
        ],
    )


@pytest.fixture(scope="module")
def stop(spark):
    return stop_list(spark, "a and in is of the to #")


@pytest.fixture(scope="module")
def rain(spark, feed):
    return match_keywords(clean_messages(feed), make_words_df(spark, "rain"))


def test_keywords_match_by_token_and_once_per_post(spark):
    texts = [
        "#RAIN!",
        "acid rain",
        "acid",
        "rainbow rain's rain_day rain.today",
        "!!!",
        None,
    ]
    posts_df = make_df(spark, "n int, text string", list(enumerate(texts)))
    matches_df = match_keywords(posts_df, make_words_df(spark, "Rain acid-rain !!!"))
    assert rows(matches_df, "n", "word") == [
        (0, "Rain"),
        (0, "acid-rain"),
        (1, "Rain"),
        (1, "acid-rain"),
        (2, "acid-rain"),
    ]


def test_tracking_period_includes_start_and_excludes_end(spark, feed):
    periods_df = make_df(
        spark,
        "word string, valid_from timestamp, valid_to timestamp",
        [("rain", at(600), at(1800))],
    )
    assert rows(match_tracked(clean_messages(feed), periods_df), "message_id") == [(2,)]


def test_terms_count_once_per_post_and_ties_sort_by_term_descending(rain, stop):
    ranking = rows(
        top_items(counts.term_counts(rain, stop), "term"), "rank", "term", "total"
    )
    assert ranking == [
        (1, "rain", 3),
        (2, "wind", 2),
        (3, "#storm", 2),
        (4, "rain,", 1),
        (5, "city", 1),
    ]


def test_merged_partial_counts_match_full_counts(rain, stop):
    left_df, right_df = (
        counts.term_counts(rain.filter(predicate), stop)
        for predicate in ("message_id = 2", "message_id <> 2")
    )
    assert rows(counts.merge_counts(left_df, right_df, ["word", "term"])) == rows(
        counts.term_counts(rain, stop)
    )


def test_self_pairs_can_be_excluded(rain, stop):
    terms = rows(counts.term_counts(rain, stop, include_self=False), "term")
    assert terms == [("#storm",), ("city",), ("rain,",), ("wind",)]


def test_places_are_lowercased_and_stored_tags_preserve_case(rain):
    assert rows(counts.place_counts(rain), "place", "total") == [
        ("oslo, no", 2),
        ("so paulo, br", 1),
    ]
    assert rows(counts.tag_counts(rain, F.col("hashtags")), "term", "total") == [
        ("Storm", 1),
        ("storm", 2),
    ]


def test_counts_hashtag_occurrences_and_rejects_in_raw_posts(spark, feed):
    parsed_df = parse_raw(feed)
    matches_df = match_keywords(usable_posts(parsed_df), make_words_df(spark, "rain"))
    assert rows(counts.hashtag_counts(matches_df), "term", "total") == [
        ("nohashtags", 1),
        ("storm", 3),
    ]
    assert rows(reject_counts(parsed_df), "reason", "messages") == [
        ("no_place", 1),
        ("usable", 6),
    ]


@pytest.mark.parametrize(
    "now, totals", [(1799, [(2,)]), (1800, [(1,)]), (2999, [(1,)]), (3000, [])]
)
def test_count_resets_after_gap_equal_to_ttl(rain, now, totals):
    assert rows(expiry.live_counts(rain, ["word"], F.lit(at(now))), "total") == totals


def test_snapshots_include_counts_until_expiry(rain):
    actual = rows(expiry.snapshots(rain, ["word"], every=600), "as_of", "total")
    assert actual == [
        (at(0), 1),
        (at(600), 2),
        (at(1200), 2),
        (at(1800), 1),
        (at(2400), 1),
    ]


def test_expansion_applies_top_k_before_excluding_seeds(spark, rain, stop):
    assert rows(
        reports.expansion(
            counts.term_counts(rain, stop), make_words_df(spark, "rain"), k=2
        )
    ) == [("wind", 1, 2)]


def test_second_degree_keeps_paths_back_to_the_seed(spark, feed, stop):
    connections_df = counts.term_counts(
        match_keywords(clean_messages(feed), make_words_df(spark, "rain wind")), stop
    )
    assert rows(
        reports.second_degree(connections_df, make_words_df(spark, "rain"), k=2)
    ) == [
        ("rain", 1, "rain", 3, 1, "rain", 3),
        ("rain", 1, "rain", 3, 2, "wind", 2),
        ("rain", 2, "wind", 2, 1, "wind", 3),
        ("rain", 2, "wind", 2, 2, "rain", 2),
    ]
