"""Check sketches and samples against exact results computed in plain Python."""

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from tests.brute_force import Tables
from tests.helpers import flat_posts, rows, stop_list, make_words_df
from wordwake.operators.estimates import (
    approx_distinct_connections,
    heavy_connections,
    sample_posts,
)
from wordwake.plans import estimates

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


@pytest.fixture(scope="module", params=["edge cases", "sample data"])
def tables(request, awkward_dir, data_dir):
    return Tables(awkward_dir if request.param == "edge cases" else data_dir / "sf0.1")


def is_epoch_millis(text: str | None) -> bool:
    return text is not None and text.isascii() and text.isdigit() and len(text) <= 13


def fraction_within_tolerance(
    estimated: dict, exact: dict, rel_tol: float, abs_tol: int
) -> float:
    assert estimated.keys() == exact.keys()
    return sum(
        abs(estimated[key] - value) <= max(rel_tol * value, abs_tol)
        for key, value in exact.items()
    ) / len(exact)


def test_daily_and_overall_reach_are_within_tolerance(spark, tables):
    authors = defaultdict(set)
    valid_posts = [
        post
        for post in tables.archived
        if post["user_id"] is not None and is_epoch_millis(post["timestamp_ms"])
    ]
    for word, posts in tables.matches(valid_posts).items():
        for post in posts:
            for period in (
                "all",
                f"{EPOCH + timedelta(milliseconds=int(post['timestamp_ms'])):%Y-%m-%d}",
            ):
                authors[word, period].add(post["user_id"])
    exact = {key: len(users) for key, users in authors.items()}
    estimated = {
        (word, period): n
        for word, period, n in rows(
            estimates.approx_keyword_reach(spark, tables.folder)
        )
    }
    assert fraction_within_tolerance(estimated, exact, 0.05, 2) == 1


def test_breadth_is_within_tolerance_and_post_counts_are_exact(spark, tables):
    neighbours = defaultdict(set)
    for terms in {frozenset(tables.terms(post)) for post in tables.flat}:
        for term in terms:
            neighbours[term] |= terms
    exact = {term: len(others) for term, others in neighbours.items()}
    result = rows(estimates.approx_connection_breadth(spark, tables.folder))
    assert {term: post_count for term, post_count, _ in result} == tables.term_counts(
        tables.flat
    )
    estimated = {term: connections for term, _, connections in result}
    assert fraction_within_tolerance(estimated, exact, 0.1, 2) == 1


def test_approx_top_connections_are_within_error_bound(spark, tables):
    estimates_by_word = defaultdict(dict)
    for word, _, term, estimate in rows(
        estimates.approx_top_connections(spark, tables.folder)
    ):
        estimates_by_word[word][term] = estimate
    for word, posts in tables.matches(tables.flat).items():
        exact, estimated = tables.term_counts(posts), estimates_by_word.pop(word, {})
        assert len(estimated) == min(10, len(exact))
        assert list(estimated) == sorted(
            estimated, key=lambda term: (estimated[term], term), reverse=True
        )
        assert all(
            abs(estimate - exact[term]) <= 0.005 * len(posts)
            for term, estimate in estimated.items()
        )
        max_omitted_count = max(
            (total for term, total in exact.items() if term not in estimated), default=0
        )
        assert all(
            max_omitted_count <= exact[term] + 0.01 * len(posts) for term in estimated
        )
    assert not estimates_by_word


def test_keyword_with_long_posts_gets_enough_sketches_to_meet_error_bound(spark):
    texts = [
        " ".join(["rain", *(f"w{post}-{n}" for n in range(50)), "wind" * (post % 2)])
        for post in range(20)
    ]
    posts = flat_posts(spark, [(0, text, None) for text in texts])
    result = heavy_connections(
        posts, make_words_df(spark, "rain"), stop_list(spark), k=3, slots=16
    )
    assert rows(result) == [
        ("rain", 1, "rain", 20),
        ("rain", 2, "wind", 10),
        ("rain", 3, "w9-9", 1),
    ]


def test_overflowing_sketches_merge_within_error_bound_and_return_full_top_k(spark):
    texts = [f"rain {'wind' * (n % 2)} a{n} b{n}" for n in range(4000)]
    posts = flat_posts(spark, [(0, text, None) for text in texts]).repartition(5)
    result = rows(
        heavy_connections(
            posts,
            make_words_df(spark, "rain"),
            stop_list(spark),
            error=0.05,
            slots=1024,
        )
    )
    assert [term for _, _, term, _ in result[:2]] == ["rain", "wind"]
    assert [estimate for *_, estimate in result] == pytest.approx(
        [4000, 2000, *[1] * 8], abs=200
    )
    assert len({term for _, _, term, _ in result}) == 10


def test_duplicate_posts_do_not_change_breadth(spark):
    text = " ".join(f"w{n}" for n in range(600))

    def estimate_breadth(*texts):
        result = approx_distinct_connections(
            flat_posts(spark, [(0, text, None) for text in texts]),
            stop_list(spark, "w0"),
        )
        return set(rows(result, "posts", "connections"))

    ((_, estimate),) = estimate_breadth(text)
    assert estimate_breadth(text, text, text.upper()) == {(3, estimate)}


def test_lag_quantiles_are_within_rank_error(spark, tables):
    lags = defaultdict(list)
    for post in tables.flat:
        if is_epoch_millis(post["time_ms"]):
            arrival_ms = (post["arrived_at"] - EPOCH) // timedelta(milliseconds=1)
            lags[post["arrived_at"].replace(minute=0, second=0, microsecond=0)].append(
                arrival_ms - int(post["time_ms"])
            )
    for hour, post_count, *quantiles, max_lag in rows(
        estimates.approx_lag_quantiles(spark, tables.folder)
    ):
        sorted_lags = sorted(lags.pop(hour))
        assert (post_count, max_lag) == (len(sorted_lags), sorted_lags[-1])
        for probability, lag in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = math.floor((probability - 0.005) * post_count)
            max_rank = math.ceil((probability + 0.005) * post_count)
            assert lag in sorted_lags[max(min_rank - 1, 0) : max_rank]
    assert not lags


def test_samples_are_distinct_matches_with_exact_totals(spark, tables):
    samples_by_word = defaultdict(list)
    for word, *sample_row in rows(estimates.sample_keyword_posts(spark, tables.folder)):
        samples_by_word[word].append(sample_row)
    for word, posts in tables.matches(tables.flat).items():
        row_numbers, ids, texts, totals = zip(*samples_by_word.pop(word))
        assert row_numbers == tuple(range(1, min(20, len(posts)) + 1))
        assert len(set(ids)) == len(ids) and set(totals) == {len(posts)}
        assert set(zip(ids, texts)) <= {
            (post["message_id"], post["text"]) for post in posts
        }
    assert not samples_by_word


def test_sampling_is_uniform_and_deterministic(spark):
    words = " ".join(f"k{n}" for n in range(100))
    posts = flat_posts(spark, [(n, words, None) for n in range(200)])
    keywords = make_words_df(spark, words)
    sample = rows(sample_posts(posts, keywords), "word", "message_id")
    assert sample == rows(
        sample_posts(posts.repartition(7), keywords), "word", "message_id"
    )
    quartile_counts = Counter((message_id - 1) // 50 for _, message_id in sample)
    assert all(430 < quartile_counts[quartile] < 570 for quartile in range(4))
