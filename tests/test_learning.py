"""Test each model against a naive baseline on held-out data, and on degenerate training inputs."""

from collections import Counter, defaultdict
from contextlib import suppress
from datetime import timedelta
from pathlib import Path
from statistics import mean

import numpy as np
import pytest

from tests.brute_force import Tables, tokens
from tests.helpers import (
    at,
    flat_posts,
    make_df,
    epoch_millis_at,
    rows,
    settings,
    stop_list,
    make_words_df,
)
from wordwake.learning import classifiers, topics, vectors
from wordwake.learning.artifacts import load_model
from wordwake.learning.forecast import forecast_volume
from wordwake.learning.topics import learn_topics
from wordwake.operators.joins import BROADCAST_BYTES_SETTING
from wordwake.plans import learning
from wordwake.plans.learning import TRAINING_CUTOFF
from wordwake.sources import schemas
from wordwake.sources.tables import Table, replace_table


@pytest.fixture(scope="module")
def tables(data_dir):
    return Tables(data_dir / "sf0.1")


def get_hashtags(post: dict) -> set[str]:
    return {tag.lower() for tag in post["hashtags"] or [] if tag is not None}


def count_pairs_within_groups(group_sizes: Counter) -> int:
    return sum(size * (size - 1) for size in group_sizes.values())


def generate_random_posts(spark, count: int, words: int):
    """Generate synthetic twelve-word posts from a vocabulary of size `words`."""
    word_ids = np.random.default_rng(0).integers(words, size=(count, 12))
    return flat_posts(
        spark, [(0, " ".join(f"w{n}" for n in row), None) for row in word_ids]
    )


def get_shuffle_file_sizes(spark) -> dict[Path, int]:
    sizes = {}
    for folder in (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    ):
        for file in Path(folder).glob("*/shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[file] = file.stat().st_size
    return sizes


def test_country_classifier_beats_majority_class_baseline(spark, tables):
    result = rows(
        learning.learn_post_country(spark, tables.folder),
        "country_code",
        "predicted",
        "confidence",
    )
    assert all(
        predicted and 0 <= confidence <= 1 for _, predicted, confidence in result
    )
    labelled = [(country, predicted) for country, predicted, _ in result if country]
    baseline_accuracy = max(Counter(country for country, _ in labelled).values()) / len(
        labelled
    )
    assert (
        mean(country == predicted for country, predicted in labelled)
        > baseline_accuracy + 0.12
    )


def test_saved_country_model_predicts_on_empty_text(spark, tmp_path):
    posts = [
        {
            "post_id": n,
            "text": text,
            "timestamp_ms": epoch_millis_at(time),
            "place": {"country_code": country},
        }
        for n, (time, text, country) in enumerate(
            [(0, "fjord", "NO"), (9, "", "NO"), (0, "new", ""), (9, None, "NO")]
        )
    ]
    predictions = classifiers.predict_countries(
        make_df(spark, schemas.ARCHIVED_POSTS, posts * 2), at(5), str(tmp_path)
    )
    assert rows(predictions) == [(1, "NO", "NO", 1.0), (2, None, "NO", 1.0)]
    assert rows(
        Table(
            spark, f"{tmp_path}/evaluation", "accuracy double", file_format="json"
        ).read()
    ) == [(1.0,)]
    top_k = classifiers.predict_top_k(
        load_model(spark, str(tmp_path)),
        make_df(spark, "words array<string>", [([],)]),
        3,
    )
    assert rows(top_k, "guesses") == [([{"probability": 1.0, "answer": "NO"}],)]


def test_hashtag_suggestions_beat_top_three_popularity_baseline(spark, tables):
    posts = [post for post in tables.flat if post["text"] is not None]
    tag_counts = Counter(
        tag
        for post in posts
        if post["arrived_at"] < TRAINING_CUTOFF
        for tag in get_hashtags(post)
    )
    labels = sorted(tag_counts, key=lambda tag: (tag_counts[tag], tag), reverse=True)[
        :50
    ]
    holdout_tags = {
        post["message_id"]: get_hashtags(post)
        for post in posts
        if post["arrived_at"] >= TRAINING_CUTOFF
    }

    suggested = defaultdict(set)
    for message_id, tag in rows(
        learning.learn_hashtag_suggestions(spark, tables.folder), "message_id", "tag"
    ):
        suggested[message_id].add(tag)
    assert suggested.keys() == holdout_tags.keys()
    assert all(len(tags.intersection(labels)) == 3 for tags in suggested.values())
    labelled = {
        message_id: tags
        for message_id, tags in holdout_tags.items()
        if tags.intersection(labels)
    }
    baseline_hit_rate = mean(
        bool(tags.intersection(labels[:3])) for tags in labelled.values()
    )
    assert (
        mean(
            bool(tags & suggested[message_id]) for message_id, tags in labelled.items()
        )
        > baseline_hit_rate + 0.2
    )


def test_posts_with_the_same_tag_tend_to_share_a_topic(spark, tables):
    result = rows(learning.learn_post_topics(spark, tables.folder))
    assert all(0 <= topic < 20 and 0 < weight <= 1 for _, topic, weight in result)
    topic_by_message = {message_id: topic for message_id, topic, _ in result}
    posts = [
        post
        for post in tables.flat
        if any("#" not in term for term in tables.terms(post))
    ]
    assert topic_by_message.keys() == {post["message_id"] for post in posts}

    tag_topics = [
        (post["hashtags"][0].lower(), topic_by_message[post["message_id"]])
        for post in posts
        if post["hashtags"]
    ]
    same_tag_agreement = count_pairs_within_groups(
        Counter(tag_topics)
    ) / count_pairs_within_groups(Counter(tag for tag, _ in tag_topics))
    baseline_agreement = (
        count_pairs_within_groups(Counter(topic_by_message.values())) / len(posts) ** 2
    )
    assert same_tag_agreement > 4 * baseline_agreement


def test_disjoint_vocabularies_produce_separate_topics(spark, tmp_path):
    texts = ["rain wind storm #x", "goal match keeper #x"] * 10 + [
        "unheard",
        "#only the",
        None,
    ]
    posts = flat_posts(spark, [(0, text, None) for text in texts])
    *common_rows, rare_row = rows(
        learn_topics(
            posts, stop_list(spark, "the"), str(tmp_path), topics=2, iterations=4
        )
    )
    assert (
        len({topic for _, topic, _ in common_rows})
        == len({(n % 2, topic) for n, topic, _ in common_rows})
        == 2
    )
    assert rare_row[0] == 21 and rare_row[2] > 0.5
    top_terms = (
        Table(spark, f"{tmp_path}/top_terms", "topic int, rank int, term string")
        .read()
        .filter("rank <= 3")
    )
    assert rows(top_terms.filter(f"topic = {common_rows[0][1]}"), "term") == [
        ("rain",),
        ("storm",),
        ("wind",),
    ]


def test_topic_model_retains_full_vocabulary_including_rare_terms(spark, tmp_path):
    texts = [" ".join(f"w{post}-{n}" for n in range(50)) for post in range(500)]
    posts = flat_posts(spark, [(0, text, None) for text in texts])
    assert (
        learn_topics(
            posts, stop_list(spark), str(tmp_path), topics=3, iterations=1
        ).count()
        == 500
    )
    model = Table(
        spark, f"{tmp_path}/model", "term string, log_probability array<double>"
    ).read()
    terms, log_probabilities = zip(*rows(model))
    assert list(terms) == sorted(" ".join(texts).split())
    assert np.exp(log_probabilities).sum(axis=0) == pytest.approx([1, 1, 1])


def test_topic_training_bounds_shuffle_disk_usage_without_broadcast(
    spark, tmp_path, monkeypatch
):
    posts = generate_random_posts(spark, 5000, words=500).coalesce(2)
    existing_files = get_shuffle_file_sizes(spark)
    shuffle_bytes = []

    def measure_and_save(*args):
        shuffle_bytes.append(
            sum(
                size
                for file, size in get_shuffle_file_sizes(spark).items()
                if file not in existing_files
            )
        )
        return replace_table(*args)

    monkeypatch.setattr(topics, "replace_table", measure_and_save)
    stop_words = stop_list(spark)
    with settings(spark, {BROADCAST_BYTES_SETTING: "0"}):
        assert (
            learn_topics(posts, stop_words, str(tmp_path), iterations=4).count() == 5000
        )
    bytes_per_exchange = 2 * 500 * 20 * 8
    assert 0 < max(shuffle_bytes) < 4 * bytes_per_exchange


def test_topics_are_independent_of_block_size(spark, tmp_path, monkeypatch):
    posts = generate_random_posts(spark, 300, words=400).coalesce(1)
    single_block = rows(
        learn_topics(
            posts, stop_list(spark), f"{tmp_path}/whole", topics=3, iterations=2
        )
    )
    monkeypatch.setattr(topics, "_OCCURRENCES_PER_BLOCK", 1000)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "45"}):
        multi_block = rows(
            learn_topics(
                posts, stop_list(spark), f"{tmp_path}/cut", topics=3, iterations=2
            )
        )
    assert np.array(multi_block) == pytest.approx(np.array(single_block), abs=1e-12)

    model = rows(
        Table(
            spark, f"{tmp_path}/cut/model", "term string, log_probability array<double>"
        ).read()
    )
    ranked = [
        sorted(((log_probs[topic], term) for term, log_probs in model), reverse=True)[
            :10
        ]
        for topic in range(3)
    ]
    expected = [
        (topic, rank, term)
        for topic in range(3)
        for rank, (_, term) in enumerate(ranked[topic], 1)
    ]
    assert (
        rows(
            Table(
                spark, f"{tmp_path}/cut/top_terms", "topic int, rank int, term string"
            ).read()
        )
        == expected
    )


def test_related_words_cooccur_more_often_than_chance(spark, tables):
    texts = [post["text"] for post in tables.flat if post["text"] is not None]
    posts_by_token = defaultdict(set)
    for post_index, text in enumerate(texts):
        for token in tokens(text):
            posts_by_token[token].add(post_index)
    vocabulary = {
        token for token, posts in posts_by_token.items() if len(posts) >= 20
    } - tables.stop

    pairs = rows(learning.learn_related_words(spark, tables.folder), "word", "related")
    known_keywords = [word for word in tables.keywords if word.lower() in vocabulary]
    assert Counter(word for word, _ in set(pairs)) == dict.fromkeys(known_keywords, 10)
    assert all(related in vocabulary - {word.lower()} for word, related in pairs)
    post_sets = [
        (posts_by_token[word.lower()], posts_by_token[related])
        for word, related in pairs
    ]
    assert (
        mean(
            len(left & right) * len(texts) > len(left) * len(right)
            for left, right in post_sets
        )
        > 0.7
    )


def test_blockwise_search_finds_exact_nearest_neighbours(spark, monkeypatch):
    monkeypatch.setattr(vectors, "_KEYWORDS_PER_BLOCK", 1)
    monkeypatch.setattr(vectors, "_TOKENS_PER_BLOCK", 2)
    embeddings = (
        np.random.default_rng(0)
        .normal(size=(30, vectors.DIMENSIONS))
        .astype(np.float32)
    )
    embeddings_df = make_df(
        spark,
        "token string, vector array<float>",
        [(f"t{n}", row) for n, row in enumerate(embeddings)],
    )
    unit_vectors = embeddings / np.linalg.norm(embeddings, axis=1, keepdims=True)
    expected = [
        (f"T{n}", rank, f"t{np.argsort(-unit_vectors @ unit_vectors[n])[rank]}")
        for n in (0, 1)
        for rank in (1, 2, 3)
    ]
    result = vectors.find_nearest_words(
        embeddings_df, make_words_df(spark, "T0 T1 unknown"), k=3
    )
    assert rows(result, "word", "rank", "related") == expected


def test_forecasts_beat_training_mean_baseline(spark, tables):
    first_hour = min(post["arrived_at"] for post in tables.flat).replace(
        minute=0, second=0, microsecond=0
    )
    training_hours = (TRAINING_CUTOFF - first_hour) / timedelta(hours=1)
    actuals, training_means = {}, {}
    for word, posts in tables.matches(tables.flat).items():
        hourly_counts = Counter(
            (post["arrived_at"] - TRAINING_CUTOFF) // timedelta(hours=1)
            for post in posts
        )
        if min(hourly_counts) < 0:
            training_means[word] = (
                sum(count for hour, count in hourly_counts.items() if hour < 0)
                / training_hours
            )
            actuals |= {
                (word, TRAINING_CUTOFF + timedelta(hours=hour)): hourly_counts[hour]
                for hour in range(24)
            }

    result = rows(learning.forecast_keyword_volume(spark, tables.folder))
    assert {(word, hour): actual for word, hour, actual, _ in result} == actuals
    baseline_mae = mean(
        abs(actual - training_means[word]) for word, _, actual, _ in result
    )
    assert (
        mean(abs(actual - forecast) for _, _, actual, forecast in result)
        < 0.85 * baseline_mae
    )


def test_forecast_has_no_leakage_from_current_or_future_hours(spark, tmp_path):
    keywords = make_words_df(spark, "rain")
    baseline_posts = [
        (hour * 3600, "rain", None) for hour in range(14) for _ in range(1 + hour % 3)
    ]

    def run_forecast(posts):
        result = forecast_volume(
            flat_posts(spark, posts), keywords, at(10 * 3600), str(tmp_path), hours=4
        )
        return [forecast for _, forecast in rows(result, "hour_start", "forecast")]

    baseline = run_forecast(baseline_posts)
    with_spike = run_forecast(baseline_posts + [(12 * 3600, "rain", None)] * 50)
    assert with_spike[:3] == pytest.approx(baseline[:3])
    assert with_spike[3] != pytest.approx(baseline[3])
