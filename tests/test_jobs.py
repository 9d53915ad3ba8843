import json
from pathlib import Path

import pyarrow.parquet as pq

from tests.helpers import (
    at,
    flat_posts,
    make_df,
    read_output_lines,
    epoch_millis_at,
    make_payload,
    rows,
    stop_list,
    make_words_df,
)
from wordwake.jobs import archives, counts, keywords
from wordwake.sources import schemas
from wordwake.sources.count_tables import totals_table
from wordwake.sources.registry import KeywordRegistry
from wordwake.sources.tables import replace_table
from wordwake.sources.topics import FolderTopic


def test_clean_archive_reads_recursively_and_returns_line_counts(spark, tmp_path):
    (tmp_path / "raw/2024/02").mkdir(parents=True)
    (tmp_path / "raw/top.txt").write_text(f"{make_payload('Rain #Storm')}\nnot json\n")
    (tmp_path / "raw/2024/02/deep.txt").write_text(
        f"{make_payload('wind')}\n{make_payload('dangling #')}\n\n"
    )
    assert archives.clean_archive(spark, f"{tmp_path}/raw", f"{tmp_path}/clean") == (
        5,
        2,
    )
    assert sorted(map(json.loads, read_output_lines(f"{tmp_path}/clean")), key=str) == [
        {
            "text": "Rain #Storm",
            "hashtags": ["Storm"],
            "place": "Oslo, NO",
            "time": epoch_millis_at(0),
        },
        {
            "text": "wind",
            "hashtags": [],
            "place": "Oslo, NO",
            "time": epoch_millis_at(0),
        },
    ]


def test_compact_archive_overwrites_idempotently(spark, tmp_path):
    dated_post = {
        "post_id": 1,
        "timestamp_ms": epoch_millis_at(0),
        "place": {"bounding_box": {"coordinates": [[[1, 2]]]}},
    }
    posts = make_df(
        spark,
        schemas.ARCHIVED_POSTS,
        [dated_post, dated_post, {"post_id": 2, "timestamp_ms": "n/a"}],
    )
    compacted_df = archives.compact_archive(posts, str(tmp_path)).read()
    recompacted_table = archives.compact_archive(compacted_df, str(tmp_path))
    assert rows(recompacted_table.read()) == rows(compacted_df)
    assert rows(compacted_df, *posts.columns) == rows(posts.distinct())
    assert rows(compacted_df, "post_id", "copies") == [(1, 2), (2, 1)]
    (location,) = recompacted_table.locations()
    assert {partition.name for partition in Path(location).glob("post_day=*")} == {
        "post_day=2024-02-27",
        "post_day=unknown",
    }


def test_each_day_is_merged_once_regardless_of_order(spark, tmp_path):
    table = totals_table(spark, str(tmp_path), schemas.CONNECTIONS)
    posts = [(0, "rain", None), (86_400, "rain wind", None)]
    for batch in (posts[1:], posts):
        counts.merge_daily_counts(
            flat_posts(spark, batch),
            make_words_df(spark, "rain"),
            stop_list(spark),
            table,
        )
    assert rows(table.read()) == [("rain", "rain", 2), ("rain", "wind", 1)]


def test_merge_expiring_batch_drops_expired_rows_first_and_is_idempotent(
    spark, tmp_path
):
    stored = [
        ("rain", "lapsed", 5, at(0)),
        ("rain", "gone", 5, at(0)),
        ("rain", "live", 5, at(1)),
    ]
    table = replace_table(make_df(spark, schemas.STORED_PLACES, stored), str(tmp_path))
    batch = make_df(spark, schemas.PLACES, [("rain", "lapsed", 1), ("rain", "live", 1)])
    for _ in range(2):
        counts.merge_expiring_batch(batch, table, at(1200))
    assert rows(table.read()) == [
        ("rain", "lapsed", 1, at(1200)),
        ("rain", "live", 6, at(1200)),
    ]


def test_ranked_view_files_are_sorted_by_word_and_rank(spark, tmp_path):
    totals = [
        (word, f"t{n}", n % 3) for n in range(20) for word in ("wind", "rain", "goal")
    ]
    (location,) = counts.write_ranked_view(
        make_df(spark, schemas.CONNECTIONS, totals), "term", str(tmp_path)
    ).locations()
    arrow_tables = [pq.read_table(file) for file in Path(location).glob("*.parquet")]
    assert sum(map(len, arrow_tables)) == 60
    assert all(
        table == table.sort_by([("word", "ascending"), ("rank", "ascending")])
        for table in arrow_tables
    )


def test_reset_closes_periods_and_clears_typed_list_even_when_recorded_late(
    spark, tmp_path
):
    registry = KeywordRegistry(spark, str(tmp_path))
    requests = [
        (1, at(0), True, "old rain"),
        (2, at(20), True, "wind rain"),
        (3, at(30), False, "storm"),
    ]
    registry.register(make_df(spark, schemas.KEYWORD_REQUESTS, requests))
    keywords.reset_at(registry, at(10))
    registry.register(
        make_df(spark, schemas.KEYWORD_REQUESTS, [*requests, (4, at(10), True, "late")])
    )
    assert rows(registry.periods()) == [
        ("late", at(10), at(10), 0),
        ("old", at(0), at(10), 0),
        ("rain", at(0), at(10), 0),
        ("rain", at(20), None, 0),
        ("storm", at(30), None, 1),
        ("wind", at(20), None, 0),
    ]
    assert read_output_lines(
        *keywords.get_typed_list_table(spark, f"{tmp_path}/typed_words").locations()
    ) == ["wind", "rain"]


def test_expand_overwrites_added_keywords_and_appends_to_topic(spark, tmp_path):
    connections = make_df(
        spark, schemas.CONNECTIONS, [("rain", "wind", 2), ("goal", "match", 1)]
    )
    requests = FolderTopic(f"{tmp_path}/requests", schemas.KEYWORD_REQUESTS)
    for seed in ("rain", "goal"):
        added = keywords.expand(
            connections, make_words_df(spark, seed), requests, f"{tmp_path}/added"
        )
    assert rows(added.read(), "word") == [("match",)]
    assert rows(requests.read(spark), "words", "typed") == [
        ("match", False),
        ("wind", False),
    ]
