"""Tests for purging deleted posts from the raw archive. The malformed payloads are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.helpers import make_delete_notice, make_messages_df, make_payload, rows
from wordwake.cli import main
from wordwake.operators.deletions import with_post_ids
from wordwake.sources import schemas
from wordwake.sources.archive import Archive
from wordwake.sources.tables import Table
from wordwake.sources.topics import FolderTopic
from wordwake.streaming import feed
from wordwake.streaming.runner import StreamOptions, await_queries

DAY = 86_400


@pytest.fixture
def folder(tmp_path):
    return f"{tmp_path}/raw archive"


@pytest.fixture
def add(spark, tmp_path, folder):
    """Return a function that archives payloads for a given arrival day. Message IDs start at `10 * day`."""
    topic = FolderTopic(f"{tmp_path}/feed", file_format="parquet")

    def archive_day(day, payloads):
        topic.publish(
            make_messages_df(spark, payloads, 10 * day, day * DAY).coalesce(1)
        )
        await_queries(
            feed.archive(
                spark, topic, StreamOptions(f"{tmp_path}/state"), folder=folder
            )
        )

    return archive_day


def make_post_payload(id_str, text="rain", **fields):
    return make_payload(text, id_str=id_str, **fields)


def read_message_ids(archive):
    return [message_id for (message_id,) in rows(archive.read(), "message_id")]


def test_post_ids_require_strings_in_valid_json_objects_and_use_last_duplicate_key(
    spark,
):
    cases = [
        (make_post_payload("1"), "1", None),
        (make_post_payload(1), None, None),
        (f" {make_delete_notice('1')}\r\n", None, "1"),
        (make_delete_notice(1), None, None),
        (make_delete_notice("1")[:-1], None, None),
        (make_post_payload("1") + "x", None, None),
        (f"[{make_post_payload('1')}]", None, None),
        (None, None, None),
        ('{"id_str": "1", "id_str": "2"}', "2", None),
        ('{"id_str": "1", "id_str": 1}', None, None),
        ('{"id_str": "1", "delete": {"status": {"id_str": "1"}}}', None, "1"),
        ('{"delete": {"status": {"id_str": "1", "id_str": "2"}}}', None, "2"),
        (
            '{"delete": {"status": {"id_str": "1"}}, "delete": 5, "id_str": "3"}',
            "3",
            None,
        ),
        ('{"delete": [5], "delete": {"status": {"id_str": "1"}}}', None, "1"),
        (
            '{"delete": {"status": "gone"}, "id_str": "3", "user": {"id_str": "4", "id_str": "5"}}',
            "3",
            None,
        ),
    ]
    result = with_post_ids(make_messages_df(spark, [payload for payload, *_ in cases]))
    assert [
        row[1:] for row in rows(result, "message_id", "payload", "id_str", "deletes")
    ] == cases


def test_purge_removes_all_copies_in_any_arrival_order_and_skips_unaffected_partitions(
    spark, folder, add, capsys
):
    archive = Archive(spark, folder)
    add(
        0,
        [
            make_post_payload("a"),
            make_post_payload("b"),
            make_delete_notice("a"),
            make_delete_notice("c"),
            None,
            "junk",
        ],
    )
    add(
        1,
        [
            make_post_payload("d", in_reply_to_status_id_str="a"),
            make_delete_notice("unknown"),
        ],
    )
    (unaffected_file,) = (name for name in archive.files() if "02-28" in name)
    archive.purge()
    assert read_message_ids(archive) == [1, 2, 3, 4, 5, 10, 11]

    add(2, [make_post_payload("c"), make_post_payload("a")])
    add(3, [make_delete_notice("b"), make_delete_notice("b")])
    main(["purge", "--archive", folder])
    retired_files = capsys.readouterr().out.splitlines()
    assert len(retired_files) == 3
    for file in retired_files:
        Path(file).unlink()

    files = archive.files()
    retained_ids = [2, 3, 4, 5, 10, 11, 30, 31]
    archive.purge()
    assert (archive.files(), archive.retired_files(), read_message_ids(archive)) == (
        files,
        [],
        retained_ids,
    )
    assert unaffected_file in files
    on_disk = [
        pq.ParquetFile(file).read()
        for file in Path(folder).rglob("arrival_day=*/*.parquet")
    ]
    assert (
        sorted(n for table in on_disk for n in table["message_id"].to_pylist())
        == retained_ids
    )


def test_interrupted_purge_loses_no_data_and_cleaning_excludes_purged_posts(
    spark, tmp_path, folder, add, monkeypatch
):
    def fail_commit(*_):
        raise InterruptedError

    add(
        0,
        [
            make_post_payload("a", "regretted"),
            make_post_payload("b", "meant"),
            make_delete_notice("a"),
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_commit", fail_commit)
        Archive(spark, folder).purge()
    assert read_message_ids(Archive(spark, folder)) == [0, 1, 2]
    Archive(spark, folder).purge()
    assert read_message_ids(Archive(spark, folder)) == [1, 2]

    cleaned = FolderTopic(f"{tmp_path}/cleaned", schemas.FLAT_POSTS, "parquet")
    await_queries(
        feed.start_clean_stream(
            spark, folder, StreamOptions(f"{tmp_path}/cleaning"), cleaned=cleaned
        )
    )
    assert rows(cleaned.read(spark), "text") == [("meant",)]
