from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.helpers import at, make_df, make_messages_df, rows
from wordwake.sources import schemas, tables
from wordwake.sources.count_tables import CountTables, totals_table
from wordwake.sources.files import Folder
from wordwake.sources.tables import TransactionId
from wordwake.sources.text_files import read_stop_list, read_word_list
from wordwake.sources.topics import FolderTopic, KafkaTopic, LinesTopic, open_topic

TOTALS_SCHEMA = "word string, total bigint"


@pytest.fixture
def table(spark, tmp_path):
    return totals_table(spark, str(tmp_path), TOTALS_SCHEMA)


def test_upserts_accumulate_and_are_idempotent_per_transaction(spark, table, tmp_path):
    assert rows(table.read()) == []
    table.upsert(
        make_df(spark, TOTALS_SCHEMA, [("rain", 2**31 - 1)]), TransactionId("job", 0)
    )
    table.upsert(
        make_df(spark, TOTALS_SCHEMA, [("rain", 1), ("wind", 1)]),
        TransactionId("job", 1),
    )
    reopened = totals_table(spark, str(tmp_path), TOTALS_SCHEMA)
    reopened.upsert(
        make_df(spark, TOTALS_SCHEMA, [("rain", 1), ("wind", 1)]),
        TransactionId("job", 1),
    )
    assert rows(reopened.read()) == [("rain", 2**31), ("wind", 1)]
    assert rows(reopened.read(version=1)) == [("rain", 2**31 - 1)]


def test_failed_write_leaves_previous_version_readable(spark, table):
    table.replace(make_df(spark, TOTALS_SCHEMA, [("rain", 1)]))
    failing_df = spark.range(8).select(
        F.when(F.col("id") < 7, "x").otherwise(F.raise_error("stopped")), "id"
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df.toDF("word", "total"), TransactionId("job"))
    assert rows(table.read()) == [("rain", 1)]
    assert not table.manifest().holds(TransactionId("job"))


def test_upsert_retries_with_next_version_on_commit_conflict(spark, table, tmp_path):
    concurrent_writer = totals_table(spark, str(tmp_path), TOTALS_SCHEMA)
    write_text = Folder.write_text

    def write_after_concurrent_commit(folder, name, text):
        patcher.stop()
        concurrent_writer.upsert(make_df(spark, TOTALS_SCHEMA, [("rain", 10)]))
        write_text(folder, name, text)

    patcher = patch.object(Folder, "write_text", write_after_concurrent_commit)
    patcher.start()
    table.upsert(make_df(spark, TOTALS_SCHEMA, [("rain", 1)]))
    assert rows(table.read()) == rows(concurrent_writer.read()) == [("rain", 11)]


def test_writer_compacts_parts_and_deletes_only_its_own(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "PARTS_PER_TIER", 2)
    monkeypatch.setattr(tables, "VERSIONS_KEPT", 0)
    increment_df = make_df(spark, TOTALS_SCHEMA, [("rain", 1)])
    table.upsert(increment_df)
    (first_writer_part,) = table.locations()

    second_writer = totals_table(spark, str(tmp_path), TOTALS_SCHEMA)
    second_writer.upsert(increment_df)
    (superseded_part,) = second_writer.locations()
    for _ in range(3):
        second_writer.upsert(increment_df)
    assert rows(second_writer.read()) == [("rain", 5)]
    assert len(second_writer.locations()) == 2
    assert Path(first_writer_part).exists() and not Path(superseded_part).exists()


def test_retention_bounds_file_count_and_stale_reader_sees_latest_version(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "VERSIONS_KEPT", 2)
    table.replace(make_df(spark, TOTALS_SCHEMA, [("rain", 0)]))
    writer = totals_table(spark, str(tmp_path), TOTALS_SCHEMA)
    for total in range(1, 9):
        writer.replace(make_df(spark, TOTALS_SCHEMA, [("rain", total)]))
    assert (
        len(list(tmp_path.glob("part-*")))
        == len(list(tmp_path.glob("_manifests/*.json")))
        == 1 + 3
    )
    assert rows(table.read()) == [("rain", 8)]


def test_staged_upsert_is_invisible_and_retained_until_commit(
    spark, table, monkeypatch
):
    monkeypatch.setattr(tables, "VERSIONS_KEPT", 0)
    commit = table.stage(make_df(spark, TOTALS_SCHEMA, [("rain", 10)]))
    for _ in range(2):
        table.upsert(make_df(spark, TOTALS_SCHEMA, [("rain", 1)]))
    assert rows(table.read()) == [("rain", 2)]
    commit()
    assert rows(table.read()) == [("rain", 12)]


def test_recreate_clears_rows_and_transaction_history(spark, tmp_path):
    counts = CountTables(spark, str(tmp_path))
    counts.recreate()
    counts.places.upsert(
        make_df(spark, schemas.PLACES, [("rain", "oslo, no", 1)]), TransactionId("day")
    )
    counts.recreate()
    assert rows(counts.read()) == []
    assert counts.places.read().dtypes == [
        ("word", "string"),
        ("place", "string"),
        ("total", "bigint"),
    ]
    assert not counts.places.manifest().holds(TransactionId("day"))


@pytest.mark.parametrize("file_format", ["json", "parquet"])
def test_folder_topic_publish_is_lossless_and_idempotent(spark, tmp_path, file_format):
    messages_df = make_messages_df(
        spark, [None, "", ' "é"\r\n😂\u2028\\'], time=0.000001
    )
    topic = FolderTopic(str(tmp_path), file_format=file_format)
    topic.publish(messages_df, TransactionId("job", 3))
    topic.publish(messages_df, TransactionId("job", 3))
    assert rows(topic.read(spark)) == rows(messages_df)


def test_keyword_topic_reads_plain_lines_as_typed_requests(spark, tmp_path):
    (tmp_path / "words.txt").write_text("rain été\n", encoding="utf-8")
    topic = LinesTopic(str(tmp_path), schemas.KEYWORD_REQUESTS)
    topic.publish(make_df(spark, schemas.KEYWORD_REQUESTS, [(1, at(0), False, "wind")]))
    assert rows(topic.read(spark), "typed", "words") == [
        (False, "wind"),
        (True, "rain été"),
    ]


@pytest.mark.parametrize(
    "schema, body",
    [
        (schemas.MESSAGES, ("not {json} é",)),
        (schemas.FLAT_POSTS, ("Rain\n", ["A"], None, "12")),
    ],
)
def test_kafka_records_round_trip(spark, schema, body):
    topic = KafkaTopic("broker:9092", "posts", schema)
    records_df = topic.encode(make_df(spark, schema, [(7, at(0), *body)])).withColumns(
        {
            "value": F.col("value").cast("binary"),
            "partition": F.lit(3),
            "offset": F.lit(2),
            "timestamp": F.lit(at(9)),
        }
    )
    assert rows(topic.decode(records_df)) == [(2 * 2**16 + 3, at(9), *body)]


def test_open_topic_parses_addresses():
    assert open_topic("kafka://a:1,b:2/posts") == KafkaTopic("a:1,b:2", "posts")
    assert open_topic("lines:hdfs:///raw") == LinesTopic("hdfs:///raw")
    assert open_topic("parquet:/posts") == FolderTopic("/posts", file_format="parquet")
    assert open_topic("hdfs:///posts") == FolderTopic("hdfs:///posts")


def test_word_list_trims_whitespace_and_does_not_treat_hash_as_comment(spark, tmp_path):
    (tmp_path / "stop.txt").write_bytes(
        "the\r\n\n \xa0the\t\n#\n# a remark\nAND".encode()
    )
    entries = rows(read_word_list(spark, str(tmp_path / "stop.txt")))
    assert entries == [("#", 1), ("# a remark", 1), ("AND", 1), ("the", 2)]


def test_default_stop_list_is_english(spark):
    terms_df = make_df(spark, "term string", [("the",), ("the,",), ("#",), ("rain",)])
    assert rows(read_stop_list(spark).remove_from(terms_df)) == [("rain",), ("the,",)]
