import json
import shlex

import pytest

from tests.helpers import (
    at,
    flat_posts,
    make_df,
    read_output_lines,
    make_messages_df,
    make_payload,
)
from wordwake.cli import main
from wordwake.jobs.serving import lookup_keyword
from wordwake.sources.count_tables import open_counts
from wordwake.sources.registry import KeywordRegistry
from wordwake.sources.schemas import KEYWORD_REQUESTS
from wordwake.sources.topics import FolderTopic


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a function that runs a CLI command, expanding ``~`` to ``tmp_path``, and returns its stdout."""

    def run_command(command: str) -> str:
        main(shlex.split(command.replace("~", str(tmp_path))))
        return capsys.readouterr().out

    return run_command


def test_end_to_end_from_keyword_submission_to_report_and_reset(run, tmp_path):
    run("submit --requests ~/requests rain goal")
    run(
        "register --requests ~/requests --registry ~/registry --checkpoint ~/state/register"
    )
    assert run("typed-words --registry ~/registry") == "1 rain\n2 goal\n"

    (tmp_path / "raw").mkdir()
    (tmp_path / "raw/posts.txt").write_text(
        "\n".join([make_payload("Rain and wind"), make_payload("the rain"), "junk"])
    )
    assert run("clean --input ~/raw --output ~/flat") == "kept 2 of 3 lines\n"
    run(
        "track-clean --posts lines:~/flat --registry ~/registry --counts ~/counts --checkpoint ~/state/track"
    )
    assert "oslo, no" in run("top --counts ~/counts rain")

    report_path = run(
        "report --counts ~/counts --registry ~/registry --output ~/report"
    ).strip()
    report = {
        record["word"]: record
        for record in map(json.loads, read_output_lines(report_path))
    }
    assert report["goal"] == {
        "word": "goal",
        "places": [],
        "connections": [],
        "drilldown": [],
    }
    assert report["rain"]["connections"] == [
        {"name": "rain", "y": 2, "drilldown": "rain"},
        {"name": "wind", "y": 1, "drilldown": "wind"},
    ]

    run("expand --counts ~/counts --registry ~/registry --requests ~/requests")
    assert {
        json.loads(line)["words"] for line in read_output_lines(f"{tmp_path}/requests")
    } == {"rain goal", "wind"}
    run("reset --registry ~/registry")
    assert run("typed-words --registry ~/registry") == ""
    assert "oslo, no" in run("top --counts ~/counts rain")
    run("clear-counts --counts ~/counts")
    assert "oslo, no" not in run("top --counts ~/counts rain")


def test_rebuilds_counts_from_subset_and_expands_one_hop(spark, run, tmp_path):
    KeywordRegistry(spark, f"{tmp_path}/registry").register(
        make_df(spark, KEYWORD_REQUESTS, [(1, at(0), False, "rain")])
    )
    FolderTopic(f"{tmp_path}/flat").publish(
        flat_posts(spark, [(0, "rain wind", "Oslo"), (0, "rain hail", "Rome")])
    )
    run("subset --posts ~/flat --output parquet:~/windy wind")
    run("rebuild --posts parquet:~/windy --registry ~/registry --counts ~/counts")
    run("expand --counts ~/counts --registry ~/registry --requests ~/requests --hops 1")
    assert [
        json.loads(line)["words"] for line in read_output_lines(f"{tmp_path}/requests")
    ] == ["wind"]


def test_counts_expire_for_all_readers_while_feed_is_idle(spark, run, tmp_path):
    KeywordRegistry(spark, f"{tmp_path}/registry").register(
        make_df(spark, KEYWORD_REQUESTS, [(1, at(0), True, "rain")])
    )
    FolderTopic(f"{tmp_path}/flat").publish(
        flat_posts(spark, [(0, "rain wind", "Oslo")])
    )
    run(
        "track-clean --posts ~/flat --registry ~/registry --counts ~/counts --checkpoint ~/state"
    )
    for at_option, is_live in (("", False), ("--at 2024-02-27T00:19:59", True)):
        assert ("wind" in run(f"top --counts ~/counts {at_option} rain")) == is_live
        (report_line,) = read_output_lines(
            run(
                f"report --counts ~/counts --registry ~/registry --output ~/report {at_option}"
            ).strip()
        )
        run(
            f"expand --counts ~/counts --registry ~/registry --requests ~/requests {at_option}"
        )
        assert (
            "wind" in report_line,
            len(read_output_lines(f"{tmp_path}/requests")),
        ) == (is_live, is_live)


def test_lookup_uses_ranked_views_unless_stale(spark, run, tmp_path):
    KeywordRegistry(spark, f"{tmp_path}/registry").register(
        make_df(spark, KEYWORD_REQUESTS, [(1, at(0), True, "rain")])
    )
    FolderTopic(f"{tmp_path}/feed").publish(
        make_messages_df(
            spark, [make_payload("rain #hail #wind"), make_payload("rain #hail")]
        )
    )
    run(
        "track-raw --feed ~/feed --registry ~/registry --counts ~/counts --checkpoint ~/state --ranked --intake-cap 1"
    )
    assert "|1   |hail    |2    |" in run("top --counts ~/counts rain")
    assert all(
        "/ranked_" in file
        for file in lookup_keyword(
            open_counts(spark, f"{tmp_path}/counts"), "rain"
        ).inputFiles()
    )
    run("clear-counts --counts ~/counts")
    assert "hail" not in run("top --counts ~/counts rain")


def test_subset_preserves_all_fields_of_raw_and_cleaned_posts(run, tmp_path):
    matching_payload = (
        make_payload("Rain and wind", extra=[1.50, {"é": None}]).replace("1.5", "1.50")
        + " "
    )
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw/posts.txt").write_text(
        "\n".join([matching_payload, make_payload("sun", name="wind"), "wind"])
    )
    assert (
        run("subset --posts ~/raw --output ~/raw-subset wind") == "kept 1 of 3 lines\n"
    )
    assert read_output_lines(f"{tmp_path}/raw-subset") == [matching_payload]

    run("clean --input ~/raw --output ~/flat")
    run("subset --posts ~/flat --output ~/flat-subset wind")
    assert read_output_lines(f"{tmp_path}/flat-subset") == [
        line for line in read_output_lines(f"{tmp_path}/flat") if "Rain" in line
    ]
    with pytest.raises(Exception, match="as lines:FOLDER"):
        run("subset --posts ~/flat --output parquet:~/typed wind")


def test_missing_counts_directory_raises(run):
    with pytest.raises(FileNotFoundError):
        run("top --counts ~/nothing-here rain")


def test_predefined_query_result_can_be_saved(spark, run, tmp_path, data_dir):
    run(f"query keyword_lookup --input {data_dir}/sf0.001 --save ~/result")
    assert spark.read.parquet(f"{tmp_path}/result").columns == ["kind", "item", "total"]
