"""Tests for parsing and cleaning posts. The malformed payloads are synthetic."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from tests.helpers import (
    at,
    make_delete_notice,
    make_df,
    make_messages_df,
    epoch_millis_at,
    make_payload,
    rows,
    settings,
)
from wordwake.functions.times import (
    ceil_time,
    floor_time,
    from_feed_time,
    hour_label,
    utc_day,
)
from wordwake.operators import posts


def test_invalid_messages_get_first_matching_reject_reason(spark):
    valid_payload = make_payload("rain")
    expected_reasons = {
        valid_payload: None,
        f"\xa0 {valid_payload}\r\n": None,
        valid_payload.replace("{", '{"text": 1, ', 1): None,
        make_payload("", "", ""): None,
        None: "not_json",
        valid_payload[:-1]: "not_json",
        valid_payload[:-1] + ",}": "not_json",
        f"{valid_payload} trailing": "not_json",
        f"{valid_payload},{valid_payload}": "not_json",
        f'{valid_payload}],"items":[{{}},{valid_payload}': "not_json",
        f"[{valid_payload}]": "not_json",
        valid_payload.replace('"today"', "NaN"): "not_json",
        make_delete_notice("1"): "no_text",
        make_payload(7, place=None): "no_text",
        make_payload("rain", place="Oslo"): "no_place",
        make_payload("rain", country_code=47): "no_place",
    }
    parsed = rows(
        posts.parse_raw(make_messages_df(spark, expected_reasons)),
        "message_id",
        "reject_reason",
    )
    assert [reason for _, reason in parsed] == list(expected_reasons.values())


def test_parse_raw_lowercases_fields_and_parses_timestamp(spark):
    feed = make_messages_df(
        spark,
        [
            make_payload(
                "É RAIN ", "São Paulo", "BR", timestamp_ms=int(epoch_millis_at(5))
            )
        ],
    )
    assert rows(posts.parse_raw(feed), "text", "place", "posted_at") == [
        ("é rain ", "so paulo, br", at(5))
    ]


def test_unquoted_timestamp_must_be_an_integer(spark):
    feed = make_messages_df(
        spark,
        [
            make_payload("rain", timestamp_ms=value)
            for value in (1708992000000.0, 1e300, True, [1])
        ],
    )
    assert (
        rows(posts.parse_raw(feed), "reject_reason", "posted_at") == [(None, None)] * 4
    )


def test_parsers_handle_duplicate_nested_keys_and_float_timestamps(spark):
    valid_payload = make_payload("rain", timestamp_ms=1708992000000.0)
    feed = make_messages_df(
        spark,
        [
            valid_payload.replace(
                '"name"', '"name": "Rome", "box": {"a": 1, "a": 2}, "name"'
            ),
            valid_payload.replace("{", '{"place": "first", "delete": 5, ', 1).replace(
                "000.0", "e3"
            ),
            valid_payload[:-1] + ', "place": "last"}',
            make_payload("rain", place='{"name": "Oslo", "country_code": "NO"}'),
            make_payload("rain", place=[{"name": "Oslo", "country_code": "NO"}]),
            make_payload("rain", place="Oslo")[:-1],
            make_delete_notice("2").replace('"id_str"', '"id_str": "1", "id_str"'),
        ],
    )
    parsed = posts.parse_raw(feed)
    assert rows(
        parsed, "message_id", "reject_reason", "place", "posted_at", "deletes"
    ) == [
        *[(n, None, "oslo, no", None, None) for n in (1, 2)],
        *[(n, "no_place", None, None, None) for n in (3, 4, 5)],
        (6, "not_json", None, None, None),
        (7, "no_text", None, None, "2"),
    ]
    expected_counts = [("no_place", 3), ("no_text", 1), ("not_json", 1), ("usable", 2)]
    assert rows(posts.reject_counts(parsed), "reason", "messages") == expected_counts
    kinds = [kind for _, kind in rows(posts.classify_feed(feed), "message_id", "kind")]
    assert kinds == ["post"] * 5 + ["broken", "notice"]
    assert rows(posts.clean_messages(feed), "message_id", "time") == [
        (1, "1708992000000.0"),
        (2, "1708992000e3"),
    ]


def test_post_classification_requires_top_level_created_at_key(spark):
    feed = [
        '{"created_at": null}',
        '{"user": {"created_at": "x"}}',
        '{"Created_at": "x"}',
        '"created_at"',
    ]
    kinds = rows(
        posts.classify_feed(make_messages_df(spark, feed)), "message_id", "kind"
    )
    assert kinds == [(1, "post"), (2, "notice"), (3, "notice"), (4, "broken")]


def test_cleaning_strips_non_ascii_before_checking_for_empty_hashtags(spark):
    feed = [
        make_payload("Café #Storm, #a#b", "São Paulo", "BR"),
        make_payload("no time", timestamp_ms=None),
        make_payload("rain #雨"),
        make_payload("no time key").replace("timestamp_ms", "other"),
        make_payload("no place", place=None),
    ]
    assert rows(
        posts.clean_messages(make_messages_df(spark, feed)),
        "text",
        "hashtags",
        "place",
        "time",
    ) == [
        ("Caf #Storm, #a#b", ["Storm,", "a", "b"], "So Paulo, BR", epoch_millis_at(0)),
        ("no time", [], "Oslo, NO", None),
    ]


def test_parse_flat_preserves_case_only_for_hashtags(spark):
    flat_payload = (
        '{"text": "RAIN", "hashtags": ["Storm"], "place": "Oslo, NO", "time": 1000}'
    )
    assert rows(
        posts.parse_flat(make_messages_df(spark, [flat_payload, "junk"])).drop(
            "arrived_at"
        )
    ) == [
        (
            1,
            "rain",
            "oslo, no",
            ["Storm"],
            datetime(1970, 1, 1, 0, 0, 1, tzinfo=timezone.utc),
        ),
        (2, None, None, None, None),
    ]


def test_filter_posts_containing_matches_case_sensitive_substrings(spark):
    texts = make_df(
        spark,
        "text string",
        [("train",), ("Rain",), ("rain Goal",), ("100%",), (None,)],
    )
    assert rows(posts.filter_posts_containing(texts, ["rain", "Goal", "%"])) == [
        ("100%",),
        ("rain Goal",),
        ("train",),
    ]
    assert rows(posts.filter_posts_containing(texts, [])) == []


def test_time_functions_use_utc_regardless_of_session_time_zone(spark):
    texts = make_df(
        spark,
        "text string",
        [("Wed Dec 31 18:29:59 -0530 1969",), ("Tue Feb 27 24:00:00 +0000 2024",)],
    )
    timestamp = from_feed_time(F.col("text"))
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Chatham"}):
        result = texts.select(
            hour_label(timestamp),
            utc_day(timestamp),
            floor_time(timestamp, 60),
            ceil_time(timestamp, 60),
        )
        invalid_row, valid_row = rows(result)
    minute = datetime(1969, 12, 31, 23, 59, tzinfo=timezone.utc)
    assert invalid_row == (None,) * 4
    assert valid_row == (
        "1969-12-31 23",
        minute.date(),
        minute,
        datetime(1970, 1, 1, tzinfo=timezone.utc),
    )
