"""A small dataset of edge cases: nulls, ties, boundary values, cycles and malformed records.

All posts and corrupted payloads are synthetic test data.
"""

import json
import random

from tests.helpers import at, make_delete_notice, epoch_millis_at, make_payload

HOUR, DAY = 3600, 86_400

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "the and",
    "Rain in the city #Storm",
    "rain, rain and wind #storm #storm",
    "rainbow over the city",
    "wind\u00a0and\u3000RAIN\x1fagain",
    "rain again #",
    "rain #é",
    "##goal # \u00a0spaced #a#b x.co/p#frag",
    "acid rain",
    "acid only, Goal",
    "rain's rain’s rain.today rain_day 3.5 3,5 1.a",
    'ДРАБОН São 😂 rain ～ "quoted" back\\slash o\'clock',
    "𝐚.𝐛 goal #vote\r\nsecond line",
    "rain " + "x" * 60_000,
    "goal " + "a.b" * 10_000,
    "wind " + " ".join(f"w{n} #t{n % 30}" for n in range(200)),
]
EDGE_CASE_PLACES = [
    None,
    "Oslo, NO",
    "OSLO, no",
    "So Paulo, BR",
    ", ",
    " Oslo, NO",
    "Å, NO",
]
EDGE_CASE_TAG_LISTS = [
    None,
    [],
    [None],
    ["Storm", "storm", None, "rain,"],
    ["", "b", "a"],
    ["😂", "～", "a"],
]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "n/a",
    "17089920000000",
    "1708992000",
    " 1708992000000",
    "1708992000000\n",
    "-5",
    "١٢٣",
]

# Offsets at, just before and just after window boundaries, count expirations and resets.
TIME_OFFSETS_SECONDS = [
    0,
    1199.999999,
    1200,
    2400,
    3600,
    3600.000001,
    4800,
    2 * HOUR,
    7 * HOUR,
    7 * HOUR + 4.999,
]
TIME_OFFSETS_SECONDS += [
    DAY - 0.000001,
    DAY,
    3 * DAY + 5,
    4 * DAY - 2400,
    4 * DAY - 1200,
    4 * DAY - 1199,
    4 * DAY,
]


def _generate_flat_posts(rng: random.Random) -> list[tuple]:
    posts = []
    for message_id in range(400):
        offset = rng.choice(TIME_OFFSETS_SECONDS)
        event_time_ms = epoch_millis_at(
            int(offset) + rng.choice([0, -1, -600, -601, 600, 601])
        )
        timestamp_ms = (
            rng.choice(EDGE_CASE_TIMESTAMPS) if rng.random() < 0.2 else event_time_ms
        )
        text = (
            EDGE_CASE_TEXTS[message_id]
            if message_id < len(EDGE_CASE_TEXTS)
            else rng.choice(EDGE_CASE_TEXTS[:-3])
        )
        posts.append(
            (
                message_id,
                at(offset),
                text,
                rng.choice(EDGE_CASE_TAG_LISTS),
                rng.choice(EDGE_CASE_PLACES),
                timestamp_ms,
            )
        )
    return posts


def _generate_feed_messages(rng: random.Random) -> list[tuple]:
    post = make_payload("rain #storm", id_str="1")
    payloads = [
        None,
        "",
        " ",
        "null",
        "503",
        '"created_at"',
        "[]",
        f"[{post}]",
        "{}",
        "rain created_at",
    ]
    payloads += [
        post[:-1],
        post[:40],
        post + post,
        f"{post} x",
        f"{post},{post}",
        f" {post}\r\n",
    ]
    payloads += [
        post.replace('"', "'"),
        post.replace("created_at", "Created_At"),
        post.replace(", ", ",\n"),
    ]
    payloads += [
        make_payload(text) for text in (None, 5, True, ["rain"], {"text": "rain"})
    ]
    payloads += [
        make_payload("rain", place=place)
        for place in (None, "Oslo", [], {"name": "Oslo"})
    ]
    payloads += [
        make_payload("rain", name=5),
        make_payload("rain", country_code=None),
        make_payload("rain", "", ""),
    ]
    payloads += [
        make_payload("rain", timestamp_ms=timestamp)
        for timestamp in [1708992000000, -1, 10**20, *EDGE_CASE_TIMESTAMPS]
    ]
    payloads += [
        make_payload("rain", created_at=None, id_str=None),
        post.replace("timestamp_ms", "stamp"),
    ]
    payloads += [
        json.dumps({"user": {"created_at": "today"}}),
        json.dumps({"limit": {"track": 3}}),
    ]
    payloads += [
        make_delete_notice(id_str) for id_str in ("3", "3", "4", "7", "11", "none")
    ]
    payloads += [
        make_payload(
            text,
            rng.choice(["Oslo", "São Paulo", "東京"]),
            id_str=str(rng.randrange(30)),
        )
        for text in EDGE_CASE_TEXTS + EDGE_CASE_TEXTS[:-3] * 3
    ]
    return [
        (message_id, at(rng.choice(TIME_OFFSETS_SECONDS)), payload)
        for message_id, payload in enumerate(payloads)
    ]


def _generate_archived_posts(rng: random.Random) -> list[dict]:
    def make_place(place_id, name, country_code, rings):
        return {
            "id": place_id,
            "name": name,
            "country_code": country_code,
            "bounding_box": {"coordinates": rings},
        }

    def make_bbox(west, south, east, north):
        return [[[west, south], [west, north], [east, north], [east, south]]]

    places = [
        None,
        None,
        {},
        make_place("oslo", "Oslo", "NO", make_bbox(10, 59, 11, 60)),
        make_place("oslo", "OSLO", "NO", make_bbox(10, 59, 12, 60)),
        make_place("twin", "Oslo", "NO", make_bbox(10, 59, 12, 60)),
        make_place("land", "Norge", "NO", make_bbox(0, 50, 30, 80)),
        make_place("dot", "東京", "", make_bbox(0, 0, 0, 0)),
        make_place(
            "holes", "大阪", "", [None, [None, [], [-0.5], [None, -0.5], [0.5, 0.5]]]
        ),
        make_place("beyond", "Nowhere", "XX", make_bbox(170, 85, 400, 99)),
        make_place("blank", None, "XX", []),
        make_place(None, "Bergen", None, None),
    ]
    points = [
        None,
        None,
        None,
        [],
        [10],
        [10, 60],
        [10.5, 59.5],
        [0, 0],
        [-0.0, 0],
        [180, -90],
        [181, 0],
    ]
    points += [[None, 5], [10, 60, 3], [-0.25, -0.25], [20, 70]]
    created_at_values = [
        None,
        "unknown",
        "Tue Feb 27 03:12:40 +0000 2024",
        "Sun Feb 27 23:59:59 -0530 2024",
    ]
    created_at_values += [
        "Fri Feb 30 03:12:40 +0000 2024",
        "Tue feb 27 03:12:40 +0000 2024",
        "Tue Feb 7 03:12:40 +0000 2024",
    ]
    entities = [None, {}, {"hashtags": [None, {}, {"text": "Storm"}, {"text": "a"}]}]

    # Reply graph: a chain of depth 40, a cycle with a tail, a self-loop, a missing parent and a hot key (many replies).
    parents = {n: n - 1 for n in range(1, 41)} | {
        41: 42,
        42: 43,
        43: 41,
        44: 43,
        45: 45,
        46: 45,
        47: 9999,
        48: 47,
    }
    parents |= dict.fromkeys(range(51, 90), 50)
    first_id = 2**60
    posts = [
        {
            "post_id": first_id + n,
            "created_at": rng.choice(created_at_values),
            "timestamp_ms": (
                rng.choice(EDGE_CASE_TIMESTAMPS)
                if n % 5 == 0
                else epoch_millis_at(rng.choice(TIME_OFFSETS_SECONDS))
            ),
            "text": (
                "rain or goal"
                if n in (0, 41, 45, 47, 50)
                else rng.choice(EDGE_CASE_TEXTS[:-3])
            ),
            "user_id": rng.choice([None, 1, 2, 3, 4]),
            "reply_to_id": first_id + parents[n] if n in parents else None,
            "coordinates": (
                {"type": "Point", "coordinates": rng.choice(points)} if n % 7 else None
            ),
            "place": rng.choice(places),
            "entities": rng.choice(entities),
        }
        for n in range(250)
    ]
    return posts + rng.sample(posts, 30) + [posts[50]] * 120


def _generate_stored_counts(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    def sample_write_time():
        return at(4 * DAY - rng.choice([-5, 0, 1199, 1200, 5000]))

    words = [
        "rain",
        "Rain",
        "wind",
        "goal",
        "o'clock",
        'say"so',
        "back\\slash",
        "😂",
        "～",
        "é",
    ]
    words += [f"t{n}" for n in range(8)]
    totals = {
        (word, term): rng.choice([None, -1, 0, 1, 1, 2, 5])
        for word in words[:14]
        for term in words
    }
    totals |= {
        ("rain", "rain"): 2**31 - 1,
        ("wind", "t1"): 2**31 - 1,
        ("goal", "c0"): 9,
        ("void", "rain"): None,
    }
    for n in range(11):
        totals |= {(f"c{n}", f"c{n + 1}"): 3, (f"c{n + 1}", f"c{n}"): 3}
    places = ["oslo, no", ", ", "å, no", *(f"town {n}, xx" for n in range(11))]
    return (
        [
            (word, term, total, sample_write_time())
            for (word, term), total in totals.items()
        ],
        [
            (word, place, rng.choice([None, 1, 2, 2**31 - 1]), sample_write_time())
            for word in words[:3]
            for place in places
        ],
    )


def generate_edge_case_tables() -> dict[str, list]:
    rng = random.Random(1)
    connections, places = _generate_stored_counts(rng)
    requests = [
        (0, True, "rain"),
        (0, False, "wind rain"),
        (599, True, "rain"),
        (1199, True, "rain !!! absent"),
        (1200, True, None),
        (1200, True, " \t"),
        (2400, True, "goal"),
        (2400, False, "city"),
        (3600, False, "acid-rain ДРАБОН 3.5 𝐚.𝐛"),
        (2 * HOUR + 1, True, "wind\u00a0Rain  wind o'clock"),
        (2 * HOUR + 1, True, "#goal rain lonely"),
        (DAY, False, "rain's storm, acid-rain é"),
        (DAY, True, "goal"),
    ]
    queries = [
        "rain",
        "RAIN",
        "rain",
        "acid-rain",
        "rain-acid",
        "wind/city/acid",
        "rain-absent",
        "!!!",
        "",
        "absent",
    ]
    return {
        "flat_posts": _generate_flat_posts(rng),
        "feed_messages": _generate_feed_messages(rng),
        "archived_posts": _generate_archived_posts(rng),
        "keyword_requests": [
            (100 - n, at(offset), typed, words)
            for n, (offset, typed, words) in enumerate(requests)
        ],
        "keyword_resets": [
            (3, at(2400)),
            (2, at(2400)),
            (1, at(2401)),
            (4, at(2 * HOUR)),
        ],
        "stop_lines": list(
            enumerate(
                [
                    "the",
                    " and\u00a0",
                    "",
                    "  ",
                    "#",
                    "# a remark",
                    "IN",
                    "the",
                    "over\r",
                ]
            )
        ),
        "feed_boxes": [
            (1, -180, -90, 180, 90),
            (2, 0, 0, 0, 0),
            (3, 10, 60, 20, 70),
            (4, 20, 0, 10, 80),
            (5, 0, 80, 30, 50),
            (6, 300, 90, 500, 100),
        ],
        "stored_queries": list(enumerate(queries)),
        "stored_connections": connections,
        "stored_places": places,
        "multilingual_posts": [
            (1, "今日は雨rain"),
            (1, "今日は雨rain"),
            (2, None),
            (3, " "),
        ],
        "multilingual_keywords": [(1, "雨 rain"), (2, None), (3, "雨")],
    }
