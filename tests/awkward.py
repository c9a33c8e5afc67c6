"""Small test tables with many edge cases. All texts and malformed lines are synthetic."""

import json
import random
from datetime import datetime, timezone

from tests.tables import at, message

TAGS = [f"#t{number}" for number in range(24)] + [
    *(
        "#",
        "##a",
        "#a",
        "#A",
        "#a,",
        "#a#b",
        "#café",
        "#cafe\u0301",
        "#ΟΔΟΣ",
        "#İx",
        "#ﬁn",
        "#x²",
        "#a\u00a0#b",
    ),
    *(
        '#"q"',
        "#back\\slash",
        "#bell\x07",
        "#a/b\x7f\u2028",
        "#\U0001f600",
        "#～",
        "#\U0001d400",
        "#日本",
    ),
]
WORDS = [
    "alpha",
    "Beta",
    "x#a",
    "＃wide",
    "@ann",
    "@bob",
    "$X.Y",
    "https://lnk.invalid/1",
    "日本語",
    "a\u3000#b",
]
SEPARATORS = [" ", " ", " ", "  ", "\t", "\n", "\r\n", "\x0b", "\x0c"]
LANGS = [
    "en",
    "en",
    "en",
    "ja",
    "ja",
    "de",
    "pt",
    "und",
    "EN",
    "en ",
    "",
    "glob",
    "null",
    None,
]
LISTED_LANGS = ["en", "ja", "de", "pt", "xx"]
EDGE_CASE_DATES = [
    None,
    datetime(1970, 1, 1, tzinfo=timezone.utc),
    datetime(1969, 12, 31, 23, 59, 54, 5, timezone.utc),
]
# Traffic bursts as (start second, duration, row count), separated by idle gaps. One burst crosses midnight.
BURSTS = [
    (-4300, 40, 60),
    (-3000, 700, 150),
    (-700, 90, 120),
    (-70, 150, 350),
    (200, 20, 30),
    (530, 400, 120),
]


def generate_edge_case_tables():
    rng = random.Random(7)
    return {
        "messages": _generate_messages(rng),
        "feed_lines": _generate_feed_lines(rng),
        "relay_log": _generate_relay_log(rng),
        "shard_boards": _generate_shard_boards(rng),
        "languages": [
            {"code": code, "status": "beta", "name": code.title()}
            for code in LISTED_LANGS
        ],
        "blocked_langs": [{"code": code} for code in ("pt", "pt", "JA", "und", "qq")],
        "board_specs": _generate_board_specs(),
    }


def _generate_arrival_times(rng):
    """Return sorted arrival times in seconds, with many ties and many values on or just before a pane boundary."""
    boundaries = (
        start + rng.randrange(0, duration, 5)
        for start, duration, count in BURSTS
        for _ in range(count)
    )
    return sorted(
        boundary + rng.choice([0, 0, 0, 1, 2.5, 4.999999]) for boundary in boundaries
    )


def _generate_text(rng):
    if rng.random() < 0.06:
        return rng.choice([None, "", " \t"])
    tag_count = rng.choice([0, 1, 1, 1, 2, 2, 3, 4] * 6 + [60])
    tokens = rng.choices(
        TAGS, [1 + 9 / rank for rank in range(1, len(TAGS) + 1)], k=tag_count
    )
    tokens += rng.sample(WORDS, rng.randrange(4)) + [f"#rare{rng.randrange(400)}"] * (
        rng.random() < 0.3
    )
    rng.shuffle(tokens)
    return "".join(rng.choice(SEPARATORS) + token for token in tokens)[
        rng.randrange(2) :
    ]


def _generate_messages(rng):
    deliveries = []
    for message_id, arrival_s in enumerate(_generate_arrival_times(rng), start=-5):
        delay = rng.choice([0, 0.5, 1, 3, 10, 10.000001, 100, 900, -1])
        original = message(
            message_id,
            arrival_s,
            _generate_text(rng),
            rng.choice(LANGS),
            created_at=(
                rng.choice(EDGE_CASE_DATES)
                if rng.random() < 0.05
                else at(arrival_s - delay)
            ),
            author_id=rng.choice([None, 1, 1, 1, rng.randrange(40)]),
            repost_of=(
                message_id - rng.randrange(-4, 30) if rng.random() < 0.3 else None
            ),
            reply_to=message_id - rng.randrange(-2, 9) if rng.random() < 0.6 else None,
            place=rng.choice(
                [None, {"country": rng.choice(["A", "a", "", None]), "town": None}]
            ),
        )
        redelivery = {
            "received_at": at(arrival_s + rng.choice([1, 700])),
            "lang": "de",
            "text": _generate_text(rng),
        }
        deliveries += [original] * rng.choice([1] * 12 + [2, 3]) + [
            original | redelivery
        ] * (rng.random() < 0.08)

    deliveries += [
        message(2000 + i, 1000 + offset, "#edge")
        for i, offset in enumerate([0, 60, 120, 180.000001, 535])
    ]
    deliveries += [
        message(2010, 1600, "cut", repost_of=2000),
        message(2011, 1600.000001, "cut", repost_of=2000),
    ]
    deliveries += [
        message(2100 + i, 100, f"#c{i // 2:02} #c{i // 2 + 1:02}", "it")
        for i in range(40)
    ]
    deliveries += [message(2200 + i, 300, None, reply_to=2199 + i) for i in range(70)]
    deliveries.append(message(2300, 20, "word " * 5000 + "#far"))
    deliveries += [
        message(2400, 0, "#tied"),
        message(2401, 0, "#tied", repost_of=2400),
        message(2402, 0, "#tied"),
    ]
    deliveries.append(message(2500, 1700, "#last"))
    rng.shuffle(deliveries)
    return deliveries


def _to_json_random_format(rng, value):
    return json.dumps(
        value, ensure_ascii=rng.random() < 0.5, sort_keys=rng.random() < 0.5
    )


def _generate_feed_lines(rng):
    def generate_line():
        message_id = rng.choice(
            [2**62 + rng.randrange(300)] * 12
            + [-7, 2**63 - 1, 2**63, "12", 1.5, None, True]
        )
        body = {
            "id": message_id,
            "text": rng.choice([_generate_text(rng)] * 12 + [5, ["#a"], {"id": 1}]),
            "lang": rng.choice([*LANGS, 7, ["en"]]),
            "created_at": rng.choice(
                ["2025-02-28T23:59:59Z"] * 4
                + ["2025-02-30T00:00:00Z", "2025-02-28", 5, None]
            ),
            "user": rng.choice(
                [{"id": 3}, {"id": 2**60 + 1, "x": []}, {"id": "3"}, [3], None]
            ),
            "quoted": {"id": 1, "text": "#inner"},
        }
        valid_json = _to_json_random_format(
            rng, {key: value for key, value in body.items() if rng.random() > 0.04}
        )
        notices = [
            {"delete": {"id": message_id}},
            {"delete": message_id},
            {"limit": {"missed": 3}},
            {"limit": {"missed": "3"}},
        ]
        invalid_lines = [
            None,
            "",
            " \r\n",
            "\x0b",
            "<html>busy</html>",
            "null",
            "[1]",
            valid_json[:-1],
            valid_json + "x",
            f"[{valid_json}]",
        ]
        return rng.choice(
            [valid_json] * 30
            + [
                f" {valid_json}\n",
                *[_to_json_random_format(rng, notice) for notice in notices],
                *invalid_lines,
            ]
        )

    arrivals = enumerate(_generate_arrival_times(rng))
    return [
        {"line_id": line_id, "received_at": at(arrival_s), "line": generate_line()}
        for line_id, arrival_s in arrivals
    ]


def _generate_relay_log(rng):
    def generate_board():
        counts = sorted(
            rng.choices(
                [1, 2, 3, 4, 9, 2**40], k=rng.choice([0, 0, 0, 3, 10, 10, 10, 12])
            )
        )[::-1]
        invalid_entries = [
            None,
            4,
            {},
            {"tag": 5, "count": 1},
            {"tag": "#a", "count": "2"},
            {"count": 7},
            {"count": 1.5},
        ]
        valid_entries = ({"tag": rng.choice(TAGS), "count": count} for count in counts)
        return [
            rng.choice(invalid_entries) if rng.random() < 0.03 else entry
            for entry in valid_entries
        ]

    def generate_lang_board():
        valid_board = {"lang": rng.choice(LANGS), "topTags": generate_board()}
        return rng.choice(
            [valid_board] * 9
            + [
                None,
                {"lang": "en"},
                {"lang": 3, "topTags": generate_board()},
                {"topTags": {}},
            ]
        )

    log = []
    for log_id, arrival_s in enumerate(_generate_arrival_times(rng)):
        event = rng.choice(
            ["topTags"] * 5 + ["topTagByLangs"] * 3 + ["browser", "ping"]
        )
        valid_json = _to_json_random_format(
            rng,
            (
                [generate_lang_board() for _ in range(rng.randrange(5))]
                if event == "topTagByLangs"
                else generate_board()
            ),
        )
        payload = rng.choice(
            [valid_json] * 40
            + [
                None,
                "",
                "{}",
                "null",
                '"[]"',
                " [ ] ",
                valid_json[:-1],
                valid_json + "]",
            ]
        )
        relay = {"relay_id": rng.choice([1, 1, 1, 2, 3]), "received_at": at(arrival_s)}
        log.append({"log_id": log_id, **relay, "event": event, "payload": payload})
    log.append(
        {
            "log_id": -1,
            "relay_id": 9,
            "received_at": at(0),
            "event": "ping",
            "payload": None,
        }
    )
    rng.shuffle(log)
    return log


def _generate_shard_boards(rng):
    def generate_entry():
        entry = {
            "tag": rng.choice([*TAGS, None]),
            "count": rng.choice([None, -1, 0, 1, 2, 2, 5, 2**40]),
        }
        return entry if rng.random() < 0.9 else None

    def generate_row():
        key = {
            "feed_id": rng.randrange(2),
            "window_end": at(5 * rng.randrange(3)),
            "shard": rng.randrange(4),
        }
        entries = rng.choice([None, [], *[[generate_entry() for _ in range(10)]] * 4])
        return {**key, "lang": rng.choice(["en", "", None]), "top_tags": entries}

    return [generate_row() for _ in range(60)]


def _generate_board_specs():
    valid = [
        ("#", 3, 30, 10, None),
        ("#", 3, 30, 10, None),
        ("#t1", 2000, 35, 35, "en"),
        ("$X.", 1, 600, 5, None),
    ]
    valid += [
        ("@", 2, 60, 60, ""),
        ("＃", 1, 5, 5, None),
        ("# ", 1, 5, 5, None),
        ("#\U0001f600", 1, 10, 5, None),
    ]
    invalid = [
        ("", 1, 5, 5, None),
        (None, 1, 5, 5, None),
        ("#", 0, 5, 5, None),
        ("#", None, 5, 5, None),
    ]
    invalid += [
        ("#", 1, 60, 0, None),
        ("#", 1, 14, 7, None),
        ("#", 1, 50, 20, None),
        ("#", 1, -5, -5, None),
    ]
    columns = ("prefix", "k", "window_s", "slide_s", "lang")
    return [
        {"spec_id": spec_id, **dict(zip(columns, spec))}
        for spec_id, spec in enumerate(valid + invalid)
    ]
