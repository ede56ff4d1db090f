"""Edge-case rows for every rule. All rows, including malformed ones, are synthetic test data."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from postlens.schemas import TABLES
from tests.builders import (
    make_feed_line,
    make_bus_message,
    epoch_millis_string,
    make_point,
    make_post,
    make_retweet,
    make_split_post,
)

TEXTS = [
    " ",
    "#",
    "#only #Only #only",
    "RT @bob: Hello #Spark! http://link.example/x#top",
    "@first\tstays a@b.example rthttp://x y",
    "one #A\ntwo #B\r#C\t#D after #E　after",
    "not very good never bad no so very awful utterly great very",
    "good bad #even",
    "İstanbul COFFEE_time coffee's café é #İ #😀 #＃ #ẞ",
    "same same same same",
    "children oxen knives ies ss is a",
    " ".join(f"#many{number}" for number in range(60)) + " crowded",
    " ".join(f"long{number * number % 271}" for number in range(700)),
    "echo " * 300,
]

POSTS = [
    *(
        make_post(100 + index, 15 * index, text, user_id=1)
        for index, text in enumerate(TEXTS)
    ),
    *[make_post(1, 0, "twin #twin")] * 12,
    make_post(2, 5, None),
    make_post(2, 900, "text came second #twin"),
    make_post(
        3, 5, "", retweeted_status={"text": "outer text missing"}, retweeted_id=1
    ),
    make_retweet(4, 6, 1, ""),
    make_retweet(5, 7, 1, None),
    make_retweet(6, 899.999999, 1),
    make_retweet(7, 900, 1),
    make_retweet(8, -0.000001, 1),
    make_retweet(9, 10, None),
    make_retweet(10, 20, 4),
    make_post(11, 4000, "looks original #flip"),
    make_retweet(11, 30, 1),
    make_retweet(12, 4100, 11),
    make_retweet(13, 40, 1),
    make_post(13, -3000, "was original all along"),
    make_post(20, 0, "#gap"),
    make_post(21, 300, "#gap"),
    make_post(22, 600.000001, "#gap"),
    make_post(23, 900, "#gap"),
    make_post(24, 1150, "#gap"),
    make_post(30, 600, "#timely", timestamp_ms=epoch_millis_string(0)),
    make_post(31, 600.000001, "#timely", timestamp_ms=epoch_millis_string(0)),
    make_post(32, 0, "#timely", timestamp_ms="9999999999999"),
    *(
        make_post(33 + index, 0, "#timely", timestamp_ms=raw_timestamp)
        for index, raw_timestamp in enumerate(
            ["12345678901234", "123\n", " 123", "-5", "١٢٣", "007"]
        )
    ),
    *(
        make_post(40 + index, 0, "good #place", coordinates=make_point(*coordinates))
        for index, coordinates in enumerate(
            [
                (180, 90),
                (-180, -90),
                (-0.5, -0.0),
                (180.1, 0),
                (1,),
                (1, 2, 3),
                (None, 1),
                (),
            ]
        )
    ),
    make_post(49, 0, "good #place", coordinates=make_point(float("nan"), float("inf"))),
    make_post(-5, 3 * 86400, "days later #gap", lang=""),
]

PAYLOADS = [
    '{"id": 1, "text": "coffee"} trailing',
    '{"id": 1, "text": "coffee"}{"id": 2}',
    '{"id": 1, "text": "coffee"},1]',
    '[{"id": 1, "text": "coffee"}]',
    "{'id': 1, 'text': 'coffee'}",
    '"coffee"',
    "null",
    "\t \r\n",
    " ",
    ' {"text": "coffee \\u00e9 \\"quoted\\" \\ud83d\\ude00", "id": 1}\r\n',
    {"id": 1, "text": 404},
    {"id": "1", "text": "coffee", "lang": 7, "timestamp_ms": 1710025200000, "user": 5},
    {"id": 1.5, "text": "COFFEE", "retweeted_status": "yes", "user": {"id": "9"}},
    {"id": 2**70, "text": "x", "retweeted_status": {"text": "train"}},
    {
        "id": 2,
        "text": "coffee",
        "retweeted_status": {},
        "coordinates": {"coordinates": [1, "2"]},
    },
    {
        "id": 3,
        "text": "coffees",
        "retweeted_status": {"text": 5},
        "coordinates": [1, 2],
    },
    {"id": 4, "text": "edge", "coordinates": {"coordinates": [-180, 9e1, "height"]}},
    {"delete": {"status": {"id": 5}}},
    {"id": 5, "text": "deleted before it came"},
    {
        "id": 6,
        "text": "all at once",
        "delete": {"status": {"id": 2}},
        "limit": {"track": 3},
    },
    {"delete": {"status": {"id": "4"}}},
    {"delete": 4},
    {"limit": {"track": -1}},
    {"limit": {"track": 50}},
    {"limit": {"track": "90"}},
    {"limit": {"track": 20}},
    {"limit": {}},
]

FEED_LINES = [
    *(
        make_feed_line(index, 400 * index, payload)
        for index, payload in enumerate(PAYLOADS)
    ),
    make_feed_line(91, 0, {"id": 7, "text": "same instant, higher line"}),
    make_feed_line(90, 0, {"id": 7, "text": "same instant, lower line"}),
]

MESSAGE_VALUES = [
    *TEXTS,
    "",
    None,
    b"",
    b'{"text": "caf\xe9"}',
    b'{"text": "good"} and more',
    b'{"text": "good", "retweet": 1}',
    b'{"text": ["good"]}',
    b'{"retweet": true, "text": "good", "nested": {"text": "bad"}}',
]

BUS_MESSAGES = [
    *(
        make_bus_message(index, 30 * index, value)
        for index, value in enumerate(MESSAGE_VALUES)
    ),
    *(make_bus_message(100 + index, 100 * index, "awful #gloom") for index in range(5)),
    *(make_bus_message(110 + index, 210, "great happy #gloom") for index in range(4)),
    make_bus_message(2**40, 0, "elsewhere", topic="staging"),
]

SPLIT_POSTS = [
    make_split_post("a", 0, None, None, None),
    make_split_post("b", 0, [None], ["#orphan"]),
    make_split_post("c", 5, ["null", None, "null", ""], [None]),
    *[make_split_post("d", 5, ["solo", "pair"], ["", "#Tag", "#tag", "#tag"], "true")]
    * 3,
    make_split_post("e", 3599.999999, ["😀", "＃", "a:b c"], ["#1:2"], "True"),
    make_split_post("f", 9 * 3600, ["alone", "alone"], []),
]

POST_LABELS = [
    {"post_id": 1, "sentiment": "positive"},
    {"post_id": 2, "sentiment": "negative"},
    {"post_id": 100, "sentiment": "positive"},
    {"post_id": 107, "sentiment": None},
    {"post_id": 999, "sentiment": "negative"},
]

_EDGE_CASES_BY_TABLE = {
    "posts": POSTS,
    "feed_lines": FEED_LINES,
    "bus_messages": BUS_MESSAGES,
    "split_posts": SPLIT_POSTS,
    "post_labels": POST_LABELS,
}


def write_with_edge_cases(source_dir: str, target_dir: Path) -> None:
    for name in TABLES:
        source_table = pq.read_table(os.path.join(source_dir, f"{name}.parquet"))
        edge_cases = pa.Table.from_pylist(
            _EDGE_CASES_BY_TABLE.get(name, []), source_table.schema
        )
        pq.write_table(
            pa.concat_tables([source_table, edge_cases]), target_dir / f"{name}.parquet"
        )
