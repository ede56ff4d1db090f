"""End-to-end tests for each CLI command, from argument parsing to output files and stdout."""

import json
import os
import shlex

import pytest

from postlens.cli import build_parser, main
from postlens.cli.options import get_trigger_seconds
from tests.builders import (
    FileStreamSource,
    at,
    create_dataframe,
    make_feed_line,
    make_bus_message,
    make_point,
    make_post,
    collect_tuples,
)

FEED = [
    make_feed_line(
        1, 0, {"text": "great green tea", "coordinates": make_point(50, 50)}
    ),
    make_feed_line(2, 0, {"text": "coffee", "coordinates": make_point(5, 5)}),
    make_feed_line(3, 0, {"text": "black tea"}),
]


@pytest.fixture
def postlens(spark, tmp_path):
    """Return a function that runs a CLI command on synthetic rows and writes to ``out``."""

    def run_command(command, table, rows):
        source = FileStreamSource(spark, tmp_path, table)
        source.deliver(rows)
        main(
            [
                *shlex.split(command),
                f"--input={source.folder}",
                f"--output={tmp_path}/out",
            ]
        )

    return run_command


@pytest.fixture
def stored(spark, tmp_path):
    def read_output(name, *columns, file_format="parquet"):
        return sorted(
            collect_tuples(
                spark.read.load(f"{tmp_path}/out/{name}", file_format), *columns
            )
        )

    return read_output


def test_default_arguments():
    def parse(command):
        return build_parser().parse_args([command, "--input=in", "--output=out"])

    trends = parse("trends")
    archive = parse("archive")
    sentiment = parse("sentiment")
    assert (trends.window, trends.slide, trends.limit) == (900, 15, 60_000)
    assert get_trigger_seconds(trends, trends.slide) == 15
    assert (archive.limit, archive.interval, archive.files) == (10_000, 10, 1)
    assert (sentiment.window_minutes, sentiment.slide_seconds) == (5, 30)


def test_trends_with_built_in_english_word_lists(postlens, stored, tmp_path, capsys):
    command = "trends --once --show --window 60 --slide 60 --limit none --stop-words ' daily ,x'"
    postlens(
        command,
        "posts",
        [make_post(1, 0, "The women running daily"), make_post(2, 1, "a woman")],
    )
    rows = stored("table", "rank", "word", "total_count", file_format="json")
    assert rows == [(1, "woman", 2), (2, "run", 1)]
    assert 'UTC ---\n{"rank":1,"word":"woman"' in capsys.readouterr().out
    main(["current", f"{tmp_path}/out"])
    assert "|woman|" in capsys.readouterr().out


def test_trends_ranks_all_words_with_custom_lemma_table(
    spark, postlens, stored, tmp_path
):
    lemmas = [(f"token{number}", f"root{number:02}") for number in range(12)]
    create_dataframe(spark, lemmas, "token string, word string").write.parquet(
        f"{tmp_path}/roots"
    )
    command = (
        f"trends --once --window 60 --slide 60 --top none --roots {tmp_path}/roots"
    )
    postlens(
        command,
        "posts",
        [make_post(1, 0, " ".join(dict(lemmas))), make_post(2, 0, "token11 #a #b")],
    )
    rows = stored(
        "table", "rank", "word", "total_count", "size(hashtags)", file_format="json"
    )
    assert rows == [
        (1, "root11", 3, 3),
        *((n + 2, f"root{n:02}", 1, 1) for n in range(11)),
    ]


@pytest.mark.parametrize(
    "arguments, setting, published",
    [
        ("'tea green' coffee", "black", [1, 2]),
        ("", "black, nothing", [3]),
        ("--box 0,0,9,9", " , ", [2]),
    ],
)
def test_ingest_filters_by_arguments_env_var_or_bounding_box(
    postlens, stored, monkeypatch, arguments, setting, published
):
    monkeypatch.setenv("POSTLENS_TOPICS", setting)
    postlens(f"ingest {arguments} --once", "feed_lines", FEED)
    assert stored("published", "msg_offset") == [(line_id,) for line_id in published]


def test_sentiment_prints_window_summaries(postlens, stored, capsys):
    command = (
        "sentiment --once --show --window-minutes 1 --slide-seconds 60 --stop-words tea"
    )
    postlens(command, "bus_messages", [make_bus_message(0, 0, "good tea")])
    assert stored("words", "word", "polarity_sum") == [("good", 0.6)]
    assert "2024-03-09 23:00:00 UTC: 1 messages" in capsys.readouterr().out


def test_feed_to_sentiment(postlens, stored):
    postlens("feed-to-sentiment tea --once --slide-seconds 300", "feed_lines", FEED)
    assert stored("consumer/table", "window_start", "posts", "mean_polarity") == [
        (at(0), 2, 0.4)
    ]


def test_preview(postlens, capsys):
    postlens("preview --once", "posts", [make_post(1, 0, "hello")])
    assert capsys.readouterr().out.count("UTC ---\nhello") == 2


@pytest.mark.parametrize("command, kept", [("archive", 3), ("collect --limit 1", 2)])
def test_archive_and_collect(postlens, stored, command, kept):
    postlens(f"{command} --once", "posts", [make_post(id, 5 * id) for id in range(3)])
    assert stored("posts", "id", file_format="json") == [(id,) for id in range(kept)]


def test_compact(postlens, stored, tmp_path):
    postlens("archive --once", "posts", [make_post(1, 0), make_post(2, 3600)])
    main(["compact", f"{tmp_path}/out"])
    assert stored("compacted", "id", "hour") == [
        (1, "2024-03-09_23"),
        (2, "2024-03-10_00"),
    ]


def test_reads_raw_feed_text_as_posts_and_feed_lines(spark, stored, tmp_path):
    original_post = {"id": 1, "text": "whole", "user": {"id": 7}}
    feed_path = tmp_path / "feed.txt"
    feed_path.write_text(
        json.dumps({"id": 2, "text": "RT", "retweeted_status": original_post})
        + "\n\n{\n"
    )
    os.utime(feed_path, (0, at(0).timestamp()))
    io_args = f"--format text --input {feed_path} --output {tmp_path}/out"

    main(shlex.split(f"archive --once {io_args}/archive"))
    columns = (
        "id",
        "received_at",
        "retweeted_status.text",
        "retweeted_id",
        "retweeted_user_id",
    )
    archived = stored("archive/posts", *columns, file_format="json")
    assert archived == [(2, "2024-03-09T23:00:00.000000Z", "whole", 1, 7)]

    main(shlex.split(f"land {io_args}/landed"))
    assert stored("landed/quarantine", "received_at", "payload") == [(at(0), "{")]


def test_follow(postlens, stored):
    postlens("follow new-words --once", "posts", [make_post(1, 0, "the comet")])
    assert stored("words", "word", "first_id") == [("comet", 1)]


def test_replay(postlens, stored):
    messages = [
        make_bus_message(offset, 0, f"number {offset}") for offset in (1, 2, 4, 5)
    ]
    postlens(
        "replay --partition 9 --first-offset 2 --end-offset 5", "bus_messages", messages
    )
    assert stored("", "text") == [("number 2",), ("number 4",)]


def test_backfill_filters_by_time_range(postlens, stored, small_tables):
    command = f"backfill --start 2024-03-10T00:30 --word-lists {small_tables}"
    postlens(command, "posts", [make_post(1, 0, "early"), make_post(2, 3600, "comets")])
    assert stored("", "word", "hour") == [("comet", "2024-03-10_00")]


def test_land(postlens, stored):
    postlens("land", "feed_lines", FEED)
    assert stored("posts", "line_id", "lon") == [(1, 50), (2, 5), (3, None)]


def test_route(postlens, stored, small_tables):
    command = f"route --topic-lists {small_tables}/topic_lists.parquet --box 0,0,9,9"
    geotagged_posts = [
        make_post(1, 0, "?", coordinates=make_point(5, 5)),
        make_post(2, 0, "?", coordinates=make_point(50, 5)),
    ]
    postlens(command, "posts", geotagged_posts)
    assert set(stored("", "id", "route")) == {(1, "location")}


def test_train_then_classify(postlens, stored, small_tables, tmp_path):
    input_args = f"--input {small_tables}/posts.parquet --labels {small_tables}/post_labels.parquet"
    main(shlex.split(f"train {input_args} --output {tmp_path}/trained"))
    postlens(
        f"classify --once --model {tmp_path}/trained/model",
        "posts",
        [make_post(1, 0, "awful")],
    )
    assert stored("labels", "id", "predicted") == [(1, "negative")]


def test_report(spark, small_tables, capsys):
    main(["report", "top_words", "--tables", small_tables])
    assert "|rank|" in capsys.readouterr().out


def test_replay_requires_either_input_files_or_brokers(spark):
    with pytest.raises(SystemExit, match="either"):
        main(["replay"])
