"""Tests for valid edge cases in feed lines and bus messages. All payloads are synthetic."""

import pytest

from postlens.operators import feed, messages
from postlens.session import overridden
from postlens.sources.files import read_files, stream_files
from postlens.sources.raw_feed import TEXT_SCHEMA, to_feed_lines
from tests.builders import (
    create_dataframe,
    make_feed_line,
    make_bus_message,
    collect_tuples,
)


@pytest.mark.parametrize(
    "payload",
    [
        '{"id": 1, "text": "tea", "x": 1, "x": 2}',
        '{"id": 1, "extra": {"y": [1], "y": {}}, "text": "tea"}',
        '{"id": 1, "text": "coffee", "text": "tea"}',
    ],
)
def test_duplicate_json_key_uses_last_value_in_any_session(spark, payload):
    lines_df = feed.parse_lines(
        create_dataframe(
            spark.newSession(), [make_feed_line(1, 0, payload)], "feed_lines"
        )
    )
    assert collect_tuples(lines_df, "kind", "text") == [("post", "tea")]
    messages_df = create_dataframe(
        spark.newSession(), [make_bus_message(0, 0, payload.encode())], "bus_messages"
    )
    assert collect_tuples(messages.decode(messages_df), "valid", "text") == [
        (True, "tea")
    ]


def test_duplicate_raw_lines_get_consecutive_ids(spark, tmp_path):
    (tmp_path / "feed.txt").write_bytes(b"same\r\nsame\n\nlast\r\n")
    (tmp_path / "empty.txt").touch()
    lines_df = to_feed_lines(read_files(spark, str(tmp_path), TEXT_SCHEMA, "text"))
    rows = sorted(collect_tuples(lines_df, "line_id", "payload"))
    assert rows == list(enumerate(["same", "same", "", "last"], rows[0][0]))


BACKLOG = [""] * 1_500 + [f"th\u00e9\r{number // 2}" for number in range(600)]
SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": 1_000,
    "spark.sql.files.openCostInBytes": 1,
}


@pytest.fixture
def backlog(tmp_path):
    path = tmp_path / "backlog.txt"
    path.write_bytes(
        "".join(f"{text}\r\n" if text else "\n" for text in BACKLOG).encode()
    )
    return str(path)


def test_large_raw_file_is_split_across_partitions_with_stable_ids(spark, backlog):
    def read_lines():
        lines_df = to_feed_lines(read_files(spark, backlog, TEXT_SCHEMA, "text"))
        return sorted(
            lines_df.selectExpr("line_id", "payload", "spark_partition_id()").collect()
        )

    unsplit_rows = read_lines()
    with overridden(spark, SMALL_SPLITS_CONF):
        split_rows = read_lines()
    assert len({partition_id for _, _, partition_id in split_rows}) > 5
    assert [row[:2] for row in split_rows] == list(
        enumerate(BACKLOG, unsplit_rows[0].line_id)
    )


def test_streamed_raw_file_ids_are_independent_of_parallelism(spark, backlog, tmp_path):
    def stream_lines(min_partitions):
        rows = []
        with overridden(
            spark,
            {**SMALL_SPLITS_CONF, "spark.sql.files.minPartitionNum": min_partitions},
        ):
            lines_df = to_feed_lines(stream_files(spark, backlog, TEXT_SCHEMA, "text"))
            writer = lines_df.selectExpr(
                "line_id", "payload", "spark_partition_id()"
            ).writeStream
            writer = writer.foreachBatch(
                lambda batch_df, _: rows.extend(batch_df.collect())
            )
            writer = writer.option(
                "checkpointLocation", str(tmp_path / f"on-{min_partitions}")
            )
            writer.trigger(availableNow=True).start().awaitTermination()
        return zip(*sorted(rows))

    line_ids, payloads, partition_ids = stream_lines(1)
    assert list(payloads) == BACKLOG
    assert len(set(line_ids)) == len(BACKLOG)
    assert len(set(partition_ids)) > 5
    assert next(stream_lines(12)) == line_ids
