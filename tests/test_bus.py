"""Tests for Kafka record conversion, using rows with the Kafka schema instead of a live broker."""

import json

import pytest

from postlens.sources import bus
from postlens.streaming.ingest import IngestJob
from tests.builders import (
    at,
    create_dataframe,
    make_feed_line,
    make_bus_message,
    make_point,
    collect_tuples,
)


def test_kafka_round_trip_preserves_value_and_timestamp(spark):
    sent_df = bus.to_kafka_records(
        create_dataframe(spark, [make_bus_message(7, 1.5, b"value")], "bus_messages")
    )
    broker_df = sent_df.selectExpr(
        "*", "2 AS partition", "40L AS offset", "now() AS timestamp"
    )
    received_df = bus.from_kafka_records(bus.with_source_times(broker_df))
    assert received_df.dtypes == create_dataframe(spark, [], "bus_messages").dtypes
    assert collect_tuples(received_df) == [(40, 2, "tweets", at(1.5), None, b"value")]


def test_record_without_headers_falls_back_to_broker_timestamp(spark):
    schema = "timestamp timestamp, headers array<struct<key: string, value: binary>>"
    records_df = create_dataframe(spark, [(at(0), None), (at(1), [])], schema)
    assert collect_tuples(bus.with_source_times(records_df), "timestamp") == [
        (at(0),),
        (at(1),),
    ]


def test_offset_range_builds_kafka_options_and_validates_bounds():
    options = bus.OffsetRange("news", 3, 10, 20).kafka_options()
    assert json.loads(options["assign"]) == {"news": [3]}
    assert json.loads(options["startingOffsets"]) == {"news": {"3": 10}}
    assert json.loads(options["endingOffsets"]) == {"news": {"3": 20}}
    with pytest.raises(ValueError):
        bus.OffsetRange(first=5, end=4)


def test_committed_batch_is_not_republished(spark, tmp_path):
    sent_offsets = []

    class RecordingKafka(bus.Kafka):
        def send(self, messages):
            sent_offsets.extend(collect_tuples(messages, "msg_offset"))

    lines_df = create_dataframe(
        spark,
        [make_feed_line(1, 0, {"text": "here", "coordinates": make_point(1, 2)})],
        "feed_lines",
    )
    for _ in range(2):
        job = IngestJob(spark, str(tmp_path), kafka=RecordingKafka("unused"))
        job.process(job.prepare(lines_df), 0)
    assert sent_offsets == [(1,)]
