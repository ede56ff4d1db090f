"""Kafka source and sink for messages in the :data:`postlens.schemas.BUS_MESSAGES` schema.

Reading and writing require Spark's ``spark-sql-kafka-0-10`` package. Without a broker, a directory
of Parquet files with the same schema can be used in place of a topic.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr

POSTS_TOPIC = "tweets"


@dataclass(frozen=True)
class OffsetRange:
    """Offsets of one topic partition, from ``first`` (inclusive) to ``end`` (exclusive)."""

    topic: str = POSTS_TOPIC
    partition: int = 0
    first: int = 0
    end: int = 100

    def __post_init__(self) -> None:
        if not 0 <= self.first <= self.end:
            raise ValueError(f"offsets must satisfy 0 <= first <= end: {self}")

    def select(self, messages: DataFrame) -> DataFrame:
        """Filter archived messages to this range. All predicates are pushed down to the scan."""
        return messages.filter(
            (col("topic") == self.topic)
            & (col("partition_no") == self.partition)
            & col("msg_offset").between(self.first, self.end - 1)
        )

    def kafka_options(self) -> dict[str, str]:
        return {
            "assign": json.dumps({self.topic: [self.partition]}),
            "startingOffsets": json.dumps({self.topic: {self.partition: self.first}}),
            "endingOffsets": json.dumps({self.topic: {self.partition: self.end}}),
            "failOnDataLoss": "false",
        }


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source to the bus message schema."""
    return records.selectExpr(
        "offset AS msg_offset",
        "bigint(partition) AS partition_no",
        "topic",
        "timestamp AS msg_time",
        "key AS msg_key",
        "value AS msg_value",
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert bus messages to records for Spark's Kafka sink.

    The broker assigns its own offsets and timestamps, so the source values are sent as headers.
    """
    return messages.selectExpr(
        "topic",
        "msg_key AS key",
        "msg_value AS value",
        """array(
            struct('source_id' AS key, binary(string(msg_offset)) AS value),
            struct('source_micros' AS key, binary(string(unix_micros(msg_time))) AS value)
        ) AS headers""",
    )


def with_source_times(records: DataFrame) -> DataFrame:
    """Replace each record's timestamp with its source timestamp header, if present."""
    header_sql = "get(filter(headers, header -> header.key = 'source_micros'), 0).value"
    source_time = expr(f"timestamp_micros(try_cast(string({header_sql}) AS bigint))")
    return records.withColumn("timestamp", coalesce(source_time, "timestamp"))


@dataclass(frozen=True)
class Kafka:
    """A Kafka cluster, identified by its comma-separated bootstrap servers."""

    brokers: str

    def stream(self, spark: SparkSession, topic: str = POSTS_TOPIC) -> DataFrame:
        """Stream a topic from its earliest retained offset, or resume from the job's checkpoint."""
        options = {
            "subscribe": topic,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
        }
        records = spark.readStream.load(format="kafka", **self._connection(), **options)
        return from_kafka_records(with_source_times(records))

    def read(self, spark: SparkSession, offsets: OffsetRange) -> DataFrame:
        records = spark.read.load(
            format="kafka", **self._connection(), **offsets.kafka_options()
        )
        return from_kafka_records(records)

    def send(self, messages: DataFrame) -> None:
        to_kafka_records(messages).write.save(format="kafka", **self._connection())

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.brokers}
