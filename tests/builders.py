"""Test data builders. All posts, names and links built here are synthetic."""

from __future__ import annotations

import json
import os
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postlens.schemas import TABLES
from postlens.sources.files import stream_files

BASE_TIME = datetime(2024, 3, 9, 23, tzinfo=UTC)


def at(seconds: float) -> datetime:
    return BASE_TIME + timedelta(seconds=seconds)


def epoch_millis_string(seconds: float) -> str:
    return str(round(at(seconds).timestamp() * 1000))


def make_post(id: int, seconds: float, text: str | None = "words", **fields) -> dict:
    return {
        "id": id,
        "received_at": at(seconds),
        "timestamp_ms": epoch_millis_string(seconds),
        "text": text,
        **fields,
    }


def make_retweet(
    id: int,
    seconds: float,
    original_id: int | None,
    original_text: str | None = "words",
    **fields,
):
    retweet_fields = {
        "retweeted_status": {"text": original_text},
        "retweeted_id": original_id,
    }
    return make_post(id, seconds, "RT @someone: cut…", **retweet_fields, **fields)


def make_point(*coordinates: float | None) -> dict:
    return {"coordinates": list(coordinates)}


def make_feed_line(
    line_id: int, seconds: float, payload: dict | str | None, connection_id: int = 1
) -> dict:
    return {
        "line_id": line_id,
        "connection_id": connection_id,
        "received_at": at(seconds),
        "payload": json.dumps(payload) if isinstance(payload, dict) else payload,
    }


def make_bus_message(
    offset: int, seconds: float, value: str | bytes | None, **fields
) -> dict:
    """Build a bus message, wrapping a string in a valid JSON payload and leaving bytes as is."""
    return {
        "msg_offset": offset,
        "partition_no": 9,
        "topic": "tweets",
        "msg_time": at(seconds),
        "msg_value": (
            json.dumps({"text": value}).encode() if isinstance(value, str) else value
        ),
        **fields,
    }


def make_split_post(
    uuid: str, seconds: float, words, hashtags, is_retweet: str | None = "false"
):
    return {
        "post_uuid": uuid,
        "received_at": at(seconds),
        "words": words,
        "hashtags": hashtags,
        "is_retweet": is_retweet,
    }


def _to_arrow_table(rows: list, schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(TABLES.get(schema, schema)))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_dataframe(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    """Create a DataFrame from dicts or tuples; ``schema`` is a table name or a DDL string."""
    return spark.createDataFrame(_to_arrow_table(rows, schema))


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows in order as tuples, with timezone-aware timestamps."""
    table = (df.selectExpr(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


class FileStreamSource:
    """A streaming source directory to which a test adds one file at a time."""

    def __init__(self, spark: SparkSession, base_dir: Path, table_name: str) -> None:
        self._spark = spark
        self._table = table_name
        self.folder = base_dir / "inbox"
        self.folder.mkdir()

    def deliver(self, rows: list) -> DataFrame:
        """Add a file with an mtime one second after the last, since Spark orders files by mtime."""
        file_index = len(list(self.folder.iterdir()))
        file_path = self.folder / f"{file_index:03}.parquet"
        pq.write_table(_to_arrow_table(rows, self._table), file_path)
        os.utime(file_path, (0, at(file_index).timestamp()))
        return self.stream()

    def stream(self) -> DataFrame:
        return stream_files(
            self._spark, str(self.folder), TABLES[self._table], files_per_batch=1
        )
