"""Raw feed text files, with one unparsed payload per line."""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, monotonically_increasing_id

TEXT_SCHEMA = "value string"


def to_feed_lines(lines: DataFrame) -> DataFrame:
    """Convert lines from Spark's text source, as read per file split, to ``feed_lines``.

    ``received_at`` is the file's modification time, so clients should rotate files often.
    ``connection_id`` is a hash of the parent directory. ``line_id`` is a hash of the file path plus
    the line's position, so it is deterministic and distinct even for duplicate lines. In a stream,
    positions have a gap at each ``spark.sql.files.maxPartitionBytes`` boundary of a file.
    """
    payloads = lines.selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS start",
        "_metadata.file_modification_time AS received_at",
        r"regexp_replace(value, '\r\\z', '') AS payload",
    )
    numbered = (
        _number_lines_by_split(payloads)
        if lines.isStreaming
        else _number_lines_by_file(payloads)
    )
    return numbered.selectExpr(
        "shiftrightunsigned(xxhash64(path), 2) + position AS line_id",
        "abs(bigint(hash(regexp_replace(path, '[^/]*$', '')))) AS connection_id",
        "received_at",
        "payload",
    )


def _number_lines_by_file(lines: DataFrame) -> DataFrame:
    """Add ``position``, the zero-based line number within each file, regardless of splits."""
    lines = lines.withColumn("serial", monotonically_increasing_id())
    split_stats = lines.groupBy("path", "start").agg(
        expr("count(*) AS n_lines"), expr("min(serial) AS first")
    )
    preceding_lines_sql = (
        "sum(n_lines) OVER (PARTITION BY path ORDER BY start) - n_lines"
    )
    offsets = split_stats.selectExpr(
        "path", "start", f"{preceding_lines_sql} - first AS shift"
    )
    # Safe to broadcast: one row per split is no more than Spark already holds to plan the scan.
    joined = lines.join(broadcast(offsets), ["path", "start"])
    return joined.withColumn("position", expr("serial + shift"))


def _number_lines_by_split(lines: DataFrame) -> DataFrame:
    """Add ``position``, the line's index in its split plus the split's first possible byte offset.

    A stream cannot wait for the line counts of other splits. Each line takes at least one byte, so
    positions never overlap those of the next split.
    """

    def add_line_numbers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = defaultdict(itertools.count)
        for batch in batches:
            split_keys = zip(batch["path"].to_pylist(), batch["start"].to_pylist())
            line_numbers = [next(counters[split_key]) for split_key in split_keys]
            yield batch.append_column("serial", pa.array(line_numbers, pa.int64()))

    numbered = lines.mapInArrow(
        add_line_numbers, lines.selectExpr("*", "bigint(NULL) AS serial").schema
    )
    # A line that starts exactly on a split boundary is read with the previous split.
    return numbered.withColumn("position", expr("IF(start = 0, 0, start + 1) + serial"))
