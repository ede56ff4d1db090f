"""Stream lines of text to the driver for printing."""

from __future__ import annotations

import heapq
import itertools
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from postlens.primitives.reuse import cached

Line = tuple[int, int, str]

# At this level the zstd match window is several megabytes, which spans even a very long line.
_ZSTD_LEVEL = 9


def fetch_lines(
    df: DataFrame, bucket_seconds: int, group_cols: Sequence[str] = ()
) -> Iterator[Line]:
    """Yield each ``(start, place, line)`` untruncated, ordered by epoch second ``start`` and place.

    Overlapping windows share nearly all of their text, so lines with the same ``group_cols``
    values are compressed together, as one payload per time bucket of ``bucket_seconds``. Payloads
    are fetched one partition at a time and decompressed one line at a time.
    """

    def compress_group(group: pa.Table) -> pa.Table:
        lines = group.select(["start", "place", "line"])
        lines = lines.sort_by([("start", "ascending"), ("place", "ascending")])
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, lines.schema) as writer:
            writer.write_table(lines, max_chunksize=1)
        payload = pa.Codec("zstd", _ZSTD_LEVEL).compress(sink.getvalue(), asbytes=True)
        return pa.table({"stretch": group["stretch"][:1], "parcel": [payload]})

    groups = df.selectExpr("*", f"start div {bucket_seconds} AS stretch").groupBy(
        "stretch", *group_cols
    )
    with cached(
        groups.applyInArrow(compress_group, "stretch bigint, parcel binary")
    ) as payloads:
        sorted_rows = payloads.orderBy("stretch").toLocalIterator()
        for _, bucket_rows in itertools.groupby(
            sorted_rows, key=lambda row: row.stretch
        ):
            yield from heapq.merge(
                *(_decompress_lines(row.parcel) for row in bucket_rows)
            )


def _decompress_lines(payload: bytes) -> Iterator[Line]:
    for batch in pa.ipc.open_stream(
        pa.CompressedInputStream(pa.BufferReader(payload), "zstd")
    ):
        yield tuple(column[0].as_py() for column in batch.columns)
