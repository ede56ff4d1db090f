"""Run NumPy and Arrow code inside Spark tasks, on batches of bounded size.

Mapped functions return their results as sequences of columns in schema order.
"""

from __future__ import annotations

import functools
import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postlens.llm.ragged import lengths_to_offsets
from postlens.sources.folders import Folder, new_run_folder

Columns = Sequence[pa.Array | np.ndarray | Sequence]
Batches = Iterable[pa.RecordBatch]

_LIBRARY_ARCHIVE = "postlens-library.zip"


@functools.cache
def ship_library(spark: SparkSession) -> None:
    """Distribute this package to executors, unless it was already shipped as an archive."""
    package = Path(__file__).parents[1]
    context = spark.sparkContext
    if not package.is_dir() or any(
        name.endswith(_LIBRARY_ARCHIVE) for name in context.listFiles
    ):
        return
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    folder = Folder(spark, new_run_folder(spark, "library"))
    folder.write_bytes(_LIBRARY_ARCHIVE, content.getvalue())
    context.addPyFile(folder.child(_LIBRARY_ARCHIVE))


def sanitise_text(column: str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD, aliased as ``text``."""
    return make_valid_utf8(coalesce(col(column), lit(""))).alias("text")


def select_id_and_text(
    documents: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Select ``doc_id`` and a sanitised, non-null ``text`` column."""
    return documents.select(
        col(id_column).cast("long").alias("doc_id"), sanitise_text(text_column)
    )


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``max_size``; a larger item gets its own slice."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def slice_texts_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Group whole texts into slices of similar byte size, with ``max_bytes`` as a soft limit."""
    sizes = pc.binary_length(texts).to_numpy()
    total_bytes = int(sizes.sum())
    target_bytes = total_bytes // (total_bytes // max_bytes + 1)
    return slice_by_size(sizes, target_bytes + target_bytes // 16)


def split_text_batches(batches: Batches, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Split batches to limit each one's ``text`` column to roughly ``max_bytes``."""
    for batch in batches:
        for span in slice_texts_by_bytes(batch["text"], max_bytes):
            yield batch[span]
            pa.default_memory_pool().release_unused()


def _make_batch_builder(
    df: DataFrame, schema: str
) -> Callable[[Columns], pa.RecordBatch]:
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda columns: pa.record_batch(
        list(columns) or [[]] * len(arrow_schema), schema=arrow_schema
    )


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Stream each partition's batches through ``func``."""
    build_batch = _make_batch_builder(df, schema)
    return df.mapInArrow(lambda batches: map(build_batch, func(batches)), schema)


def map_rows(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to one row at a time, for rows that each hold a whole block of data."""

    def apply_per_row(batches: Batches) -> Iterator[Columns]:
        return (
            func(batch.slice(index, 1))
            for batch in batches
            for index in range(len(batch))
        )

    return map_partitions(df, apply_per_row, schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group as a single Arrow table. The caller must bound group sizes."""
    build_batch = _make_batch_builder(df, schema)
    return df.groupBy(*keys).applyInArrow(
        lambda group: pa.table(build_batch(func(group))), schema
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: tuple[str, str],
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Cogroup on ``keys`` and apply ``func`` to each group pair. Group sizes must be bounded."""
    build_batch = _make_batch_builder(left, schema)
    cogrouped = left.groupBy(keys[0]).cogroup(right.groupBy(keys[1]))
    return cogrouped.applyInArrow(
        lambda lhs, rhs: pa.table(build_batch(func(lhs, rhs))), schema
    )
