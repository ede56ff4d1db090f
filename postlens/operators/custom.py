"""Stages that apply user-defined Python functions to posts, in batch or streaming queries.

Each factory returns a ``DataFrame -> DataFrame`` function for ``DataFrame.transform``. Rows are
passed to Python in Arrow batches per partition, and an exception fails the job. Built-in column
expressions are much faster, so use these only for logic that requires Python.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Record = dict[str, Any]
Stage = Callable[[DataFrame], DataFrame]

_ROWS_PER_BATCH = 10_000


def expand_rows(func: Callable[[Record], Iterable[Record]], schema: str) -> Stage:
    """Create a stage that flat-maps each row, as a dict, to zero or more rows of ``schema``."""

    def stage(df: DataFrame) -> DataFrame:
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            records = (
                record
                for batch in batches
                for row in batch.to_pylist()
                for record in func(row)
            )
            while chunk := list(itertools.islice(records, _ROWS_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

        return df.mapInArrow(process_batches, schema)

    return stage


def map_rows(func: Callable[[Record], Record | None], schema: str) -> Stage:
    """Create a stage that maps each row to one row of ``schema``, dropping None results."""

    def map_or_drop(row: Record) -> list[Record]:
        result = func(row)
        return [] if result is None else [result]

    return expand_rows(map_or_drop, schema)


def map_batches(func: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> Stage:
    """Create a stage that maps each pandas batch to a batch of ``schema``, of any length."""
    return lambda df: df.mapInPandas(lambda batches: map(func, batches), schema)
