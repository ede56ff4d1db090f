"""Helpers that avoid recomputing DataFrames and column expressions."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode

from postlens.sources.folders import get_shared_folder


def materialise(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, so the result survives executor loss."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block; lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def with_column_evaluated_once(
    rows: DataFrame, output_col: str, expr: Column
) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of downstream filters.

    Catalyst pushes a filter through a projection by inlining the projected expression, once per
    reference. It does not push down predicates on the output of a generator.
    """
    return rows.withColumn(output_col, explode(array(expr)))
