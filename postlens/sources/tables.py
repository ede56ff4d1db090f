"""Read input tables stored in one directory as ``<name>.parquet``."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from postlens.schemas import TABLES
from postlens.sources.files import read_files, stream_files
from postlens.sources.folders import Folder

# Text processing is expensive enough to justify tasks far smaller than Spark's minimum file split.
_BYTES_PER_TASK = 256 * 2**10
_MIN_SPLIT_BYTES = 4 * 2**20


def repartition_small_file(df: DataFrame, path: str) -> DataFrame:
    """Repartition a single small file to use idle cores. Larger tables are never shuffled."""
    spark = df.sparkSession
    size_bytes = Folder(spark, path).file_bytes()
    num_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // _BYTES_PER_TASK
    )
    num_splits = size_bytes // _MIN_SPLIT_BYTES + 1
    return df.repartition(num_partitions) if num_partitions >= 2 * num_splits else df


class TableReader:
    """Reads the tables defined in :data:`postlens.schemas.TABLES` by name."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        return posixpath.join(self.folder, f"{name}.parquet")

    def read(self, name: str) -> DataFrame:
        """Read the table without repartitioning."""
        return read_files(self.spark, self.path(name), TABLES[name])

    def read_wide(self, name: str) -> DataFrame:
        """Read the table with enough partitions for expensive per-row processing."""
        return repartition_small_file(self.read(name), self.path(name))

    def replay(self, name: str) -> DataFrame:
        """Read the table as a streaming DataFrame."""
        return repartition_small_file(
            stream_files(self.spark, self.path(name), TABLES[name]), self.path(name)
        )
