"""A Parquet table updated by swapping whole partitions, so any reader sees only current rows."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from postlens.sources.files import read_files, write_files
from postlens.sources.folders import Folder

_STAGING_FOLDER = "_pending"


class PartitionSwapTable:
    """A table partitioned by the string column ``partition_col``.

    New partitions are staged and then renamed into place one at a time. If the swap is interrupted,
    the table remains readable and :meth:`finish` completes it.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partition_col: str
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._pending = Folder(spark, self._folder.child(_STAGING_FOLDER))
        self._schema = f"{schema}, {partition_col} string"
        self._part = partition_col

    def read(self) -> DataFrame:
        path = self._folder.path if self._folder.exists() else []
        return read_files(self._spark, path, self._schema)

    def read_parts(self, partition_values: Iterable[str]) -> DataFrame:
        """Read the given partitions without listing the others."""
        dir_names = [f"{self._part}={value}" for value in partition_values]
        paths = [
            self._folder.child(name) for name in dir_names if self._folder.has(name)
        ]
        return read_files(self._spark, paths, self._schema, basePath=self._folder.path)

    def replace_parts(
        self, df: DataFrame, validate: Callable[[DataFrame], object] | None = None
    ) -> None:
        """Overwrite the partitions in ``df``, unless ``validate`` raises on the staged data."""
        staging_path = self._pending.draft()
        write_files(df, staging_path, folders_by=[self._part])
        if validate:
            validate(read_files(self._spark, staging_path, self._schema))
        self._pending.publish(staging_path, uuid.uuid4().hex)
        self.finish()

    def finish(self) -> None:
        """Complete pending swaps by moving all fully staged partitions into the table."""
        for swap_id in self._pending.visible_names():
            staged = Folder(self._spark, self._pending.child(swap_id))
            for name in staged.visible_names():
                self._folder.retire(name)
                self._folder.publish(
                    staged.child(name), name, is_own=self._pending.owns(swap_id)
                )
            self._pending.retire(swap_id)
