"""Plain Parquet and JSON tables with exactly-once writes for streaming jobs.

Each batch is written to a staging folder and committed by renaming it to ``batch=<id>``. Readers
only see complete batches, replays are detected by their existing folder, and nothing is
overwritten. Like Spark checkpoints, this requires a file system with atomic renames. Each instance
caches the batch listing on first use and only tracks its own writes after that.
"""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc
from pyspark.sql.types import StructType

from postlens.primitives.ranking import Order, get_first_per_group
from postlens.primitives.reuse import materialise
from postlens.sources.files import read_files, stream_files, write_files
from postlens.sources.folders import Folder

_BATCH_FOLDER = re.compile(r"batch=(\d+)(?:_(-?\d+)_(-?\d+))?")
_COMPACTION_INTERVAL = 16


def get_time_range(
    df: DataFrame, start_col: str, end_col: str | None = None
) -> tuple[int, int] | None:
    """Return ``(min(start_col), max(end_col))`` in whole epoch seconds, or None for empty input."""
    bounds = df.selectExpr(
        f"bigint(min({start_col}))", f"bigint(max({end_col or start_col}))"
    ).first()
    return None if bounds[0] is None else (bounds[0], bounds[1])


class BatchLog:
    """An append-only table."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, file_format: str = "parquet"
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = StructType.fromDDL(schema)
        self._format = file_format

    @cached_property
    def _batches(self) -> dict[int, re.Match[str]]:
        matches = map(_BATCH_FOLDER.fullmatch, self._folder.names())
        return {int(match[1]): match for match in matches if match}

    def batch_ids(self) -> list[int]:
        return sorted(self._batches)

    def has(self, batch_id: int) -> bool:
        return batch_id in self._batches

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch unless it is already committed."""
        if self.has(batch_id):
            return
        staging_path = self._folder.draft()
        write_files(df.selectExpr(*self._schema.names), staging_path, self._format)
        folder_name = self._name(batch_id, staging_path)
        self._folder.publish(staging_path, folder_name)
        self._batches[batch_id] = _BATCH_FOLDER.fullmatch(folder_name)

    def append_any(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch if non-empty. The check evaluates ``df``, so it should be cheap."""
        if not df.isEmpty():
            self.append(df, batch_id)

    def retire(self, batch_id: int) -> None:
        self._folder.retire(self._batches.pop(batch_id)[0])

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given batches, or all batches by default."""
        selected_ids = self._batches if batch_ids is None else batch_ids
        return self._load(
            [
                self._folder.child(self._batches[batch_id][0])
                for batch_id in selected_ids
            ]
        )

    def follow(self) -> DataFrame:
        """Read the table as a stream for a downstream job."""
        self._folder.create()
        return stream_files(self._spark, self._folder.path, self._schema, self._format)

    def _name(self, batch_id: int, staging_path: str) -> str:
        return f"batch={batch_id}"

    def _load(self, paths: list[str]) -> DataFrame:
        return read_files(self._spark, paths, self._schema, self._format)


class TimeIndexedLog(BatchLog):
    """An append-only table that encodes each batch's time range in its folder name."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, time_col: str
    ) -> None:
        super().__init__(spark, path, schema)
        self._time = time_col

    def span(self, batch_id: int) -> tuple[int, int] | None:
        """Return a stored batch's time range in epoch seconds, or None if it is empty."""
        _, start, end = self._batches[batch_id].groups()
        return None if start is None else (int(start), int(end))

    def overlapping(self, start: int, end: int) -> list[int]:
        """Return the IDs of batches overlapping ``[start, end]`` (epoch seconds), oldest first."""
        batch_bounds = ((batch_id, self.span(batch_id)) for batch_id in self._batches)
        return sorted(
            stored_id
            for stored_id, bounds in batch_bounds
            if bounds and bounds[0] <= end and start <= bounds[1]
        )

    def _name(self, batch_id: int, staging_path: str) -> str:
        time_range = get_time_range(self._load([staging_path]), self._time) or ()
        return "batch=" + "_".join(map(str, (batch_id, *time_range)))


class CompactingTable(ABC):
    """A table that tags rows with their batch ID as ``revision`` and compacts its batch folders.

    Every 16th batch is compacted with the previous 15, every 256th with the previous 255, and so
    on. Compacted rows are sorted for data skipping. Superseded folders are removed at the next
    compaction, when no replay or in-flight read needs them. Both the number of rewrites per row
    and the number of folders are therefore logarithmic in the number of batches.
    """

    def __init__(self, log: BatchLog) -> None:
        self._log = log

    def has(self, batch_id: int) -> bool:
        return self._log.has(batch_id)

    def batch_count(self) -> int:
        return max(self._log.batch_ids(), default=-1) + 1

    def changes(self, batch_id: int) -> DataFrame:
        """Return the rows added or updated by a recent batch."""
        return (
            self._log.read([batch_id]).filter(f"revision = {batch_id}").drop("revision")
        )

    def superseded(self) -> list[int]:
        """Return the IDs of batches whose folders are no longer needed for reads or replays."""
        stored_ids = self._log.batch_ids()
        required_ids = {*self._live(None), *self._live(max(stored_ids, default=0))}
        return [batch_id for batch_id in stored_ids if batch_id not in required_ids]

    @abstractmethod
    def _merged(self, revisions_df: DataFrame) -> DataFrame:
        """Return the rows to retain when compacting several batches into one folder."""

    def _add(self, df: DataFrame, batch_id: int) -> None:
        if self.has(batch_id):
            return
        df = df.selectExpr("*", f"{batch_id}L AS revision")
        ids_to_compact = [
            live_id
            for live_id in self._live(batch_id)
            if live_id >= _get_first_covered_batch(batch_id)
        ]
        if ids_to_compact:
            for superseded_id in self.superseded():
                self._log.retire(superseded_id)
            existing_df = self._log.read(ids_to_compact)
            df = self._merged(
                existing_df.union(materialise(df.select(existing_df.columns)))
            )
        self._log.append(df, batch_id)

    def _live(self, before: int | None) -> list[int]:
        live_ids = []
        for batch_id in reversed(self._log.batch_ids()):
            if before is None or batch_id < before:
                live_ids.append(batch_id)
                before = _get_first_covered_batch(batch_id)
        return live_ids


class PaneLog(CompactingTable):
    """An append-only table that supports range scans on ``pane`` (epoch seconds)."""

    _log: TimeIndexedLog

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        super().__init__(
            TimeIndexedLog(spark, path, f"{schema}, revision bigint", "pane")
        )

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch unless it is already committed."""
        self._add(df, batch_id)

    def span(self, batch_id: int) -> tuple[int, int] | None:
        """Return the first and last pane of a recent batch, or None if it is empty."""
        if _get_first_covered_batch(batch_id) == batch_id:
            return self._log.span(batch_id)
        return get_time_range(self.changes(batch_id), "pane")

    def between(self, start: int, end: int, with_revision: bool = False) -> DataFrame:
        overlapping_ids = set(self._live(None)).intersection(
            self._log.overlapping(start, end)
        )
        df = self._log.read(overlapping_ids).filter(f"pane BETWEEN {start} AND {end}")
        return df if with_revision else df.drop("revision")

    def _merged(self, revisions_df: DataFrame) -> DataFrame:
        return revisions_df.orderBy("pane")


class UpsertTable(CompactingTable):
    """A merge-on-read table: batches write changed rows, and reads return the latest row per key.

    If ``file_order`` is set, every batch is written in that order. Compacted folders are sorted by
    ``merged_order``, falling back to ``file_order`` and then to the keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        file_format: str = "parquet",
        file_order: Order = (),
        merged_order: Order = (),
    ) -> None:
        super().__init__(
            BatchLog(spark, path, f"{schema}, revision bigint", file_format)
        )
        self._keys = keys
        self._file_order = file_order
        self._merged_order = merged_order or file_order or keys

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch with at most one row per key, unless it is already committed."""
        self._add(df.orderBy(*self._file_order) if self._file_order else df, batch_id)

    def read(
        self, before: int | None = None, where: Column | str = "true"
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot just ``before`` a recent batch.

        ``where`` is applied at scan time, before deduplication. If it matches one revision of a
        row, it must also match all later revisions. Any predicate on the keys satisfies this.
        """
        live_ids = self._live(before)
        df = self._log.read(live_ids).filter(where)
        return (self._latest(df) if len(live_ids) > 1 else df).drop("revision")

    def _merged(self, revisions_df: DataFrame) -> DataFrame:
        return self._latest(revisions_df).orderBy(*self._merged_order)

    def _latest(self, revisions_df: DataFrame) -> DataFrame:
        return get_first_per_group(revisions_df, self._keys, [desc("revision")])


def _get_first_covered_batch(batch_id: int) -> int:
    """Return the ID of the earliest batch stored in the folder for ``batch_id``."""
    covered_count = 1
    while (batch_id + 1) % (covered_count * _COMPACTION_INTERVAL) == 0:
        covered_count *= _COMPACTION_INTERVAL
    return batch_id + 1 - covered_count
