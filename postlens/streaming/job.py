"""Base class and shared utilities for streaming jobs."""

from __future__ import annotations

import logging
import posixpath
import time
from abc import ABC, abstractmethod
from collections.abc import Iterable
from contextlib import ExitStack
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from postlens.functions.times import floor_timestamp
from postlens.primitives.ranking import with_running_total
from postlens.session import SHUFFLE_PARTITIONS, overridden, get_shuffle_partitions
from postlens.sources.folders import Folder

log = logging.getLogger(__name__)

BATCH_SECONDS = 5

_POLL_SECONDS = 0.2
# How long a finished job waits for its query to go idle before interrupting an active batch.
_TIMEOUT_SECONDS = 20
_CHECKPOINT_FOLDER = "checkpoint"
_SETTINGS_FILE = "settings.json"

# State can hold one row per post, so store it off-heap in RocksDB unless the session overrides this.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """Base class for a streaming query that stores its checkpoint and tables under ``output``.

    A new job with the same output folder resumes from the checkpoint. Spark may replay the
    interrupted batch, so :meth:`process` must be idempotent for a given batch ID.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark = spark
        self.output = output
        self._last_batch: int | None = None
        self._stop_by = 0.0

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming plan, before ``foreachBatch``."""
        return stream

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch of the prepared stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current result from the job's tables."""

    def fixed_settings(self) -> dict[str, object]:
        """Return the settings that affect stored state and must not change across restarts."""
        return {}

    def path(self, name: str) -> str:
        return posixpath.join(self.output, name)

    def start(
        self, stream: DataFrame, every_seconds: float | None = None
    ) -> StreamingQuery:
        """Start the query with trigger interval ``every_seconds``, or ``availableNow`` if None."""
        self._claim_output()
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.path(_CHECKPOINT_FOLDER))
            .foreachBatch(self.process)
        )
        if every_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{every_seconds} seconds")
        state_conf = {
            key: self.spark.conf.get(key, value)
            for key, value in _STATE_STORE_SETTINGS.items()
        }
        with overridden(
            self.spark,
            {**state_conf, SHUFFLE_PARTITIONS: get_shuffle_partitions(self.spark)},
        ):
            return writer.start()

    def run(self, stream: DataFrame, every_seconds: float | None = None) -> Self:
        """Start the query and block until it terminates or the job requests a stop."""
        run_concurrently([(self, stream)], every_seconds)
        return self

    def stop_after(self, batch_id: int) -> None:
        """Ask :meth:`run` to stop the query once this batch is committed."""
        if self._last_batch is None:
            self._last_batch = batch_id
            self._stop_by = time.monotonic() + _TIMEOUT_SECONDS

    def is_done(self, query: StreamingQuery) -> bool:
        """Return whether the final batch is committed and the query can be stopped now."""
        progress = None if self._last_batch is None else query.lastProgress
        if progress is None or progress["batchId"] < self._last_batch:
            return False
        return not query.status["isTriggerActive"] or time.monotonic() > self._stop_by

    def _claim_output(self) -> None:
        """Initialise the output folder, rejecting stored state this job would silently misread."""
        folder = Folder(self.spark, self.output)
        settings = {"job": type(self).__name__, **self.fixed_settings()}
        if not folder.has(_SETTINGS_FILE):
            Folder(self.spark, self.path(_CHECKPOINT_FOLDER)).create()
            folder.write_record(_SETTINGS_FILE, settings)
        elif (stored_settings := folder.read_record(_SETTINGS_FILE)) != settings:
            raise ValueError(
                f"{self.output} was written with {stored_settings}, not with {settings}"
            )
        elif not folder.has(_CHECKPOINT_FOLDER):
            raise ValueError(
                f"{self.output} has lost its checkpoint; start in a new folder"
            )


def run_concurrently(
    jobs: Iterable[tuple[StreamJob, DataFrame]], every_seconds: float | None = None
) -> None:
    """Run each job on its stream until all terminate. If one fails, the others are stopped."""
    with ExitStack() as cleanup:
        active_queries = {}
        for job, stream in jobs:
            active_queries[job] = job.start(stream, every_seconds)
            cleanup.callback(active_queries[job].stop)
        while active_queries:
            for job, query in list(active_queries.items()):
                if query.awaitTermination(_POLL_SECONDS) or job.is_done(query):
                    active_queries.pop(job).stop()


class BatchMetadataStore:
    """Persists a small metadata record per batch, retaining the two most recent records."""

    def __init__(self, spark: SparkSession, path: str, **initial: Any) -> None:
        self._folder = Folder(spark, path)
        self._initial = initial

    def before(self, batch_id: int) -> dict[str, Any]:
        """Return the previous batch's metadata, even if ``batch_id`` is being replayed."""
        if batch_id == 0:
            return dict(self._initial)
        return self._folder.read_record(f"{batch_id - 1}.json")

    def record(self, batch_id: int, **values: Any) -> None:
        if not self._folder.has(f"{batch_id}.json"):
            self._folder.write_record(f"{batch_id}.json", values)
            self._folder.retire(f"{batch_id - 2}.json")

    def advance(self, batch_id: int, name: str, value: int | None) -> int | None:
        """Record and return the running maximum of ``name``, or None if it has no value yet."""
        candidates = [x for x in (self.before(batch_id)[name], value) if x is not None]
        self.record(batch_id, **{name: max(candidates, default=None)})
        return max(candidates, default=None)


class PostCounter:
    """Tracks the running post count across restarts and enforces an optional limit.

    Posts are bucketed by arrival time into intervals of ``seconds``. The interval that exceeds the
    limit is accepted in full, so the accepted posts do not depend on micro-batch boundaries.
    Later posts are read and discarded, so a job must include :meth:`settings` in its fixed
    settings: resuming with a higher limit would leave a gap in the data.
    """

    def __init__(
        self, job: StreamJob, limit: int | None = None, seconds: int = BATCH_SECONDS
    ) -> None:
        self._job = job
        self._limit = limit
        self._seconds = seconds
        self._ledger = BatchMetadataStore(
            job.spark, job.path("totals"), total=0, end=None, closed=False
        )

    def settings(self) -> dict[str, object]:
        return {"limit": self._limit, "seconds": self._seconds}

    def admit(self, posts_df: DataFrame, batch_id: int) -> DataFrame | None:
        """Update and log the total, and return the batch's accepted posts (None if there are none).

        Stops the job once a post past the cutoff shows that the final interval is complete.
        """
        previous = self._ledger.before(batch_id)
        current = (
            previous
            if previous["closed"]
            else self._count(posts_df, previous["total"], previous["end"])
        )
        self._ledger.record(batch_id, **current)
        if current["closed"]:
            self._job.stop_after(batch_id)
        if current["total"] == previous["total"]:
            return None
        limit_suffix = "" if self._limit is None else f", stopping above {self._limit}"
        log.info("%d posts so far%s", current["total"], limit_suffix)
        return _filter_received_before(posts_df, current["end"])

    def in_time(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Return the rows received before the cutoff. Call :meth:`admit` for the batch first."""
        return _filter_received_before(df, self._ledger.before(batch_id + 1)["end"])

    def _count(
        self, posts_df: DataFrame, total: int, cutoff: int | None
    ) -> dict[str, Any]:
        """Compute a batch's metadata. ``cutoff`` is the final interval's end, in epoch seconds."""
        received_count = posts_df.count()
        if (
            cutoff is None
            and self._limit is not None
            and total + received_count > self._limit
        ):
            counts_df = posts_df.groupBy(
                floor_timestamp("received_at", self._seconds).alias("start")
            ).count()
            totals_df = with_running_total(counts_df, "start", "count", "total")
            over_limit_df = totals_df.filter(f"total > {self._limit - total}")
            cutoff = over_limit_df.selectExpr(
                f"unix_seconds(min(start)) + {self._seconds}"
            ).first()[0]
        accepted_count = (
            received_count
            if cutoff is None
            else _filter_received_before(posts_df, cutoff).count()
        )
        return {
            "total": total + accepted_count,
            "end": cutoff,
            "closed": accepted_count < received_count,
        }


def _filter_received_before(posts_df: DataFrame, cutoff: int | None) -> DataFrame:
    return (
        posts_df
        if cutoff is None
        else posts_df.filter(f"received_at < timestamp_seconds({cutoff})")
    )
