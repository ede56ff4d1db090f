"""Spark session defaults and the thresholds that select execution strategies."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Large enough to reuse generated code across a job's batches.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


@dataclass(frozen=True)
class StrategyThreshold:
    """A session setting that selects an execution strategy without affecting results."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


INLINE_WORDS = StrategyThreshold("spark.postlens.inlineWords", 20_000)
BROADCAST_BYTES = StrategyThreshold("spark.postlens.broadcastBytes", 32 * 2**20)
ROWS_PER_SLICE = StrategyThreshold("spark.postlens.rowsPerSlice", 500_000)
ROWS_PER_TASK = StrategyThreshold("spark.postlens.rowsPerTask", 1_000_000)


def build_session(
    app_name: str = "postlens", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session that uses UTC and cleans up unreferenced checkpoints."""
    merged_settings = {**SESSION_SETTINGS, **(settings or {})}
    spark = (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )
    spark.conf.set(SHUFFLE_PARTITIONS, get_shuffle_partitions(spark))
    return spark


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Override session settings for the duration of a ``with`` block."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def is_single_machine(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the non-adaptive shuffle partition count, or the core count if unset in local mode."""
    if spark.conf.get(SHUFFLE_PARTITIONS, None) is None and is_single_machine(spark):
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def estimate_partition_count(spark: SparkSession, num_rows: int) -> int:
    """Estimate the shuffle partitions needed to sort or count ``num_rows`` rows in task memory."""
    return max(
        get_shuffle_partitions(spark), math.ceil(num_rows / ROWS_PER_TASK.of(spark))
    )


def scoped_shuffle_partitions(
    spark: SparkSession, num_rows: int
) -> AbstractContextManager[None]:
    """Size the shuffles that run in a ``with`` block using :func:`estimate_partition_count`.

    AQE coalesces partitions by byte size, not by the number of rows they expand into, so coalescing
    is allowed only if all rows would fit in one task.
    """
    settings: dict[str, object] = {
        SHUFFLE_PARTITIONS: estimate_partition_count(spark, num_rows)
    }
    if num_rows > ROWS_PER_TASK.of(spark):
        settings["spark.sql.adaptive.coalescePartitions.enabled"] = False
    return overridden(spark, settings)
