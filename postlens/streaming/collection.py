"""Streaming jobs that count, collect and archive post deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from postlens.functions.times import floor_timestamp
from postlens.operators import posts
from postlens.operators.archive import ARCHIVE_SECONDS, Archive
from postlens.primitives.joins import skew_safe_join
from postlens.primitives.ranking import with_running_total
from postlens.schemas import POSTS
from postlens.streaming.job import BATCH_SECONDS, PostCounter, StreamJob
from postlens.streaming.tables import BatchLog

COLLECT_LIMIT = 60_000
ARCHIVE_LIMIT = 10_000

_BATCH_COUNTS_SCHEMA = "batch_start timestamp, batch_posts bigint"


def _batch_start(seconds: int) -> Column:
    return floor_timestamp("received_at", seconds).alias("batch_start")


def _count_posts_per_batch(deliveries: DataFrame, seconds: int) -> DataFrame:
    return deliveries.groupBy(_batch_start(seconds)).agg(
        expr("count(*) AS batch_posts")
    )


def _with_running_totals(counts: DataFrame) -> DataFrame:
    """Sum the partial counts for each batch and add a running ``total`` column."""
    batch_counts = counts.groupBy("batch_start").agg(
        expr("sum(batch_posts) AS batch_posts")
    )
    return with_running_total(batch_counts, "batch_start", "batch_posts", "total")


class RunningCountJob(StreamJob):
    """Counts deliveries per arrival-time interval, with a running total."""

    def __init__(
        self, spark: SparkSession, output: str, seconds: int = BATCH_SECONDS
    ) -> None:
        super().__init__(spark, output)
        self._seconds = seconds
        self._counts = BatchLog(spark, self.path("counts"), _BATCH_COUNTS_SCHEMA)
        self._tally = PostCounter(self)

    def fixed_settings(self) -> dict[str, object]:
        return {"seconds": self._seconds}

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("received_at")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self._tally.admit(batch, batch_id) is not None:
            self._counts.append(_count_posts_per_batch(batch, self._seconds), batch_id)

    def result(self) -> DataFrame:
        return _with_running_totals(self._counts.read())


class CollectJob(StreamJob):
    """Writes deliveries, given in arrival order, as JSON Lines until the total exceeds ``limit``.

    Posts are batched into arrival-time intervals of ``seconds``, and the batch that crosses the
    limit is included in full, so the output does not depend on micro-batch boundaries.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        limit: int = COLLECT_LIMIT,
        seconds: int = BATCH_SECONDS,
    ) -> None:
        super().__init__(spark, output)
        self._seconds = seconds
        self._tally = PostCounter(self, limit, seconds)
        self._counts = BatchLog(spark, self.path("counts"), _BATCH_COUNTS_SCHEMA)
        self.collected = BatchLog(spark, self.path("posts"), POSTS, "json")

    def fixed_settings(self) -> dict[str, object]:
        return self._tally.settings()

    def process(self, batch: DataFrame, batch_id: int) -> None:
        accepted_posts = self._tally.admit(batch, batch_id)
        if accepted_posts is not None:
            self._counts.append(
                _count_posts_per_batch(accepted_posts, self._seconds), batch_id
            )
            self.collected.append(accepted_posts, batch_id)

    def result(self) -> DataFrame:
        """Return each collected post with its batch start and that batch's running total."""
        collected = self.collected.read().select(
            "id", "received_at", _batch_start(self._seconds)
        )
        totals = _with_running_totals(self._counts.read()).drop("batch_posts")
        joined = skew_safe_join(collected, totals, ["batch_start"])
        return joined.select(*collected.columns, "total")


class ArchiveJob(StreamJob):
    """Archives deliveries in full as JSON Lines, so that the stream can be replayed.

    Each micro-batch writes ``files_per_interval`` files for every arrival-time interval of
    ``seconds`` it contains, or more if the data does not fit. If ``limit`` is set, the job stops
    after the interval in which the total exceeds it, regardless of the remaining backlog.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        limit: int | None = None,
        seconds: int = ARCHIVE_SECONDS,
        files_per_interval: int = 1,
    ) -> None:
        super().__init__(spark, output)
        self._seconds = seconds
        self._files_per_interval = files_per_interval
        self._tally = PostCounter(self, limit, seconds)
        self.archive = Archive(spark, output)

    def fixed_settings(self) -> dict[str, object]:
        return self._tally.settings()

    def process(self, batch: DataFrame, batch_id: int) -> None:
        accepted_posts = self._tally.admit(batch, batch_id)
        if accepted_posts is not None:
            self.archive.add(
                accepted_posts, batch_id, self._seconds, self._files_per_interval
            )

    def result(self) -> DataFrame:
        """Return the archived posts, flattened, each with the start of its interval."""
        return posts.with_coordinates(self.archive.read()).select(
            floor_timestamp("received_at", self._seconds).alias("interval_start"),
            *("id", "received_at", "timestamp_ms", "user_id", "lang", "text"),
            posts.retweet_flag(),
            expr("retweeted_status.text AS retweeted_text"),
            *("retweeted_id", "retweeted_user_id", "lon", "lat"),
        )
