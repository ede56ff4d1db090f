"""Streaming aggregation jobs that maintain one up-to-date row per key.

Spark pre-aggregates each batch, merges it into the state store and emits the changed rows, so
the cost scales with batch size rather than table size, and hot keys are combined map-side.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import asdict
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, expr, struct

from postlens.operators import feed, messages, posts, tokens, totals
from postlens.operators.sentiment import SENTIMENT_WINDOW
from postlens.primitives.reuse import materialise
from postlens.primitives.windows import SlidingWindow
from postlens.sources.bus import POSTS_TOPIC
from postlens.sources.swapped import PartitionSwapTable
from postlens.streaming.job import StreamJob, run_concurrently
from postlens.streaming.tables import BatchLog, UpsertTable

SEGMENTS = 4


def get_earliest_delivery_updates(
    stream_df: DataFrame, *columns: Column | str, also: Sequence[Column] = ()
) -> DataFrame:
    """Return ``columns`` from the earliest delivery per ``id``, plus the aggregates in ``also``.

    In update mode, a row is emitted only in the batch containing that delivery. The batch is
    identified by the current timestamp, which is fixed per micro-batch and preserved on replay.
    """
    timestamped_df = stream_df.withColumn("read_at", current_timestamp())
    earliest = F.min(struct("received_at", "read_at", *columns)).alias("earliest")
    aggregated_df = (
        timestamped_df.groupBy("id").agg(earliest, *also).select("*", "earliest.*")
    )
    return aggregated_df.filter("read_at = current_timestamp()").drop(
        "earliest", "read_at"
    )


class UpsertJob(StreamJob):
    """Upserts changed rows from the :meth:`prepare` aggregation into the ``table`` directory."""

    output_mode = "update"
    schema: str
    keys: tuple[str, ...]
    merged_order: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.table = UpsertTable(
            spark,
            self.path("table"),
            self.schema,
            self.keys,
            merged_order=self.merged_order,
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has(batch_id):
            # The state store only advances when the batch is computed, even in a replay.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.table.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


class PostTableJob(StreamJob):
    """Maintains the ``table`` directory as plain Parquet with exactly one row per post ``id``.

    Each post is assigned to one of the ``segments`` partitions of the batch it first appeared in,
    and the state store tracks that assignment. New posts therefore only add partitions, and an
    update rewrites the post's partition without a table scan. Replaced files are deleted if this
    run wrote them; files from earlier runs are kept in ``table/_retired``, which readers skip.
    """

    output_mode = "update"
    schema: str

    def __init__(
        self, spark: SparkSession, output: str, segments: int = SEGMENTS
    ) -> None:
        super().__init__(spark, output)
        self._segments = segments
        self.table = PartitionSwapTable(
            spark, self.path("table"), self.schema, "segment"
        )

    def fixed_settings(self) -> dict[str, object]:
        return {"segments": self._segments}

    @abstractmethod
    def fold(self, stream_df: DataFrame, first_segment: Column) -> DataFrame:
        """Aggregate the stream by ``id``, including ``first_segment`` in the aggregates."""

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        segment_expr = (
            f"concat(unix_millis(min(read_at)), '_', pmod(hash(id), {self._segments}))"
        )
        timestamped_df = stream_df.withColumn("read_at", current_timestamp())
        return self.fold(timestamped_df, expr(f"{segment_expr} AS segment"))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.finish()
        changed_df = materialise(batch_df)
        segments = [
            row.segment for row in changed_df.select("segment").distinct().collect()
        ]
        unchanged_df = self.table.read_parts(segments).join(changed_df, "id", "anti")
        self.table.replace_parts(
            unchanged_df.unionByName(changed_df).hint("rebalance", "segment")
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("segment")


class QuarantineJob(StreamJob):
    """Quarantines feed lines that are neither blank nor a JSON object."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self._lines = BatchLog(spark, self.path("lines"), feed.MALFORMED_LINES_SCHEMA)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return feed.get_malformed_lines(feed.parse_lines(stream_df))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._lines.append(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._lines.read()


class PostStateJob(PostTableJob):
    """Maintains one row per post from feed lines, tracking redeliveries and delete notices.

    Malformed lines cannot pass through the aggregation, so a second query quarantines them.
    """

    schema = """
        id bigint, deliveries bigint, first_received_at timestamp, deleted boolean, text string
    """

    def __init__(
        self, spark: SparkSession, output: str, segments: int = SEGMENTS
    ) -> None:
        super().__init__(spark, output, segments)
        self.quarantine = QuarantineJob(spark, self.path("quarantine"))

    def fold(self, stream_df: DataFrame, first_segment: Column) -> DataFrame:
        return feed.aggregate_post_states(feed.parse_lines(stream_df), first_segment)

    def run(self, stream_df: DataFrame, every_seconds: float | None = None) -> Self:
        run_concurrently(
            [(self, stream_df), (self.quarantine, stream_df)], every_seconds
        )
        return self


class FirstDeliveryJob(PostTableJob):
    """Deduplicates deliveries, keeping the earliest per post regardless of read order.

    Duplicates cause no writes. A post's row is replaced only by an earlier delivery.
    """

    schema = "id bigint, received_at timestamp, user_id bigint, text string, is_retweet boolean"

    def fold(self, stream_df: DataFrame, first_segment: Column) -> DataFrame:
        columns = "user_id", "text", posts.retweet_flag()
        return get_earliest_delivery_updates(stream_df, *columns, also=[first_segment])


class WordTotalsJob(UpsertJob):
    """Maintains all-time totals per word from split posts."""

    schema = """
        word string, facts bigint, posts bigint, retweets bigint,
        first_seen timestamp, last_seen timestamp
    """
    keys = ("word",)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return totals.compute_word_statistics(tokens.normalise_split_posts(stream_df))


class BusProgressJob(UpsertJob):
    """Tracks the offsets, message count and offset gaps of each message bus partition."""

    schema = """
        topic string, partition_no bigint, messages bigint, first_offset bigint,
        next_offset bigint, missing_offsets bigint, last_time timestamp
    """
    keys = ("topic", "partition_no")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return messages.get_partition_progress(stream_df)


class MessageCountJob(UpsertJob):
    """Counts a bus topic's messages per sliding window, before any parsing.

    The state is one counter per window. Set ``max_delay_seconds`` to evict old counters with a
    watermark, at the cost of dropping messages that arrive later than that.
    """

    schema = "window_start timestamp, window_end timestamp, messages bigint"
    keys = ("window_start",)

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        window: SlidingWindow = SENTIMENT_WINDOW,
        topic: str = POSTS_TOPIC,
        max_delay_seconds: int | None = None,
    ) -> None:
        super().__init__(spark, output)
        self._window = window
        self._topic = topic
        self._max_delay = max_delay_seconds

    def fixed_settings(self) -> dict[str, object]:
        return {
            **asdict(self._window),
            "topic": self._topic,
            "max_delay": self._max_delay,
        }

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        topic_df = messages.filter_by_topic(stream_df, self._topic)
        if self._max_delay is not None:
            topic_df = topic_df.withWatermark("msg_time", f"{self._max_delay} seconds")
        return messages.count_messages_per_window(topic_df, self._window)
