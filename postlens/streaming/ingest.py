"""Message bus producer and consumer jobs that publish feed posts and decode messages."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from postlens.functions.places import WORLD, BoundingBox
from postlens.operators import feed, messages, posts
from postlens.operators.topics import TopicIndex
from postlens.primitives.reuse import cached
from postlens.schemas import BUS_MESSAGES
from postlens.sources.bus import POSTS_TOPIC, Kafka
from postlens.streaming.job import StreamJob
from postlens.streaming.tables import BatchLog

log = logging.getLogger(__name__)

_MAX_LOGGED_PAYLOADS = 10


class IngestJob(StreamJob):
    """Parses feed lines and publishes posts that match ``topics`` or, if unset, lie within ``box``.

    Messages are written exactly once to the ``published`` directory, which can be used in place of
    the topic, and are also sent to ``kafka`` if provided. A batch is resent to Kafka only if the
    job fails between sending and committing it. If ``publish`` is false, payloads are logged to
    ``payloads`` instead. Malformed lines are always written to ``quarantine``.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        topics: TopicIndex | None = None,
        box: BoundingBox = WORLD,
        bus_topic: str = POSTS_TOPIC,
        kafka: Kafka | None = None,
        publish: bool = True,
    ) -> None:
        super().__init__(spark, output)
        self._topics = topics
        self._box = box
        self._bus_topic = bus_topic
        self._kafka = kafka
        self._deliver = self._publish if publish else self._log_payloads
        self.published = BatchLog(
            spark, self.path("published"), f"{BUS_MESSAGES}, lon double, lat double"
        )
        self.payloads = BatchLog(
            spark, self.path("payloads"), "line_id bigint, payload string", "json"
        )
        self.quarantine = BatchLog(
            spark, self.path("quarantine"), feed.MALFORMED_LINES_SCHEMA
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        required_cols = ("kind", "text", "retweeted_status", "coordinates")
        return feed.parse_lines(stream).select(*stream.columns, *required_cols)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as parsed:
            self.quarantine.append_any(feed.get_malformed_lines(parsed), batch_id)
            self._deliver(self._select(posts.resolve_posts(parsed)), batch_id)

    def result(self) -> DataFrame:
        """Return the published messages, decoded, with their source line IDs and coordinates."""
        return messages.decode(self.published.read()).selectExpr(
            "msg_offset AS line_id", "text", "is_retweet AS retweet", "lon", "lat"
        )

    def topic_stream(self) -> DataFrame:
        """Return the published messages as a stream for downstream consumers."""
        if self._kafka:
            return self._kafka.stream(self.spark, self._bus_topic)
        return self.published.follow()

    def _select(self, resolved_posts: DataFrame) -> DataFrame:
        if self._topics:
            return posts.with_coordinates(self._topics.filter(resolved_posts))
        return posts.filter_by_bbox(resolved_posts, self._box)

    def _publish(self, filtered_posts: DataFrame, batch_id: int) -> None:
        encoded = messages.encode(filtered_posts, self._bus_topic, "lon", "lat")
        if self._kafka and not self.published.has(batch_id):
            self._kafka.send(encoded)
        self.published.append(encoded, batch_id)

    def _log_payloads(self, filtered_posts: DataFrame, batch_id: int) -> None:
        self.payloads.append(filtered_posts, batch_id)
        batch_payloads = self.payloads.read([batch_id])
        for row in batch_payloads.take(_MAX_LOGGED_PAYLOADS):
            log.info("not published: %s", row.payload)
        if (num_omitted := batch_payloads.count() - _MAX_LOGGED_PAYLOADS) > 0:
            log.info(
                "not published: %d more, all in %s", num_omitted, self.path("payloads")
            )


class DecodeJob(StreamJob):
    """Decodes a topic's bus messages and also writes the invalid ones to ``quarantine``."""

    def __init__(
        self, spark: SparkSession, output: str, topic: str = POSTS_TOPIC
    ) -> None:
        super().__init__(spark, output)
        self._topic = topic
        decoded_schema = "post_id string, msg_time timestamp, valid boolean, text string, is_retweet boolean"
        self.decoded = BatchLog(spark, self.path("decoded"), decoded_schema)
        self.quarantine = BatchLog(
            spark, self.path("quarantine"), messages.INVALID_MESSAGES_SCHEMA
        )

    def fixed_settings(self) -> dict[str, object]:
        return {"topic": self._topic}

    def prepare(self, stream: DataFrame) -> DataFrame:
        return messages.decode(messages.filter_by_topic(stream, self._topic))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as decoded:
            self.quarantine.append_any(messages.get_invalid_messages(decoded), batch_id)
            self.decoded.append(decoded, batch_id)

    def result(self) -> DataFrame:
        return self.decoded.read()
