"""Encoding, decoding and consumption metrics for posts on the message bus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from postlens.primitives.strict_json import parse_json_objects
from postlens.primitives.windows import SlidingWindow
from postlens.schemas import MESSAGE_VALUE
from postlens.sources.bus import POSTS_TOPIC

INVALID_MESSAGES_SCHEMA = "topic string, partition_no bigint, msg_offset bigint, msg_time timestamp, msg_value binary"


def encode(posts: DataFrame, topic: str = POSTS_TOPIC, *extra_cols: str) -> DataFrame:
    """Encode resolved feed posts as unkeyed messages, with ``extra_cols`` appended.

    The partition and offset are derived from the feed line, so they are stable across replays.
    """
    return posts.select(
        expr("line_id AS msg_offset"),
        expr("connection_id AS partition_no"),
        lit(topic).alias("topic"),
        expr("received_at AS msg_time"),
        expr("binary(NULL) AS msg_key"),
        expr(
            "binary(to_json(named_struct('text', body, 'retweet', is_retweet))) AS msg_value"
        ),
        *extra_cols,
    )


def filter_by_topic(messages: DataFrame, topic: str = POSTS_TOPIC) -> DataFrame:
    return messages.filter(col("topic") == topic)


def decode(messages: DataFrame) -> DataFrame:
    """Decode messages, adding ``post_id``, ``valid``, ``text`` and ``is_retweet``.

    The id combines topic, partition and offset, so it is stable across windows and runs. A message
    is valid if it is a UTF-8 JSON object with a string ``text``. Older producers omit the retweet
    flag, which defaults to false.
    """
    value = expr("try_validate_utf8(string(msg_value))")
    return parse_json_objects(messages, value, MESSAGE_VALUE).selectExpr(
        "* EXCEPT (is_object, retweet)",
        "concat_ws(':', topic, partition_no, msg_offset) AS post_id",
        "text IS NOT NULL AS valid",
        "IF(text IS NULL, NULL, retweet <=> true) AS is_retweet",
    )


def get_valid_posts(decoded_df: DataFrame) -> DataFrame:
    """Return valid messages as resolved posts, using the publish time as ``received_at``."""
    return decoded_df.filter("valid").selectExpr(
        "post_id", "msg_time AS received_at", "text AS body", "is_retweet"
    )


def get_invalid_messages(decoded_df: DataFrame) -> DataFrame:
    """Return the messages to quarantine, with their topic, partition, offset, time and raw bytes."""
    return decoded_df.filter("NOT valid").select(
        "topic", "partition_no", "msg_offset", "msg_time", "msg_value"
    )


def inspect_messages(messages: DataFrame) -> DataFrame:
    """Return each message's offset, time, size and text, for inspecting an offset range."""
    return decode(messages).selectExpr(
        "msg_offset", "msg_time", "octet_length(msg_value) AS value_bytes", "text"
    )


def get_partition_progress(messages: DataFrame) -> DataFrame:
    """Return the consumed offset range and the number of missing offsets for each partition."""
    return messages.groupBy("topic", "partition_no").agg(
        expr("count(*) AS messages"),
        expr("min(msg_offset) AS first_offset"),
        expr("max(msg_offset) + 1 AS next_offset"),
        expr("max(msg_offset) + 1 - min(msg_offset) - count(*) AS missing_offsets"),
        expr("max(msg_time) AS last_time"),
    )


def count_messages_per_window(messages: DataFrame, window: SlidingWindow) -> DataFrame:
    """Count ``messages`` per window, regardless of content. Also supports streaming input."""
    time_window = F.window(
        "msg_time", f"{window.length} seconds", f"{window.slide} seconds"
    )
    counts = messages.groupBy(time_window).count()
    return counts.selectExpr(
        "window.start AS window_start", "window.end AS window_end", "count AS messages"
    )
