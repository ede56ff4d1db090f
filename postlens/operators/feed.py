"""Parsing and aggregation of the raw JSON lines feed: posts, notices and malformed input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, expr, lit

from postlens.functions.times import HOUR, MINUTE, QUARTER_HOUR, floor_timestamp
from postlens.operators.posts import resolve_posts, with_creation_time, with_coordinates
from postlens.primitives.strict_json import parse_json_objects
from postlens.schemas import FEED_PAYLOAD

MALFORMED_LINES_SCHEMA = "line_id bigint, received_at timestamp, payload string"
TYPED_POSTS_SCHEMA = """
    line_id bigint, arrival_hour timestamp, id bigint, user_id bigint, created_at timestamp,
    lang string, text string, is_retweet boolean, retweeted_text string, lon double, lat double
"""

_LINE_KIND_SQL = r"""
    CASE
        WHEN ifnull(btrim(payload, ' \t\r\n'), '') = '' THEN 'blank'
        WHEN NOT is_object THEN 'malformed'
        WHEN text != '' THEN 'post'
        WHEN `delete` IS NOT NULL THEN 'delete'
        WHEN `limit` IS NOT NULL THEN 'limit'
        ELSE 'other'
    END AS kind
"""


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each payload and add its ``kind``. The other functions here take this as input."""
    return parse_json_objects(lines, col("payload"), FEED_PAYLOAD).selectExpr(
        "*", _LINE_KIND_SQL
    )


def get_malformed_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines to quarantine: those that are neither blank nor a JSON object."""
    return parsed_df.filter("kind = 'malformed'").select(
        "line_id", "received_at", "payload"
    )


def extract_posts(parsed_df: DataFrame) -> DataFrame:
    """Extract the feed's posts using the ``posts`` table schema."""
    return parsed_df.filter("text != ''").selectExpr(
        "id",
        "received_at",
        "timestamp_ms",
        "`user`.id AS user_id",
        "lang",
        "text",
        "IF(retweeted_status IS NULL, NULL, struct(retweeted_status.text)) AS retweeted_status",
        "retweeted_status.id AS retweeted_id",
        "retweeted_status.user.id AS retweeted_user_id",
        "coordinates",
    )


def extract_typed_posts(parsed_df: DataFrame) -> DataFrame:
    """Extract the feed's posts as flat, typed rows."""
    return with_coordinates(with_creation_time(resolve_posts(parsed_df))).select(
        "line_id",
        floor_timestamp("received_at", HOUR).alias("arrival_hour"),
        "id",
        expr("`user`.id AS user_id"),
        "created_at",
        "lang",
        "text",
        "is_retweet",
        expr("retweeted_status.text AS retweeted_text"),
        "lon",
        "lat",
    )


def count_lines(parsed_df: DataFrame) -> DataFrame:
    """Count ``lines`` per connection, minute and kind."""
    minute_start = floor_timestamp("received_at", MINUTE).alias("minute_start")
    return parsed_df.groupBy("connection_id", minute_start, "kind").agg(
        expr("count(*) AS lines")
    )


def count_withheld_posts(
    parsed_df: DataFrame, interval_seconds: int = QUARTER_HOUR
) -> DataFrame:
    """Count delivered and withheld posts per connection and interval, with the delivery ratio.

    Limit notices are cumulative per connection and may be stale, so an interval's withheld count
    is the increase in their running maximum.
    """
    interval_counts = (
        parsed_df.groupBy(
            "connection_id",
            floor_timestamp("received_at", interval_seconds).alias("interval_start"),
        )
        .agg(
            expr("count_if(text != '') AS delivered"),
            expr("max(`limit`.track) AS track"),
        )
        .filter("delivered > 0 OR track >= 0")
    )
    window_spec = Window.partitionBy("connection_id").orderBy("interval_start")
    max_track = expr("max(greatest(track, 0))")
    previous_max = coalesce(
        max_track.over(window_spec.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )
    return interval_counts.withColumn(
        "withheld", max_track.over(window_spec) - previous_max
    ).selectExpr(
        "* EXCEPT (track)", "try_divide(delivered, delivered + withheld) AS coverage"
    )


def aggregate_post_states(parsed_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate deliveries and delete notices into one row per post id, regardless of order.

    A delete notice clears the text, including from streaming state. Streaming queries are
    supported in update mode. ``extra_aggs`` are appended after the other columns.
    """
    events = parsed_df.selectExpr(
        "* EXCEPT (id, text)",
        """stack(2,
            IF(text != '', id, NULL), text,
            `delete`.status.id, NULL
        ) AS (id, text)""",
    ).filter("id IS NOT NULL")
    return events.groupBy("id").agg(
        expr("count(text) AS deliveries"),
        expr("min(IF(text IS NULL, NULL, received_at)) AS first_received_at"),
        expr("bool_or(text IS NULL) AS deleted"),
        expr("min(struct(text IS NOT NULL, received_at, line_id, text)).text AS text"),
        *extra_aggs,
    )
