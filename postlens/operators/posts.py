"""Text resolution, timestamp and coordinate extraction, and deduplication for delivered posts.

Most other operators take *resolved* posts, which have ``received_at``, ``body`` and
``is_retweet`` whether they came from the feed, an archive or the message bus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, min_by, struct

from postlens.functions.places import WORLD, BoundingBox
from postlens.functions.times import parse_epoch_millis
from postlens.primitives.ranking import top_k
from postlens.primitives.windows import SlidingWindow

PREVIEW_WINDOW = SlidingWindow(10, 5)
PREVIEW_POSTS = 10


def retweet_flag() -> Column:
    """Return ``is_retweet``, true if the post embeds an original. A manual ``RT`` is ignored."""
    return expr("retweeted_status IS NOT NULL AS is_retweet")


def resolve_posts(deliveries: DataFrame) -> DataFrame:
    """Filter to deliveries with non-empty text, and add ``body`` and ``is_retweet``.

    A retweet's own text is truncated, so ``body`` uses the original's text when available.
    """
    body = expr("coalesce(nullif(retweeted_status.text, ''), text) AS body")
    return deliveries.filter("text != ''").select("*", body, retweet_flag())


def with_creation_time(deliveries: DataFrame) -> DataFrame:
    """Add ``created_at`` and the delivery's ``lag_ms``, both null if the post has no timestamp."""
    timestamped = deliveries.withColumn(
        "created_at", parse_epoch_millis(col("timestamp_ms"))
    )
    return timestamped.selectExpr(
        "*", "unix_millis(received_at) - unix_millis(created_at) AS lag_ms"
    )


def with_coordinates(deliveries: DataFrame) -> DataFrame:
    """Add ``lon`` and ``lat`` without validation, each null if missing."""
    return deliveries.selectExpr(
        "*",
        "get(coordinates.coordinates, 0) AS lon",
        "get(coordinates.coordinates, 1) AS lat",
    )


def filter_by_bbox(deliveries: DataFrame, box: BoundingBox = WORLD) -> DataFrame:
    """Filter to posts inside ``box``, adding ``lon`` and ``lat``. Invalid points are not fixed."""
    return with_coordinates(deliveries).filter(box.contains(col("lon"), col("lat")))


def deduplicate_deliveries(deliveries: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by ``id``, keeping ``columns`` from the earliest delivery."""
    earliest = min_by(struct(*columns), "received_at").alias("earliest")
    return deliveries.groupBy("id").agg(earliest).select("id", "earliest.*")


def with_ratings(posts: DataFrame, labels: DataFrame, how: str = "left") -> DataFrame:
    """Join deduplicated posts (``id``, ``body``) to their human ``sentiment`` ratings.

    With ``how="inner"`` only rated posts remain. The join key is unique on both sides, so there
    is no skew.
    """
    ratings = labels.filter("sentiment IS NOT NULL").selectExpr(
        "post_id AS id", "sentiment"
    )
    return deduplicate_deliveries(posts, "body").join(ratings, "id", how)


def assign_posts_to_windows(
    posts: DataFrame, window: SlidingWindow = PREVIEW_WINDOW
) -> DataFrame:
    """Return one row per post and window containing it. Stateless, so it supports streaming."""
    return window.spread(posts.select(window.pane(), "id", "received_at", "body"))


def get_first_posts_per_pane(
    posts: DataFrame, window: SlidingWindow, limit: int = PREVIEW_POSTS
) -> DataFrame:
    """Return each pane's first ``limit`` posts, the only candidates for a window's first posts."""
    posts_with_pane = posts.select(window.pane(), "id", "received_at", "body")
    return top_k(posts_with_pane, ["pane"], ["received_at", "id"], limit).drop("rank")


def build_preview(
    candidates: DataFrame, window: SlidingWindow, limit: int = PREVIEW_POSTS
) -> DataFrame:
    """Return each window's first ``limit`` posts, ranked by arrival time, then id.

    ``candidates`` is the output of :func:`get_first_posts_per_pane`.
    """
    first_posts = top_k(
        window.spread(candidates), ["window_start"], ["received_at", "id"], limit
    )
    return first_posts.selectExpr(
        "window_start", "rank AS position", "id", "body AS text"
    )
