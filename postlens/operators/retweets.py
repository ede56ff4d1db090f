"""Retweet rankings and velocity metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from postlens.functions.times import (
    HOUR,
    QUARTER_HOUR,
    floor_timestamp,
    seconds_between,
)
from postlens.primitives.joins import measure_size, skew_safe_join
from postlens.primitives.ranking import top_k


def most_retweeted(deliveries: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most retweeted posts per hour, using only the retweet records."""
    counts = (
        deliveries.filter("retweeted_status IS NOT NULL AND retweeted_id IS NOT NULL")
        .groupBy(
            floor_timestamp("received_at", HOUR).alias("hour_start"), "retweeted_id"
        )
        .agg(
            expr("count(DISTINCT id) AS retweets"),
            expr("count(DISTINCT user_id) AS authors"),
            expr("min(nullif(retweeted_status.text, '')) AS text"),
        )
    )
    top_posts = top_k(counts, ["hour_start"], [desc("retweets"), "retweeted_id"], k)
    return top_posts.select(
        "hour_start", "rank", "retweeted_id", "retweets", "authors", "text"
    )


def early_retweets(
    originals: DataFrame, retweets: DataFrame, horizon_seconds: int = QUARTER_HOUR
) -> DataFrame:
    """Count the retweets received within ``horizon_seconds`` after each original post.

    Both inputs must be deduplicated. Retweets are aggregated before the left join back to the
    originals, so a heavily retweeted post does not send all its retweets to one task.
    """
    original_arrivals = measure_size(originals.select("id", "received_at"))
    retweet_arrivals = retweets.selectExpr(
        "retweeted_id AS id", "received_at AS retweeted_at"
    )
    delay = seconds_between("received_at", "retweeted_at")
    counts = (
        skew_safe_join(retweet_arrivals, original_arrivals, ["id"])
        .filter((delay >= 0) & (delay < horizon_seconds))
        .groupBy("id")
        .agg(
            expr("count(*) AS retweets"), expr("min(retweeted_at) AS first_retweet_at")
        )
    )
    return original_arrivals.rows.join(counts, "id", "left").fillna({"retweets": 0})
