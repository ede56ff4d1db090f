"""Approximate distinct counts, heavy hitters and quantiles using bounded-memory sketches."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from postlens.functions.scores import round_polarity
from postlens.functions.times import HOUR, QUARTER_HOUR, floor_timestamp
from postlens.operators.posts import with_creation_time
from postlens.operators.tokens import explode_facts, explode_hashtags
from postlens.primitives.windows import SlidingWindow
from postlens.session import get_shuffle_partitions

# 2**14 HyperLogLog registers give a standard error of 0.8%, so a 5% error is about six sigma.
_HLL_BITS = 14
_QUANTILE_ACCURACY = 10_000

VOCABULARY_PANES_SCHEMA = "pane bigint, posts bigint, words binary, hashtags binary"


def _hll_sketch_agg(input_col: str, output_col: str) -> Column:
    return expr(f"hll_sketch_agg({input_col}, {_HLL_BITS}) AS {output_col}")


def _hll_union_estimate(sketch_col: str, output_col: str) -> Column:
    return expr(f"hll_sketch_estimate(hll_union_agg({sketch_col})) AS {output_col}")


def _quantiles(input_col: str, probabilities: dict[str, float]) -> list[Column]:
    """Return one column per named quantile, all sharing one ``percentile_approx`` aggregate."""
    probabilities_sql = ", ".join(map(str, probabilities.values()))
    quantiles_sql = f"percentile_approx({input_col}, array({probabilities_sql}), {_QUANTILE_ACCURACY})"
    return [
        expr(f"{quantiles_sql}[{i}] AS {name}") for i, name in enumerate(probabilities)
    ]


def sketch_vocabulary_per_pane(
    tokenised: DataFrame, window: SlidingWindow
) -> DataFrame:
    """Compute the post count and HLL sketches of distinct words and hashtags per pane."""
    # Untagged posts have a placeholder hashtag, so every post produces a row at position 0.
    exploded = tokenised.select(
        window.pane(), expr("posexplode(arrays_zip(words, hashtags)) AS (place, at)")
    )
    hashed = exploded.selectExpr(
        "pane",
        "place",
        "IF(at.words IS NOT NULL, xxhash64(at.words), NULL) AS word",
        "IF(at.hashtags != '', xxhash64(at.hashtags), NULL) AS hashtag",
    )
    return hashed.groupBy("pane").agg(
        expr("count_if(place = 0) AS posts"),
        _hll_sketch_agg("word", "words"),
        _hll_sketch_agg("hashtag", "hashtags"),
    )


def estimate_window_vocabulary(panes: DataFrame, window: SlidingWindow) -> DataFrame:
    """Merge :func:`sketch_vocabulary_per_pane` output into per-window distinct count estimates."""
    return (
        window.spread(panes)
        .repartition(get_shuffle_partitions(panes.sparkSession), "window_start")
        .groupBy("window_start")
        .agg(
            expr("sum(posts) AS posts"),
            _hll_union_estimate("words", "distinct_words"),
            _hll_union_estimate("hashtags", "distinct_hashtags"),
        )
    )


def sketch_hourly_reach(posts: DataFrame) -> DataFrame:
    """Compute the ``posts`` count and an HLL sketch of ``authors`` per hashtag and hour."""
    hashtag_posts = explode_hashtags(
        posts, floor_timestamp("received_at", HOUR).alias("hour_start"), "user_id"
    )
    return hashtag_posts.groupBy("hashtag", "hour_start").agg(
        expr("count(*) AS posts"), _hll_sketch_agg("user_id", "authors")
    )


def estimate_reach(hourly_sketches: DataFrame) -> DataFrame:
    """Estimate distinct authors per hashtag over any subset of :func:`sketch_hourly_reach` rows."""
    return hourly_sketches.groupBy("hashtag").agg(
        expr("sum(posts) AS posts"),
        expr("count(*) AS active_hours"),
        _hll_union_estimate("authors", "authors"),
    )


def find_heavy_hitter_pairs(
    tokenised: DataFrame, min_share: float = 0.0005, max_error: float = 0.0001
) -> DataFrame:
    """Find word-hashtag pairs making up at least ``min_share`` of tagged facts, in one pass.

    Counts are accurate to within ``max_error`` times the number of tagged facts, and no pair with
    a share below ``min_share - 2 * max_error`` is returned. Each task keeps a frequent-items
    sketch whose size depends only on ``max_error``; the sketches are merged in two stages.
    """
    if not 0 < 2 * max_error < min_share:
        raise ValueError("the error must be positive and under half the share")
    # The sketch's error is at most 3.5 / map size of the input count, and its load factor is 0.75.
    max_items_tracked = math.ceil(0.75 * 3.5 / max_error)
    max_candidates = min(max_items_tracked, math.ceil(1 / (min_share - 2 * max_error)))
    num_merge_groups = math.isqrt(get_shuffle_partitions(tokenised.sparkSession)) * 2
    pairs = (
        explode_facts(tokenised)
        .filter("hashtag != ''")
        .selectExpr(
            "concat(length(word), ':', word, hashtag) AS pair",
            f"spark_partition_id() % {num_merge_groups} AS merger",
        )
    )
    partial_sketches = pairs.groupBy("merger").agg(
        expr(f"approx_top_k_accumulate(pair, {max_items_tracked}) AS sketch"),
        expr("count(*) AS total"),
    )
    # Group by a constant so that tasks with no input do not emit an untyped empty sketch.
    merged = partial_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        expr("sum(total) AS total"),
    )
    return (
        merged.selectExpr(
            "total", f"inline(approx_top_k_estimate(sketch, {max_candidates}))"
        )
        .filter(f"count >= {min_share - max_error}d * total")
        .selectExpr(
            "count",
            "int(substring_index(item, ':', 1)) AS cut",
            "substr(item, instr(item, ':') + 1) AS joined",
        )
        .selectExpr(
            "left(joined, cut) AS word",
            "substr(joined, cut + 1) AS hashtag",
            "count AS facts",
        )
    )


def estimate_polarity_quantiles(scored: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of post polarity per hashtag."""
    hashtag_posts = explode_hashtags(
        scored, round_polarity("polarity").alias("polarity")
    )
    return hashtag_posts.groupBy("hashtag").agg(
        expr("count(*) AS posts"),
        *_quantiles("polarity", {"p10": 0.1, "p50": 0.5, "p90": 0.9}),
    )


def estimate_arrival_lag(
    deliveries: DataFrame, interval: int = QUARTER_HOUR
) -> DataFrame:
    """Estimate lag quantiles and count posts with and without a timestamp per arrival interval."""
    return (
        with_creation_time(deliveries)
        .groupBy(floor_timestamp("received_at", interval).alias("interval_start"))
        .agg(
            expr("count(lag_ms) AS dated"),
            expr("count_if(lag_ms IS NULL) AS undated"),
            *_quantiles("lag_ms", {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}),
        )
    )
