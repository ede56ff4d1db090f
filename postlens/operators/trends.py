"""Word and hashtag counts of tokenised posts over sliding windows.

A fact is one (word, hashtag) pair in a post. All counts are fact counts unless named ``posts``: a
post with three hashtags adds three to each of its words, so a word's total equals the sum of its
hashtag breakdown.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, explode_outer, expr

from postlens.functions.times import HOUR, QUARTER_HOUR, floor_timestamp
from postlens.operators.tokens import explode_facts, explode_words
from postlens.primitives.joins import measure_size
from postlens.primitives.ranking import with_row_number
from postlens.primitives.reuse import materialise
from postlens.primitives.windows import SlidingWindow
from postlens.session import ROWS_PER_TASK, estimate_partition_count
from postlens.sources.hourly import HourlyTable

TREND_WINDOW = SlidingWindow(900, 15)
HASHTAG_WINDOW = SlidingWindow(900, 5)
TOP_TRENDS = 10
TOP_WORDS = 20

# Use several salt buckets per task so that hash partitioning balances the load.
_SLICES_PER_TASK = 8

PANE_FACTS_SCHEMA = (
    "pane bigint, word string, hashtag string, is_retweet boolean, count bigint"
)
TRENDS_SCHEMA = """
    window_start timestamp, rank int, word string, total_count bigint,
    hashtags array<struct<hashtag: string, is_retweet: boolean, count: bigint>>
"""


def count_facts(tokenised: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Count facts per group, word, hashtag and retweet status."""
    facts = explode_facts(tokenised, *group_cols, "is_retweet")
    return facts.groupBy(
        *facts.columns[: len(group_cols)], "word", "hashtag", "is_retweet"
    ).count()


def count_period_facts(tokenised: DataFrame, period: Column) -> DataFrame:
    """Run :func:`count_facts` per arrival ``period``, returning partial counts to sum per key.

    Facts rarely repeat within a short period, so aggregating a whole file in one task would hold
    nearly all of them in memory. Instead, posts are repartitioned by period, with the partition
    count based on the number of facts and a salt to split skewed periods. The exploded facts are
    never shuffled.
    """
    spark = tokenised.sparkSession
    posts = materialise(
        tokenised.select(period, "received_at", "is_retweet", "words", "hashtags")
    )
    period_col = posts.columns[0]
    fact_upper_bound = expr(
        "sum(bigint(array_size(words)) * array_size(hashtags)) AS facts"
    )
    sizes = posts.groupBy(period_col).agg(fact_upper_bound)
    total_facts, max_facts = sizes.selectExpr(
        "ifnull(sum(facts), 0)", "ifnull(max(facts), 0)"
    ).first()
    num_salts = max_facts * _SLICES_PER_TASK // ROWS_PER_TASK.of(spark) + 1
    salted = posts.selectExpr(
        "* EXCEPT (received_at)",
        f"pmod(xxhash64(received_at, words), {num_salts}) AS _slice",
    )
    partitioned = salted.repartition(
        estimate_partition_count(spark, total_facts), period_col, "_slice"
    )
    return count_facts(partitioned, period_col, "_slice").drop("_slice")


def nest_breakdown(counts: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate fact counts into each word's ``total_count`` and sorted ``hashtags`` breakdown."""
    return counts.groupBy(*group_cols, "word").agg(
        expr("sum(count) AS total_count"),
        expr(
            "sort_array(collect_list(struct(hashtag, is_retweet, count))) AS hashtags"
        ),
    )


def compute_trends_from_panes(
    pane_facts: DataFrame,
    window: SlidingWindow = TREND_WINDOW,
    k: int | None = TOP_TRENDS,
) -> DataFrame:
    """Compute each window's top ``k`` words and their breakdowns from stored per-pane fact counts.

    Words are ranked first, so only the top words' facts are expanded into windows. If ``k`` is
    None, every word is kept.
    """
    breakdown_cols = ["hashtag", "is_retweet"]
    num_partitions = estimate_partition_count(
        pane_facts.sparkSession, pane_facts.count()
    )
    if k is None:
        total_expr = "aggregate(breakdown, 0L, (total, part) -> total + part.count) AS total_count"
        all_words = window.breakdowns(
            pane_facts, "word", breakdown_cols, "count", tasks=num_partitions
        )
        ranked = rank_all_words(all_words.selectExpr("*", total_expr))
    else:
        partitioned = pane_facts.repartition(num_partitions, "pane", "word")
        pane_words = partitioned.groupBy("pane", "word").agg(
            expr("sum(count) AS total_count")
        )
        top_words = measure_size(
            window.most_frequent(pane_words, "word", "total_count", k, num_partitions)
        )
        ranked = window.breakdowns(
            pane_facts, "word", breakdown_cols, "count", top_words, num_partitions
        )
    return ranked.selectExpr(
        "window_start", "rank", "word", "total_count", "breakdown AS hashtags"
    )


def word_trends(
    tokenised: DataFrame,
    window: SlidingWindow = TREND_WINDOW,
    k: int | None = TOP_TRENDS,
) -> DataFrame:
    """Run :func:`compute_trends_from_panes` on a batch of posts."""
    return compute_trends_from_panes(
        materialise(count_period_facts(tokenised, window.pane())), window, k
    )


def rank_all_words(totals: DataFrame) -> DataFrame:
    """Add each word's ``rank`` in its window by descending ``total_count``, then word."""
    ranked = with_row_number(
        totals, ["window_start"], [desc("total_count"), "word"], "rank"
    )
    return ranked.selectExpr(
        "window_start", "int(rank) AS rank", "* EXCEPT (window_start, rank)"
    )


def compute_single_window_trends(pane_facts: DataFrame) -> DataFrame:
    """Compute every word's rank, total and breakdown from the panes of a single window."""
    counts = pane_facts.groupBy("word", "hashtag", "is_retweet").agg(
        expr("sum(count) AS count")
    )
    ranked = with_row_number(
        nest_breakdown(counts), [], [desc("total_count"), "word"], "rank"
    )
    return ranked.selectExpr("int(rank) AS rank", "word", "total_count", "hashtags")


def compute_word_totals(tokenised: DataFrame, window: SlidingWindow) -> DataFrame:
    """Compute the ``total_count`` of facts per window and word."""
    hashtag_count = expr("size(array_distinct(hashtags)) AS facts")
    words = explode_words(tokenised, window.pane(), hashtag_count)
    pane_counts = words.groupBy("pane", "word").agg(expr("sum(facts) AS total_count"))
    return window.totals(pane_counts, ["word"], ["total_count"])


def compute_trend_history(
    tokenised: DataFrame, interval: int = QUARTER_HOUR
) -> DataFrame:
    """Compute every word's rank, total and breakdown per tumbling window."""
    partial_counts = count_period_facts(
        tokenised, floor_timestamp("received_at", interval).alias("window_start")
    )
    keys = "window_start", "word", "hashtag", "is_retweet"
    counts = partial_counts.groupBy(*keys).agg(expr("sum(count) AS count"))
    return rank_all_words(nest_breakdown(counts, "window_start"))


def filter_to_overlapping_hours(
    posts: DataFrame, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Filter posts to the full hours that overlap the range ``[start, end)``."""
    if start:
        lower_bound = int(start.timestamp() // HOUR) * HOUR
        posts = posts.filter(f"received_at >= timestamp_seconds({lower_bound})")
    if end:
        upper_bound = -int(-end.timestamp() // HOUR) * HOUR
        posts = posts.filter(f"received_at < timestamp_seconds({upper_bound})")
    return posts


def backfill(tokenised: DataFrame, output_path: str) -> DataFrame:
    """Write :func:`compute_trend_history` partitioned by hour and return the full stored table.

    Every hourly partition that the posts touch is fully overwritten, so select the input range with
    :func:`filter_to_overlapping_hours`.
    """
    table = HourlyTable(
        tokenised.sparkSession, output_path, TRENDS_SCHEMA, "window_start"
    )
    table.replace_hours(compute_trend_history(tokenised))
    return table.read()


def count_hashtag_facts_per_pane(
    tokenised: DataFrame, window: SlidingWindow
) -> DataFrame:
    """Count ``facts`` per pane and hashtag without exploding the words."""
    post_hashtags = tokenised.select(
        window.pane(),
        expr("size(array_distinct(words)) AS words"),
        expr("explode(array_distinct(hashtags)) AS hashtag"),
    )
    counts = post_hashtags.groupBy("pane", "hashtag").agg(expr("sum(words) AS facts"))
    return counts.filter("facts > 0")


def get_most_used_words(
    tokenised: DataFrame, window: SlidingWindow, k: int = TOP_WORDS
) -> DataFrame:
    """Return each window's top ``k`` words by the number of ``posts`` containing them."""
    words = explode_words(tokenised, window.pane())
    pane_counts = words.groupBy("pane", "word").agg(expr("count(*) AS posts"))
    return window.most_frequent(pane_counts, "word", "posts", k)


def get_posts_for_top_words(
    tokenised: DataFrame, window: SlidingWindow, *columns: str, k: int = TOP_WORDS
) -> DataFrame:
    """Join each row of :func:`get_most_used_words` to the ``columns`` of the posts it counts."""
    posts = materialise(tokenised.select("received_at", "words", *columns))
    words = explode_words(posts, window.pane(), *columns)
    return window.drill_down(words, get_most_used_words(posts, window, k), "word")


def count_hashtag_uses_per_word(
    tokenised: DataFrame, window: SlidingWindow
) -> DataFrame:
    """Return a ``breakdown`` of hashtag counts in the posts containing each word, per window."""
    word_hashtags = explode_words(
        tokenised, window.pane(), explode_outer("hashtags").alias("hashtag")
    )
    pane_counts = word_hashtags.groupBy("pane", "word", "hashtag").count()
    return window.breakdowns(pane_counts, "word", ["hashtag"], "count")


def expand_hashtag_counts(hashtag_counts: DataFrame) -> DataFrame:
    """Expand :func:`count_hashtag_uses_per_word` into sorted ``hashtags``, one element per use.

    Expansion happens last, so only counts are shuffled. The array grows with the word's frequency,
    so prefer the counts when it would make rows too large.
    """
    hashtags_expr = "flatten(transform(breakdown, tag -> array_repeat(tag.hashtag, int(tag.count))))"
    return hashtag_counts.selectExpr(
        "window_start", "word", f"{hashtags_expr} AS hashtags"
    )
