"""Reports on the hashtags of resolved posts. Hashtags are compared in lower case."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    count_if,
    desc,
    expr,
    lit,
    ln,
    sort_array,
)

from postlens.functions.places import grid_cell
from postlens.functions.scores import rounded_score_desc
from postlens.functions.text import found_hashtags
from postlens.functions.times import (
    HOUR,
    QUARTER_HOUR,
    floor_timestamp,
    seconds_between,
)
from postlens.operators.posts import filter_by_bbox
from postlens.operators.tokens import explode_facts, explode_hashtags
from postlens.operators.trends import TOP_TRENDS, TREND_WINDOW
from postlens.primitives.joins import measure_size, skew_safe_join
from postlens.primitives.ranking import top_k
from postlens.primitives.reuse import materialise
from postlens.primitives.windows import SlidingWindow

SESSION_GAP_SECONDS = 300
HALF_LIFE = QUARTER_HOUR


def count_hashtags_by_pane(
    posts: DataFrame, window: SlidingWindow, time_col: str = "received_at"
) -> DataFrame:
    """Count ``posts`` and ``retweets`` per pane and hashtag."""
    exploded_df = explode_hashtags(posts, window.pane(time_col), "is_retweet")
    return exploded_df.groupBy("pane", "hashtag").agg(
        expr("count(*) AS posts"), expr("count_if(is_retweet) AS retweets")
    )


def count_hashtag_sets(posts: DataFrame) -> DataFrame:
    """Count ``posts`` per sorted set of ``hashtags`` and materialise the result.

    This pre-aggregates duplicate posts before hashtag pairs are generated.
    """
    hashtags = sort_array(array_distinct(found_hashtags("body"))).alias("hashtags")
    tagged_posts = posts.filter("contains(body, '#')")
    return materialise(tagged_posts.groupBy(hashtags).agg(expr("count(*) AS posts")))


def count_posts_by_hashtag(set_counts: DataFrame) -> DataFrame:
    """Count ``posts`` per hashtag from the output of :func:`count_hashtag_sets`."""
    exploded_df = set_counts.selectExpr("explode(hashtags) AS hashtag", "posts")
    return exploded_df.groupBy("hashtag").agg(expr("sum(posts) AS posts"))


def count_hashtag_pairs(set_counts: DataFrame) -> DataFrame:
    """Count the posts containing each pair ``hashtag_a`` < ``hashtag_b``, as ``together``.

    Pairs are generated within each post's hashtag set, never across posts that share a hashtag.
    """
    exploded_df = set_counts.selectExpr(
        "*", "posexplode(hashtags) AS (place, hashtag_a)"
    )
    pairs = exploded_df.selectExpr(
        "hashtag_a",
        "explode(slice(hashtags, place + 2, size(hashtags))) AS hashtag_b",
        "posts",
    )
    return pairs.groupBy("hashtag_a", "hashtag_b").agg(expr("sum(posts) AS together"))


def compute_cooccurrence(set_counts: DataFrame, min_count: int = 1) -> DataFrame:
    """Return :func:`count_hashtag_pairs` with the ``jaccard`` similarity of each pair's posts."""
    hashtag_counts = measure_size(count_posts_by_hashtag(set_counts))
    pairs = count_hashtag_pairs(set_counts).filter(f"together >= {min_count}")
    for side in "ab":
        join_key = f"hashtag_{side}"
        pairs = skew_safe_join(
            pairs, hashtag_counts.named(join_key, f"posts_{side}"), [join_key]
        )
    return pairs.selectExpr(
        "hashtag_a",
        "hashtag_b",
        "together",
        "together / (posts_a + posts_b - together) AS jaccard",
    )


def find_rising_hashtags(
    posts: DataFrame, window: SlidingWindow = TREND_WINDOW, k: int = TOP_TRENDS
) -> DataFrame:
    """Return each window's top ``k`` hashtags by growth over the prior period of equal length."""
    pane_counts = count_hashtags_by_pane(posts, window).selectExpr(
        "hashtag",
        f"""stack(2,
            pane, posts, 0L,
            pane + {window.length}, 0L, posts
        ) AS (pane, posts, previous_posts)""",
    )
    rising_hashtags = (
        window.runs(pane_counts, ["hashtag"], ["posts", "previous_posts"])
        .filter("posts > previous_posts")
        .selectExpr(
            "*", "pow(posts - previous_posts, 2) / (previous_posts + 1) AS score"
        )
    )
    top_hashtags = window.top(rising_hashtags, [desc("score"), "hashtag"], k)
    return top_hashtags.select(
        "window_start", "rank", "hashtag", "posts", "previous_posts", "score"
    )


def find_top_k_streaks(
    posts: DataFrame, window: SlidingWindow = TREND_WINDOW, k: int = TOP_TRENDS
) -> DataFrame:
    """Find streaks of consecutive windows in which a hashtag ranks in the top ``k``."""
    top_hashtags = window.most_frequent(
        count_hashtags_by_pane(posts, window), "hashtag", "posts", k
    )
    row_number_sql = (
        "bigint(row_number() OVER (PARTITION BY hashtag ORDER BY window_start))"
    )
    streak_id_sql = (
        f"unix_seconds(window_start) - {window.slide} * {row_number_sql} AS spell"
    )
    return (
        top_hashtags.selectExpr("*", streak_id_sql)
        .groupBy("hashtag", "spell")
        .agg(
            expr("min(window_start) AS first_window"),
            expr("max(window_start) AS last_window"),
            expr("count(*) AS windows"),
            expr("min(rank) AS best_rank"),
            expr("max(posts) AS peak_posts"),
        )
        .drop("spell")
    )


def find_distinctive_words(posts: DataFrame, k: int = 5) -> DataFrame:
    """Return each hashtag's top ``k`` ``words`` by TF-IDF."""
    # Append a null hashtag to every post so that its group gives each word's document frequency.
    hashtags = array_append(found_hashtags("body"), lit(None).cast("string"))
    counts = materialise(
        explode_facts(posts.withColumn("hashtags", hashtags))
        .groupBy("hashtag", "word")
        .agg(expr("count(*) AS together"))
    )
    doc_frequencies = counts.filter("hashtag IS NULL").selectExpr(
        "word", "together AS holders"
    )
    pairs = skew_safe_join(
        counts.filter("hashtag IS NOT NULL"), doc_frequencies, ["word"]
    )
    idf = ln(posts.selectExpr("count(*)").scalar() / col("holders"))
    scored_df = pairs.withColumn("score", col("together") * idf)
    top_words = top_k(scored_df, ["hashtag"], [rounded_score_desc("score"), "word"], k)
    return top_words.select("hashtag", "rank", "word", "together", "score")


def find_top_hashtags_by_cell(
    posts: DataFrame, cell_degrees: int = 5, k: int = TOP_TRENDS
) -> DataFrame:
    """Return the top ``k`` hashtags per hour and grid cell."""
    group_cols = ["hour_start", "cell_lon", "cell_lat"]
    exploded_df = explode_hashtags(
        filter_by_bbox(posts),
        floor_timestamp("received_at", HOUR).alias("hour_start"),
        *(
            grid_cell(axis, cell_degrees).alias(f"cell_{axis}")
            for axis in ("lon", "lat")
        ),
    )
    counts = exploded_df.groupBy(*group_cols, "hashtag").agg(expr("count(*) AS posts"))
    top_hashtags = top_k(counts, group_cols, [desc("posts"), "hashtag"], k)
    return top_hashtags.select(*group_cols, "rank", "hashtag", "posts")


def compute_author_concentration(posts: DataFrame) -> DataFrame:
    """Count posts, retweets and authors per hashtag, with the top author's share of posts."""
    author_counts = (
        explode_hashtags(posts, "user_id", "is_retweet")
        .groupBy("hashtag", "user_id")
        .agg(expr("count(*) AS own"), expr("count_if(is_retweet) AS retweets"))
    )
    known_user_filter = "FILTER (WHERE user_id IS NOT NULL)"
    return author_counts.groupBy("hashtag").agg(
        expr("sum(own) AS posts"),
        expr("sum(retweets) AS retweets"),
        expr("count(user_id) AS authors"),
        expr(
            f"min_by(user_id, struct(-own, user_id)) {known_user_filter} AS top_user_id"
        ),
        expr(f"max(own) {known_user_filter} / sum(own) AS top_user_share"),
    )


def aggregate_activity_spans(
    posts: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Aggregate posts per hashtag into ``gap_seconds`` buckets, too short to span two sessions."""
    return (
        explode_hashtags(posts, "received_at", "is_retweet")
        .groupBy("hashtag", floor_timestamp("received_at", gap_seconds).alias("bucket"))
        .agg(
            expr("min(received_at) AS first_at"),
            expr("max(received_at) AS last_at"),
            expr("count(*) AS posts"),
            expr("count_if(is_retweet) AS retweets"),
        )
        .drop("bucket")
    )


def sessionise_spans(
    spans: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Merge a hashtag's possibly overlapping spans into sessions, split at gaps over ``gap_seconds``."""
    window_spec = Window.partitionBy("hashtag").orderBy("first_at")
    previous_end = F.max("last_at").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "is_break", seconds_between(previous_end, "first_at") > gap_seconds
        )
        .withColumn("episode", count_if("is_break").over(window_spec))
        .groupBy("hashtag", "episode")
        .agg(
            expr("min(first_at) AS first_at"),
            expr("max(last_at) AS last_at"),
            expr("sum(posts) AS posts"),
            expr("sum(retweets) AS retweets"),
        )
        .drop("episode")
    )


def compute_partial_decayed_scores(
    posts: DataFrame, half_life: int = HALF_LIFE
) -> DataFrame:
    """Compute an exponentially decayed ``score`` as of ``last_at`` per hashtag and time bucket.

    Buckets span 16 half-lives, so weights relative to the bucket start cannot overflow and can be
    summed map-side.
    """
    exploded_df = explode_hashtags(
        posts,
        "received_at",
        floor_timestamp("received_at", 16 * half_life).alias("start"),
    )
    weight = F.pow(2.0, seconds_between("start", "received_at") / half_life)
    return exploded_df.groupBy("hashtag", "start").agg(
        expr("count(*) AS posts"),
        expr("max(received_at) AS last_at"),
        (F.sum(weight) / F.max(weight)).alias("score"),
    )


def merge_decayed_scores(
    partial_scores: DataFrame, half_life: int = HALF_LIFE
) -> DataFrame:
    """Decay each hashtag's partial scores to its latest ``last_at`` and sum them."""
    age = seconds_between(
        "last_at", F.max("last_at").over(Window.partitionBy("hashtag"))
    )
    return (
        partial_scores.withColumn("fade", F.pow(0.5, age / half_life))
        .groupBy("hashtag")
        .agg(
            expr("sum(posts) AS posts"),
            expr("max(last_at) AS last_at"),
            expr("sum(score * fade) AS score"),
        )
    )
