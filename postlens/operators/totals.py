"""Word and hashtag counts over a whole collection of tokenised posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, try_divide

from postlens.operators.tokens import explode_facts, explode_words
from postlens.operators.trends import count_facts, nest_breakdown
from postlens.primitives.joins import skew_safe_join
from postlens.primitives.ranking import with_row_number, top_k
from postlens.primitives.reuse import materialise


def compute_word_statistics(tokenised: DataFrame) -> DataFrame:
    """Each word's facts, posts, retweets and first and last sighting. Works on streams too."""
    hashtags = expr("size(array_distinct(hashtags)) AS hashtags")
    return (
        explode_words(tokenised, hashtags, "is_retweet", "received_at")
        .groupBy("word")
        .agg(
            expr("sum(hashtags) AS facts"),
            expr("count(*) AS posts"),
            expr("count_if(is_retweet) AS retweets"),
            expr("min(received_at) AS first_seen"),
            expr("max(received_at) AS last_seen"),
        )
    )


def top_words(tokenised: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words with the most facts, ties by word."""
    counts = compute_word_statistics(tokenised).select("word", "facts", "posts")
    return top_k(counts, [], [desc("facts"), "word"], k).select("rank", *counts.columns)


def get_top_word_breakdown(tokenised: DataFrame, k: int = 2) -> DataFrame:
    """The nested breakdown of the ``k`` top words; other words' facts are never shuffled."""
    winners = top_words(tokenised, k).select("word")
    theirs = skew_safe_join(
        explode_facts(tokenised, "is_retweet"), winners, ["word"], "semi"
    )
    return nest_breakdown(theirs.groupBy("word", "hashtag", "is_retweet").count())


def compute_word_shares(tokenised: DataFrame) -> DataFrame:
    """Facts per word, hashtag and retweet status, with the word's total and their share of it."""
    counts = materialise(count_facts(tokenised).withColumnRenamed("count", "facts"))
    totals = counts.groupBy("word").agg(expr("sum(facts) AS total_count"))
    return skew_safe_join(counts, totals, ["word"]).selectExpr(
        "*", "facts / total_count AS share"
    )


def rollup(tokenised: DataFrame) -> DataFrame:
    """Facts per word and hashtag (``level`` 0), per word (1) and in all (3).

    The level, not a null, tells a subtotal from a leaf, so the word "null" is safe.
    """
    leaves = explode_facts(tokenised).groupBy("word", "hashtag").count()
    levels = leaves.rollup("word", "hashtag").agg(
        expr("int(grouping_id()) AS level"), expr("sum(count) AS facts")
    )
    return levels.select("level", "word", "hashtag", "facts")


def exclude_retweets(posts: DataFrame) -> DataFrame:
    return posts.filter("NOT is_retweet")


def build_ordered_reports(tokenised: DataFrame) -> DataFrame:
    """The reports ``all`` and ``originals`` of facts per word and hashtag, with line numbers."""
    leaves = (
        explode_facts(tokenised, "is_retweet")
        .groupBy("word", "hashtag")
        .agg(expr("count(*) AS every"), expr("count_if(NOT is_retweet) AS original"))
        .selectExpr(
            "word",
            "hashtag",
            "stack(2, 'all', every, 'originals', original) AS (report, facts)",
        )
        .filter("facts > 0")
    )
    order = ["word", desc("facts"), desc("hashtag")]
    numbered = with_row_number(leaves, ["report"], order, "position")
    return numbered.select("report", "position", "word", "hashtag", "facts")


def compute_retweet_amplification(tokenised: DataFrame) -> DataFrame:
    """Each word's share of retweets, and its ``lift`` over the share among all posts."""
    overall = tokenised.selectExpr("avg(int(is_retweet))").scalar()
    words = (
        explode_words(tokenised, "is_retweet")
        .groupBy("word")
        .agg(
            expr("count_if(NOT is_retweet) AS originals"),
            expr("count_if(is_retweet) AS retweets"),
            expr("count_if(is_retweet) / count(*) AS retweet_share"),
        )
    )
    return words.withColumn("lift", try_divide("retweet_share", overall))
