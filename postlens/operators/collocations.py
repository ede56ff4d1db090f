"""Bigram extraction and collocation scoring."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_remove,
    concat,
    expr,
    inline,
    lit,
    size,
    struct,
    transform,
    when,
)

from postlens.functions.scores import PairScore, rounded_score_desc, chi_square
from postlens.functions.text import pair_with_next_word
from postlens.primitives.joins import measure_size, skew_safe_join
from postlens.primitives.ranking import top_k
from postlens.primitives.reuse import materialise

TOP_K_BIGRAMS = 200


def _rank_bigrams(
    bigram_counts: DataFrame, group_cols: Sequence[str], score: PairScore, k: int
) -> DataFrame:
    """Score bigrams from their four counts and keep the top ``k`` non-null scores per group."""
    count_cols = (
        expr(f"double({name})")
        for name in ("pair_count", "_first", "_second", "_total")
    )
    scored_df = bigram_counts.withColumn("score", score(*count_cols)).filter(
        "score IS NOT NULL"
    )
    top_bigrams = top_k(
        scored_df, group_cols, [rounded_score_desc("score"), "w1", "w2"], k
    )
    return top_bigrams.select(*group_cols, "rank", "w1", "w2", "pair_count", "score")


def _count_bigrams(tokenised_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count (word, next word) pairs. Summing over ``w2`` gives the unigram count of ``w1``."""
    bigrams = tokenised_df.select(*group_cols, inline(pair_with_next_word("words")))
    return bigrams.groupBy(*group_cols, "w1", "w2").agg(expr("count(*) AS pair_count"))


def find_top_bigrams(
    tokenised_df: DataFrame,
    score: PairScore = chi_square,
    group_cols: Sequence[Column | str] = (),
    k: int = TOP_K_BIGRAMS,
    min_count: int = 1,
) -> DataFrame:
    """Return the top ``k`` bigrams in ``words`` per group, or across all posts if ungrouped.

    Bigrams never span posts. ``score`` is computed from the counts within each group.
    """
    group_keys = ["_group"] if group_cols else []
    if group_cols:
        # Wrap the grouping columns in a struct to make the join key null-safe.
        tokenised_df = tokenised_df.withColumn("_group", struct(*group_cols))
    bigram_counts = materialise(_count_bigrams(tokenised_df, group_keys))
    word_counts = measure_size(
        bigram_counts.groupBy(*group_keys, "w1").agg(expr("sum(pair_count) AS _first"))
    )
    totals = word_counts.rows.groupBy(*group_keys).agg(expr("sum(_first) AS _total"))

    bigrams = bigram_counts.filter(f"w2 IS NOT NULL AND pair_count >= {min_count}")
    bigrams = skew_safe_join(bigrams, word_counts, [*group_keys, "w1"])
    bigrams = skew_safe_join(
        bigrams, word_counts.named(*group_keys, "w2", "_second"), [*group_keys, "w2"]
    )
    if not group_cols:
        return _rank_bigrams(
            bigrams.withColumn("_total", totals.scalar()), group_keys, score, k
        )
    top_bigrams = _rank_bigrams(
        skew_safe_join(bigrams, totals, group_keys), group_keys, score, k
    )
    return top_bigrams.selectExpr("_group.*", "* EXCEPT (_group)")


def _get_scored_bigrams(score: PairScore) -> Column:
    """Return a post's distinct bigrams that have a non-null score, formatted as ``"w1 w2"``."""

    def count_occurrences(values: Column | str, value: Column) -> Column:
        return (size(values) - size(array_remove(values, value))).cast("double")

    def format_if_scored(bigram: Column) -> Column:
        first, second = bigram["w1"], bigram["w2"]
        counts = (
            count_occurrences("_steps", bigram),
            count_occurrences("words", first),
            count_occurrences("words", second),
        )
        has_score = score(*counts, size("words").cast("double")).isNotNull()
        return when(second.isNotNull() & has_score, concat(first, lit(" "), second))

    return array_compact(transform(array_distinct("_steps"), format_if_scored))


def build_feature_bags(
    tokenised_df: DataFrame, score: PairScore = chi_square, k: int = TOP_K_BIGRAMS
) -> DataFrame:
    """Build sorted ``features`` per ``post_id`` from its distinct words and top ``k`` bigrams.

    Bigrams with a null score are dropped. A post with at most ``k`` bigrams needs no ranking and
    is scored within its row, so only the rare longer posts are shuffled.
    """
    posts = materialise(tokenised_df.select("post_id", "words"))
    needs_ranking = expr(f"size(words) > {k + 1}")
    short_post_features = (
        posts.filter(~needs_ranking)
        .filter("size(words) > 0")
        .withColumn("_steps", pair_with_next_word("words"))
        .select("post_id", "words", _get_scored_bigrams(score).alias("phrases"))
    )

    def sum_within_post(count_col: str, *partition_cols: str) -> Column:
        return expr(f"sum({count_col})").over(
            Window.partitionBy("post_id", *partition_cols)
        )

    long_posts = posts.filter(needs_ranking).repartition("post_id")
    bigram_counts = _count_bigrams(long_posts, ["post_id"]).withColumns(
        {
            "_first": sum_within_post("pair_count", "w1"),
            "_total": sum_within_post("pair_count"),
        }
    )
    w2_counts = bigram_counts.selectExpr(
        "post_id", "w1 AS w2", "_first AS _second"
    ).distinct()
    top_bigrams = (
        _rank_bigrams(
            bigram_counts.join(w2_counts.hint("merge"), ["post_id", "w2"]),
            ["post_id"],
            score,
            k,
        )
        .groupBy("post_id")
        .agg(expr("collect_list(concat(w1, ' ', w2)) AS phrases"))
    )
    long_post_features = long_posts.join(top_bigrams.hint("merge"), "post_id", "left")
    return short_post_features.unionByName(long_post_features).selectExpr(
        "post_id",
        "sort_array(array_union(words, ifnull(phrases, array()))) AS features",
    )
