"""Word sentiment weights learned from labelled posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from postlens.functions.scores import round_polarity
from postlens.operators.tokens import explode_words
from postlens.primitives.reuse import materialise


def learn_weights(
    labelled_df: DataFrame, lexicon_df: DataFrame, min_posts: int = 5
) -> DataFrame:
    """Weight each word by the smoothed log ratio of its rates in positive and negative posts.

    ``labelled_df`` must have one row per post, with ``words`` and ``sentiment``. Strongly weighted
    words where ``in_lexicon`` is false suggest slang that is missing from the lexicon.
    """
    polar_df = labelled_df.filter("sentiment IN ('positive', 'negative')")
    examples_df = materialise(
        polar_df.selectExpr("words", "sentiment = 'positive' AS is_positive")
    )
    prior_log_odds = examples_df.selectExpr(
        "ln(count_if(is_positive) + 2) - ln(count_if(NOT is_positive) + 2)"
    ).scalar()
    weight = round_polarity(
        expr("ln(positive + 1) - ln(negative + 1)") - prior_log_odds
    )
    return (
        explode_words(examples_df, "is_positive")
        .groupBy("word")
        .agg(
            expr("count_if(is_positive) AS positive"),
            expr("count_if(NOT is_positive) AS negative"),
        )
        .filter(f"positive + negative >= {min_posts}")
        .withColumn("weight", weight)
        .join(lexicon_df.selectExpr("word", "true AS in_lexicon"), "word", "left")
        .fillna({"in_lexicon": False})
    )
