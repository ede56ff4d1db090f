"""Hashtag suggestions based on the words in a post."""

from __future__ import annotations

import posixpath
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    col,
    desc,
    explode,
    expr,
    lit,
    map_from_arrays,
)

from postlens.functions.text import found_hashtags, extract_prose_terms
from postlens.models.holdout import is_held_out, report_success_rate
from postlens.operators.tokens import explode_facts, explode_words
from postlens.primitives.joins import skew_safe_join
from postlens.primitives.ranking import top_k
from postlens.primitives.reuse import materialise
from postlens.sources.files import read_files, write_files
from postlens.sources.folders import Folder

NUM_SUGGESTIONS = 3

# Pseudocount added to each word's document frequency to down-weight rare words.
_SMOOTHING_POSTS = 10


def extract_words_and_hashtags() -> list[Column]:
    """Return columns for a post's distinct non-hashtag ``words`` and distinct ``hashtags``."""
    return [
        array_distinct(extract_prose_terms("body")).alias("words"),
        array_distinct(found_hashtags("body")).alias("hashtags"),
    ]


@dataclass(frozen=True)
class HashtagSuggester:
    """Scores a hashtag by summing the squared P(hashtag | word) over a post's words.

    Squaring lets one predictive word outweigh many generic ones. ``favourites`` maps the most
    frequent hashtags to their squared priors; these are candidates for every post.
    """

    evidence: DataFrame
    favourites: dict[str, float]

    @classmethod
    def fit(
        cls, tagged_df: DataFrame, k: int = NUM_SUGGESTIONS, min_share: float = 0.05
    ) -> HashtagSuggester:
        """Train on posts with ``words`` and a non-empty ``hashtags`` array.

        A word-hashtag pair is kept if its smoothed P(hashtag | word) is at least ``min_share``.
        A word's probabilities sum to less than 1, which limits the join fan-out during scoring to
        ``1 / min_share`` hashtags per word. Set ``min_share`` to 0 to keep all pairs.
        """
        cooccurrences_df = (
            explode_facts(tagged_df, expr("1 / size(hashtags) AS credit"))
            .groupBy("word", "hashtag")
            .agg(expr("sum(credit) AS credit"))
        )
        doc_freq_df = (
            explode_words(tagged_df).groupBy("word").agg(expr("count(*) AS holders"))
        )
        evidence_df = (
            skew_safe_join(cooccurrences_df, doc_freq_df, ["word"])
            .selectExpr(
                "*", f"round(credit / (holders + {_SMOOTHING_POSTS}), 9) AS share"
            )
            .filter(col("share") >= min_share)
            .selectExpr("word", "hashtag", "share * share AS weight")
        )
        hashtag_counts_df = (
            tagged_df.selectExpr("explode(hashtags) AS hashtag")
            .groupBy("hashtag")
            .count()
        )
        top_hashtags = hashtag_counts_df.orderBy(desc("count"), "hashtag").take(k)
        n_posts = tagged_df.count()
        return cls(
            evidence_df,
            {hashtag: (count / n_posts) ** 2 for hashtag, count in top_hashtags},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> HashtagSuggester:
        folder = Folder(spark, path)
        schema = "word string, hashtag string, weight double"
        evidence_df = read_files(spark, folder.child("evidence"), schema)
        return cls(evidence_df, folder.read_record("favourites.json"))

    def save(self, path: str) -> None:
        folder = Folder(self.evidence.sparkSession, path)
        write_files(self.evidence, folder.child("evidence"))
        folder.write_record("favourites.json", self.favourites)

    def suggest(self, posts_df: DataFrame, k: int = NUM_SUGGESTIONS) -> DataFrame:
        """Return the top ``k`` hashtags for each ``id``, based only on its ``words``."""
        word_weights_df = skew_safe_join(
            explode_words(posts_df, "id"), self.evidence, ["word"]
        )
        prior_weights = map_from_arrays(
            lit(list(self.favourites)).cast("array<string>"),
            lit(list(self.favourites.values())).cast("array<double>"),
        )
        scores_df = (
            word_weights_df.select("id", "hashtag", "weight")
            .union(posts_df.select("id", explode(prior_weights)))
            .repartition("id")
            .groupBy("id", "hashtag")
            .agg(expr("sum(bigint(weight * 1e12)) AS score"))
        )
        ranked_df = top_k(scores_df, ["id"], [desc("score"), "hashtag"], k)
        return ranked_df.select("id", "rank", "hashtag")


def suggest_for_remaining_posts(posts_df: DataFrame, output_dir: str) -> DataFrame:
    """Fit on the training split, then use the saved model to suggest hashtags for all other posts.

    ``posts_df`` must have one row per ``id``, with a ``body``.
    """
    posts_df = materialise(posts_df.select("id", *extract_words_and_hashtags()))
    is_training = expr("size(hashtags) > 0") & ~is_held_out()
    model_path = posixpath.join(output_dir, "model")
    HashtagSuggester.fit(posts_df.filter(is_training)).save(model_path)
    remaining_df = posts_df.filter(~is_training)
    suggestions_df = HashtagSuggester.load(posts_df.sparkSession, model_path).suggest(
        remaining_df
    )
    evaluated_df = materialise(
        suggestions_df.join(remaining_df.select("id", "hashtags"), "id").selectExpr(
            "id",
            "rank",
            "size(hashtags) > 0 AS held_out",
            "hashtag",
            "array_contains(hashtags, hashtag) AS is_hit",
        )
    )
    outcomes_df = (
        evaluated_df.filter("held_out")
        .groupBy("id")
        .agg(expr("bool_or(is_hit) AS success"))
    )
    report_success_rate(outcomes_df, "hit_rate", output_dir)
    return evaluated_df.drop("is_hit")
