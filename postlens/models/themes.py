"""Unsupervised theme discovery for a feed of posts.

Posts are too short to cluster directly: two posts on the same subject rarely share a word. Instead,
words with at least one association are clustered by their context vectors. Each word is then
assigned to the cluster it co-occurs with most, and each post to a theme by weighted word vote.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, map_from_entries

from postlens.functions.scores import rounded_score_desc
from postlens.models.contexts import compute_associations, build_word_vectors
from postlens.operators.tokens import explode_words
from postlens.primitives.joins import skew_safe_join
from postlens.primitives.ranking import get_first_per_group, top_k
from postlens.primitives.reuse import materialise, with_column_evaluated_once

NUM_THEMES = 40
# Default theme for posts with no word that belongs to a theme.
UNASSIGNED_THEME = 0

_DIMENSIONS = 256
_THEME_NAME_LENGTH = 5


def cluster_words(
    associations_df: DataFrame, themes: int = NUM_THEMES, seed: int = 1
) -> DataFrame:
    """Return each word's 1-based ``theme`` and its share of co-occurrences in it (``loyalty``)."""
    # The square root favours frequent words without letting a large theme take every centroid.
    support_df = associations_df.groupBy("word").agg(
        expr("sqrt(sum(meetings)) AS support")
    )
    features_df = materialise(
        _to_hashed_vectors(
            skew_safe_join(build_word_vectors(associations_df), support_df, ["word"])
        )
    )
    if features_df.isEmpty():
        return features_df.selectExpr("word", "1 AS theme", "1d AS loyalty")
    # Unlike the block solver, the row solver handles fewer distinct points than clusters.
    k_means = KMeans(k=themes, seed=seed, maxIter=10, weightCol="support", solver="row")
    model = k_means.fit(features_df)
    clusters_df = model.transform(features_df).selectExpr(
        "word AS context", "prediction + 1 AS theme"
    )
    theme_shares_df = (
        skew_safe_join(associations_df, clusters_df, ["context"])
        .groupBy("word", "theme")
        .agg(expr("sum(share) AS loyalty"))
    )
    return get_first_per_group(
        theme_shares_df, ["word"], [rounded_score_desc("loyalty"), "theme"]
    )


def _to_hashed_vectors(vectors_df: DataFrame) -> DataFrame:
    """Project sparse vectors to dense ones by signed feature hashing, in deterministic order."""
    buckets_df = vectors_df.groupBy(
        "word", "support", expr(f"int(pmod(xxhash64(context), {_DIMENSIONS})) AS cell")
    ).agg(expr("sum(IF(hash(context) < 0, -weight, weight)) AS value"))
    entries_df = buckets_df.groupBy("word", "support").agg(
        expr("collect_list(struct(cell, value)) cells")
    )
    bucket_maps_df = with_column_evaluated_once(
        entries_df, "cells", map_from_entries("cells")
    )
    dense = expr(
        f"transform(sequence(0, {_DIMENSIONS - 1}), cell -> ifnull(cells[cell], 0d))"
    )
    features = array_to_vector(dense).alias("features")
    return bucket_maps_df.select("word", "support", features).sortWithinPartitions(
        "word"
    )


def assign_themes(tokenised_df: DataFrame, word_themes_df: DataFrame) -> DataFrame:
    """Assign each post the ``theme`` with the highest total ``loyalty`` across its words."""
    votes_df = (
        skew_safe_join(explode_words(tokenised_df, "id"), word_themes_df, ["word"])
        .repartition("id")
        .groupBy("id", "theme")
        .agg(expr("sum(loyalty) AS votes"))
    )
    top_theme_df = get_first_per_group(
        votes_df, ["id"], [rounded_score_desc("votes"), "theme"]
    ).select("id", "theme")
    return tokenised_df.join(top_theme_df.hint("merge"), "id", "left").fillna(
        {"theme": UNASSIGNED_THEME}
    )


def name_themes(
    themed_posts_df: DataFrame, n_terms: int = _THEME_NAME_LENGTH
) -> DataFrame:
    """Return each theme's ``top_words`` and ``top_hashtags`` by frequency and exclusivity."""
    unpivoted_df = themed_posts_df.selectExpr(
        "theme", "stack(2, 'words', words, 'hashtags', hashtags) AS (kind, terms)"
    )
    terms_df = unpivoted_df.selectExpr(
        "theme", "kind", "explode(array_distinct(terms)) AS term"
    )
    typicality_sql = (
        "count * count / sum(count) OVER (PARTITION BY kind, term) AS typicality"
    )
    counts_df = (
        terms_df.groupBy("theme", "kind", "term")
        .count()
        .selectExpr("*", typicality_sql)
    )
    ranked_df = top_k(
        counts_df,
        ["theme", "kind"],
        [rounded_score_desc("typicality"), "term"],
        n_terms,
    )
    return ranked_df.groupBy("theme").agg(
        *(
            expr(
                f"sort_array(collect_list(IF(kind = '{kind}', struct(rank, term), NULL))).term"
            ).alias(f"top_{kind}")
            for kind in ("words", "hashtags")
        )
    )


def discover_themes(
    tokenised_df: DataFrame, themes: int = NUM_THEMES, seed: int = 1
) -> DataFrame:
    """Return each post's ``theme`` and that theme's top terms. Expects one row per ``id``."""
    posts_df = materialise(tokenised_df.select("id", "words", "hashtags"))
    themed_df = materialise(
        assign_themes(
            posts_df, cluster_words(compute_associations(posts_df), themes, seed)
        )
    )
    named_df = skew_safe_join(
        themed_df.select("id", "theme"), name_themes(themed_df), ["theme"], "left"
    )
    return named_df.selectExpr(
        "id",
        "theme",
        "ifnull(top_words, array()) AS top_words",
        "ifnull(top_hashtags, array()) AS top_hashtags",
    )
