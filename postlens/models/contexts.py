"""Sparse word vectors built from co-occurrence statistics.

A word's vector is based on its pointwise mutual information (PMI) with each word that co-occurs
significantly more often than chance (Church and Hanks, 1990; Levy and Goldberg, 2014). Vectors are
stored as table rows, so unlike trained embeddings the vocabulary need not fit on one machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from postlens.functions.scores import rounded_score_desc
from postlens.primitives.graphs import add_reverse_edges
from postlens.primitives.joins import SizedDataFrame, measure_size, skew_safe_join
from postlens.primitives.ranking import top_k
from postlens.primitives.reuse import materialise
from postlens.session import scoped_shuffle_partitions

CONTEXT_WINDOW_SIZE = 5

# An association requires a minimum co-occurrence count, about three times the count expected by
# chance, and a likelihood-ratio statistic that is significant at p = 0.001.
_MIN_COOCCURRENCES = 3
_MIN_PMI = 1.0
_MIN_LIKELIHOOD_RATIO = 10.83


def compute_associations(
    tokenised_df: DataFrame,
    window_size: int = CONTEXT_WINDOW_SIZE,
    needed: DataFrame | None = None,
) -> DataFrame:
    """Return the associated ``(word, context)`` pairs, materialised.

    Contexts are the ``window_size`` distinct words on either side. ``meetings`` is the pair's
    co-occurrence count, ``share`` is its fraction of the word's total, and ``strength`` increases
    with both PMI and count. Texts are deduplicated so that a single viral post does not make all
    its words look related.

    Any ``word`` in ``needed`` that has no significant association falls back to all of its pairs
    with positive PMI.
    """
    texts_df = materialise(tokenised_df.selectExpr("array_distinct(words) AS words"))
    sizes_df = texts_df.selectExpr(
        "bigint(array_size(words)) AS size", f"least(size, {window_size}) AS span"
    )
    n_pairs = sizes_df.selectExpr(
        "ifnull(sum(size * span - span * (span + 1) div 2), 0)"
    ).first()[0]
    # Most pairs occur once, so aggregation barely reduces the number of rows a task holds.
    with scoped_shuffle_partitions(texts_df.sparkSession, n_pairs):
        return _filter_associated_pairs(
            _count_cooccurrences(texts_df.distinct(), window_size), needed
        )


def _count_cooccurrences(texts_df: DataFrame, window_size: int) -> DataFrame:
    """Count each ``(word, context)`` pair's co-occurrences within the window as ``meetings``."""
    pairs_df = texts_df.selectExpr(
        "words", "posexplode_outer(words) AS (place, word)"
    ).selectExpr("word", f"explode(slice(words, place + 2, {window_size})) AS other")
    counts_df = pairs_df.groupBy(
        expr("least(word, other) AS src"), expr("greatest(word, other) AS dst")
    ).agg(expr("count(*) AS meetings"))
    return add_reverse_edges(materialise(counts_df)).toDF("word", "context", "meetings")


def _filter_associated_pairs(
    pairs_df: DataFrame, needed: DataFrame | None
) -> DataFrame:
    """Keep the pairs that qualify as associations (see :func:`compute_associations`)."""
    marginals = measure_size(
        pairs_df.groupBy("word").agg(expr("double(sum(meetings)) AS of_word"))
    )
    total = marginals.rows.selectExpr("sum(of_word)").scalar()

    def with_pmi(df: DataFrame) -> DataFrame:
        df = skew_safe_join(df, marginals, ["word"])
        df = skew_safe_join(df, marginals.named("context", "of_context"), ["context"])
        expected_df = df.withColumn("expected", expr("of_word * of_context") / total)
        return expected_df.selectExpr("*", "ln(meetings / expected) AS information")

    strength_sql = "information * sqrt(meetings) AS strength"
    forward_exprs = (
        "word",
        "context",
        "meetings",
        "meetings / of_word AS share",
        strength_sql,
    )
    significant_df = materialise(
        with_pmi(pairs_df.filter(f"meetings >= {_MIN_COOCCURRENCES}"))
        .filter(f"information >= {_MIN_PMI}")
        .filter(
            f"2 * (meetings * information - meetings + expected) >= {_MIN_LIKELIHOOD_RATIO}"
        )
        .selectExpr(*forward_exprs)
    )
    if needed is None:
        return significant_df
    missing_df = needed.select("word").subtract(
        significant_df.select("word").distinct()
    )
    fallback_df = with_pmi(
        skew_safe_join(pairs_df, missing_df, ["word"], "semi")
    ).filter("information > 0")
    reverse_exprs = (
        "context",
        "word",
        "meetings",
        "meetings / of_context",
        strength_sql,
    )
    symmetric_df = fallback_df.selectExpr(*forward_exprs).union(
        fallback_df.selectExpr(*reverse_exprs)
    )
    return significant_df.union(materialise(symmetric_df.distinct()))


def build_word_vectors(associations_df: DataFrame) -> DataFrame:
    """Build L2-normalised sparse vectors as ``(word, context, weight, meetings)`` rows.

    Each word is added as its own strongest context, so directly co-occurring words are similar too.
    """
    norms = measure_size(
        associations_df.groupBy("word").agg(
            expr("max(strength) AS own"),
            expr("sqrt(sum(strength * strength) + pow(max(strength), 2)) AS norm"),
        )
    )
    joined_df = skew_safe_join(associations_df, norms, ["word"])
    return joined_df.selectExpr(
        "word", "context", "strength / norm AS weight", "meetings"
    ).union(norms.rows.selectExpr("word", "word", "own / norm", "0"))


def find_related_terms(
    vectors_df: DataFrame, topics_df: DataFrame, k: int = 10
) -> DataFrame:
    """Return the ``k`` untracked words most similar to each topic's terms.

    ``similarity`` is the mean cosine similarity to the topic's terms. ``support`` counts those
    terms' co-occurrences with the shared contexts, which helps identify weakly supported results.
    Only words that share a context with a topic are compared with it.
    """
    tracked_df = (
        topics_df.filter("terms IS NOT NULL").select("topic", "terms").distinct()
    )
    seed_terms = measure_size(
        tracked_df.selectExpr("topic", "size(terms) AS size", "explode(terms) AS word")
    )
    centroids_df = (
        skew_safe_join(vectors_df, seed_terms, ["word"])
        .groupBy("topic", "context")
        .agg(expr("sum(weight / size) AS wanted"), expr("sum(meetings) AS seen"))
    )
    similarities_df = (
        skew_safe_join(vectors_df, centroids_df, ["context"])
        .filter("NOT array_contains(split(topic, ' '), word)")
        .groupBy("topic", "word")
        .agg(
            expr("sum(weight * wanted) AS similarity"),
            expr("count(*) AS shared_contexts"),
            expr("sum(seen) AS support"),
        )
    )
    single_word_topics = SizedDataFrame(
        seed_terms.rows.filter("size = 1").select("word"), seed_terms.small
    )
    untracked_df = skew_safe_join(similarities_df, single_word_topics, ["word"], "anti")
    ranked_df = top_k(
        untracked_df, ["topic"], [rounded_score_desc("similarity"), "word"], k
    )
    return ranked_df.select(
        "topic", "rank", "word", "similarity", "shared_contexts", "support"
    )
