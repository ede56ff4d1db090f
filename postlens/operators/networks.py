"""Graph analysis of hashtag, word and author networks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, inline

from postlens.functions.text import pair_with_next_word
from postlens.operators.hashtags import (
    compute_cooccurrence,
    count_hashtag_sets,
    count_posts_by_hashtag,
    count_hashtag_pairs,
)
from postlens.operators.tokens import explode_hashtags
from postlens.primitives.flows import solve_flow, solve_undirected_flow
from postlens.primitives.graphs import add_reverse_edges, connected_components
from postlens.primitives.joins import measure_size, skew_safe_join
from postlens.primitives.reuse import materialise

DAMPING = 0.85


def hashtag_communities(
    posts: DataFrame, min_count: int = 2, min_jaccard: float = 0.05
) -> DataFrame:
    """Find connected components of the co-occurrence graph, each labelled by its first hashtag."""
    set_counts = count_hashtag_sets(posts)
    edges = (
        compute_cooccurrence(set_counts, min_count)
        .filter(col("jaccard") >= min_jaccard)
        .selectExpr("hashtag_a AS src", "hashtag_b AS dst")
    )
    components = connected_components(edges).toDF("hashtag", "community")
    community_sizes = components.groupBy("community").agg(
        expr("count(*) AS community_size")
    )
    members = skew_safe_join(components, community_sizes, ["community"])
    return (
        count_posts_by_hashtag(set_counts)
        .join(members, "hashtag", "left")
        .selectExpr(
            "hashtag",
            "ifnull(community, hashtag) AS community",
            "ifnull(community_size, 1) AS community_size",
        )
    )


def keyword_rank(
    tokenised_df: DataFrame, damping: float = DAMPING, tolerance: float = 9e-4
) -> DataFrame:
    """Score each word by its centrality in the word adjacency graph; scores average 1.

    This is TextRank (Mihalcea and Tarau, 2004) on the unweighted graph of adjacent words.
    """
    adjacent_pairs = (
        tokenised_df.select(inline(pair_with_next_word("words")))
        .filter("w1 != w2")
        .selectExpr("least(w1, w2) AS src", "greatest(w1, w2) AS dst")
    )
    edges = add_reverse_edges(materialise(adjacent_pairs.distinct()))
    degrees = measure_size(edges.groupBy("src").agg(expr("count(*) AS neighbours")))
    share_sql = f"{damping}d / neighbours AS share"
    scores = solve_undirected_flow(
        degrees.rows.selectExpr(
            "src AS node", f"{1 - damping}d AS base", "neighbours AS scale"
        ),
        skew_safe_join(edges, degrees, ["src"]).selectExpr("*", share_sql),
        damping,
        tolerance,
    )
    return degrees.rows.toDF("word", "neighbours").join(
        scores.toDF("word", "score"), "word"
    )


def compute_author_influence(
    deliveries: DataFrame, damping: float = DAMPING, tolerance: float = 9e-4
) -> DataFrame:
    """Compute author PageRank on the retweet graph, weighted by retweet count; scores sum to 1.

    Redistributing the rank of dangling nodes (authors with no outgoing edges) only scales all
    scores uniformly, so it is omitted from the iteration and restored by normalising.
    """
    edges = materialise(
        deliveries.filter(
            "retweeted_status IS NOT NULL AND user_id != retweeted_user_id"
        )
        .groupBy(expr("user_id AS src"), expr("retweeted_user_id AS dst"))
        .agg(expr("count(DISTINCT id) AS weight"))
    )
    authors = measure_size(
        edges.selectExpr(
            "stack(2, src, weight, 0L, dst, 0L, weight) AS (src, given, received)"
        )
        .groupBy("src")
        .agg(expr("sum(given) AS given"), expr("sum(received) AS retweets_received"))
    )
    share_sql = f"{damping}d * weight / given AS share"
    scores = solve_flow(
        authors.rows.selectExpr("src AS node", "1d AS base"),
        skew_safe_join(edges, authors, ["src"]).selectExpr("*", share_sql),
        tolerance,
    )
    total_score = scores.selectExpr("sum(score)").scalar()
    return (
        authors.rows.selectExpr("src AS user_id", "retweets_received")
        .join(scores.toDF("user_id", "score"), "user_id")
        .withColumn("score", col("score") / total_score)
    )


def propagate_polarity(
    rated_posts: DataFrame, neighbour_weight: float = 0.5, tolerance: float = 9e-5
) -> DataFrame:
    """Compute each hashtag's ``prior`` positivity from human ratings and propagate it to neighbours.

    ``rated_posts`` has one row per post, with a nullable ``sentiment``. ``neighbour_weight`` is the
    fraction of the score taken from neighbours, each weighted by its co-occurrence count.
    """
    tagged_posts = materialise(
        rated_posts.filter("contains(body, '#')").select("body", "sentiment")
    )
    prior_sql = """
        (count_if(sentiment = 'positive') + 1)
        / (count_if(sentiment IN ('positive', 'negative')) + 2) AS prior
    """
    priors = (
        explode_hashtags(tagged_posts, "sentiment")
        .groupBy("hashtag")
        .agg(expr(prior_sql))
    )
    edges = add_reverse_edges(
        materialise(count_hashtag_pairs(count_hashtag_sets(tagged_posts))).toDF(
            "src", "dst", "weight"
        )
    )
    weighted_degrees = edges.groupBy(expr("dst AS hashtag")).agg(
        expr("sum(weight) AS strength")
    )
    hashtags = measure_size(priors.join(weighted_degrees, "hashtag", "left"))

    base_sql = f"IF(strength IS NULL, 1d, {1 - neighbour_weight}d) * prior AS base"
    weighted_edges = skew_safe_join(
        edges, hashtags.named("dst", "prior", "strength"), ["dst"]
    )
    scores = solve_undirected_flow(
        hashtags.rows.selectExpr("hashtag AS node", base_sql, "1d AS scale"),
        weighted_edges.selectExpr(
            "*", f"{neighbour_weight}d * weight / strength AS share"
        ),
        neighbour_weight,
        tolerance,
    )
    return hashtags.rows.drop("strength").join(
        scores.toDF("hashtag", "positivity"), "hashtag"
    )
