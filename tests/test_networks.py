"""Tests that compare graph algorithms with exact solutions of their defining equations."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from postlens.operators import networks
from postlens.plans import spread
from postlens.plans import sql_parts as sql
from postlens.primitives import flows
from postlens.primitives.graphs import connected_components
from tests.builders import create_dataframe, make_retweet, collect_tuples
from tests.comparison import run_sql


def fetch_sql_rows(query, data_dir):
    return [tuple(row.values()) for row in run_sql(query, data_dir).to_pylist()]


def solve_exact_scores(base_scores, transition_weights):
    """Solve ``score = base score + inflow`` exactly, given ``transition_weights[source, target]``."""
    node_index = {node: index for index, node in enumerate(base_scores)}
    coefficients = np.eye(len(base_scores))
    for (source, target), weight in transition_weights.items():
        coefficients[node_index[target], node_index[source]] -= weight
    return dict(
        zip(base_scores, np.linalg.solve(coefficients, list(base_scores.values())))
    )


def reference_page_rank(weights):
    authors = {author for edge in weights for author in edge}
    out_weights = Counter()
    for (source, _), weight in weights.items():
        out_weights[source] += weight
    transition_weights = {
        edge: 0.85 * weight / out_weights[edge[0]] for edge, weight in weights.items()
    }
    for edge in itertools.product(authors - set(out_weights), authors):
        transition_weights[edge] = 0.85 / len(authors)
    return solve_exact_scores(
        dict.fromkeys(authors, 0.15 / len(authors)), transition_weights
    )


def test_connected_components_of_long_shuffled_path_cycle_and_star(spark):
    path_nodes = random.Random(5).sample(range(200), 200)
    edges = [
        *itertools.pairwise(path_nodes),
        (301, 302),
        (302, 300),
        (300, 301),
        (301, 300),
        (7, 7),
    ]
    edges += [(999, leaf) for leaf in range(400, 500)]
    expected = {**dict.fromkeys(path_nodes, 0), **dict.fromkeys(range(300, 303), 300)}
    expected |= dict.fromkeys([999, *range(400, 500)], 400)
    components_df = connected_components(
        create_dataframe(spark, edges, "src int, dst int")
    )
    assert sorted(collect_tuples(components_df)) == sorted(expected.items())


def test_keyword_rank(spark, odd_tables):
    posts = fetch_sql_rows(f"WITH {sql.SPLIT_POSTS} SELECT words FROM post", odd_tables)
    pairs = {
        pair
        for (words,) in posts
        for pair in itertools.pairwise(words)
        if len(set(pair)) > 1
    }
    edges = pairs | {(second, first) for first, second in pairs}
    degrees = Counter(word for word, _ in edges)
    expected = solve_exact_scores(
        dict.fromkeys(degrees, 0.15), {edge: 0.85 / degrees[edge[0]] for edge in edges}
    )

    ranked = collect_tuples(spread.keyword_rank(spark, odd_tables))
    assert {word: neighbours for word, neighbours, _ in ranked} == degrees
    assert {word: score for word, _, score in ranked} == pytest.approx(
        expected, rel=1e-3
    )


def test_keyword_rank_converges_on_path_graph_with_high_damping(spark):
    words = [f"word{number}" for number in range(40)]
    edges = [*itertools.pairwise(words), *itertools.pairwise(reversed(words))]
    degrees = Counter(word for word, _ in edges)
    expected = solve_exact_scores(
        dict.fromkeys(words, 0.03), {edge: 0.97 / degrees[edge[0]] for edge in edges}
    )
    ranked_df = networks.keyword_rank(
        create_dataframe(spark, [(words,)], "words array<string>"), damping=0.97
    )
    assert dict(collect_tuples(ranked_df, "word", "score")) == pytest.approx(
        expected, rel=1e-3
    )


def test_author_influence(spark, odd_tables):
    query = """
        SELECT user_id, retweeted_user_id, count(DISTINCT id) FROM posts
        WHERE retweeted_status IS NOT NULL AND user_id <> retweeted_user_id GROUP BY ALL
    """
    weights = {
        (source, target): n for source, target, n in fetch_sql_rows(query, odd_tables)
    }
    ranked = collect_tuples(spread.author_influence(spark, odd_tables))
    assert {user: score for user, _, score in ranked} == pytest.approx(
        reference_page_rank(weights), rel=1e-3
    )
    for user, retweets_received, _ in ranked:
        assert retweets_received == sum(
            weight for edge, weight in weights.items() if edge[1] == user
        )


def test_influence_with_high_degree_node_split_for_skew(spark, as_if_huge):
    edges = [(0, target) for target in range(1, 30)] + [(1, 0), (1, 0), (1, 2), (3, 4)]
    retweets = [
        make_retweet(id, 0, 1, user_id=source, retweeted_user_id=target)
        for id, (source, target) in enumerate(edges)
    ]
    ranked_df = networks.compute_author_influence(
        create_dataframe(spark, retweets * 2, "posts")
    )
    expected = reference_page_rank(Counter(edges))
    assert dict(collect_tuples(ranked_df, "user_id", "score")) == pytest.approx(
        expected, rel=1e-3
    )


@pytest.mark.parametrize(
    "inner", [[], [(0, 1), (1, 2), (2, 0), (2, 1), (7, 8), (8, 7)]]
)
def test_influence_iteration_excludes_source_and_sink_nodes(spark, monkeypatch, inner):
    iterated_edges = []
    original_advance = flows._advance

    def advance_spy(state, edges_df, *args):
        if not iterated_edges:
            iterated_edges.append(
                collect_tuples(edges_df.filter("share IS NOT NULL"), "node", "dst")
            )
        return original_advance(state, edges_df, *args)

    monkeypatch.setattr(flows, "_advance", advance_spy)
    popular_authors = {9, *(source for source, _ in inner)}
    edges = [
        *inner,
        *itertools.product(range(10, 30), popular_authors),
        *((source, 9) for source, _ in inner[:2]),
    ]
    retweets = [
        make_retweet(id, 0, 1, user_id=source, retweeted_user_id=target)
        for id, (source, target) in enumerate(edges)
    ]
    ranked_df = networks.compute_author_influence(
        create_dataframe(spark, retweets, "posts")
    )
    expected = reference_page_rank(Counter(edges))
    assert dict(collect_tuples(ranked_df, "user_id", "score")) == pytest.approx(
        expected, rel=1e-3
    )
    assert sorted(iterated_edges[0]) == sorted(inner)


def test_polarity_propagation(spark, odd_tables):
    ctes = f"WITH {sql.deduplicated_posts_cte()}, {sql.TAGGED}, {sql.HASHTAG_PAIRS}"
    sentiment_counts_query = """
        SELECT hashtag, count(*) FILTER (sentiment = 'positive') AS liked,
            count(*) FILTER (sentiment = 'negative') AS disliked
        FROM tagged GROUP BY hashtag
    """
    priors = {
        tag: (p + 1) / (p + n + 2)
        for tag, p, n in fetch_sql_rows(ctes + sentiment_counts_query, odd_tables)
    }
    weights, weighted_degrees = {}, Counter()
    for first, second, cooccurrences in fetch_sql_rows(
        f"{ctes} FROM joint", odd_tables
    ):
        weights[first, second] = weights[second, first] = cooccurrences
        weighted_degrees.update({first: cooccurrences, second: cooccurrences})
    expected = solve_exact_scores(
        {
            tag: prior / 2 if weighted_degrees[tag] else prior
            for tag, prior in priors.items()
        },
        {
            edge: weight / weighted_degrees[edge[1]] / 2
            for edge, weight in weights.items()
        },
    )

    polarities = collect_tuples(spread.polarity_propagation(spark, odd_tables))
    assert {tag: prior for tag, prior, _ in polarities} == pytest.approx(priors)
    assert {tag: positivity for tag, _, positivity in polarities} == pytest.approx(
        expected, rel=1e-4
    )
