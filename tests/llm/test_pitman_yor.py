"""Tests that the sampler matches the Chinese restaurant process and the model is normalised."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from postlens.llm.pitman_yor import SamplerConfig, score_documents
from postlens.llm.seating import (
    STRENGTH_GRID,
    sample_new_table_rates,
    resample_table_counts,
    saddle_point_draw,
    compute_strength_log_likelihood,
)
from tests.llm.corpora import create_documents_df, split_words

SHORT_CHAIN = SamplerConfig(burn_in=1, samples=2)


def simulate_table_counts(customers, discount, strength, num_restaurants, rng):
    """Simulate the Chinese restaurant process directly and return each restaurant's table count."""
    tables = np.ones(num_restaurants, np.int64)
    for num_seated in range(1, customers):
        tables += rng.random(num_restaurants) < (strength + discount * tables) / (
            strength + num_seated
        )
    return tables


def test_gibbs_sampler_converges_to_chinese_restaurant_process():
    rng = np.random.default_rng(0)
    customers = tables = np.full(20_000, 12)
    for _ in range(30):
        tables = resample_table_counts(
            customers, sample_new_table_rates(tables, 0.6, 2.0, rng), 0.6, rng
        )
    simulated = simulate_table_counts(12, 0.6, 2.0, len(tables), rng)
    assert np.bincount(tables, minlength=13) == pytest.approx(
        np.bincount(simulated), abs=250
    )


@pytest.mark.parametrize("rate", [0.5, 30, 400, 20_000])
def test_saddle_point_approximation_matches_exact_sampler_for_large_counts(rate):
    rng = np.random.default_rng(1)
    sampler_args = np.full(3_000, 1_000), np.full(3_000, float(rate)), 0.85, rng
    exact = resample_table_counts(*sampler_args)
    approximate = saddle_point_draw(*sampler_args)
    assert approximate.mean() == pytest.approx(exact.mean(), rel=0.03)
    assert approximate.std() == pytest.approx(exact.std(), rel=0.1)


def test_log_likelihood_peaks_at_true_strength():
    tables = simulate_table_counts(200, 0.5, 10.0, 500, np.random.default_rng(2))
    log_likelihood = compute_strength_log_likelihood(np.full(500, 200), tables, 0.5)
    assert STRENGTH_GRID[log_likelihood.argmax()] == pytest.approx(10)


@pytest.fixture(scope="module")
def scores(documents):
    return score_documents(documents, col("doc_id") % 5 != 0, SHORT_CHAIN).collect()


def test_counts_and_base_scores_match_brute_force(scores, rows):
    tokenised_docs = [(doc_id, [*split_words(text), None]) for doc_id, text in rows]
    token_counts = Counter(
        token
        for doc_id, tokens in tokenised_docs
        if doc_id and doc_id % 5
        for token in tokens
    )
    total = token_counts.total()

    def build_expected_row(doc_id, tokens):
        base_score = sum(
            math.log10((token_counts[token] + 1) / (total + len(token_counts) + 1))
            for token in tokens
        )
        return (
            doc_id,
            len(tokens),
            sum(token in token_counts for token in tokens),
            total,
            round(base_score, 4),
        )

    assert Counter(
        (r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4))
        for r in scores
    ) == Counter(build_expected_row(*doc) for doc in tokenised_docs)


def test_model_outperforms_unigram_baseline_on_held_out_documents(scores):
    held_out = [row for row in scores if not row.trained_on and row.n_tokens > 100]
    assert sum(row.score > row.base_score for row in held_out) > 0.9 * len(held_out)
    assert all(
        r.perplexity == pytest.approx(10 ** (-r.score / r.n_tokens)) for r in scores
    )


def test_scores_do_not_depend_on_partitioning(documents, scores):
    rescored_df = score_documents(
        documents.repartition(3), col("doc_id") % 5 != 0, SHORT_CHAIN
    )
    assert sorted(row.score for row in rescored_df.collect()) == sorted(
        row.score for row in scores
    )


def test_probabilities_of_all_texts_sum_to_one(spark):
    training_texts = ["a b"] * 40 + ["b a a"] * 3 + ["", "b"]
    words = ["a", "b", "unknown"]
    eval_texts = [
        "",
        *words,
        *(f"{first} {second}" for first in words for second in words),
    ]
    rows = [*((-1, text) for text in training_texts), *enumerate(eval_texts)]
    scored_df = score_documents(
        create_documents_df(spark, rows), col("doc_id") < 0, SHORT_CHAIN
    )
    probs = [
        10**row.score
        for row in scored_df.filter("doc_id >= 0").orderBy("doc_id").collect()
    ]
    p_empty = probs[0]
    p_one_word = np.array(probs[1:4])
    p_two_words = np.reshape(probs[4:], (3, 3))
    # Appending a given word scales a text's probability by a factor that depends only on the previous word.
    transitions = p_two_words / p_one_word[:, None]
    assert p_empty + (
        p_one_word @ np.linalg.inv(np.eye(3) - transitions)
    ).sum() == pytest.approx(1)
    assert p_two_words[0, 1] > 0.5


def test_handles_empty_training_set_and_empty_input(spark, no_documents):
    config = SamplerConfig(burn_in=1, samples=1)
    scored_df = score_documents(
        create_documents_df(spark, [(1, "a b"), (2, None)]), lit(False), config
    )
    actual = sorted(
        scored_df.select("n_tokens", "n_known", "base_score", "score").collect()
    )
    assert np.array(actual) == pytest.approx(np.array([(1, 0, 0, 0), (3, 0, 0, 0)]))
    assert score_documents(no_documents, lit(True), config).isEmpty()
