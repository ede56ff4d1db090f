"""Sentiment scores and word pair association measures."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    elt,
    get,
    greatest,
    least,
    lit,
    log2,
    rint,
    signum,
    transform,
    try_divide,
    when,
)

NEGATIONS = ("no", "not", "never")
NEGATION_FACTOR = -0.5

# Round reported polarities to mask differences caused by floating-point summation order.
POLARITY_DECIMALS = 9
# Compare scores at this precision so that floating-point error does not break ties.
RANKING_DECIMALS = 6

# Scoring function of (pair count, first word count, second word count, total words), all doubles.
PairScore = Callable[[Column, Column, Column, Column], Column]


def hit_scores(tokens: Column, entry_of: Callable[[Column], Column]) -> Column:
    """Return the score of each sentiment word in ``tokens``.

    ``entry_of`` looks up a token's lexicon entry: a ``polarity`` for sentiment words and an
    ``intensity`` for modifiers. A modifier scales the next word's score, clamped to [-1, 1]. A
    negation immediately before the word or its modifier flips the sign and halves the score.
    """

    def score_token(token: Column, position: Column) -> Column:
        polarity = entry_of(token)["polarity"]
        prev_token = get(tokens, position - 1)
        intensity = entry_of(prev_token)["intensity"]
        scaled = polarity * coalesce(intensity, lit(1.0))
        clamped = greatest(lit(-1.0), least(lit(1.0), scaled))
        is_negated = prev_token.isin(*NEGATIONS) | (
            get(tokens, position - 2).isin(*NEGATIONS) & intensity.isNotNull()
        )
        return when(
            polarity.isNotNull(),
            clamped * when(is_negated, NEGATION_FACTOR).otherwise(1.0),
        )

    return array_compact(transform(tokens, score_token))


def _fast_round(value: Column | str, decimals: int) -> Column:
    """Round without the decimal string conversion of ``round``. Adding zero turns -0.0 into 0.0."""
    value_col = col(value) if isinstance(value, str) else value
    return rint(value_col * 10.0**decimals) / 10.0**decimals + 0.0


def round_polarity(polarity: Column | str) -> Column:
    """Round a polarity or polarity aggregate to the precision used in reports."""
    return _fast_round(polarity, POLARITY_DECIMALS)


def classify_polarity(polarity: Column | str) -> Column:
    """Return ``positive``, ``neutral`` or ``negative`` from the sign of the rounded polarity."""
    sign = signum(round_polarity(polarity)).cast("int")
    return elt(sign + 2, lit("negative"), lit("neutral"), lit("positive"))


def rounded_score_desc(score: Column | str) -> Column:
    """Return a descending sort expression, rounded so that nearly equal scores tie."""
    return _fast_round(score, RANKING_DECIMALS).desc()


def chi_square(pair: Column, first: Column, second: Column, total: Column) -> Column:
    """Compute Pearson's chi-square for the pair's 2 x 2 table; null if a word count is ``total``."""
    determinant = pair * total - first * second
    return try_divide(
        total * determinant * determinant,
        first * second * (total - first) * (total - second),
    )


def pointwise_mutual_information(
    pair: Column, first: Column, second: Column, total: Column
) -> Column:
    """Compute PMI in bits, which favours rare words that only occur together."""
    return log2(pair * total / (first * second))


def local_mutual_information(
    pair: Column, first: Column, second: Column, total: Column
) -> Column:
    """Compute PMI weighted by the pair count, which favours frequent phrases."""
    return pair * pointwise_mutual_information(pair, first, second, total)
