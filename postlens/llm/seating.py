"""Gibbs sampling of table counts in the Pitman-Yor Chinese restaurant process.

Predictions need only the number of tables ``t`` occupied by a dish's ``c`` customers. Given the
rest of the model, its probability is proportional to ``S(c, t) * rate ** t``, where ``S`` is the
generalised Stirling number that sums over all such seatings (Teh, "A Bayesian Interpretation of
Interpolated Kneser-Ney", 2006). The rate is the dish's probability in the parent restaurant times
``discount * Gamma(strength / discount + tables in the restaurant)``. Given this one auxiliary
variable per restaurant, dishes are conditionally independent and can be resampled in parallel.
"""

from __future__ import annotations

import functools
import math

import numpy as np

from postlens.llm.ragged import lengths_to_offsets, concat_ranges

STRENGTH_GRID = np.geomspace(0.1, 10_000, 31)

_MAX_EXACT_CUSTOMERS = 1024
_BISECTION_STEPS = 60


@functools.lru_cache(maxsize=2)
def log_stirling(discount: float) -> np.ndarray:
    """Tabulate ``log S(c, t)`` by recurrence: each customer joins a new or an existing table."""
    log_s = np.full((_MAX_EXACT_CUSTOMERS + 1,) * 2, -np.inf)
    log_s[1, 1] = 0
    for c in range(1, _MAX_EXACT_CUSTOMERS):
        t = np.arange(1, c + 1)
        log_s[c + 1, t] = log_s[c, t] + np.log(c - discount * t)
        log_s[c + 1, t + 1] = np.logaddexp(log_s[c + 1, t + 1], log_s[c, t])
    return log_s


def sample_new_table_rates(
    table_counts: np.ndarray | int,
    discount: float,
    strength: float,
    random: np.random.Generator,
) -> np.ndarray:
    """Sample each restaurant's new-table rate given its current table count."""
    return discount * random.gamma(strength / discount + table_counts)


def resample_table_counts(
    customers: np.ndarray,
    rates: np.ndarray,
    discount: float,
    random: np.random.Generator,
) -> np.ndarray:
    """Resample the table count of each dish.

    Sampling is exact for up to 1,024 customers. Beyond that, a single table has little effect on
    predictions, so samples match the mean and variance of the saddle-point approximation.
    """
    table_counts = np.minimum(customers, 1)
    is_large = customers > _MAX_EXACT_CUSTOMERS
    for sampler, mask in (
        (_sample_exact_table_counts, (customers > 1) & ~is_large),
        (saddle_point_draw, is_large),
    ):
        if mask.any():
            table_counts[mask] = sampler(
                customers[mask], rates[mask].clip(1e-200), discount, random
            )
    return table_counts


def _sample_exact_table_counts(
    customers: np.ndarray,
    rates: np.ndarray,
    discount: float,
    random: np.random.Generator,
) -> np.ndarray:
    dish_ids = np.repeat(np.arange(len(customers)), customers)
    candidates = concat_ranges(np.ones_like(customers), customers)
    scores = (
        log_stirling(discount)[customers[dish_ids], candidates]
        + candidates * np.log(rates)[dish_ids]
    )
    scores += random.gumbel(size=len(scores))
    starts = lengths_to_offsets(customers)[:-1]
    is_best = scores == np.maximum.reduceat(scores, starts)[dish_ids]
    return np.maximum.reduceat(candidates * is_best, starts)


def saddle_point_draw(
    customers: np.ndarray,
    rates: np.ndarray,
    discount: float,
    random: np.random.Generator,
) -> np.ndarray:
    """Sample approximate table counts as one plus a binomial draw for the remaining customers."""
    n_remaining = customers - 1
    low = np.full(len(n_remaining), -600.0)
    high = np.zeros(len(n_remaining))
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2
        below_root = (
            np.log(-rates * np.expm1(middle) / n_remaining) + (discount - 1) * middle
            > 0
        )
        low = np.where(below_root, middle, low)
        high = np.where(below_root, high, middle)
    mean = np.minimum(-rates * np.expm1(discount * low) / discount, n_remaining)
    trials = mean**2 / n_remaining * (1 + (1 - discount) * np.expm1(-low))
    trials = np.clip(np.round(trials), np.ceil(mean), 2.0**53).astype(np.int64)
    return 1 + np.minimum(random.binomial(trials, mean / trials), n_remaining)


def compute_strength_log_likelihood(
    customers: np.ndarray, table_counts: np.ndarray, discount: float
) -> np.ndarray:
    """Return the seating log-likelihood for each value in ``STRENGTH_GRID``, up to a constant."""

    def sum_log_rising_factorials(bases: np.ndarray, counts: np.ndarray) -> np.ndarray:
        lengths, frequencies = np.unique(counts[counts > 1], return_counts=True)
        log_gamma = np.vectorize(math.lgamma, otypes=[float])
        return (
            log_gamma(bases[:, None] + lengths) - log_gamma(bases[:, None] + 1)
        ) @ frequencies

    return sum_log_rising_factorials(
        STRENGTH_GRID / discount, table_counts
    ) - sum_log_rising_factorials(STRENGTH_GRID, customers)
