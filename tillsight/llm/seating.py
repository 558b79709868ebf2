"""Gibbs sampling steps for the seating arrangement of a Pitman-Yor Chinese restaurant process.

Predictions depend on the seating only through the table count of each dish. All customers of a
dish are therefore resampled in one step, by drawing that count with their arrangements
marginalised out using generalised Stirling numbers (Teh 2006; Buntine and Hutter 2010).
"""

from math import lgamma

import numpy as np

# Dishes with up to this many customers are sampled from the exact conditional distribution.
MAX_EXACT_CUSTOMERS = 256

# Candidate values of the strength parameter for a Gibbs step, under a uniform prior.
STRENGTH_GRID = 2.0 ** np.arange(-2, 24, 0.5)

_WEIGHT_BATCH_SIZE = 1 << 20


def estimate_discount(seen_once: int, seen_twice: int) -> float:
    """Return the leave-one-out discount estimate, given how many dishes were seen once and twice."""
    return min(0.95, max(0.05, (seen_once + 1) / (seen_once + 2 * seen_twice + 2)))


def draw_tables(
    customers: np.ndarray,
    other_tables: np.ndarray,
    parent_probs: np.ndarray,
    discount: float,
    strength: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample a new table count for each dish.

    ``other_tables`` counts the tables serving other dishes in the same restaurant, and
    ``parent_probs`` holds each dish's probability in the parent restaurant. The weight of t tables
    for c customers is
    S(c, t) * product over i < t of (strength + discount * (other_tables + i)) * parent_probs.
    """
    tables = np.minimum(customers, 1)
    base_weights = strength + discount * other_tables
    repeated_dishes = np.flatnonzero(customers > 1)
    repeated_dishes = repeated_dishes[
        np.argsort(customers[repeated_dishes], kind="stable")
    ]
    sizes = np.arange(2, MAX_EXACT_CUSTOMERS + 1)
    *dishes_by_size, frequent_dishes = np.split(
        repeated_dishes, np.searchsorted(customers[repeated_dishes], sizes, "right")
    )

    log_stirling = np.zeros(1)
    for size, dishes in zip(sizes, dishes_by_size):
        existing_table_terms = log_stirling + np.log(
            size - 1 - discount * np.arange(1, size)
        )
        log_stirling = np.logaddexp(
            np.append(existing_table_terms, -np.inf), np.append(-np.inf, log_stirling)
        )
        for start in range(0, len(dishes), _WEIGHT_BATCH_SIZE // size):
            batch = dishes[start : start + _WEIGHT_BATCH_SIZE // size]
            new_table_weights = (
                base_weights[batch] + discount * np.arange(size)[:, None]
            ) * parent_probs[batch]
            log_weights = (
                np.log(new_table_weights).cumsum(axis=0) + log_stirling[:, None]
            )
            tables[batch] = 1 + draw_from_log_weights(log_weights, rng)

    base_rates = (base_weights[frequent_dishes] + discount) * parent_probs[
        frequent_dishes
    ]
    tables[frequent_dishes] = _draw_tables_saddle_point(
        customers[frequent_dishes],
        base_rates,
        parent_probs[frequent_dishes],
        discount,
        rng,
    )
    return tables


def draw_from_log_weights(
    log_weights: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Sample one row index per column, with probability proportional to ``exp(log_weights)``."""
    cumulative_weights = np.exp(log_weights - log_weights.max(axis=0)).cumsum(axis=0)
    return (
        cumulative_weights
        < rng.random(cumulative_weights.shape[1:]) * cumulative_weights[-1]
    ).sum(axis=0)


def compute_strength_log_likelihoods(
    customers: np.ndarray, tables: np.ndarray, discount: float
) -> list[float]:
    """Return the log likelihood of each value in ``STRENGTH_GRID``, given per-restaurant totals."""

    def sum_log_rising_factorials(
        starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        values, counts = np.unique(lengths[customers > 0], return_counts=True)
        log_gamma = np.vectorize(lgamma, otypes=[float])
        return (
            log_gamma(starts[:, None] + values) - log_gamma(starts[:, None] + 1)
        ) @ counts

    return (
        sum_log_rising_factorials(STRENGTH_GRID / discount, tables)
        - sum_log_rising_factorials(STRENGTH_GRID, customers)
    ).tolist()


def _draw_tables_saddle_point(
    customers: np.ndarray,
    base_rates: np.ndarray,
    parent_probs: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample table counts by saddle-point approximation when Stirling numbers are too expensive.

    Table sizes are exponentially tilted by ``1 - gap`` per customer. The gap is found by bisection,
    so that the tables beyond the first are expected to seat exactly ``customers - 1`` customers.
    """
    low = np.full(len(customers), -700.0)
    high = np.zeros(len(customers))
    for _ in range(48):
        mid = (low + high) / 2
        gap = np.exp(mid)
        tilted_mass = 1 - gap**discount
        rate = base_rates / np.maximum(1 - parent_probs * tilted_mass, 1e-12)
        exceeds_target = (
            np.log(rate * (1 - gap) / (customers - 1)) > (1 - discount) * mid
        )
        low = np.where(exceeds_target, mid, low)
        high = np.where(exceeds_target, high, mid)
    new_table_prob = np.clip(rate * tilted_mass / discount / (customers - 1), 0, 1)
    return 1 + rng.binomial(customers - 1, new_table_prob)
