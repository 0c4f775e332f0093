"""Sampling of per-dish table counts in a Pitman-Yor Chinese restaurant process.

Predictions depend on the seating arrangement only through these counts. Given the rest of the franchise, the
probability of t tables for c customers is proportional to S(c, t) * weight ** t, where S sums over arrangements with t
tables (a generalised Stirling number) and weight is the weight of opening a new table for the dish. A single sample
therefore reseats all of a dish's customers at once.
"""

from __future__ import annotations

import numpy as np

from riskweave.llm.arrays import mix64, uniform

# Sample from tabulated Stirling numbers up to this customer count, and use a saddle-point approximation above it.
MAX_TABULATED_CUSTOMERS = 64
_CELLS_PER_BATCH = 1 << 16


def log_stirling(
    discount: float, max_customers: int = MAX_TABULATED_CUSTOMERS
) -> np.ndarray:
    """Return a lookup table with log S(c, t) at index ``[c, t]``."""
    log_s = np.full((max_customers + 1, max_customers + 1), -np.inf)
    log_s[0, 0] = log_s[1, 1] = 0
    for customers in range(1, max_customers):
        tables = np.arange(1, customers + 1)
        log_s[customers + 1, tables] = log_s[customers, tables] + np.log(
            customers - discount * tables
        )
        log_s[customers + 1, tables + 1] = np.logaddexp(
            log_s[customers + 1, tables + 1], log_s[customers, tables]
        )
    return log_s


def sample_table_counts(
    customers: np.ndarray, weights: np.ndarray, discount: float, seeds: np.ndarray
) -> np.ndarray:
    """Sample a table count for each dish. Each sample depends only on that dish's inputs, so it is reproducible."""
    tables = np.minimum(customers, 1)
    uniform_samples = uniform(mix64(seeds))
    log_s = log_stirling(discount)
    for width in (
        1 << power for power in range(1, MAX_TABULATED_CUSTOMERS.bit_length())
    ):
        dishes = np.flatnonzero((customers > width // 2) & (customers <= width))
        counts = np.arange(1, width + 1)[:, None]
        for batch in np.array_split(
            dishes, len(dishes) * width // _CELLS_PER_BATCH + 1
        ):
            logits = log_s.T[1 : width + 1].take(
                customers[batch], axis=1
            ) + counts * np.log(weights[batch])
            # Clamp tiny probabilities to a negligible floor because exp is slow on underflow.
            cumulative = np.exp(np.maximum(logits - logits.max(axis=0), -100))
            for row in range(1, width):
                cumulative[row] += cumulative[row - 1]
            tables[batch] += (cumulative < uniform_samples[batch] * cumulative[-1]).sum(
                axis=0
            )
    large = np.flatnonzero(customers > MAX_TABULATED_CUSTOMERS)
    mean, variance = _moments(customers[large], weights[large], discount)
    normal_samples = np.sqrt(-2 * np.log(uniform_samples[large])) * np.cos(
        2 * np.pi * uniform(mix64(~seeds[large]))
    )
    tables[large] = np.clip(
        np.rint(mean + normal_samples * np.sqrt(variance)), 1, customers[large]
    )
    return tables


def _moments(
    customers: np.ndarray, weights: np.ndarray, discount: float
) -> tuple[np.ndarray, np.ndarray]:
    """Approximate the mean and variance of the table count.

    Excluding the first customer's table, the count is Poisson with independent table sizes, conditioned on their total.
    Newton's method solves for the odds at which the expected total matches the observed one. The function is concave,
    so the iteration cannot overshoot.
    """
    odds = np.zeros(len(customers))
    complement = 1 - discount
    for _ in range(10):
        damped = weights * (1 + odds) ** -discount
        odds += (customers - 1 - (damped + complement) * odds) / (
            damped * (1 + complement * odds) / (1 + odds) + complement
        )
    expected_tables = -weights * np.expm1(-discount * np.log1p(odds)) / discount
    expected_customers = weights * odds * (1 + odds) ** -discount
    customer_variance = expected_customers * (
        1 + complement * odds
    ) + complement * odds * (1 + odds)
    return 1 + expected_tables, np.maximum(
        expected_tables - expected_customers**2 / customer_variance, 0
    )
