"""Gibbs sampling of table counts in a Pitman-Yor Chinese restaurant process.

Predictions depend on a seating arrangement only through the number of tables per dish. The arrangements of a dish's
``c`` customers at ``t`` tables have total weight ``S(c, t)``, a generalized Stirling number (Teh, 2006). The full
conditional ``P(t)`` is therefore proportional to ``S(c, t) * weight ** t``, and one draw resamples the whole dish.
"""

import numpy as np

# Above this customer count, sample from an asymptotic approximation instead of the Stirling number lookup table.
MAX_TABULATED_CUSTOMERS = 256


def log_stirling_numbers(max_customers: int, discount: float) -> np.ndarray:
    """Compute ``log S(c, t)`` for all ``c`` and ``t`` up to ``max_customers``."""
    log_stirling = np.full((max_customers + 1, max_customers + 1), -np.inf)
    log_stirling[0, 0] = 0
    for customers in range(max_customers):
        log_stirling[customers + 1, 1:] = log_stirling[customers, :-1]
        tables = slice(1, customers + 1)
        existing_table_term = log_stirling[customers, tables] + np.log(
            customers - discount * np.arange(1, customers + 1)
        )
        log_stirling[customers + 1, tables] = np.logaddexp(
            log_stirling[customers + 1, tables], existing_table_term
        )
    return log_stirling


def _new_table_rate(
    remaining_customers: np.ndarray, weights: np.ndarray, discount: float
) -> np.ndarray:
    """Estimate the expected fraction of customers after the first who open a new table.

    The rate is evaluated at the saddle point ``z = 1 / (1 + exp(-x))`` of the Stirling numbers' generating function,
    found by solving ``remaining_customers = weight * z * (1 - z) ** (discount - 1)`` with Newton's method.
    """
    target = np.log(remaining_customers / weights)
    x = target.copy()
    for _ in range(20):
        log_one_minus_z = -np.logaddexp(0, x)
        x -= (x + discount * log_one_minus_z - target) / (
            1 + discount * np.expm1(log_one_minus_z)
        )
    return np.clip(
        -np.expm1(-discount * np.logaddexp(0, x))
        * weights
        / discount
        / remaining_customers,
        0,
        1,
    )


def sample_tables(
    customers: np.ndarray,
    weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample the table count of each dish. ``weights`` holds each dish's weight per additional table."""
    tables = np.minimum(customers, 1)
    weights = np.maximum(weights, 1e-300, dtype=np.float64)
    log_stirling = log_stirling_numbers(MAX_TABULATED_CUSTOMERS, discount)
    for exponent in range(1, MAX_TABULATED_CUSTOMERS.bit_length()):
        bucket_max = 2**exponent
        indexes = np.flatnonzero(
            (customers > bucket_max // 2) & (customers <= bucket_max)
        )
        logits = log_stirling[customers[indexes], 1 : bucket_max + 1] + np.log(
            weights[indexes]
        )[:, None] * np.arange(bucket_max)
        cumulative = np.exp(logits - logits.max(axis=1, keepdims=True)).cumsum(axis=1)
        tables[indexes] += (
            cumulative < rng.random((len(indexes), 1)) * cumulative[:, -1:]
        ).sum(axis=1)
    indexes = np.flatnonzero(customers > MAX_TABULATED_CUSTOMERS)
    tables[indexes] += rng.binomial(
        customers[indexes] - 1,
        _new_table_rate(customers[indexes] - 1, weights[indexes], discount),
    )
    return tables
