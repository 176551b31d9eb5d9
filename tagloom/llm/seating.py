"""Vectorized sampling of table counts for Pitman-Yor Chinese restaurant processes.

Predictions depend on the seating arrangement only through the number of tables serving each dish. In a restaurant
with strength ``s``, discount ``d`` and ``T`` tables, the dishes are coupled by the factor ``Gamma(s / d + T)``.
Conditioned on an auxiliary variable ``x`` drawn from the gamma distribution with that shape, the term factorizes and
the dishes are independent: ``c`` customers occupy ``t`` tables with probability proportional to
``S(c, t) * (d * x * parent_probability) ** t``, where ``S`` denotes the generalized Stirling numbers. Alternately
sampling auxiliary variables and table counts is therefore a Gibbs sampler in which no task needs a whole restaurant.
"""

import numpy as np

from tagloom.llm.dice import KeyedRandom


def sample_rates(
    table_counts: np.ndarray | int, strength: float, discount: float, rng: KeyedRandom
) -> np.ndarray:
    """Sample each restaurant's auxiliary gamma variable given its table count, and scale it by ``discount``."""
    return discount * rng.gamma(strength / discount + table_counts)


def sample_table_counts(
    customers: np.ndarray,
    rates: np.ndarray,
    discount: float,
    rng: KeyedRandom,
    exact_customers: int | None = None,
) -> np.ndarray:
    """Sample a table count ``t`` for each dish with probability proportional to ``S(customers, t) * rate ** t``.

    Exact sampling takes time quadratic in the maximum customer count. If ``exact_customers`` is set, dishes with
    more customers than that use a normal approximation with the same mean and variance.
    """
    table_counts = np.minimum(customers, 1)
    rates = np.maximum(rates, np.finfo(float).tiny)
    max_customers = customers.max(initial=1)
    exact_limit = int(
        max_customers
        if exact_customers is None
        else np.clip(exact_customers, 1, max_customers)
    )
    order = np.argsort(
        np.minimum(customers, exact_limit + 1).astype(
            np.min_scalar_type(exact_limit + 1)
        ),
        kind="stable",
    )
    bounds = np.searchsorted(customers[order], np.arange(exact_limit + 2))

    log_stirling = np.zeros(1)
    for count in range(2, exact_limit + 1):
        log_existing_table = log_stirling + np.log(
            count - 1 - discount * np.arange(1, count)
        )
        log_stirling = np.logaddexp(
            np.append(-np.inf, log_stirling), np.append(log_existing_table, -np.inf)
        )
        if len(dishes := order[bounds[count] : bounds[count + 1]]):
            log_weights = log_stirling[:, None] + np.outer(
                np.arange(count), np.log(rates[dishes])
            )
            cum_weights = np.exp(log_weights - log_weights.max(axis=0)).cumsum(axis=0)
            table_counts[dishes] = 1 + (
                cum_weights < rng.take(dishes).uniform() * cum_weights[-1]
            ).sum(axis=0)

    approx_dishes = order[bounds[-1] :]
    mean, variance = _table_count_moments(
        customers[approx_dishes], rates[approx_dishes], discount
    )
    table_counts[approx_dishes] = np.clip(
        np.rint(mean + np.sqrt(variance) * rng.take(approx_dishes).normal()),
        1,
        customers[approx_dishes],
    )
    return table_counts


def _table_count_moments(
    customers: np.ndarray, rates: np.ndarray, discount: float
) -> tuple[np.ndarray, np.ndarray]:
    """Approximate the mean and variance of the table count using the saddle point of its generating function.

    All tables except the first customer's form a Poisson process. Table sizes are exponentially tilted by
    ``tilt ** size``, with ``tilt`` found by bisection so that the expected customer count matches the observed one.
    """
    low = np.full(len(rates), -60.0)
    high = np.full(len(rates), 60.0)
    for _ in range(50):
        odds = np.exp((low + high) / 2)
        tilt = odds / (1 + odds)
        one_minus_tilt = 1 / (1 + odds)
        first_table_size = 1 + (1 - discount) * odds
        other_customers = rates * tilt * one_minus_tilt ** (discount - 1)
        is_below_target = first_table_size + other_customers < customers
        low = np.where(is_below_target, np.log(odds), low)
        high = np.where(is_below_target, high, np.log(odds))
    extra_tables = -rates / discount * np.expm1(-discount * np.log1p(odds))
    customer_variance = (
        1 - discount
    ) * odds / one_minus_tilt + other_customers * first_table_size
    return 1 + extra_tables, np.maximum(
        extra_tables - other_customers**2 / customer_variance, 0
    )
