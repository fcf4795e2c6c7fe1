"""Expected BG/NBD purchases, conditional on the customer still being active.

The formula uses the Gaussian hypergeometric function, which Spark lacks, so tasks evaluate it with
NumPy. Each result depends only on its own inputs, never on other rows in the batch.
"""

import numpy as np

from patronage.session import ship_to_executors

ship_to_executors(__name__)

_TERMS_PER_CHECK = 8
_MAX_TERMS = 2_000
_MAX_CANCELLATION = 1e5
_INTEGRATION_BATCH_SIZE = 256


def purchases_if_active(parameters, frequency, age, weeks) -> np.ndarray:
    """Return expected purchases with one row per horizon in ``weeks`` and one column per customer."""
    r, alpha, a, b = parameters
    # Deduplicate (frequency, age) pairs. Ages are whole days, so there are few distinct pairs.
    unique_pairs, inverse_indices = np.unique(frequency + 1j * age, return_inverse=True)
    x = np.tile(unique_pairs.real, len(weeks))
    scaled_horizon = np.divide.outer(weeks, alpha + unique_pairs.imag).ravel()
    with np.errstate(over="ignore", invalid="ignore"):
        purchases = _evaluate_series(r, a, b, x, scaled_horizon)
    fallback_rows = np.flatnonzero(~np.isfinite(purchases))
    for offset in range(0, len(fallback_rows), _INTEGRATION_BATCH_SIZE):
        rows = fallback_rows[offset : offset + _INTEGRATION_BATCH_SIZE]
        purchases[rows] = _evaluate_integral(
            r, a, b, x[rows, None], scaled_horizon[rows, None]
        )
    return purchases.reshape(len(weeks), len(unique_pairs))[:, inverse_indices]


def _evaluate_series(r, a, b, x, scaled_horizon) -> np.ndarray:
    """Evaluate the published formula via Euler's transformation, returning NaN where unreliable.

    The transformed series converges faster as ``x`` grows. The factors ``a - 1`` and ``c`` are
    cancelled analytically, which removes the formula's singularities at ``a = 1`` and ``c = 0``.
    """
    c = a + b + (x - 1)
    z = scaled_horizon / (1 + scaled_horizon)
    log_growth = np.log1p(scaled_horizon)
    g = a + b - 1 - r
    sums = np.full_like(z, np.nan)
    max_magnitudes = np.zeros_like(z)

    rows, term = np.arange(len(z)), g * z
    partial_sum = term.copy()
    for start in range(1, _MAX_TERMS, _TERMS_PER_CHECK):
        pending_z = z[rows]
        pending_c = c[rows]
        pending_max = max_magnitudes[rows]
        for j in range(start, start + _TERMS_PER_CHECK):
            np.maximum(pending_max, np.abs(term), out=pending_max)
            term *= pending_z * ((g + j) * (a + j - 1) / (j + 1)) / (pending_c + j)
            partial_sum += term
        unconverged = np.abs(term) > 1e-17 * np.abs(partial_sum)
        max_magnitudes[rows], sums[rows[~unconverged]] = (
            pending_max,
            partial_sum[~unconverged],
        )
        rows = rows[unconverged]
        term = term[unconverged]
        partial_sum = partial_sum[unconverged]
        if not len(rows):
            break

    decay = np.exp((1 - a) * log_growth)
    leading_term = c * (
        log_growth if a == 1 else np.expm1((1 - a) * log_growth) / (1 - a)
    )
    purchases = leading_term - decay * sums
    is_stable = (
        np.abs(leading_term) + decay * max_magnitudes <= _MAX_CANCELLATION * purchases
    )
    return np.where(is_stable, purchases, np.nan)


def _evaluate_integral(r, a, b, x, scaled_horizon) -> np.ndarray:
    """Compute expected purchases by integrating over the Beta(a, b + x) dropout probability.

    This is slower than the series, but sums only positive terms, so it is numerically stable even
    for extreme parameters.
    """
    nodes = np.linspace(-40, 40, 4001)
    posterior_b = b + x
    logit = np.log((a + 1) / (posterior_b + 1)) + np.sqrt(
        1 / (a + 1) + 1 / (posterior_b + 1)
    ) * np.sinh(nodes)
    log_dropout = -np.logaddexp(0, -logit)
    log_retention = -np.logaddexp(0, logit)
    log_density = a * log_dropout + posterior_b * log_retention
    weight = np.exp(log_density - log_density.max(axis=1, keepdims=True)) * np.cosh(
        nodes
    )
    dropout_prob = np.exp(np.maximum(log_dropout, -300))
    purchases = (
        -np.expm1(-(r + x) * np.log1p(dropout_prob * scaled_horizon)) / dropout_prob
    )
    return (weight * purchases).sum(axis=1) / weight.sum(axis=1)
