"""Log-likelihoods of the two customer models, summed over one block of customers.

Spark has no log-gamma function, so each task evaluates its partition with NumPy and returns a few
partial sums. The formulas follow Fader, Hardie and Lee (2005), "Counting Your Customers
the Easy Way", and Fader and Hardie (2013), "The Gamma-Gamma Model of Monetary Value".
"""

import math

import numpy as np

from patronage.session import ship_to_executors

ship_to_executors(__name__)

# The even Bernoulli numbers B2..B10 and their orders, for Stirling's series. The series reaches
# double precision once _SHIFT has been added to its argument.
_BERNOULLI = np.array([1 / 6, -1 / 30, 1 / 42, -1 / 30, 5 / 66])[:, None]
_ORDERS = np.array([2, 4, 6, 8, 10])[:, None]
_SHIFT = 12
_STEPS = np.arange(_SHIFT)[:, None]

# (value, gradient, Hessian). The gradient and Hessian are empty if derivatives weren't requested.
Likelihood = tuple[float, np.ndarray, np.ndarray]


class CustomerBlock:
    """Model inputs and sample weights for a block of customers."""

    def __init__(self, columns: dict[str, np.ndarray], weight: np.ndarray):
        rows = np.flatnonzero(weight)
        self.weight = weight[rows].astype(float)
        self.frequency = columns["frequency"][rows].astype(float)
        self.recency = columns["recency"][rows]
        self.age = columns["t_weeks"][rows]
        self.monetary = columns["monetary"][rows] if "monetary" in columns else None
        # The gamma terms depend only on the purchase count, so evaluate them once per distinct count.
        self.counts, inverse_indices = np.unique(self.frequency, return_inverse=True)
        self.count_weight = np.bincount(inverse_indices, self.weight)


def log_gamma_difference(base, delta) -> np.ndarray:
    """Return ``lgamma(base + delta) - lgamma(base)`` and its first two derivatives in ``base``.

    The result has three rows, in that order. The difference is computed term by term, so it stays
    accurate when ``base`` is much larger than ``delta``.
    """
    base, delta = np.broadcast_arrays(np.atleast_1d(base), delta)
    shifted = base + _SHIFT
    log_ratio = np.log1p(delta / shifted)
    factors = base + _STEPS
    inverse_diff = delta / (factors * (factors + delta))

    def power_diff(order):
        return shifted**-order * np.expm1(-order * log_ratio)

    value = (
        (shifted - 0.5) * log_ratio
        + delta * (np.log(shifted + delta) - 1)
        - _log1p_ratio(delta, factors).sum(0)
    )
    value += (_BERNOULLI / (_ORDERS * (_ORDERS - 1)) * power_diff(_ORDERS - 1.0)).sum(0)
    first_deriv = log_ratio - power_diff(1.0) / 2 + inverse_diff.sum(0)
    first_deriv -= (_BERNOULLI / _ORDERS * power_diff(_ORDERS + 0.0)).sum(0)
    second_deriv = (
        power_diff(1.0)
        + power_diff(2.0) / 2
        - (inverse_diff * (2 / factors - inverse_diff)).sum(0)
    )
    second_deriv += (_BERNOULLI * power_diff(_ORDERS + 1.0)).sum(0)
    return np.array([value, first_deriv, second_deriv])


def trigamma(value: np.ndarray) -> np.ndarray:
    """Return the second derivative of the log-gamma function."""
    shifted = value + _SHIFT
    series = (_BERNOULLI * shifted ** -(_ORDERS + 1.0)).sum(0)
    return ((value + _STEPS) ** -2.0).sum(0) + 1 / shifted + 0.5 / shifted**2 + series


def purchase_likelihood(
    parameters, block: CustomerBlock, derivatives: bool = True
) -> Likelihood:
    """Return a block's BG/NBD log-likelihood, with its gradient and Hessian in (r, alpha, a, b)."""
    r, alpha, a, b = parameters
    weight, x = block.weight, block.frequency
    lgamma_r, lgamma_b, lgamma_ab = (
        log_gamma_difference(z, block.counts) @ block.count_weight
        for z in (r, b, a + b)
    )

    shape = r + x
    log_exposure = _log1p_ratio(block.age, alpha)
    log_inactivity = _log1p_ratio(block.age - block.recency, alpha + block.recency)
    shifted_b = b + np.maximum(x - 1, 0)
    log_odds = np.where(
        x > 0, math.log(a) - np.log(shifted_b) + shape * log_inactivity, -np.inf
    )
    log_mixture = np.maximum(log_odds, 0) + np.log1p(np.exp(-np.abs(log_odds)))
    loglik = lgamma_r[0] + lgamma_b[0] - lgamma_ab[0]
    loglik += weight @ (log_mixture - shape * log_exposure - x * math.log(alpha))
    if not derivatives:
        return loglik, np.empty(0), np.empty(0)

    inv_age = 1 / (alpha + block.age)
    inv_recency = 1 / (alpha + block.recency)
    churn_prob = np.exp(log_odds - log_mixture)
    churn_weight = weight * churn_prob
    log_odds_grad = np.array(
        [
            log_inactivity,
            shape * (inv_age - inv_recency),
            np.full_like(x, 1 / a),
            -1 / shifted_b,
        ]
    )
    gradient = log_odds_grad @ churn_weight + [
        lgamma_r[1] - weight @ log_exposure,
        weight @ (r / alpha - shape * inv_age),
        -lgamma_ab[1],
        lgamma_b[1] - lgamma_ab[1],
    ]
    hess_r_alpha = weight @ (1 / alpha - inv_age) + churn_weight @ (
        inv_age - inv_recency
    )
    hess_alpha_alpha = weight @ (
        shape * (inv_age**2 + churn_prob * (inv_recency**2 - inv_age**2)) - r / alpha**2
    )
    hessian = (log_odds_grad * (churn_weight * (1 - churn_prob))) @ log_odds_grad.T + [
        [lgamma_r[2], hess_r_alpha, 0, 0],
        [hess_r_alpha, hess_alpha_alpha, 0, 0],
        [0, 0, -lgamma_ab[2] - churn_weight.sum() / a**2, -lgamma_ab[2]],
        [
            0,
            0,
            -lgamma_ab[2],
            lgamma_b[2] - lgamma_ab[2] + churn_weight @ shifted_b**-2,
        ],
    ]
    return loglik, gradient, hessian


def spend_likelihood(
    parameters, block: CustomerBlock, derivatives: bool = True
) -> Likelihood:
    """Return a block's Gamma-Gamma log-likelihood, with its gradient and Hessian in (p, q, v)."""
    p, q, v = parameters
    weight, x = block.weight, block.frequency
    counts = block.counts
    count_weight = block.count_weight
    lgamma_p = log_gamma_difference(p * counts, q)
    lgamma_q = log_gamma_difference(q, p * counts)

    spend = x * block.monetary
    p_term = weight @ (x * _log1p_ratio(v, spend))
    q_term = weight @ _log1p_ratio(spend, v)

    # Compute ln B(px, q) from the difference based on the larger argument to avoid cancellation.
    lgamma_min = np.fromiter(map(math.lgamma, np.minimum(p * counts, q)), float)
    log_beta = lgamma_min - np.where(p * counts > q, lgamma_p[0], lgamma_q[0])
    loglik = -(
        count_weight @ log_beta
        + weight @ np.log(block.monetary)
        + p * p_term
        + q * q_term
    )
    if not derivatives:
        return loglik, np.empty(0), np.empty(0)

    inv_spend = 1 / (v + spend)
    hess_p_q = count_weight @ (counts * trigamma(p * counts + q))
    hess_p_v = -weight @ (x * inv_spend)
    hess_q_v = weight @ (spend * inv_spend) / v
    gradient = [
        count_weight @ (counts * lgamma_p[1]) - p_term,
        count_weight @ lgamma_q[1] - q_term,
        p * hess_p_v + q * hess_q_v,
    ]
    hessian = [
        [count_weight @ (counts**2 * lgamma_p[2]), hess_p_q, hess_p_v],
        [hess_p_q, count_weight @ lgamma_q[2], hess_q_v],
        [
            hess_p_v,
            hess_q_v,
            weight @ ((p * x - q * spend * (2 * v + spend) / v**2) * inv_spend**2),
        ],
    ]
    return loglik, np.array(gradient), np.array(hessian)


def _log1p_ratio(numer, denom) -> np.ndarray:
    """Return ``ln(1 + numer / denom)``, even where the ratio itself overflows a double."""
    with np.errstate(over="ignore", divide="ignore"):
        value = np.log1p(numer / denom)
        return (
            value
            if np.isfinite(value).all()
            else np.where(np.isinf(value), np.log(numer) - np.log(denom), value)
        )
