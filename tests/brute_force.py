"""Reference implementations of the published model formulas, per customer and derivative-free."""

import math
from decimal import Decimal, localcontext

import numpy as np


def log_beta(a, b):
    return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)


def purchase_loglik(parameters, x, recency, age):
    r, alpha, a, b = parameters
    alive_term = -(r + x) * math.log(alpha + age)
    dropout_term = (
        math.log(a / (b + x - 1)) - (r + x) * math.log(alpha + recency)
        if x
        else -math.inf
    )
    common_term = math.lgamma(r + x) - math.lgamma(r) + r * math.log(alpha)
    return (
        common_term
        + log_beta(a, b + x)
        - log_beta(a, b)
        + float(np.logaddexp(alive_term, dropout_term))
    )


def spend_loglik(parameters, x, mean_spend):
    p, q, v = parameters
    power_terms = (
        q * math.log(v) + (p * x - 1) * math.log(mean_spend) + p * x * math.log(x)
    )
    return power_terms - log_beta(p * x, q) - (p * x + q) * math.log(v + x * mean_spend)


def purchase_objective(customers, penalty):
    """Build the objective over (r, alpha in weeks, a, b). ``customers`` are lifetime summary rows."""
    max_age = max(row[2] for row in customers)

    def objective(parameters):
        scaled = np.array(parameters) / [1, max_age, 1, 1]
        values = scaled.tolist()
        loglik = sum(
            purchase_loglik(values, x, t_x / max_age, t / max_age)
            for _, t_x, t, x, _ in customers
        )
        return penalty * scaled @ scaled - loglik / len(customers)

    return objective


def spend_objective(customers, penalty):
    def objective(parameters):
        loglik = sum(
            spend_loglik(parameters, x, mean_spend) for *_, x, mean_spend in customers
        )
        return penalty * sum(value**2 for value in parameters) - loglik / len(customers)

    return objective


def minimise(objective, num_params):
    """Minimise ``objective`` with Nelder-Mead in log space, starting with all parameters at 1."""

    def evaluate(point):
        return objective(np.exp(point).tolist()), point

    simplex = [
        evaluate(point)
        for point in np.vstack([np.zeros(num_params), np.eye(num_params)])
    ]
    for _ in range(3000):
        simplex.sort(key=lambda vertex: vertex[0])
        (best_loss, best_point), (worst_loss, worst_point) = simplex[0], simplex[-1]
        if (
            worst_loss - best_loss < 1e-12
            or np.abs(worst_point - best_point).max() < 1e-12
        ):
            break
        centroid = np.mean([point for _, point in simplex[:-1]], axis=0)
        candidates = [
            evaluate(centroid + (centroid - worst_point) * step)
            for step in (1, 2, -0.5)
        ]
        simplex[-1] = min(candidates, key=lambda vertex: vertex[0])
        if simplex[-1][0] >= worst_loss:
            simplex = [evaluate((point + best_point) / 2) for _, point in simplex]
    return np.exp(simplex[0][1]).tolist()


def fit_purchases(customers, penalty=0.001):
    return minimise(purchase_objective(customers, penalty), 4)


def fit_spend(customers, penalty=0.01):
    return minimise(spend_objective(customers, penalty), 3)


def expected_purchases_if_alive(parameters, x, age, weeks):
    """Evaluate the untransformed hypergeometric formula with 60-digit precision."""
    with localcontext(prec=60, Emax=10**9, Emin=-(10**9)):
        r, alpha, a, b, x, age, weeks = map(Decimal, (*parameters, x, age, weeks))
        # Perturb a to avoid the removable singularities at a = 1 and a + b + x = 1.
        a += Decimal("1e-25")
        c = a + b + x - 1
        z = weeks / (alpha + age + weeks)
        series, term, j = Decimal(1), Decimal(1), 0
        while abs(term) > abs(series) * Decimal("1e-45"):
            term *= (r + x + j) * (b + x + j) * z / ((c + j) * (j + 1))
            series, j = series + term, j + 1
        return float(c / (a - 1) * (1 - (1 - z) ** (r + x) * series))


def probability_alive(parameters, x, recency, age):
    r, alpha, a, b = parameters
    return (
        1 / (1 + a / (b + x - 1) * ((alpha + age) / (alpha + recency)) ** (r + x))
        if x
        else 1.0
    )


def expected_purchases(parameters, x, recency, age, weeks):
    return expected_purchases_if_alive(parameters, x, age, weeks) * probability_alive(
        parameters, x, recency, age
    )


def expected_order_value(parameters, x, mean_spend):
    p, q, v = parameters
    return p * (v + x * mean_spend) / (p * x + q - 1)


def lifetime_value(
    purchase_params, spend_params, customer, months=3, discount_rate=0.01
):
    _, recency, age, x, mean_spend = customer
    cumulative = [
        expected_purchases(purchase_params, x, recency, age, 4.345 * m)
        for m in range(months + 1)
    ]
    discounted_orders = sum(
        (cumulative[m] - cumulative[m - 1]) / (1 + discount_rate) ** m
        for m in range(1, months + 1)
    )
    return expected_order_value(spend_params, x, mean_spend) * discounted_orders


def purchase_count_probability(parameters, x, age):
    r, alpha, a, b = parameters

    def nbd_pmf(j):
        coefficient = math.gamma(r + j) / (math.gamma(r) * math.factorial(j))
        return coefficient * (alpha / (alpha + age)) ** r * (age / (alpha + age)) ** j

    probability = math.exp(log_beta(a, b + x) - log_beta(a, b)) * nbd_pmf(x)
    if x:
        dropout_probability = math.exp(log_beta(a + 1, b + x - 1) - log_beta(a, b))
        probability += dropout_probability * (1 - sum(nbd_pmf(j) for j in range(x)))
    return probability
