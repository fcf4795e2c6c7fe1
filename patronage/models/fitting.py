"""Fit the models by full-batch penalised maximum likelihood.

A fit minimises ``-mean(log-likelihood) + penalty * sum(parameters**2)``. For the purchase model,
time is scaled by the maximum customer age, so that the penalty on ``alpha`` doesn't depend on the
time unit; ``alpha`` is still reported in weeks.

Multiple fits share the same passes over the data: both models and all countries, folds or
resamples advance by one Newton step per Spark job.
"""

import logging
import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from patronage.errors import FitError
from patronage.models.newton import NewtonSearch
from patronage.models.parameters import (
    Model,
    Penalties,
    PurchaseModel,
    SpendModel,
    ValueModels,
)
from patronage.models.passes import Sample, Trial, likelihood_sums

BOTH_MODELS = (PurchaseModel, SpendModel)
MAX_PASSES = 100

_FITS_PER_JOB = 512
# Restart points for the purchase model, as (r, a, b). The last one has near-zero dropout.
_RESTARTS = ((8, 0.05, 3), (4, 0.01, 0.5), (1, 0.3, 0.5), (2, 1e-18, 1e-5))

_log = logging.getLogger(__name__)


class FitRequest(NamedTuple):
    """The model type, penalty, customer sample and optional initial parameters for a fit."""

    kind: type[Model]
    penalty: float
    sample: Sample = Sample()
    start: Model | None = None


class Fit(NamedTuple):
    """A fitted model with diagnostics. ``model`` is None if no starting point could be evaluated."""

    model: Model | None
    objective: float
    customers: int
    iterations: int
    converged: bool


class _PopulationStats(NamedTuple):
    """Aggregate statistics for a request's customers, computed before the first pass."""

    customers: int
    purchases: int
    weeks: float
    order_values: float
    oldest: float


def fit_model(
    summary: DataFrame,
    kind: type[Model],
    penalty: float | None = None,
    max_passes: int = MAX_PASSES,
) -> Fit:
    """Fit one model to a materialized lifetime summary, or raise :class:`FitError`."""
    request = FitRequest(kind, kind.default_penalty if penalty is None else penalty)
    return require_converged(fit_all(summary, [request], max_passes))[0]


def fit_value_models(
    summary: DataFrame, penalties: Penalties = Penalties()
) -> ValueModels:
    """Fit the purchase and spend models to a materialized summary, or raise :class:`FitError`."""
    return ValueModels(
        *(fit.model for fit in fit_models(summary, BOTH_MODELS, penalties))
    )


def fit_models(
    summary: DataFrame, kinds: Sequence[type[Model]], penalties: Penalties
) -> Sequence[Fit]:
    """Fit the given models to a materialized summary in shared passes, or raise :class:`FitError`."""
    fits = require_converged(
        fit_all(summary, [FitRequest(kind, penalties.of(kind)) for kind in kinds])
    )
    for fit in fits:
        if isinstance(fit.model, SpendModel) and fit.model.q <= 1:
            _log.warning(
                "The spend model has q = %.3g. With q at or below 1 it predicts more per order than "
                "customers have spent; a smaller spend penalty avoids that.",
                fit.model.q,
            )
    return fits


def require_converged(fits: Sequence[Fit]) -> Sequence[Fit]:
    """Return the fits unchanged, or raise :class:`FitError` if any failed to converge."""
    for fit in fits:
        if not fit.converged:
            raise FitError(
                f"The fit on {fit.customers} customers didn't converge: it stopped at {fit.model} "
                f"after {fit.iterations} passes. More customers or a larger penalty may help."
            )
    return fits


def fit_all(
    summary: DataFrame, requests: Sequence[FitRequest], max_passes: int = MAX_PASSES
) -> list[Fit]:
    """Run multiple fits on a materialized lifetime summary in shared passes.

    If the summary has a ``group`` column, it must contain only the group IDs referenced by the
    requests. The purchase model doesn't require ``monetary``. A request that matches no customers
    raises :class:`FitError`.

    Customers whose purchases all fall on one day make the purchase model's objective unbounded
    below as ``alpha`` tends to 0. A search that diverges this way is not a valid fit. It is retried
    from other starting points, and the converged fit with the lowest objective is used.
    """
    group_stats = _collect_group_stats(summary)
    populations = [_get_population_stats(request, group_stats) for request in requests]
    fits = _fit_once(summary, requests, populations, max_passes)
    retries = [
        (
            index,
            request._replace(
                start=PurchaseModel(r, r * stats.weeks / max(stats.purchases, 1), a, b)
            ),
            stats,
        )
        for index, (request, stats, fit) in enumerate(zip(requests, populations, fits))
        if request.kind is PurchaseModel
        and not request.start
        and _has_diverged(fit, stats)
        for r, a, b in _RESTARTS
    ]
    if retries:
        indices, *retry_args = zip(*retries)
        for index, fit in zip(indices, _fit_once(summary, *retry_args, max_passes)):
            if fit.converged and (
                not fits[index].converged or fit.objective < fits[index].objective
            ):
                fits[index] = fit
    return fits


def _has_diverged(fit: Fit, population: _PopulationStats) -> bool:
    return (
        not fit.converged
        and fit.model is not None
        and fit.model.alpha < 1e-6 * population.oldest
    )


def _fit_once(
    summary: DataFrame,
    requests: Sequence[FitRequest],
    populations: Sequence[_PopulationStats],
    max_passes: int,
) -> list[Fit]:
    searches = [_create_searches(*pair) for pair in zip(requests, populations)]
    pending = [
        (request, search)
        for request, group in zip(requests, searches)
        for search in group
    ]
    for offset in range(0, len(pending), _FITS_PER_JOB):
        _run_batched_searches(
            summary, pending[offset : offset + _FITS_PER_JOB], max_passes
        )
    return [_select_best_fit(*args) for args in zip(requests, populations, searches)]


def _collect_group_stats(summary: DataFrame) -> list[Row]:
    """Collect per-group totals used to choose starting points. Invalid rows raise :class:`FitError`."""
    default_columns = {
        name: F.lit(1) for name in ("group", "monetary") if name not in summary.columns
    }
    validation_rule = "frequency >= 0 AND recency BETWEEN 0 AND t_weeks AND (monetary > 0 OR frequency = 0)"
    group_stats = (
        summary.withColumns(default_columns)
        .groupBy("group", (F.col("frequency") > 0).alias("has_purchases"))
        .agg(
            F.count("*").alias("customers"),
            F.sum("frequency").alias("purchases"),
            F.sum("t_weeks").alias("weeks"),
            F.coalesce(F.sum("monetary"), F.lit(0)).alias("order_values"),
            F.max("t_weeks").alias("oldest"),
            F.count_if(F.expr(validation_rule)).alias("possible"),
        )
        .collect()
    )
    if invalid_count := sum(row.customers - row.possible for row in group_stats):
        raise FitError(
            f"{invalid_count} rows of the lifetime summary break the rule: {validation_rule}."
        )
    return group_stats


def _get_population_stats(
    request: FitRequest, group_stats: list[Row]
) -> _PopulationStats:
    is_purchase_model = request.kind is PurchaseModel
    matching_rows = [
        row
        for row in group_stats
        if request.sample.includes(row.group)
        and (is_purchase_model or row.has_purchases)
    ]
    if not matching_rows:
        raise FitError(
            f"There are no customers to fit the {request.kind.name} model to."
        )
    totals = (
        sum(row[name] for row in matching_rows)
        for name in _PopulationStats._fields[:-1]
    )
    population = _PopulationStats(
        *totals, oldest=max(row.oldest for row in matching_rows)
    )
    if is_purchase_model and population.oldest <= 0:
        raise FitError("The purchase model needs a customer who is at least a day old.")
    return population


def _create_searches(
    request: FitRequest, population: _PopulationStats
) -> list[NewtonSearch]:
    """Create a request's searches: the one over all parameters first, then any special case."""
    penalties = [request.penalty] * len(request.kind.names())
    if request.kind is PurchaseModel:
        penalties[1] /= population.oldest**2
    if request.start:
        return [NewtonSearch(request.start.values(), penalties)]
    if request.kind is PurchaseModel:
        alpha = 2 * population.weeks / max(population.purchases, 1)
        # Zero dropout is a separate local minimum, and on some datasets it is the better one.
        no_dropout_search = NewtonSearch((2, alpha, 1e-18, 1e-5), penalties, free=2)
        return [NewtonSearch((2, alpha, 0.3, 3), penalties), no_dropout_search]
    v = population.order_values / population.customers * 2 / 3
    if request.penalty * v**2 > 1:
        # The penalty keeps v below the scale of the order values, so start with a small q to compensate.
        return [NewtonSearch((3, 0.5, 0.3 / math.sqrt(request.penalty)), penalties)]
    return [NewtonSearch((3, 3, v), penalties)]


def _run_batched_searches(
    summary: DataFrame,
    pending: Sequence[tuple[FitRequest, NewtonSearch]],
    max_passes: int,
) -> None:
    for _ in range(max_passes):
        pending = [(request, search) for request, search in pending if search.proposals]
        if not pending:
            return
        trials = [
            Trial(request.kind.name, request.sample, tuple(proposal.tolist()))
            for request, search in pending
            for proposal in search.proposals
        ]
        sums = (row[1:] for row in sorted(likelihood_sums(summary, trials).collect()))
        for _, search in pending:
            search.advance([next(sums) for _ in search.proposals])


def _select_best_fit(
    request: FitRequest, population: _PopulationStats, searches: list[NewtonSearch]
) -> Fit:
    passes = max(search.passes for search in searches)
    evaluated_searches = [search for search in searches if search.best]
    if not evaluated_searches:
        return Fit(None, math.nan, population.customers, passes, False)
    best_search = min(evaluated_searches, key=lambda search: search.best.objective)
    converged = best_search.converged and searches[0].converged
    objective = float(best_search.best.objective)
    if request.kind is PurchaseModel:
        # The likelihood was evaluated in weeks; rescaling time adds a constant.
        objective -= (
            population.purchases / population.customers * math.log(population.oldest)
        )
    model = request.kind(*best_search.best.parameters.tolist())
    return Fit(model, objective, population.customers, passes, converged)
