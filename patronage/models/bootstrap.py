"""Bootstrap confidence intervals for the fitted parameters and the company-level forecast."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.errors import FitError
from patronage.frames import create_small_dataframe
from patronage.models.fitting import FitRequest, fit_all, fit_value_models
from patronage.models.parameters import Horizon, Penalties, PurchaseModel, SpendModel
from patronage.models.passes import Sample, forecast_sums

_MAX_RESAMPLES = 10_000


def bootstrap_intervals(
    summary: DataFrame,
    resamples: int = 200,
    confidence: float = 0.95,
    purchase_weeks: float = 12,
    horizon: Horizon = Horizon(),
    penalties: Penalties = Penalties(),
    min_converged_fraction: float = 0.9,
) -> DataFrame:
    """Compute percentile intervals for the seven parameters, ``total_purchases`` and ``total_clv``.

    Both models are refitted on each resample of a materialized summary. A resample gives every
    customer a Poisson(1) weight, so no rows are copied and all refits share a few passes. Totals are
    computed over the original customers under each refit, so they reflect parameter uncertainty, not
    randomness in future purchases. The ``resamples`` column counts the refits that converged. Raises
    :class:`FitError` if their share is below ``min_converged_fraction``, as the intervals would mislead.
    """
    if not (2 <= resamples <= _MAX_RESAMPLES and 0 < confidence < 1):
        raise ValueError(
            f"Use 2 to {_MAX_RESAMPLES} resamples and a confidence between 0 and 1."
        )
    fitted = fit_value_models(summary, penalties)
    requests = [
        FitRequest(
            type(model),
            penalties.of(type(model)),
            Sample(resample=resample_id),
            start=model,
        )
        for resample_id in range(resamples)
        for model in fitted
    ]
    refits = fit_all(summary, requests)
    parameter_sets = [fitted.purchases.values() + fitted.spend.values()] + [
        purchase_fit.model.values() + spend_fit.model.values()
        for purchase_fit, spend_fit in zip(refits[::2], refits[1::2])
        if purchase_fit.converged and spend_fit.converged
    ]
    if len(parameter_sets) - 1 < min_converged_fraction * resamples:
        raise FitError(
            f"Only {len(parameter_sets) - 1} of {resamples} refits converged; intervals need {min_converged_fraction:.0%}."
        )

    parameters = create_small_dataframe(
        summary.sparkSession,
        [(index, *values) for index, values in enumerate(parameter_sets)],
        f"number bigint, {PurchaseModel.schema()}, {SpendModel.schema()}",
    )
    forecast_totals = forecast_sums(
        summary, parameter_sets, purchase_weeks, horizon.weights()
    )
    bootstrap_value = F.when(F.col("number") > 0, F.col("value"))
    return (
        forecast_totals.join(F.broadcast(parameters), "number")
        .unpivot("number", None, "statistic", "value")
        .groupBy("statistic")
        .agg(
            F.min_by("value", "number").alias("estimate"),
            F.stddev(bootstrap_value).alias("std_error"),
            F.percentile(bootstrap_value, (1 - confidence) / 2).alias("lower_bound"),
            F.percentile(bootstrap_value, (1 + confidence) / 2).alias("upper_bound"),
            F.lit(confidence).alias("confidence"),
            F.count(bootstrap_value).cast("int").alias("resamples"),
        )
    )
