"""Customer lifetime value (CLV) prediction: fit models to a ledger and generate forecasts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.labels import NO_LABEL
from patronage.functions.rows import explode_records
from patronage.models.fitting import fit_value_models
from patronage.models.parameters import Horizon, Penalties, PurchaseModel, ValueModels
from patronage.models.scoring import (
    probability_alive,
    score_summary,
    with_expected_purchases,
    with_predictions,
    with_value_if_active,
)
from patronage.operators.lifetime import (
    compute_customer_lifetimes,
    convert_days_to_weeks,
    summarize_lifetimes,
)
from patronage.session import materialize


def predict_value(
    ledger: DataFrame,
    as_of: date,
    horizon: Horizon = Horizon(),
    models: ValueModels | None = None,
    strict: bool = True,
    penalties: Penalties = Penalties(),
) -> DataFrame:
    """Return the summary, forecasts, discounted value and tier for each repeat customer.

    If ``models`` is not given, both models are fitted to these customers using ``penalties``.
    """
    summary = summarize_lifetimes(ledger, as_of)
    if models is None:
        summary = materialize(summary)
        models = fit_value_models(summary, penalties)
    return score_summary(summary, models, horizon, strict)


def predict_from_repeat_counts(
    ledger: DataFrame, as_of: date, horizon: Horizon = Horizon()
) -> DataFrame:
    """Return forecasts for all customers, applying the models as the original papers describe.

    :func:`predict_value` counts the first invoice as a purchase and drops one-time buyers, both of
    which inflate the fitted purchase rate. This function counts only ``repeat_purchases`` and
    includes every customer. The spend model is unpenalised so that it can score one-time buyers.
    """
    lifetimes = convert_days_to_weeks(compute_customer_lifetimes(ledger, as_of))
    summary = materialize(lifetimes.withColumn("frequency", F.col("frequency") - 1))
    predictions = with_predictions(
        summary, fit_value_models(summary, Penalties(spend=0.0)), horizon
    )
    return predictions.withColumnRenamed("frequency", "repeat_purchases")


def forecast_total_purchases(
    summary: DataFrame, model: PurchaseModel, weeks: Sequence[int]
) -> DataFrame:
    """Return total expected purchases across all customers in the summary, one row per horizon."""
    horizon_by_column = {f"purchases_{horizon}": horizon for horizon in weeks}
    totals = [
        {
            "horizon_weeks": horizon,
            "customers": F.count("*"),
            "expected_purchases": F.coalesce(F.sum(name), F.lit(0.0)),
        }
        for name, horizon in horizon_by_column.items()
    ]
    return with_expected_purchases(summary, model, horizon_by_column).agg(
        explode_records(totals)
    )


def value_at_risk(
    summary: DataFrame,
    models: ValueModels,
    segments: DataFrame,
    horizon: Horizon = Horizon(),
) -> DataFrame:
    """Return the predicted value and the value lost to churn for each marketing segment.

    ``value_at_risk`` is the gain from reactivating every churned customer, so it is an upper bound
    on what a campaign for the segment could earn. Repeat customers without a segment are grouped
    under ``none``.
    """
    alive_prob = probability_alive(models.purchases)
    value_if_active = F.col("value_if_active")
    return (
        with_value_if_active(summary, models, horizon)
        .join(segments.select("customer_id", "segment"), "customer_id", "left")
        .fillna(NO_LABEL, ["segment"])
        .groupBy("segment")
        .agg(
            F.count("*").alias("customers"),
            F.sum(alive_prob).alias("expected_active"),
            F.sum(alive_prob * value_if_active).alias("predicted_value"),
            F.sum((1 - alive_prob) * value_if_active).alias("value_at_risk"),
        )
    )
