"""Per-customer predictions from a lifetime summary and fitted models, without shuffling customer rows."""

from collections.abc import Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.labels import TIERS, tier_name
from patronage.functions.rows import explode_records
from patronage.models.parameters import Horizon, PurchaseModel, SpendModel, ValueModels
from patronage.models.purchase_curve import purchases_if_active
from patronage.operators.binning import quantile_bins, with_tiers
from patronage.session import materialize

# Maps each purchase forecast column to its horizon in weeks.
PURCHASE_FORECASTS = {
    "expected_purc_1_week": 1,
    "expected_purc_1_month": 4,
    "expected_purc_3_month": 12,
}
PREDICTIONS = (*PURCHASE_FORECASTS, "expected_average_profit", "clv")


def probability_alive(model: PurchaseModel) -> Column:
    """Return the probability that a customer has not churned. Churn can only follow a counted purchase."""
    x = F.col("frequency")
    inactivity_term = F.log1p(
        (F.col("t_weeks") - F.col("recency")) / (model.alpha + F.col("recency"))
    )
    churn_odds = model.a / (model.b + (x - 1)) * F.exp((model.r + x) * inactivity_term)
    return F.when(x == 0, 1.0).otherwise(1 / (1 + churn_odds))


def expected_order_value(model: SpendModel) -> Column:
    """Return the expected revenue per order: the customer's mean, shrunk towards the population mean.

    The result is null where the model has no finite mean, which is only possible when ``q <= 1``.
    """
    x = F.col("frequency")
    denominator = model.p * x + model.q - 1
    return F.when(
        denominator > 0, model.p * (model.v + x * F.col("monetary")) / denominator
    )


def with_expected_purchases(
    summary: DataFrame,
    model: PurchaseModel,
    forecasts: Mapping[str, float] = PURCHASE_FORECASTS,
) -> DataFrame:
    """Add an expected purchases column for each column name and horizon in weeks in ``forecasts``."""
    return _with_purchase_sums(
        summary, model, {name: {h: 1.0} for name, h in forecasts.items()}
    )


def with_predictions(
    summary: DataFrame, models: ValueModels, horizon: Horizon = Horizon()
) -> DataFrame:
    """Add the purchase forecasts, expected order value and ``clv`` (discounted future revenue)."""
    weights_by_column = {
        name: {weeks: 1.0} for name, weeks in PURCHASE_FORECASTS.items()
    }
    order_value = expected_order_value(models.spend)
    return (
        _with_purchase_sums(
            summary,
            models.purchases,
            {**weights_by_column, "orders": horizon.weights()},
        )
        .withColumns(
            {
                "expected_average_profit": order_value,
                "clv": order_value * F.col("orders"),
            }
        )
        .drop("orders")
    )


def with_value_if_active(
    summary: DataFrame, models: ValueModels, horizon: Horizon = Horizon()
) -> DataFrame:
    """Add ``value_if_active``: the customer's ``clv`` conditional on not having churned."""
    orders = _with_purchase_sums(
        summary, models.purchases, {"orders": horizon.weights()}, F.lit(1.0)
    )
    conditional_clv = expected_order_value(models.spend) * F.col("orders")
    return orders.withColumn("value_if_active", conditional_clv).drop("orders")


def score_summary(
    summary: DataFrame,
    models: ValueModels,
    horizon: Horizon = Horizon(),
    strict: bool = True,
) -> DataFrame:
    """Add all predictions and assign each customer a tier by predicted CLV."""
    return with_tiers(
        materialize(with_predictions(summary, models, horizon)), "clv", strict
    )


def value_by_horizon(
    summary: DataFrame, models: ValueModels, horizons: Sequence[Horizon]
) -> DataFrame:
    """Return one row per customer and horizon, with the CLV and its tier within that horizon."""
    weights_by_column = {
        f"clv_{i}": horizon.weights() for i, horizon in enumerate(horizons)
    }
    order_value = expected_order_value(models.spend)
    clv_df = materialize(
        _with_purchase_sums(summary, models.purchases, weights_by_column).select(
            "customer_id",
            *((order_value * F.col(name)).alias(name) for name in weights_by_column),
        )
    )
    quartiles = quantile_bins(clv_df, list(weights_by_column), len(TIERS))
    scenarios = [
        {
            "months": horizon.months,
            "clv": F.col(name),
            "segment": tier_name(quartiles[name]),
        }
        for name, horizon in zip(weights_by_column, horizons)
    ]
    return clv_df.select("customer_id", explode_records(scenarios))


def _with_purchase_sums(
    summary: DataFrame,
    model: PurchaseModel,
    weights_by_column: Mapping[str, Mapping[float, float]],
    p_alive_override: Column | None = None,
) -> DataFrame:
    """Add columns of weighted sums of expected purchases across horizons, in a single Arrow pass."""
    weeks = sorted(
        {horizon for weights in weights_by_column.values() for horizon in weights}
    )
    parameters = model.values()

    @F.pandas_udf(", ".join(f"{name} double" for name in weights_by_column))
    def predict_if_active(frequency: pd.Series, age: pd.Series) -> pd.DataFrame:
        forecasts = dict(
            zip(
                weeks,
                purchases_if_active(parameters, frequency.values, age.values, weeks),
            )
        )
        return pd.DataFrame(
            {
                name: sum(forecasts[h] * w for h, w in weights.items())
                for name, weights in weights_by_column.items()
            }
        )

    p_alive = probability_alive(model) if p_alive_override is None else p_alive_override
    factors_df = summary.withColumns(
        {"if_active": predict_if_active("frequency", "t_weeks"), "alive": p_alive}
    )
    expected_cols = (
        (F.col("if_active")[name] * F.col("alive")).alias(name)
        for name in weights_by_column
    )
    return factors_df.select(*summary.columns, *expected_cols)
