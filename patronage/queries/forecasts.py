"""Model inputs and forecasts using provided or saved parameters. No models are fitted here."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.models import scoring
from patronage.models.candidates import candidate_forecasts, candidate_likelihoods
from patronage.models.parameters import PUBLISHED_MODELS, Horizon, ValueModels
from patronage.operators import lifetime, profiling
from patronage.operators.correlation import compute_frequency_value_correlation
from patronage.operators.ranking import get_top_n
from patronage.plans.valuation import publish_overview
from patronage.queries.retailer import (
    END_OF_2011,
    ledger_2011,
    repeat_customers,
    load_repeat_purchase_histories,
    table,
)
from patronage.session import materialize, create_scratch_folder


def lifetime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repeat customer's purchase span, tenure, invoice count and mean order value."""
    return repeat_customers(spark, data_dir)


def lifetime_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the model inputs before filtering out one-time buyers."""
    lifetimes = lifetime.compute_customer_lifetimes(
        ledger_2011(spark, data_dir), END_OF_2011
    )
    return profiling.describe(
        lifetimes, ["recency_days", "t_days", "frequency", "monetary"]
    )


def frequency_monetary_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the spend model's assumption that order value is independent of purchase frequency."""
    return compute_frequency_value_correlation(
        materialize(repeat_customers(spark, data_dir))
    )


def expected_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each repeat customer's purchases over the next week, month and three months."""
    histories = load_repeat_purchase_histories(spark, data_dir)
    forecasts = scoring.with_expected_purchases(histories, PUBLISHED_MODELS.purchases)
    return forecasts.drop(*lifetime.SUMMARY_COLUMNS)


def top_expected_buyers(
    spark: SparkSession, data_dir: str, models: ValueModels = PUBLISHED_MODELS
) -> DataFrame:
    """Return the top ten customers by expected purchases in the next week."""
    forecast_column = "expected_purc_1_week"
    histories = load_repeat_purchase_histories(spark, data_dir)
    forecasts = scoring.with_expected_purchases(
        histories, models.purchases, {forecast_column: 1}
    )
    return get_top_n(
        forecasts.select("customer_id", forecast_column),
        10,
        [F.desc(forecast_column), "customer_id"],
    )


def expected_order_value(
    spark: SparkSession, data_dir: str, models: ValueModels = PUBLISHED_MODELS
) -> DataFrame:
    """Return each repeat customer's expected revenue per future order."""
    order_value = scoring.expected_order_value(models.spend).alias(
        "expected_average_profit"
    )
    return repeat_customers(spark, data_dir).select(
        "customer_id", "frequency", "monetary", order_value
    )


def top_expected_order_value(
    spark: SparkSession, data_dir: str, models: ValueModels = PUBLISHED_MODELS
) -> DataFrame:
    """Return the top ten customers by expected revenue per order."""
    sort_keys = [F.desc("expected_average_profit"), "customer_id"]
    return get_top_n(expected_order_value(spark, data_dir, models), 10, sort_keys)


def probability_alive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each repeat customer has not churned."""
    p_alive = scoring.probability_alive(PUBLISHED_MODELS.purchases)
    return load_repeat_purchase_histories(spark, data_dir).withColumn(
        "p_alive", p_alive
    )


def clv_scoring(
    spark: SparkSession, data_dir: str, models: ValueModels = PUBLISHED_MODELS
) -> DataFrame:
    """Predict purchases, discounted three-month CLV and tier using provided or saved models."""
    return scoring.score_summary(repeat_customers(spark, data_dir), models)


def clv_tier_profile(
    spark: SparkSession, data_dir: str, models: ValueModels = PUBLISHED_MODELS
) -> DataFrame:
    """Compute the count, mean and sum of each model input and prediction by CLV tier."""
    measures = (*lifetime.SUMMARY_COLUMNS, *scoring.PREDICTIONS)
    return profiling.profile_segments(clv_scoring(spark, data_dir, models), measures)


def clv_horizon_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each repeat customer's CLV and tier over 1, 3, 6 and 12-month planning horizons."""
    horizons = [Horizon(months) for months in (1, 3, 6, 12)]
    return scoring.value_by_horizon(
        repeat_customers(spark, data_dir), PUBLISHED_MODELS, horizons
    )


def customer_value_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one table with each customer's segment, historical value and predicted value."""
    output_dir = create_scratch_folder(spark, "overview")
    return publish_overview(
        ledger_2011(spark, data_dir), END_OF_2011, PUBLISHED_MODELS, output_dir
    )


def model_candidate_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean purchase and spend log-likelihoods for each candidate parameter set."""
    summary = materialize(repeat_customers(spark, data_dir))
    return candidate_likelihoods(summary, table(spark, data_dir, "model_candidates"))


def model_candidate_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the company-wide three-month forecast for each candidate parameter set."""
    summary = repeat_customers(spark, data_dir)
    return candidate_forecasts(summary, table(spark, data_dir, "model_candidates"))
