"""Queries that fit the models to the latest year, generate forecasts and validate them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.dates import monthly_dates
from patronage.models import prediction, validation
from patronage.models.bootstrap import bootstrap_intervals
from patronage.models.fitting import fit_value_models, fit_model
from patronage.models.markets import fit_by_country
from patronage.models.parameters import Model, PurchaseModel, SpendModel
from patronage.models.scoring import with_predictions
from patronage.models.storage import fit_to_dataframe
from patronage.operators.cleaning import paid_lines
from patronage.operators.lifetime import (
    build_purchase_histories_with_country,
    summarize_lifetimes,
)
from patronage.operators.outliers import get_capped_paid_lines, compute_limits
from patronage.operators.ranking import get_top_n
from patronage.operators.shared import SharedScanAnalyses
from patronage.plans import training
from patronage.plans.valuation import export_predicted_value, publish_fitted_reports
from patronage.queries.retailer import (
    END_OF_2011,
    feed,
    ledger_2011,
    repeat_customers,
    load_repeat_purchase_histories,
)
from patronage.session import materialize, create_scratch_folder


def predicted_clv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit both models, then export each repeat customer's three-month value and tier."""
    output = create_scratch_folder(spark, "predicted-value")
    return export_predicted_value(ledger_2011(spark, data_dir), END_OF_2011, output)


def fitted_clv_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit both models once, and publish the tier profile and the top ten buyers and order values."""
    output = create_scratch_folder(spark, "value-reports")
    return publish_fitted_reports(ledger_2011(spark, data_dir), END_OF_2011, output)


def bgnbd_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the BG/NBD purchase and dropout model."""
    return _train_model(spark, data_dir, PurchaseModel)


def gamma_gamma_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the Gamma-Gamma order value model."""
    return _train_model(spark, data_dir, SpendModel)


def company_purchase_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast total purchases by repeat customers over the next 1, 4 and 12 weeks."""
    return prediction.forecast_total_purchases(
        *_fit_purchase_model(spark, data_dir), [1, 4, 12]
    )


def frequency_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the actual and expected number of customers for each purchase count."""
    return validation.purchase_count_calibration(*_fit_purchase_model(spark, data_dir))


def top_predicted_clv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 customers by predicted three-month value."""
    summary = _materialize_summary(spark, data_dir)
    predicted_values = with_predictions(summary, fit_value_models(summary)).select(
        "customer_id", "clv"
    )
    # Nulls sort last, so drop them after the top-N to avoid evaluating the predictions again for the filter.
    return get_top_n(predicted_values, 50, [F.desc("clv"), "customer_id"]).dropna()


def segment_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the three-month value each segment has lost to dropout, to size win-back budgets."""
    analyses = SharedScanAnalyses(
        ledger_2011(spark, data_dir), END_OF_2011, with_summary=True
    )
    summary = materialize(analyses.lifetime_summary())
    return prediction.value_at_risk(
        summary, fit_value_models(summary), analyses.segments()
    )


def predicted_clv_repeat_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the three-month value of all customers, using models fitted on repeat purchases only."""
    return prediction.predict_from_repeat_counts(
        ledger_2011(spark, data_dir), END_OF_2011
    ).select(
        "customer_id",
        "repeat_purchases",
        "recency",
        "t_weeks",
        "monetary",
        "expected_purc_3_month",
        "expected_average_profit",
        "clv",
    )


def bgnbd_fit_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a purchase model for every country with at least 30 repeat customers."""
    histories = build_purchase_histories_with_country(
        ledger_2011(spark, data_dir), END_OF_2011
    )
    return fit_by_country(materialize(histories))


def model_monthly_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit and store both models for each of four months, using point-in-time data."""
    return training.refit_versions(
        ledger_2011(spark, data_dir),
        feed(spark, data_dir),
        monthly_dates(END_OF_2011, 4),
        create_scratch_folder(spark, "model-versions"),
    )


def purchase_forecast_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forecast and actual purchases over a 12-week holdout period."""
    summary, model = _fit_purchase_model(spark, data_dir)
    return validation.evaluate_holdout_purchases(
        summary, model, feed(spark, data_dir), END_OF_2011
    )


def order_value_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forecast and actual order values over a 12-week holdout period."""
    ledger = ledger_2011(spark, data_dir)
    limits = compute_limits(paid_lines(ledger))
    summary = materialize(summarize_lifetimes(ledger, END_OF_2011, limits))
    holdout = get_capped_paid_lines(feed(spark, data_dir), limits)
    return validation.evaluate_holdout_order_values(
        summary, fit_model(summary, SpendModel).model, holdout, END_OF_2011
    )


def clv_tier_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the predicted tiers against actual spend over the next three months."""
    scored = prediction.predict_value(ledger_2011(spark, data_dir), END_OF_2011)
    return validation.backtest_tiers(scored, feed(spark, data_dir), END_OF_2011)


def bgnbd_penalty_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose the purchase model's penalty by three-fold cross-validation."""
    return validation.select_penalty(
        materialize(load_repeat_purchase_histories(spark, data_dir)), [-4, -3, -2]
    )


def clv_uncertainty_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap 95% intervals for the parameters and the company-wide forecast by resampling customers."""
    return bootstrap_intervals(_materialize_summary(spark, data_dir))


def _materialize_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(repeat_customers(spark, data_dir))


def _fit_purchase_model(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, PurchaseModel]:
    histories = materialize(load_repeat_purchase_histories(spark, data_dir))
    return histories, fit_model(histories, PurchaseModel).model


def _train_model(spark: SparkSession, data_dir: str, kind: type[Model]) -> DataFrame:
    folder = create_scratch_folder(spark, "models")
    (fit,) = training.train_models(
        ledger_2011(spark, data_dir), END_OF_2011, folder, [kind]
    )
    return fit_to_dataframe(spark, fit)
