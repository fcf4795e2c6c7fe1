"""Validate fitted models against their training data and against holdout sales."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.errors import FitError
from patronage.frames import create_small_dataframe
from patronage.functions.amounts import line_total
from patronage.functions.dates import add_months, is_in_period
from patronage.functions.rows import explode_records
from patronage.models.fitting import FitRequest, fit_all, require_converged
from patronage.models.parameters import PurchaseModel, SpendModel
from patronage.models.passes import Sample, Trial, likelihood_sums
from patronage.models.scoring import expected_order_value, with_expected_purchases
from patronage.operators.cleaning import paid_lines
from patronage.operators.customers import PURCHASE_COLUMNS, aggregate_customer_totals
from patronage.sources.feed import deduplicate_lines


def purchase_count_calibration(
    summary: DataFrame, model: PurchaseModel, num_counts: int = 7
) -> DataFrame:
    """Return the actual and expected number of customers for each purchase count, starting at 0.

    A customer has x purchases if they make exactly x and stay active, or churn after the x-th.
    Spark sums over customer ages to estimate how many would make exactly x, or at least x, without churn.
    """
    r, alpha, a, b = model.values()
    exposure = F.col("t_weeks") / (alpha + F.col("t_weeks"))
    rows = []
    coefficient, p_survival, p_churn = 1.0, 1.0, 0.0
    num_at_least_x = F.count("*")
    for x in range(num_counts):
        num_exactly_x = coefficient * F.coalesce(
            F.sum(F.pow(1 - exposure, r) * F.pow(exposure, x)), F.lit(0.0)
        )
        rows.append(
            {
                "purchases": x,
                "actual_customers": F.count_if(F.col("frequency") == x),
                "model_customers": num_exactly_x * p_survival
                + num_at_least_x * p_churn,
            }
        )
        num_at_least_x -= num_exactly_x
        coefficient *= (r + x) / (x + 1)
        p_churn = p_survival * a / (a + b + x)
        p_survival -= p_churn
    return summary.agg(explode_records(rows))


def evaluate_holdout_purchases(
    summary: DataFrame,
    model: PurchaseModel,
    feed: DataFrame,
    as_of: date,
    weeks: int = 12,
    max_bucket: int = 10,
) -> DataFrame:
    """Compare predicted and actual invoice counts in the weeks after ``as_of``, by frequency bucket."""
    actual = (
        _paid_lines_between(feed, as_of, as_of + timedelta(weeks=weeks))
        .groupBy("customer_id")
        .agg(F.count_distinct("invoice_id").alias("actual"))
    )
    return (
        with_expected_purchases(summary, model, {"forecast": weeks})
        .join(actual, "customer_id", "left")
        .fillna(0, ["actual"])
        .groupBy(_frequency_bucket(max_bucket))
        .agg(
            F.count("*").alias("customers"),
            F.sum("actual").alias("actual_purchases"),
            F.sum("forecast").alias("predicted_purchases"),
            F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias(
                "mean_absolute_error"
            ),
        )
    )


def evaluate_holdout_order_values(
    summary: DataFrame,
    model: SpendModel,
    feed: DataFrame,
    as_of: date,
    weeks: int = 12,
    max_bucket: int = 10,
) -> DataFrame:
    """Compare predicted and actual mean order value for holdout-period buyers, by frequency bucket.

    ``own_mean_error`` is the baseline error from predicting each customer's historical mean, which
    the model should beat. ``feed`` must be capped in the same way as the summary's input lines.
    """
    holdout_lines = _paid_lines_between(feed, as_of, as_of + timedelta(weeks=weeks))
    totals = aggregate_customer_totals(
        deduplicate_lines(holdout_lines, *PURCHASE_COLUMNS), exact=False
    )
    actual = F.col("total_price") / F.col("total_transaction")
    predicted = expected_order_value(model)
    return (
        summary.join(totals, "customer_id")
        .groupBy(_frequency_bucket(max_bucket))
        .agg(
            F.count("*").alias("buyers"),
            F.avg(actual).alias("actual_order_value"),
            F.avg(predicted).alias("predicted_order_value"),
            F.avg(F.abs(predicted - actual)).alias("mean_absolute_error"),
            F.avg(F.abs(F.col("monetary") - actual)).alias("own_mean_error"),
        )
    )


def backtest_tiers(
    scored: DataFrame, feed: DataFrame, as_of: date, months: int = 3
) -> DataFrame:
    """Compare each tier's predicted value with its actual spend in the months after ``as_of``."""
    holdout_lines = _paid_lines_between(feed, as_of, add_months(as_of, months))
    actual_spend = (
        deduplicate_lines(holdout_lines, "customer_id", "quantity", "unit_price")
        .groupBy("customer_id")
        .agg(F.sum(line_total()).alias("spent"))
    )
    return (
        scored.filter(F.col("segment").isNotNull())
        .join(actual_spend, "customer_id", "left")
        .groupBy("segment")
        .agg(
            F.count("*").alias("customers"),
            F.sum("clv").alias("predicted_value"),
            F.count("spent").alias("buyers"),
            F.coalesce(F.sum("spent"), F.lit(0.0)).alias("actual_spend"),
        )
    )


def select_penalty(
    summary: DataFrame, exponents: Sequence[int], num_folds: int = 3
) -> DataFrame:
    """Cross-validate the purchase model's penalty, given as powers of ten, on a materialized summary.

    Folds are assigned by customer ID modulo ``num_folds``. ``is_best`` marks the highest held-out
    mean log-likelihood, with ties going to the larger penalty. All fits share passes over the data.
    """
    folds_df = summary.withColumn("group", F.pmod("customer_id", F.lit(num_folds)))
    fold_sizes = dict(folds_df.groupBy("group").count().collect())
    if len(fold_sizes) < 2:
        raise FitError("Cross-validation needs customers in at least two folds.")
    cv_grid = [(exponent, fold) for exponent in exponents for fold in fold_sizes]
    requests = [
        FitRequest(PurchaseModel, 10.0**e, Sample(without=fold)) for e, fold in cv_grid
    ]
    trials = [
        Trial(PurchaseModel.name, Sample(only=fold), fit.model.values())
        for (_, fold), fit in zip(
            cv_grid, require_converged(fit_all(folds_df, requests))
        )
    ]

    num_customers = sum(fold_sizes.values())
    mean_logliks = dict.fromkeys(exponents, 0.0)
    for row in sorted(likelihood_sums(folds_df, trials, derivatives=False).collect()):
        mean_logliks[cv_grid[row.number][0]] += row.loglik / num_customers
    best_exponent = max(
        exponents, key=lambda exponent: (mean_logliks[exponent], exponent)
    )
    return create_small_dataframe(
        summary.sparkSession,
        [
            (exponent, num_customers, mean, exponent == best_exponent)
            for exponent, mean in mean_logliks.items()
        ],
        "penalty_exponent int, customers bigint, heldout_mean_loglik double, is_best boolean",
    )


def _frequency_bucket(max_bucket: int) -> Column:
    return F.least("frequency", F.lit(max_bucket)).cast("int").alias("frequency_bucket")


def _paid_lines_between(feed: DataFrame, start: date, end: date) -> DataFrame:
    return paid_lines(feed).filter(is_in_period("invoice_ts", start, end))
