"""Historical customer lifetime value (CLTV), computed from each customer's spend to date::

    average_order_value = spend / invoices
    purchase_frequency  = invoices / all customers
    customer_value      = average_order_value * purchase_frequency
    profit_margin       = spend * profit rate
    cltv                = customer_value / churn rate * profit_margin

The churn rate is the share of customers who bought only once.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.operators.binning import with_tiers
from patronage.operators.cleaning import order_lines
from patronage.operators.customers import aggregate_customer_totals
from patronage.operators.ranking import get_top_n, with_rank
from patronage.session import materialize

PROFIT_RATE = 0.10
MEASURES = (
    "total_transaction",
    "total_unit",
    "total_price",
    "average_order_value",
    "purchase_frequency",
    "profit_margin",
    "customer_value",
    "cltv",
)


def select_spending_columns(totals: DataFrame) -> DataFrame:
    """Select the customer totals columns needed to compute historical CLTV."""
    return totals.select(
        "customer_id",
        "total_transaction",
        "total_unit",
        F.col("total_price").cast("double"),
    )


def aggregate_customer_spending(ledger: DataFrame) -> DataFrame:
    """Return each customer's invoice count, units and spend, including customers with zero spend."""
    return select_spending_columns(aggregate_customer_totals(order_lines(ledger)))


def compute_repeat_rates(spending: DataFrame) -> DataFrame:
    """Return one row with the customer and repeat customer counts, and the repeat and churn rates."""
    counts = spending.agg(
        F.count("*").alias("customers"),
        F.count_if(F.col("total_transaction") > 1).alias("repeat_customers"),
    )
    repeat_rate = F.try_divide("repeat_customers", "customers")
    return counts.withColumns(
        {"repeat_rate": repeat_rate, "churn_rate": 1 - repeat_rate}
    )


def with_cltv_measures(
    spending: DataFrame, profit_rate: float = PROFIT_RATE
) -> DataFrame:
    """Add the CLTV measures to a materialized spending DataFrame. ``cltv`` is null if the churn rate is 0."""
    _validate_profit_rate(profit_rate)
    rates = compute_repeat_rates(spending).first()
    spend = F.col("total_price")
    invoices = F.col("total_transaction")
    # The invoice count cancels out. Omitting it gives customers with equal spend bit-identical values.
    customer_value = spend / rates.customers
    profit_margin = spend * profit_rate
    return spending.withColumns(
        {
            "average_order_value": spend / invoices,
            "purchase_frequency": invoices / rates.customers,
            "profit_margin": profit_margin,
            "customer_value": customer_value,
            "cltv": F.try_divide(customer_value, F.lit(rates.churn_rate))
            * profit_margin,
        }
    )


def compute_customer_cltv(
    ledger: DataFrame, profit_rate: float = PROFIT_RATE
) -> DataFrame:
    """Compute the CLTV measures for each customer in a ledger."""
    _validate_profit_rate(profit_rate)
    return with_cltv_measures(
        materialize(aggregate_customer_spending(ledger)), profit_rate
    )


def historical_value(
    ledger: DataFrame,
    profit_rate: float = PROFIT_RATE,
    strict: bool = True,
    rank_error: float = 0.0,
) -> DataFrame:
    """Compute the CLTV measures and tier for each customer in a ledger."""
    return with_tiers(
        compute_customer_cltv(ledger, profit_rate), "cltv", strict, rank_error
    )


def get_top_customers(cltv_df: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` customers with the highest CLTV, in descending order."""
    return get_top_n(cltv_df, n, _value_sort_order())


def get_bottom_customers(cltv_df: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` customers with the lowest CLTV, in descending order."""
    bottom_df = cltv_df.orderBy(F.abs("total_price"), F.desc("customer_id")).limit(n)
    return get_top_customers(bottom_df, n)


def rank_customers_by_value(cltv_df: DataFrame) -> DataFrame:
    """Return each customer's rank and the cumulative share of total CLTV up to that rank."""
    customers = cltv_df.select("customer_id", "total_price", "cltv")
    return with_rank(customers, _value_sort_order(), running_share_of="cltv").select(
        "customer_id",
        F.col("rank").alias("place"),
        "total_price",
        "cltv",
        F.col("running_share").alias("cumulative_share"),
    )


def _validate_profit_rate(profit_rate: float) -> None:
    if not 0 < profit_rate < math.inf:
        raise ValueError(f"The profit rate must be above 0, not {profit_rate}.")


def _value_sort_order() -> list[Column | str]:
    """Sort by absolute spend: CLTV is proportional to spend squared, and this works when CLTV is null."""
    return [F.abs("total_price").desc(), "customer_id"]
