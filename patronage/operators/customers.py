"""Aggregate invoice lines into per-customer totals, the input to every analysis.

Aggregation runs by invoice and then by customer to handle skew. The first shuffle distributes a
large trade account across all tasks by invoice, and the second carries one partial aggregate of
it per task. Counting the invoice rows gives the exact number of distinct invoices.
"""

from collections.abc import Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.amounts import exact_sum, line_total
from patronage.functions.dates import to_naive_timestamp
from patronage.operators.cleaning import complete_lines, is_cancellation

PURCHASE_COLUMNS = ("customer_id", "invoice_id", "invoice_ts", "quantity", "unit_price")

# Maps each totals column to the aggregate function that merges a customer's partial totals.
_MERGE_AGGREGATES = {
    "first_invoice_ts": F.min,
    "last_invoice_ts": F.max,
    "total_transaction": F.sum,
    "total_unit": F.sum,
    "total_price": F.sum,
}


class AggregationScope(NamedTuple):
    """The line filter and amount expression for an analysis, and whether amounts are summed exactly."""

    keep: Column
    amount: Column
    exact: bool = True


def aggregate_customer_invoices(
    lines: DataFrame, *group_cols: str, exact: bool = True
) -> DataFrame:
    """Aggregate lines into one row of totals per customer and invoice.

    ``total_price`` is an exact decimal, or with ``exact=False`` a plain sum of unrounded amounts.
    """
    measures = _invoice_aggregates(AggregationScope(F.lit(True), line_total(), exact))
    agg_exprs = (measure.alias(name) for name, measure in measures.items())
    return lines.groupBy(*group_cols, "customer_id", "invoice_id").agg(*agg_exprs)


def merge_partial_totals(partial_totals: DataFrame, *group_cols: str) -> DataFrame:
    """Merge partial totals into one row per customer and group."""
    agg_exprs = (
        agg_func(name).alias(name) for name, agg_func in _MERGE_AGGREGATES.items()
    )
    return partial_totals.groupBy(*group_cols, "customer_id").agg(*agg_exprs)


def aggregate_customer_totals(
    lines: DataFrame, *group_cols: str, exact: bool = True
) -> DataFrame:
    """Return each customer's first and last purchase time, distinct invoice count, units and spend."""
    return merge_partial_totals(
        aggregate_customer_invoices(lines, *group_cols, exact=exact), *group_cols
    )


def aggregate_totals_by_scope(
    lines: DataFrame, scopes: Mapping[str, AggregationScope]
) -> DataFrame:
    """Compute customer totals for several analyses in a single scan, with one struct column per scope.

    A customer with no lines in a scope gets zero invoices and zero spend for it.
    """
    per_invoice = lines.groupBy("customer_id", "invoice_id").agg(
        *(
            measure.alias(f"{scope_name}_{name}")
            for scope_name, scope in scopes.items()
            for name, measure in _invoice_aggregates(scope).items()
        )
    )
    return per_invoice.groupBy("customer_id").agg(
        *(
            F.struct(
                *(
                    agg_func(f"{scope_name}_{name}").alias(name)
                    for name, agg_func in _MERGE_AGGREGATES.items()
                )
            ).alias(scope_name)
            for scope_name in scopes
        )
    )


def select_scope_totals(scoped_totals: DataFrame, scope_name: str) -> DataFrame:
    """Flatten one scope of :func:`aggregate_totals_by_scope` to the :func:`aggregate_customer_totals` schema."""
    return scoped_totals.select("customer_id", f"{scope_name}.*").filter(
        F.col("total_transaction") > 0
    )


def aggregate_totals_with_country(lines: DataFrame, exact: bool = True) -> DataFrame:
    """Compute customer totals and the ``country`` on each customer's latest line, in a single scan.

    Ties go to the country that sorts first. An invoice with lines in several countries counts once.
    """
    # The timestamp is negated so that the most recent row sorts first.
    sort_key = F.struct(
        (to_naive_timestamp(date(1970, 1, 1)) - F.col("last_invoice_ts")).alias("ago"),
        "country",
    )
    by_country = aggregate_customer_invoices(lines, "country", exact=exact).withColumn(
        "stay", sort_key
    )
    agg_exprs = [
        agg_func(name).alias(name)
        for name, agg_func in (_MERGE_AGGREGATES | {"stay": F.min}).items()
    ]
    invoices = (
        by_country.groupBy("customer_id", "invoice_id")
        .agg(*agg_exprs)
        .withColumn("total_transaction", F.lit(1))
    )
    return (
        invoices.groupBy("customer_id")
        .agg(*agg_exprs)
        .select("customer_id", *_MERGE_AGGREGATES, "stay.country")
    )


def compute_cancellation_shares(ledger: DataFrame) -> DataFrame:
    """Return each customer's gross, cancelled and net spend, and the share of gross spend cancelled."""
    scopes = {
        "sold": AggregationScope(~is_cancellation(), line_total()),
        "cancelled": AggregationScope(is_cancellation(), -line_total()),
    }
    gross = F.col("sold.total_price")
    cancelled = F.col("cancelled.total_price")
    return aggregate_totals_by_scope(complete_lines(ledger), scopes).select(
        "customer_id",
        F.col("sold.total_transaction").alias("sale_invoices"),
        F.col("cancelled.total_transaction").alias("cancelled_invoices"),
        gross.cast("double").alias("gross_spend"),
        cancelled.cast("double").alias("cancelled_amount"),
        (gross - cancelled).cast("double").alias("net_spend"),
        F.when(gross > 0, cancelled.cast("double") / gross.cast("double")).alias(
            "cancelled_share"
        ),
    )


def _invoice_aggregates(scope: AggregationScope) -> dict[str, Column]:
    invoice_ts = F.when(scope.keep, F.col("invoice_ts"))
    amount = F.when(scope.keep, scope.amount)
    return {
        "first_invoice_ts": F.min(invoice_ts),
        "last_invoice_ts": F.max(invoice_ts),
        "total_transaction": F.max(invoice_ts).isNotNull().cast("long"),
        "total_unit": F.sum(F.when(scope.keep, F.col("quantity"))),
        "total_price": (
            exact_sum(amount) if scope.exact else F.coalesce(F.sum(amount), F.lit(0.0))
        ),
    }
