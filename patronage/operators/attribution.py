"""Attribute sales to the segment each customer belonged to before the purchase."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.dates import count_dates_reached, is_in_period
from patronage.functions.labels import NO_LABEL
from patronage.operators.cleaning import order_lines
from patronage.operators.customers import aggregate_customer_totals


def attribute_sales(
    runs: DataFrame, ledger: DataFrame, run_dates: Sequence[date], end_date: date
) -> DataFrame:
    """Return the member count, buyer count and revenue per run and segment, up to the next run.

    ``runs`` holds the segmentations for ``run_dates``, and the last period ends at ``end_date``.
    Buyers not scored by a run are grouped under ``none``, which has no members and a null response
    rate. Sales are aggregated per customer and run first, so a large account can't skew the join.
    """
    run_dates = sorted(run_dates)
    run_date = F.lit(run_dates)[count_dates_reached("invoice_ts", run_dates) - 1]
    sales = (
        order_lines(ledger)
        .filter(is_in_period("invoice_ts", run_dates[0], end_date))
        .withColumn("as_of", run_date)
    )
    members = runs.select("as_of", "customer_id", F.col("segment").alias("member_of"))
    segments = (
        members.join(
            aggregate_customer_totals(sales, "as_of"), ["as_of", "customer_id"], "full"
        )
        .groupBy("as_of", F.coalesce("member_of", F.lit(NO_LABEL)).alias("segment"))
        .agg(
            F.count("member_of").alias("members"),
            F.count("total_transaction").alias("buyers"),
            F.try_divide(F.count("total_transaction"), F.count("member_of")).alias(
                "response_rate"
            ),
            F.coalesce(F.sum("total_transaction"), F.lit(0)).alias("invoices"),
            F.coalesce(F.sum("total_price"), F.lit(0)).alias("revenue"),
        )
    )
    revenue = F.col("revenue").cast("double")
    run_total = F.sum("revenue").over(Window.partitionBy("as_of"))
    return segments.withColumns(
        {
            "revenue": revenue,
            "revenue_share": F.try_divide(revenue, run_total.cast("double")),
        }
    )
