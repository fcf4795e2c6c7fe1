"""Monthly customer KPIs and cohort retention, with cohorts defined by the month of the first order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.dates import month_start
from patronage.operators.cleaning import order_lines
from patronage.operators.customers import aggregate_customer_totals


def compute_monthly_kpis(ledger: DataFrame) -> DataFrame:
    """Compute monthly active and new customers, invoices, revenue, average order value and repeat rate."""
    invoice_count = F.sum("total_transaction")
    revenue = F.sum("total_price").cast("double")
    return (
        _aggregate_customer_months(ledger)
        .groupBy("month_start")
        .agg(
            F.count("*").alias("customers"),
            F.count_if(F.col("month_start") == F.col("cohort_month")).alias(
                "new_customers"
            ),
            invoice_count.alias("invoices"),
            revenue.alias("revenue"),
            (revenue / invoice_count).alias("average_order_value"),
            (F.count_if(F.col("total_transaction") > 1) / F.count("*")).alias(
                "repeat_rate"
            ),
        )
    )


def compute_cohort_retention(ledger: DataFrame) -> DataFrame:
    """Compute retention and cumulative spend per member for each cohort and month offset."""
    year_offset = F.year("month_start") - F.year("cohort_month")
    month_offset = year_offset * 12 + F.month("month_start") - F.month("cohort_month")
    cohort_activity = (
        _aggregate_customer_months(ledger)
        .groupBy("cohort_month", month_offset.alias("month_offset"))
        .agg(
            F.count("*").alias("active_customers"), F.sum("total_price").alias("spend")
        )
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("month_offset")
    # Every member is active in the cohort's first month.
    cohort_size = F.first("active_customers").over(cohort_window)
    return cohort_activity.select(
        "cohort_month",
        "month_offset",
        cohort_size.alias("cohort_size"),
        "active_customers",
        (F.col("active_customers") / cohort_size).alias("retention"),
        F.col("spend").cast("double").alias("revenue"),
        (F.sum("spend").over(cohort_window).cast("double") / cohort_size).alias(
            "cumulative_value"
        ),
    )


def _aggregate_customer_months(ledger: DataFrame) -> DataFrame:
    """Aggregate by customer and month. The cohort window sees one row per month, even for large accounts."""
    lines = order_lines(ledger).withColumn("month_start", month_start("invoice_ts"))
    first_month = F.min("month_start").over(Window.partitionBy("customer_id"))
    return aggregate_customer_totals(lines, "month_start").withColumn(
        "cohort_month", first_month
    )
