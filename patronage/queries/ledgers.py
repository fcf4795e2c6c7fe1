"""Queries that profile the raw ledgers and the effects of cleaning and outlier capping."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators import cleaning, outliers, profiling, rfm, sketches
from patronage.operators.ranking import get_top_n
from patronage.queries.retailer import (
    END_OF_2010,
    for_each_year,
    ledger_2010,
    ledger_2011,
)
from patronage.session import run_concurrently


def ledger_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each ledger's size, distinct product count and latest sale (which sets its analysis date)."""
    return for_each_year(spark, data_dir, profiling.overview)


def ledger_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column in each ledger."""
    return for_each_year(spark, data_dir, profiling.missing_values)


def ledger_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the numeric and timestamp columns to reveal negative values and outliers."""
    columns = ["quantity", "unit_price", "customer_id", "invoice_ts"]
    return profiling.describe(ledger_2011(spark, data_dir), columns)


def cleaned_ledger_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics per cleaning stage and for paying customers, to verify the cleaning."""
    ledger = ledger_2010(spark, data_dir)
    line_stats, customer_stats = run_concurrently(
        spark,
        lambda: profiling.describe_cleaning_stages(ledger),
        lambda: profiling.describe(
            rfm.filter_paying_customers(rfm.customer_metrics(ledger, END_OF_2010)),
            rfm.METRICS,
        ),
    )
    return line_stats.unionByName(
        customer_stats.withColumn("stage", F.lit("paying_customers"))
    )


def product_net_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute units sold per product, net of returns."""
    return profiling.aggregate_product_totals(ledger_2010(spark, data_dir)).drop(
        "line_count"
    )


def top_products_by_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by net units sold."""
    return get_top_n(
        product_net_units(spark, data_dir), 5, [F.desc("net_units"), "description"]
    )


def top_products_by_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by invoice line count."""
    products = profiling.aggregate_product_totals(ledger_2010(spark, data_dir)).drop(
        "net_units"
    )
    return get_top_n(products, 5, [F.desc("line_count"), "description"])


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total for each invoice. Cancellations count as separate invoices."""
    return profiling.aggregate_invoice_totals(ledger_2010(spark, data_dir))


def cancelled_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cancellation lines excluded from the analyses, with line totals."""
    return cleaning.with_line_total(
        cleaning.cancellation_lines(ledger_2010(spark, data_dir))
    )


def cleaned_sale_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete, non-cancelled lines used for segmentation, with line totals."""
    return cleaning.with_line_total(cleaning.sale_lines(ledger_2010(spark, data_dir)))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines and customers remaining after each cleaning rule, per ledger."""
    return for_each_year(spark, data_dir, cleaning.funnel)


def outlier_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the quantity and price capping limits and the number of lines outside them."""
    return outliers.build_limits_report(
        cleaning.paid_lines(ledger_2011(spark, data_dir))
    )


def capped_purchase_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the paid lines used as model input, with outliers capped and line totals added."""
    return cleaning.with_line_total(
        outliers.get_capped_paid_lines(ledger_2011(spark, data_dir))
    )


def approx_outlier_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the outlier capping limits in bounded memory."""
    return outliers.estimate_limits(cleaning.paid_lines(ledger_2011(spark, data_dir)))


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and overall distinct product, customer and invoice counts in bounded memory."""
    return sketches.estimate_distinct_counts_by_month(ledger_2011(spark, data_dir))


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that appear on at least 0.5% of all lines, using bounded memory."""
    return sketches.find_frequent_values(ledger_2011(spark, data_dir), "description")
