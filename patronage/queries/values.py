"""Queries for historical customer lifetime value (CLTV)."""

from pyspark.sql import DataFrame, SparkSession

from patronage.operators import historical
from patronage.operators.comparisons import (
    crosstab_segments_by_tier,
    compute_tier_migration,
)
from patronage.operators.customers import compute_cancellation_shares
from patronage.operators.profiling import profile_segments
from patronage.operators.shared import SharedScanAnalyses
from patronage.plans import valuation
from patronage.queries.retailer import END_OF_2010, ledger_2010, ledger_2011
from patronage.session import create_scratch_folder, run_concurrently


def historical_cltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and export each customer's historical lifetime value and tier."""
    output_folder = create_scratch_folder(spark, "historical-value")
    return valuation.export_historical_value(
        ledger_2010(spark, data_dir), output_folder
    )


def repeat_churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the repeat purchase rate and its complement, the churn rate."""
    return historical.compute_repeat_rates(
        historical.aggregate_customer_spending(ledger_2010(spark, data_dir))
    )


def top_cltv_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five customers with the highest historical CLTV."""
    return historical.get_top_customers(_compute_customer_values(spark, data_dir), 5)


def bottom_cltv_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five customers with the lowest historical CLTV."""
    return historical.get_bottom_customers(_compute_customer_values(spark, data_dir), 5)


def cltv_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by CLTV and compute the cumulative share of total CLTV."""
    return historical.rank_customers_by_value(_compute_customer_values(spark, data_dir))


def cltv_tier_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean and sum of each value measure per tier."""
    customer_values = historical.historical_value(ledger_2010(spark, data_dir))
    return profile_segments(customer_values, historical.MEASURES)


def cltv_tier_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's value tier in both years and the direction of change."""
    old_values, new_values = run_concurrently(
        spark,
        lambda: historical.historical_value(ledger_2010(spark, data_dir)),
        lambda: historical.historical_value(ledger_2011(spark, data_dir)),
    )
    return compute_tier_migration(old_values, new_values)


def segment_tier_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate segments by value tier, with subtotals, to find high-value customers at risk."""
    analyses = SharedScanAnalyses(ledger_2010(spark, data_dir), END_OF_2010)
    return crosstab_segments_by_tier(
        *run_concurrently(spark, analyses.segments, analyses.historical_values)
    )


def cancellation_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cancelled share of each customer's gross spend, which other analyses don't deduct."""
    return compute_cancellation_shares(ledger_2010(spark, data_dir))


def approx_cltv_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign tiers in fewer passes, using approximate quantiles with up to 0.1% rank error."""
    customer_values = historical.historical_value(
        ledger_2010(spark, data_dir), strict=False, rank_error=0.001
    )
    return customer_values.select("customer_id", "total_price", "cltv", "segment")


def _compute_customer_values(spark: SparkSession, data_dir: str) -> DataFrame:
    customer_values = historical.compute_customer_cltv(ledger_2010(spark, data_dir))
    return customer_values.select(
        "customer_id", "total_transaction", "total_price", "cltv"
    )
