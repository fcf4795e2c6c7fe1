"""Queries for customer, segment and business trends across the two years."""

from pyspark.sql import DataFrame, SparkSession

from patronage.functions.dates import monthly_dates
from patronage.operators import kpis
from patronage.operators.attribution import attribute_sales
from patronage.operators.comparisons import compute_segment_transitions
from patronage.operators.history import compute_trailing_segments
from patronage.operators.rfm import segment_customers
from patronage.plans.segmentation import report_segment_changes
from patronage.plans.snapshots import backfill_segments, update_history
from patronage.queries.retailer import (
    END_OF_2010,
    END_OF_2011,
    merge_yearly_ledgers,
    ledger_2010,
    ledger_2011,
)
from patronage.session import create_scratch_folder, run_concurrently

SNAPSHOT_DATES = monthly_dates(END_OF_2010, 13)


def segment_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export customers whose segment changed year over year, grouped by receiving department."""
    old_ledger = ledger_2010(spark, data_dir)
    new_ledger = ledger_2011(spark, data_dir)
    output_folder = create_scratch_folder(spark, "segment-changes")
    return report_segment_changes(
        old_ledger, END_OF_2010, new_ledger, END_OF_2011, output_folder
    )


def segment_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year transition matrix of customer segments."""
    old_segments, new_segments = run_concurrently(
        spark,
        lambda: segment_customers(ledger_2010(spark, data_dir), END_OF_2010),
        lambda: segment_customers(ledger_2011(spark, data_dir), END_OF_2011),
    )
    return compute_segment_transitions(old_segments, new_segments)


def rfm_monthly_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill monthly RFM snapshots, each covering the trailing year."""
    folder = create_scratch_folder(spark, "snapshots")
    return backfill_segments(
        merge_yearly_ledgers(spark, data_dir), SNAPSHOT_DATES, folder
    )


def segment_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the monthly snapshots into an SCD Type 2 history of customer segments."""
    folder = create_scratch_folder(spark, "history")
    backfill_segments(merge_yearly_ledgers(spark, data_dir), SNAPSHOT_DATES, folder)
    return update_history(spark, folder)


def segment_sales_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each segment's response rate and revenue in the month after each snapshot."""
    ledger, (*snapshot_dates, end_date) = (
        merge_yearly_ledgers(spark, data_dir),
        SNAPSHOT_DATES,
    )
    return attribute_sales(
        compute_trailing_segments(ledger, snapshot_dates),
        ledger,
        snapshot_dates,
        end_date,
    )


def monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue, active and new customers, average order value and repeat rate."""
    return kpis.compute_monthly_kpis(merge_yearly_ledgers(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and cumulative spend per customer for each monthly acquisition cohort."""
    return kpis.compute_cohort_retention(merge_yearly_ledgers(spark, data_dir))
