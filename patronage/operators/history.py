"""Trailing-window RFM segmentation runs and the SCD Type 2 segment history built from them."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.dates import add_months, count_dates_reached, is_in_period
from patronage.functions.rows import explode_records
from patronage.operators import rfm
from patronage.operators.cleaning import sale_lines
from patronage.operators.customers import (
    merge_partial_totals,
    aggregate_customer_invoices,
)
from patronage.session import materialize

HISTORY_SCHEMA = "customer_id bigint, segment string, valid_from date, valid_to date, is_current boolean"


def compute_trailing_segments(
    ledger: DataFrame, run_dates: Sequence[date], months: int = 12
) -> DataFrame:
    """Segment customers over the ``months`` before each run date (``as_of``), in a single scan."""
    totals = _aggregate_trailing_totals(sale_lines(ledger), sorted(run_dates), months)
    metrics = rfm.filter_paying_customers(
        rfm.compute_metrics_from_totals(totals, F.col("as_of"), "as_of")
    )
    segments = rfm.with_segments_within(materialize(metrics), "as_of")
    return segments.select("as_of", "customer_id", *rfm.METRICS, "segment")


def build_segment_history(runs: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    """Build an SCD Type 2 history by collapsing a customer's consecutive runs in the same segment.

    ``runs`` holds the segmentations for ``run_dates``. ``valid_to`` is the date of the first run in
    which the row no longer applies, or null for current rows.
    """
    calendar = F.lit(sorted(run_dates))
    next_run = F.get(calendar, F.array_position(calendar, F.col("as_of")).cast("int"))
    customer_window = Window.partitionBy("customer_id").orderBy("as_of")
    is_continuation = (F.lag("segment").over(customer_window) == F.col("segment")) & (
        F.lag("next_run").over(customer_window) == F.col("as_of")
    )
    return (
        runs.select("customer_id", "segment", "as_of", next_run.alias("next_run"))
        .withColumn("start", F.when(is_continuation, None).otherwise(F.col("as_of")))
        .withColumn("valid_from", F.max("start").over(customer_window))
        .groupBy("customer_id", "segment", "valid_from")
        .agg(F.max_by("next_run", "as_of").alias("valid_to"))
        .withColumn("is_current", F.col("valid_to").isNull())
    )


def merge_run_into_history(
    history: DataFrame, run: DataFrame, as_of: date
) -> DataFrame:
    """Merge a segmentation run into the SCD Type 2 history. The merge is idempotent.

    The current rows of changed and absent customers are closed, and changed and new customers get
    a new current row. Closed rows pass through without a shuffle.
    """
    joined = history.filter("is_current").join(
        run.select("customer_id", F.col("segment").alias("new_segment")),
        "customer_id",
        "full",
    )
    is_changed = ~F.col("segment").eqNullSafe(F.col("new_segment"))
    existing_record = {
        "segment": F.col("segment"),
        "valid_from": F.col("valid_from"),
        "valid_to": F.when(is_changed, as_of),
    }
    new_record = {
        "segment": F.when(is_changed, F.col("new_segment")),
        "valid_from": as_of,
        "valid_to": None,
    }
    updated = (
        joined.select("customer_id", explode_records([existing_record, new_record]))
        .filter(F.col("segment").isNotNull())
        .withColumn("is_current", F.col("valid_to").isNull())
    )
    return history.filter(~F.col("is_current")).unionByName(updated)


def _aggregate_trailing_totals(
    lines: DataFrame, run_dates: Sequence[date], months: int
) -> DataFrame:
    """Aggregate customer totals over each run's trailing period.

    Each line belongs to a contiguous range of runs. Totals are keyed by range through all shuffles
    and exploded to individual runs only at the end, within the customer's partition.
    """
    period_starts = [add_months(run_date, -months) for run_date in run_dates]
    lines_with_run_range = lines.filter(
        is_in_period("invoice_ts", period_starts[0], run_dates[-1])
    ).withColumns(
        {
            "first_run": count_dates_reached("invoice_ts", run_dates),
            "last_run": count_dates_reached("invoice_ts", period_starts) - 1,
        }
    )
    # If an invoice spans several ranges, count it once per run, in the first range containing that run.
    invoice_window = Window.partitionBy("customer_id", "invoice_id").orderBy(
        "first_run", "last_run"
    )
    invoices = aggregate_customer_invoices(
        lines_with_run_range, "first_run", "last_run"
    ).withColumn("counted_until", F.lag("last_run", default=-1).over(invoice_window))
    # A line's range can be empty when consecutive runs are more than one trailing period apart.
    run_indices = F.when(
        F.col("first_run") <= F.col("last_run"), F.sequence("first_run", "last_run")
    )
    is_uncounted = F.col("run") > F.col("counted_until")
    run_totals = (
        merge_partial_totals(invoices, "first_run", "last_run", "counted_until")
        .repartition("customer_id")
        .withColumn("run", F.explode(run_indices))
        .withColumn(
            "total_transaction", F.when(is_uncounted, F.col("total_transaction"))
        )
    )
    return merge_partial_totals(run_totals, "run").withColumn(
        "as_of", F.lit(list(run_dates))[F.col("run")]
    )
