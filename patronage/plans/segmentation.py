"""Jobs that segment customers and export the results as CSV for the marketing team."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from patronage.operators import rfm
from patronage.operators.comparisons import segment_changes
from patronage.session import materialize, run_concurrently
from patronage.sinks.csv_files import write_csv
from patronage.sinks.run_table import RunTable
from patronage.sources.workbooks import (
    FIRST_SHEET,
    extract_ledger_lines,
    scan_workbooks,
    skipped_inputs,
)

SEGMENTS_SCHEMA = "customer_id bigint, recency bigint, frequency bigint, monetary double, segment string"


def get_segment_run_table(spark: SparkSession, folder: str) -> RunTable:
    """Return the table that stores one segmentation run per analysis date."""
    return RunTable(spark, f"{folder}/runs", SEGMENTS_SCHEMA, "as_of")


def export_segments(
    ledger: DataFrame, as_of: date, output: str | None = None
) -> DataFrame:
    """Segment a ledger's customers and, if ``output`` is set, export their metrics and segments."""
    segments = rfm.segment_customers(ledger, as_of)
    if output:
        write_csv(segments, output)
    return segments


def export_scores(ledger: DataFrame, as_of: date, output: str) -> DataFrame:
    """Export each customer's metrics with all three scores, the score code and the segment."""
    scored = rfm.score_customers(ledger, as_of)
    write_csv(scored, output)
    return scored


def export_new_customers(ledger: DataFrame, as_of: date, output: str) -> DataFrame:
    """Export the customer IDs in the ``new_customers`` segment as a campaign list."""
    customer_ids = rfm.get_new_customer_ids(rfm.segment_customers(ledger, as_of))
    write_csv(customer_ids, output)
    return customer_ids


def export_workbook_segments(
    workbooks: DataFrame, as_of: date, output: str
) -> DataFrame:
    """Segment the customers in the combined first sheets of all workbooks.

    Results are written to ``<output>/segments``, and skipped inputs are listed in ``<output>/skipped``.
    """
    scan = materialize(scan_workbooks(workbooks, [FIRST_SHEET]))
    write_csv(skipped_inputs(scan), f"{output}/skipped")
    return export_segments(extract_ledger_lines(scan), as_of, f"{output}/segments")


def report_segment_changes(
    old_ledger: DataFrame,
    old_date: date,
    new_ledger: DataFrame,
    new_date: date,
    output: str,
) -> DataFrame:
    """Segment two periods and report the customers whose segment changed.

    Both runs are stored by date in ``<output>/runs``. ``<output>/changes`` gets one CSV folder per
    new segment, for the department responsible for that segment.
    """
    if old_date >= new_date:
        raise ValueError("The new analysis date must come after the old one.")
    runs = get_segment_run_table(old_ledger.sparkSession, output)
    old_label = old_date.isoformat()
    new_label = new_date.isoformat()
    run_concurrently(
        old_ledger.sparkSession,
        lambda: runs.write(old_label, rfm.segment_customers(old_ledger, old_date)),
        lambda: runs.write(new_label, rfm.segment_customers(new_ledger, new_date)),
    )
    changes = segment_changes(runs.rows([old_label]), runs.rows([new_label]))
    write_csv(changes, f"{output}/changes", folder_per="new_segment")
    return changes
