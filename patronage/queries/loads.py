"""Ledger ingestion and export: workbooks, CSV files, overlapping sheets and monthly loads."""

from pyspark.sql import DataFrame, SparkSession

from patronage.operators import returns
from patronage.plans import ingestion
from patronage.plans.refresh import RefreshSettings, run_full_refresh
from patronage.plans.segmentation import export_workbook_segments
from patronage.queries.retailer import (
    END_OF_2010,
    END_OF_2011,
    merge_yearly_ledgers,
    feed,
    ledger_2010,
    ledger_2011,
    table,
    workbooks,
)
from patronage.session import create_scratch_folder
from patronage.sources.ledger import LEDGER_COLUMNS
from patronage.sources.workbooks import audit_workbooks


def workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the outlets' workbooks into one typed ledger, quarantining unreadable files."""
    output_dir = create_scratch_folder(spark, "workbook-ledger")
    return ingestion.ingest_workbooks(
        spark, workbooks(spark, data_dir), output_dir
    ).ledger


def workbook_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which uploads are unreadable, missing ledger sheets or duplicated."""
    return audit_workbooks(workbooks(spark, data_dir))


def workbook_rfm_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment and export the customers from the first sheet of each workbook."""
    output_dir = create_scratch_folder(spark, "workbook-segments")
    return export_workbook_segments(workbooks(spark, data_dir), END_OF_2010, output_dir)


def workbook_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three analyses end to end from the workbooks and summarise the exports."""
    settings = RefreshSettings(
        segmentation_date=END_OF_2010, prediction_date=END_OF_2011
    )
    return run_full_refresh(
        workbooks(spark, data_dir), settings, create_scratch_folder(spark, "refresh")
    )


def csv_ledger_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the trade counters' CSV files and return each record with its parse status."""
    raw_lines = table(spark, data_dir, "ledger_csv_lines")
    result = ingestion.ingest_csv(
        spark, raw_lines, create_scratch_folder(spark, "csv-ledger")
    )
    all_records = result.ledger.unionByName(result.set_aside, allowMissingColumns=True)
    return all_records.select("record_id", "status", *LEDGER_COLUMNS)


def ledger_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the latest ledger as CSV for downstream tools and read it back."""
    return ingestion.export_ledger(
        ledger_2011(spark, data_dir), create_scratch_folder(spark, "ledger-csv")
    )


def ledger_sheet_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the two yearly sheets into one stored ledger, deduplicating their overlapping days."""
    output_dir = create_scratch_folder(spark, "merged-ledger")
    ingestion.merge_into_ledger(ledger_2010(spark, data_dir), output_dir)
    return ingestion.merge_into_ledger(ledger_2011(spark, data_dir), output_dir)


def customer_totals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer totals table from the ledger, then upsert the feed in monthly batches."""
    return ingestion.update_customer_totals(
        ledger_2011(spark, data_dir),
        feed(spark, data_dir),
        create_scratch_folder(spark, "totals"),
    )


def cancellation_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match both years' cancellations to their original sales and write the sales net of returns."""
    return ingestion.write_net_sales(
        merge_yearly_ledgers(spark, data_dir), create_scratch_folder(spark, "net-sales")
    )


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return rate per product to identify frequently returned items."""
    return returns.compute_product_return_rates(
        returns.match_cancellations(merge_yearly_ledgers(spark, data_dir))
    )
