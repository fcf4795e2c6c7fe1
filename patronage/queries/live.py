"""Streaming jobs that run until all available data in the live feed has been processed."""

from pyspark.sql import DataFrame, SparkSession

from patronage.models.parameters import PUBLISHED_MODELS
from patronage.queries.retailer import END_OF_2011, ledger_2011, read_live_feed
from patronage.session import create_scratch_folder
from patronage.streaming.lines import LedgerIngest, OutlierCapping
from patronage.streaming.rescoring import SegmentRefresh, ValueRefresh
from patronage.streaming.totals import (
    CustomerMetrics,
    DailyFigures,
    InvoiceTotals,
    WinbackAlerts,
)


def stream_ledger_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each line exactly once, classifying it as a sale, cancellation or incomplete line."""
    job = LedgerIngest(spark, create_scratch_folder(spark, "live-ledger"))
    return job.catch_up(read_live_feed(spark, data_dir))


def stream_invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running invoice totals, handling late and duplicate lines."""
    job = InvoiceTotals(spark, create_scratch_folder(spark, "live-invoices"))
    return job.catch_up(read_live_feed(spark, data_dir))


def stream_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily revenue, invoice counts and customer counts by country."""
    job = DailyFigures(spark, create_scratch_folder(spark, "live-days"))
    return job.catch_up(read_live_feed(spark, data_dir))


def stream_rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each customer's last purchase timestamp, invoice count and total spend."""
    job = CustomerMetrics(spark, create_scratch_folder(spark, "live-metrics"))
    return job.catch_up(read_live_feed(spark, data_dir))


def stream_segment_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap from the latest ledger and republish all customer segments as new data arrives."""
    job = SegmentRefresh(
        ledger_2011(spark, data_dir), create_scratch_folder(spark, "live-segments")
    )
    return job.catch_up(read_live_feed(spark, data_dir))


def stream_outlier_capping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap and flag outliers in the stream using limits computed from the latest ledger."""
    job = OutlierCapping(
        ledger_2011(spark, data_dir), create_scratch_folder(spark, "live-caps")
    )
    return job.catch_up(read_live_feed(spark, data_dir))


def stream_winback_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a marketing alert when a customer from a lapsed segment buys again."""
    output_dir = create_scratch_folder(spark, "live-alerts")
    job = WinbackAlerts(ledger_2011(spark, data_dir), END_OF_2011, output_dir)
    return job.catch_up(read_live_feed(spark, data_dir))


def stream_clv_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh CLV predictions using the published models, without refitting."""
    output_dir = create_scratch_folder(spark, "live-values")
    job = ValueRefresh(ledger_2011(spark, data_dir), PUBLISHED_MODELS, output_dir)
    return job.catch_up(read_live_feed(spark, data_dir))
