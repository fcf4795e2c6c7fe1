"""Feed jobs that maintain running totals. Each micro-batch upserts only the rows it changed."""

from collections.abc import Sequence
from datetime import date
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.amounts import exact_sum, line_total
from patronage.functions.dates import to_naive_timestamp
from patronage.functions.labels import LAPSED_SEGMENTS
from patronage.operators import rfm
from patronage.operators.cleaning import order_lines, sale_lines
from patronage.operators.profiling import aggregate_invoice_totals
from patronage.sinks.run_table import RunTable
from patronage.sinks.upsert_table import UpsertTable
from patronage.streaming.job import FeedJob
from patronage.streaming.state import aggregate_with_distinct_counts, deduplicate_stream


class RunningTotals(FeedJob):
    """A streaming aggregate whose updates are upserted into ``table``."""

    output_mode = "update"
    schema: ClassVar[str]
    keys: ClassVar[Sequence[str]]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = UpsertTable(spark, f"{folder}/table", self.schema, self.keys)

    def store(self, batch_df: DataFrame, batch_label: str) -> None:
        self.table.upsert(batch_label, batch_df)

    def result(self) -> DataFrame:
        return self.table.read()


class InvoiceTotals(RunningTotals):
    """Tracks each invoice's line count, total amount and latest posting time.

    Includes cancellations and incomplete lines.
    """

    schema = "invoice_id string, line_count bigint, total_price double, last_posted_at timestamp_ntz"
    keys = ("invoice_id",)

    def transform(self, feed_df: DataFrame) -> DataFrame:
        lines = feed_df.select(
            "line_id", "invoice_id", "quantity", "unit_price", "posted_at"
        )
        return aggregate_invoice_totals(
            deduplicate_stream(lines),
            F.count("*").alias("line_count"),
            F.max("posted_at").alias("last_posted_at"),
        )


class DailyFigures(RunningTotals):
    """Tracks customers, invoices and revenue by sale date and country. Late data updates past days."""

    schema = (
        "sale_date date, country string, customers bigint, invoices bigint, revenue double, "
        "average_order_value double"
    )
    keys = ("sale_date", "country")

    def transform(self, feed_df: DataFrame) -> DataFrame:
        sale_date = F.col("invoice_ts").cast("date").alias("sale_date")
        lines = order_lines(feed_df).select(
            "line_id", sale_date, "country", "customer_id", "invoice_id", _line_amount()
        )
        distinct_columns = {"customers": "customer_id", "invoices": "invoice_id"}
        daily_totals = aggregate_with_distinct_counts(
            lines, self.keys, distinct_columns, [_total_spend("revenue")]
        )
        return daily_totals.withColumn(
            "average_order_value", F.col("revenue") / F.col("invoices")
        )


class CustomerMetrics(RunningTotals):
    """Tracks each customer's last purchase time, invoice count and total spend."""

    schema = "customer_id bigint, last_invoice_ts timestamp_ntz, frequency bigint, monetary double"
    keys = ("customer_id",)

    def transform(self, feed_df: DataFrame) -> DataFrame:
        lines = sale_lines(feed_df).select(
            "line_id", "customer_id", "invoice_id", "invoice_ts", _line_amount()
        )
        measures = [
            F.max("invoice_ts").alias("last_invoice_ts"),
            _total_spend("monetary"),
        ]
        return aggregate_with_distinct_counts(
            lines, self.keys, {"frequency": "invoice_id"}, measures
        )


class WinbackAlerts(RunningTotals):
    """Maintains one alert per lapsed customer who reorders, with their return time and spend since.

    Lapsed customers are identified once, by segmenting the ledger at ``as_of``.
    """

    schema = "customer_id bigint, segment string, returned_at timestamp_ntz, spend_since double"
    keys = ("customer_id",)

    def __init__(self, ledger: DataFrame, as_of: date, folder: str):
        super().__init__(ledger.sparkSession, folder)
        self._lapsed = RunTable(
            self.spark, f"{folder}/lapsed", "customer_id bigint, segment string"
        )
        self._ledger = ledger
        self._as_of = as_of

    def prepare(self) -> None:
        if not self._lapsed.finished():
            segments = rfm.segment_customers(self._ledger, self._as_of)
            self._lapsed.write("ledger", rfm.members(segments, *LAPSED_SEGMENTS))

    def transform(self, feed_df: DataFrame) -> DataFrame:
        recent_lines = order_lines(feed_df).filter(
            F.col("invoice_ts") >= to_naive_timestamp(self._as_of)
        )
        return (
            deduplicate_stream(
                recent_lines.select(
                    "line_id", "customer_id", "invoice_ts", _line_amount()
                )
            )
            .groupBy("customer_id")
            .agg(F.min("invoice_ts").alias("returned_at"), _total_spend("spend_since"))
        )

    def store(self, batch_df: DataFrame, batch_label: str) -> None:
        # Joining after the aggregation leaves one row per customer on both sides, avoiding skew.
        # Materialise the batch first, as a join against an empty table would be optimised away.
        batch_df.persist().count()
        try:
            super().store(
                batch_df.join(self._lapsed.latest(), "customer_id"), batch_label
            )
        finally:
            batch_df.unpersist()


def _line_amount() -> Column:
    return line_total().alias("amount")


def _total_spend(alias: str) -> Column:
    return exact_sum(F.col("amount")).cast("double").alias(alias)
