"""Readers for the retailer's Parquet tables, and the analysis date for each dataset."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.frames import union_all
from patronage.operators.lifetime import purchase_histories, summarize_lifetimes
from patronage.operators.merging import merge_sheets
from patronage.sources.feed import read_feed, stream_feed
from patronage.sources.ledger import read_ledger

# The analysis date for each yearly ledger is two days after its last invoice date.
END_OF_2010 = date(2010, 12, 11)
END_OF_2011 = date(2011, 12, 11)
END_OF_WAREHOUSE = date(2001, 8, 3)


def table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(_path(data_dir, table_name))


def ledger_2010(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_ledger(spark, _path(data_dir, "ledger_2010"))


def ledger_2011(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_ledger(spark, _path(data_dir, "ledger_2011"))


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, _path(data_dir, "ledger_feed"))


def read_live_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_feed(spark, _path(data_dir, "ledger_feed"))


def workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "ledger_workbooks")


def merge_yearly_ledgers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both ledgers, dropping lines with a null timestamp and deduplicating the overlap."""
    sheets = ledger_2010(spark, data_dir), ledger_2011(spark, data_dir)
    return merge_sheets(
        *(sheet.filter(F.col("invoice_ts").isNotNull()) for sheet in sheets)
    )


def repeat_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lifetime summary for repeat customers in the latest ledger."""
    return summarize_lifetimes(ledger_2011(spark, data_dir), END_OF_2011)


def load_repeat_purchase_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load repeat customers' purchase histories from the latest ledger, without order values."""
    return purchase_histories(ledger_2011(spark, data_dir), END_OF_2011)


def for_each_year(
    spark: SparkSession, data_dir: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to each yearly ledger and union the results, tagged by ``ledger_name``."""
    return union_all(
        transform(read_ledger(spark, _path(data_dir, ledger_name))).select(
            F.lit(ledger_name).alias("ledger_name"), "*"
        )
        for ledger_name in ("ledger_2010", "ledger_2011")
    )


def _path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"
