"""Idempotent ingestion jobs that load lines into tables. Rerunning a job never duplicates lines."""

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.files import SharedPath
from patronage.functions.dates import between, month_start
from patronage.operators.cleaning import order_lines
from patronage.operators.merging import find_missing_lines
from patronage.operators.returns import match_cancellations
from patronage.session import spread
from patronage.sinks.csv_files import read_csv, write_csv
from patronage.sinks.run_table import RunTable, sequence_label
from patronage.sinks.totals_table import CustomerTotalsTable
from patronage.sources import workbooks as books
from patronage.sources.csv_lines import parse_csv_lines, read_csv_lines
from patronage.sources.ledger import (
    LEDGER_COLUMNS,
    LEDGER_SCHEMA,
    conform_to_ledger_schema,
)


class Load(NamedTuple):
    """The result of a load: the typed ledger lines, and the rejected inputs with their reasons."""

    ledger: DataFrame
    set_aside: DataFrame


def ingest_workbooks(
    spark: SparkSession,
    workbooks: DataFrame | str,
    output: str,
    sheets: Collection[int | str] | None = None,
) -> Load:
    """Load a folder or table of workbooks into the Parquet ledger ``<output>/area=ledger``.

    ``sheets`` selects sheets by index or name; by default all sheets are loaded. Unreadable files
    and sheets without the ledger header don't fail the load: ``<output>/area=skipped`` lists them.
    """
    if isinstance(workbooks, str):
        workbooks = books.read_workbook_folder(spark, workbooks)
    scan = books.scan_workbooks(workbooks, sheets)
    area = F.when(books.is_ledger_line(), "ledger").when(
        F.col("problem").isNotNull(), "skipped"
    )
    stored = _write_partitioned_by_area(scan.filter(area.isNotNull()), area, output)
    return Load(
        books.extract_ledger_lines(stored.filter("area = 'ledger'")),
        books.skipped_inputs(stored.filter("area = 'skipped'")),
    )


def ingest_csv(spark: SparkSession, lines: DataFrame | str, output: str) -> Load:
    """Load a folder of CSV files, or a table of their lines, into ``<output>/area=ledger``.

    Malformed lines go to ``<output>/area=quarantine`` with their file, line number, text and reason.
    Header lines go to ``<output>/area=headers``, so that every input line is accounted for.
    """
    lines = (
        read_csv_lines(spark, lines)
        if isinstance(lines, str)
        else spread(lines, "record_id")
    )
    is_ok = F.col("status") == "ok"
    area = F.when(is_ok, "ledger").when(F.col("status") == "header", "headers")
    parsed = parse_csv_lines(lines).withColumn(
        "raw_line", F.when(~is_ok, F.col("raw_line"))
    )
    stored = _write_partitioned_by_area(parsed, area.otherwise("quarantine"), output)
    metadata_columns = ("record_id", "file_name", "line_no", "status")
    return Load(
        stored.filter("area = 'ledger'").select(*metadata_columns, *LEDGER_COLUMNS),
        stored.filter("area != 'ledger'").select(
            *metadata_columns, "raw_line", "reason"
        ),
    )


def export_ledger(ledger: DataFrame, output: str) -> DataFrame:
    """Write a ledger as CSV and return the output, read back with the ledger schema."""
    write_csv(spread(conform_to_ledger_schema(ledger).select(*LEDGER_COLUMNS)), output)
    return read_csv(ledger.sparkSession, output, LEDGER_SCHEMA)


def merge_into_ledger(sheet: DataFrame, folder: str) -> DataFrame:
    """Append the sheet's lines that are missing from the stored ledger, and return the full ledger.

    New lines are written as one new part, so existing lines are never rewritten. An interrupted merge
    leaves an incomplete part that readers ignore and the next merge overwrites.
    """
    table = RunTable(sheet.sparkSession, folder, LEDGER_SCHEMA, "part")
    parts = table.finished()
    new_lines = (
        find_missing_lines(table.rows(parts), sheet)
        if parts
        else conform_to_ledger_schema(sheet)
    )
    table.write(sequence_label(len(parts)), new_lines)
    return table.rows()


def update_customer_totals(
    ledger: DataFrame, feed: DataFrame, folder: str
) -> DataFrame:
    """Incrementally update the customer totals table and return it.

    The ledger is the initial load, followed by one batch per calendar month of feed postings. New
    lines are identified using the stored line IDs, so ``feed`` may be cumulative or incremental, and
    may include late or out-of-order data. A month with exactly the same lines as an earlier batch is
    skipped without a shuffle, so an interrupted job resumes at the first incomplete batch.
    """
    table = CustomerTotalsTable(ledger.sparkSession, folder)
    table_path = SharedPath(ledger.sparkSession, folder)
    table.apply(0, order_lines(ledger))
    monthly_batches = feed.groupBy(month_start("posted_at").alias("month")).agg(
        F.min("posted_at").cast("string").alias("first"),
        F.max("posted_at").cast("string").alias("last"),
        F.concat_ws(
            "_", F.count("*"), F.sum(F.xxhash64("line_id").cast("decimal(28,0)"))
        ).alias("contents"),
    )
    for start_ts, end_ts, fingerprint in sorted(
        monthly_batches.drop("month").collect()
    ):
        if not table_path.holds(marker := f"months/{fingerprint}"):
            table.add_deliveries(
                order_lines(feed).filter(between("posted_at", start_ts, end_ts))
            )
            table_path.touch(marker)
    return table.read().withColumn("total_price", F.col("total_price").cast("double"))


def write_net_sales(ledger: DataFrame, output: str) -> DataFrame:
    """Match cancellations to sales, overwrite ``output`` with the result, and return all its rows.

    ``area=net_sales`` holds the sales net of returns, ``area=unmatched`` the cancellations with
    units not matched to any sale, and ``area=matched`` the remaining cancellations.
    """
    area = F.when(F.col("kind") == "sale", "net_sales").when(
        F.col("open_units") > 0, "unmatched"
    )
    return _write_partitioned_by_area(
        match_cancellations(ledger), area.otherwise("matched"), output
    ).drop("area")


def _write_partitioned_by_area(df: DataFrame, area: Column, output: str) -> DataFrame:
    """Write valid and rejected rows in one job, so the input is parsed once and the outputs stay consistent."""
    SharedPath(df.sparkSession, output).require_only("area=*")
    labelled = df.withColumn("area", area)
    writer = labelled.write.option("partitionOverwriteMode", "static")
    writer.parquet(output, "overwrite", partitionBy="area")
    return df.sparkSession.read.schema(labelled.schema).parquet(output)
