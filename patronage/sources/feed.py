"""Readers for the live feed: ledger lines with a line ID and a posting timestamp.

Delivery is at-least-once. Duplicates are identical in all columns and may arrive arbitrarily late.
"""

import re

from pyspark.sql import DataFrame, SparkSession

from patronage.files import SharedPath
from patronage.sources.ledger import LEDGER_SCHEMA

FEED_SCHEMA = f"line_id bigint, posted_at timestamp_ntz, {LEDGER_SCHEMA}"


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read all delivered lines as a batch, including duplicates."""
    return spark.read.schema(FEED_SCHEMA).parquet(path)


def stream_feed(
    spark: SparkSession, path: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the feed from a Parquet folder or file, including duplicates."""
    if SharedPath(spark, path).is_file():
        # The file source accepts only directories and globs, so turn a single file's path into a glob.
        path = re.sub(r"[^/]+$", r"{\g<0>}", path)
    reader = spark.readStream.schema(FEED_SCHEMA).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


def deduplicate_lines(deliveries: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate lines and return the given columns, projecting first to reduce the shuffle."""
    return deliveries.select("line_id", *columns).distinct().drop("line_id")
