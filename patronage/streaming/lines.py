"""Feed jobs that append each line to an output table exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.amounts import line_total
from patronage.operators import outliers
from patronage.operators.cleaning import (
    is_cancellation,
    is_complete,
    paid_lines,
    with_line_total,
)
from patronage.sinks.run_table import RunTable
from patronage.sources.feed import FEED_SCHEMA
from patronage.streaming.job import FeedJob
from patronage.streaming.state import deduplicate_stream


def load_or_compute_limits(
    ledger: DataFrame, folder: str
) -> dict[str, outliers.OutlierLimits]:
    """Load a job's outlier limits, computing them from the ledger and saving them on first use."""
    spark = ledger.sparkSession
    limits_table = RunTable(spark, f"{folder}/limits", outliers.LIMITS_SCHEMA)
    if limits_table.finished():
        return outliers.limits_from_table(limits_table.latest())
    limits = outliers.compute_limits(paid_lines(ledger))
    limits_table.write("ledger", outliers.limits_to_table(spark, limits))
    return limits


class LedgerIngest(FeedJob):
    """Appends sales and cancellations to ``ledger``, and incomplete lines to ``quarantine``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = f"{FEED_SCHEMA}, status string, total_price double"
        self.ledger = RunTable(spark, f"{folder}/ledger", schema, "batch")
        self.quarantine = RunTable(spark, f"{folder}/quarantine", schema, "batch")

    def transform(self, feed_df: DataFrame) -> DataFrame:
        complete = is_complete()
        status = F.when(~complete, "incomplete").when(is_cancellation(), "cancelled")
        return deduplicate_stream(feed_df).withColumns(
            {
                "status": status.otherwise("sale"),
                "total_price": F.when(complete, line_total()),
            }
        )

    def store(self, batch_df: DataFrame, batch_label: str) -> None:
        incomplete = F.col("status") == "incomplete"
        batch_df.persist()
        try:
            self.ledger.write(batch_label, batch_df.filter(~incomplete))
            self.quarantine.write(batch_label, batch_df.filter(incomplete))
        finally:
            batch_df.unpersist()

    def result(self) -> DataFrame:
        return self.ledger.rows().unionByName(self.quarantine.rows())


class OutlierCapping(FeedJob):
    """Caps and flags outliers in paid lines, using fixed limits from a historical ledger."""

    def __init__(self, ledger: DataFrame, folder: str):
        super().__init__(ledger.sparkSession, folder)
        schema = (
            "line_id bigint, customer_id bigint, quantity double, unit_price double, "
            "total_price double, was_capped boolean"
        )
        self._lines = RunTable(self.spark, f"{folder}/lines", schema, "batch")
        self._ledger = ledger
        self._limits = {}

    def prepare(self) -> None:
        self._limits = load_or_compute_limits(self._ledger, self.folder)

    def transform(self, feed_df: DataFrame) -> DataFrame:
        columns = outliers.CAPPED_COLUMNS
        lines = deduplicate_stream(
            paid_lines(feed_df).select("line_id", "customer_id", *columns)
        )
        capped_values = F.array(
            *(outliers.cap_column(name, self._limits) for name in columns)
        )
        flagged_lines = lines.withColumn(
            "was_capped", capped_values != F.array(*columns)
        )
        return with_line_total(outliers.cap_outliers(flagged_lines, self._limits))

    def store(self, batch_df: DataFrame, batch_label: str) -> None:
        self._lines.write(batch_label, batch_df)

    def result(self) -> DataFrame:
        return self._lines.rows()
