"""Feed jobs that bootstrap from a ledger and publish a rescored snapshot after every micro-batch.

All customers are rescored, not only those with new lines, because the analysis time and the score
bin edges change. Scoring reads the stored customer totals, never the ledger lines.
"""

from abc import abstractmethod
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.models.parameters import Horizon, ValueModels
from patronage.models.scoring import with_predictions
from patronage.operators import rfm
from patronage.operators.cleaning import paid_lines, sale_lines
from patronage.operators.customers import PURCHASE_COLUMNS
from patronage.operators.lifetime import build_summary_from_totals
from patronage.operators.outliers import cap_outliers
from patronage.sinks.run_table import RunTable, sequence_label
from patronage.sinks.totals_table import CustomerTotalsTable
from patronage.streaming.job import FeedJob
from patronage.streaming.lines import load_or_compute_limits
from patronage.streaming.state import deduplicate_stream

# The analysis time is midnight this many days after the date of the latest sale.
ANALYSIS_LAG_DAYS = 2


class Rescoring(FeedJob):
    """Maintains customer totals and writes a full snapshot to ``published`` for each micro-batch."""

    schema: ClassVar[str]
    exact_amounts: ClassVar[bool]

    def __init__(self, ledger: DataFrame, folder: str):
        super().__init__(ledger.sparkSession, folder)
        self.published = RunTable(
            self.spark, f"{folder}/published", self.schema, "batch"
        )
        self._totals = CustomerTotalsTable(
            self.spark, f"{folder}/totals", self.exact_amounts
        )
        self._ledger = ledger

    @abstractmethod
    def clean(self, lines: DataFrame) -> DataFrame:
        """Return the lines to include in the totals. Applied to both the ledger and the feed."""

    @abstractmethod
    def score(self, totals: DataFrame, as_of: Column) -> DataFrame:
        """Compute the snapshot to publish from all customers' totals."""

    def prepare(self) -> None:
        self._totals.apply(0, self.clean(self._ledger))

    def transform(self, feed_df: DataFrame) -> DataFrame:
        return deduplicate_stream(
            self.clean(feed_df).select("line_id", *PURCHASE_COLUMNS)
        )

    def store(self, batch_df: DataFrame, batch_label: str) -> None:
        if not self._totals.apply(int(batch_label) + 1, batch_df):
            # The totals already include this batch, but it must be consumed to update the state store.
            batch_df.count()
        self._publish(batch_label)

    def catch_up(self, feed_df: DataFrame) -> DataFrame:
        self.start(feed_df).awaitTermination()
        if not self.published.count():
            # No feed data has arrived yet, so publish a ledger-only snapshot as the first batch.
            self._publish(sequence_label(0))
        return self.result()

    def result(self) -> DataFrame:
        return self.published.rows(
            [
                sequence_label(batch_id)
                for batch_id in range(self.published.count())[-1:]
            ]
        )

    def _publish(self, batch_label: str) -> None:
        totals = self._totals.read().persist()
        try:
            # Use epoch days because Python dates end at year 9999. With no customers, any date works.
            last_sale_day = (
                totals.agg(F.unix_date(F.max("last_invoice_ts").cast("date"))).first()[
                    0
                ]
                or 0
            )
            as_of = F.date_from_unix_date(F.lit(last_sale_day + ANALYSIS_LAG_DAYS))
            self.published.write(batch_label, self.score(totals, as_of))
        finally:
            totals.unpersist()


class SegmentRefresh(Rescoring):
    """Publishes every paying customer's RFM metrics and segment.

    Duplicate bin edges in one batch may resolve in the next, so the batch is still published, with
    some scores unused. :meth:`catch_up` raises if duplicate edges remain at the end of the feed.
    """

    schema = (
        "customer_id bigint, as_of date, recency bigint, frequency bigint, monetary double, "
        "segment string"
    )
    exact_amounts = True

    def clean(self, lines: DataFrame) -> DataFrame:
        return sale_lines(lines)

    def score(self, totals: DataFrame, as_of: Column) -> DataFrame:
        metrics = rfm.filter_paying_customers(
            rfm.compute_metrics_from_totals(totals, as_of)
        )
        return rfm.with_segments(metrics, strict=False).withColumn("as_of", as_of)

    def catch_up(self, feed_df: DataFrame) -> DataFrame:
        segments = super().catch_up(feed_df)
        rfm.validate_distinct_edges(segments)
        return segments


class ValueRefresh(Rescoring):
    """Publishes each repeat customer's predicted CLV using the given models and the ledger's caps."""

    schema = (
        "customer_id bigint, recency double, t_weeks double, frequency bigint, monetary double, "
        "expected_purc_3_month double, clv double"
    )
    exact_amounts = False

    def __init__(
        self,
        ledger: DataFrame,
        models: ValueModels,
        folder: str,
        horizon: Horizon = Horizon(),
    ):
        super().__init__(ledger, folder)
        self._models = models
        self._horizon = horizon
        self._limits = {}

    def prepare(self) -> None:
        self._limits = load_or_compute_limits(self._ledger, self.folder)
        super().prepare()

    def clean(self, lines: DataFrame) -> DataFrame:
        return cap_outliers(paid_lines(lines), self._limits)

    def score(self, totals: DataFrame, as_of: Column) -> DataFrame:
        return with_predictions(
            build_summary_from_totals(totals, as_of), self._models, self._horizon
        )
