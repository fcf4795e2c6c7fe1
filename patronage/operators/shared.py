"""Run several analyses of one ledger from a single scan."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.amounts import line_total
from patronage.operators import historical, lifetime, outliers, rfm
from patronage.operators.binning import with_tiers
from patronage.operators.cleaning import has_price, has_quantity, paid_lines, sale_lines
from patronage.operators.customers import (
    AggregationScope,
    select_scope_totals,
    aggregate_totals_by_scope,
)
from patronage.session import materialize


class SharedScanAnalyses:
    """Aggregate customer totals in one pass for analyses that each filter the ledger differently.

    Each result matches that of running the analysis on its own. ``with_summary`` adds the lifetime
    summary, which needs one extra scan to compute its outlier capping limits.
    """

    def __init__(self, ledger: DataFrame, as_of: date, with_summary: bool = False):
        scopes = {
            "sales": AggregationScope(F.lit(True), line_total()),
            "orders": AggregationScope(has_quantity(), line_total()),
        }
        if with_summary:
            capped_amount = outliers.capped_line_amount(
                outliers.compute_limits(paid_lines(ledger))
            )
            is_model_input = has_quantity() & has_price() & lifetime.is_before(as_of)
            scopes["modelled"] = AggregationScope(
                is_model_input, capped_amount, exact=False
            )
        self._totals = materialize(
            aggregate_totals_by_scope(sale_lines(ledger), scopes)
        )
        self._as_of = as_of

    def segments(self) -> DataFrame:
        metrics = rfm.compute_metrics_from_totals(
            select_scope_totals(self._totals, "sales"), self._as_of
        )
        return rfm.with_segments(rfm.filter_paying_customers(metrics))

    def historical_values(self) -> DataFrame:
        spending = historical.select_spending_columns(
            select_scope_totals(self._totals, "orders")
        )
        return with_tiers(historical.with_cltv_measures(spending), "cltv")

    def lifetime_summary(self) -> DataFrame:
        return lifetime.build_summary_from_totals(
            select_scope_totals(self._totals, "modelled"), self._as_of
        )
