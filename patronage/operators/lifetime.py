"""The lifetime summary: four per-customer features used by the predictive models.

Two of the names are defined differently here than in the RFM scores:

* ``recency``: weeks from the first purchase to the last one
* ``t_weeks``: weeks from the first purchase to the analysis time
* ``frequency``: distinct invoices, including the first
* ``monetary``: mean capped spend per invoice

Durations are floored to whole days before conversion to weeks.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.dates import (
    DAYS_PER_WEEK,
    count_dates_reached,
    elapsed_days,
    to_naive_timestamp,
)
from patronage.operators.cleaning import paid_lines
from patronage.operators.customers import (
    PURCHASE_COLUMNS,
    AggregationScope,
    aggregate_customer_totals,
    aggregate_totals_by_scope,
    aggregate_totals_with_country,
)
from patronage.operators.outliers import (
    CAPPED_COLUMNS,
    OutlierLimits,
    get_capped_paid_lines,
    capped_line_amount,
    compute_series_limits,
)
from patronage.operators.quantiles import compute_value_counts
from patronage.sources.feed import deduplicate_lines

SUMMARY_COLUMNS = ("recency", "t_weeks", "frequency", "monetary")


def is_before(as_of: date) -> Column:
    """Return whether a line is dated before the analysis time."""
    return F.col("invoice_ts") < to_naive_timestamp(as_of)


def compute_lifetimes_from_totals(
    totals: DataFrame, as_of: date | Column, *extra_columns: str
) -> DataFrame:
    """Compute each customer's recency and tenure in whole days, invoice count and mean order value."""
    first_invoice_ts = F.col("first_invoice_ts")
    return totals.select(
        "customer_id",
        *extra_columns,
        elapsed_days(first_invoice_ts, F.col("last_invoice_ts")).alias("recency_days"),
        elapsed_days(first_invoice_ts, to_naive_timestamp(as_of)).alias("t_days"),
        F.col("total_transaction").alias("frequency"),
        (F.col("total_price") / F.col("total_transaction")).alias("monetary"),
    )


def convert_days_to_weeks(lifetimes: DataFrame) -> DataFrame:
    """Convert recency and tenure from days to weeks."""
    renamed = lifetimes.withColumnsRenamed(
        {"recency_days": "recency", "t_days": "t_weeks"}
    )
    return renamed.withColumns(
        {c: F.col(c) / DAYS_PER_WEEK for c in ("recency", "t_weeks")}
    )


def build_summary_from_totals(
    totals: DataFrame, as_of: date | Column, *extra_columns: str
) -> DataFrame:
    """Build the lifetime summary for customers with more than one invoice."""
    return convert_days_to_weeks(
        compute_lifetimes_from_totals(totals, as_of, *extra_columns)
    ).filter(F.col("frequency") > 1)


def compute_customer_lifetimes(ledger: DataFrame, as_of: date) -> DataFrame:
    """Compute model features, with durations in days, for all customers including one-time buyers."""
    return compute_lifetimes_from_totals(
        aggregate_customer_totals(_prepare_model_lines(ledger, as_of), exact=False),
        as_of,
    )


def summarize_lifetimes(
    ledger: DataFrame, as_of: date, limits: Mapping[str, OutlierLimits] | None = None
) -> DataFrame:
    """Build the lifetime summary for repeat customers. Precomputed ``limits`` save one of two scans."""
    lines = _prepare_model_lines(ledger, as_of, limits)
    return build_summary_from_totals(
        aggregate_customer_totals(lines, exact=False), as_of
    )


def purchase_histories(ledger: DataFrame, as_of: date) -> DataFrame:
    """Return the purchase model's input: the lifetime summary without ``monetary``.

    Capping does not affect dates or invoice counts, so this scans the ledger once instead of twice.
    """
    return summarize_lifetimes(ledger, as_of, limits={}).drop("monetary")


def build_purchase_histories_with_country(ledger: DataFrame, as_of: date) -> DataFrame:
    """Build the purchase histories with each customer's home country."""
    totals = aggregate_totals_with_country(
        _prepare_model_lines(ledger, as_of, limits={}), exact=False
    )
    return build_summary_from_totals(totals, as_of, "country").drop("monetary")


def build_point_in_time_summaries(
    ledger: DataFrame, feed: DataFrame, run_dates: Sequence[date]
) -> DataFrame:
    """Build a lifetime summary per run date (``as_of``) from the ledger and the feed lines posted by then.

    Each run has its own outlier limits. All runs share one scan for the limits and one for the totals.
    """
    run_dates = sorted(run_dates)
    feed_lines = deduplicate_lines(paid_lines(feed), "posted_at", *PURCHASE_COLUMNS)
    first_run = count_dates_reached("posted_at", run_dates)
    lines = (
        paid_lines(ledger)
        .select(*PURCHASE_COLUMNS, F.lit(0).alias("first_run"))
        .unionByName(feed_lines.select(*PURCHASE_COLUMNS, first_run.alias("first_run")))
    )
    scopes = {
        f"run_{run}": AggregationScope(
            (F.col("first_run") <= run) & is_before(run_dates[run]),
            capped_line_amount(limits),
            exact=False,
        )
        for run, limits in enumerate(_compute_limits_per_run(lines, len(run_dates)))
    }
    run_structs = [
        F.col(label).withField("as_of", F.lit(run_date))
        for label, run_date in zip(scopes, run_dates)
    ]
    totals = aggregate_totals_by_scope(lines, scopes).select(
        "customer_id", F.inline(F.array(*run_structs))
    )
    return build_summary_from_totals(totals, F.col("as_of"), "as_of")


def _prepare_model_lines(
    ledger: DataFrame, as_of: date, limits: Mapping[str, OutlierLimits] | None = None
) -> DataFrame:
    return get_capped_paid_lines(ledger, limits).filter(is_before(as_of))


def _compute_limits_per_run(
    lines: DataFrame, num_runs: int
) -> list[Mapping[str, OutlierLimits]]:
    """Compute each run's outlier limits from the lines whose ``first_run`` is at or before that run."""
    num_columns = len(CAPPED_COLUMNS)
    value_counts = compute_value_counts(
        lines.filter(F.col("first_run") < num_runs), CAPPED_COLUMNS, "first_run"
    )
    counts_per_run = value_counts.withColumn(
        "run", F.explode(F.sequence("first_run", F.lit(num_runs - 1)))
    )
    limits_by_series = compute_series_limits(
        counts_per_run.withColumn(
            "series", F.col("run") * num_columns + F.col("series")
        )
    )
    limits = [{} for _ in range(num_runs)]
    for series, column_limits in limits_by_series.items():
        run, column_index = divmod(series, num_columns)
        limits[run][CAPPED_COLUMNS[column_index]] = column_limits
    return limits
