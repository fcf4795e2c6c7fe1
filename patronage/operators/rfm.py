"""Recency, frequency and monetary (RFM) scores, and the marketing segments derived from them.

``recency`` is the whole days since the last purchase, ``frequency`` the number of invoices and
``monetary`` the total spend. Each is scored from 1 to 5 by quintile, with 5 the best. Frequency
has many ties, so it is scored by ordinal rank, with customer ID as the tie-breaker.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.dates import elapsed_days, to_naive_timestamp
from patronage.functions.labels import SCORE_LEVELS, SEGMENTS, score_code, segment_name
from patronage.functions.rows import explode_records
from patronage.operators.binning import quantile_bins, with_bins_by_group
from patronage.operators.cleaning import sale_lines
from patronage.operators.customers import (
    aggregate_customer_totals,
    aggregate_totals_with_country,
)
from patronage.operators.ranking import get_top_n_per_group, with_rank
from patronage.session import materialize

METRICS = ("recency", "frequency", "monetary")

_TIE_BREAKERS = {"frequency": "customer_id"}


def compute_metrics_from_totals(
    totals: DataFrame, as_of: date | Column, *extra_columns: str
) -> DataFrame:
    """Compute RFM metrics at ``as_of`` from customer totals, passing through ``extra_columns``."""
    return totals.select(
        "customer_id",
        *extra_columns,
        elapsed_days(F.col("last_invoice_ts"), to_naive_timestamp(as_of)).alias(
            "recency"
        ),
        F.col("total_transaction").alias("frequency"),
        F.col("total_price").cast("double").alias("monetary"),
    )


def customer_metrics(ledger: DataFrame, as_of: date) -> DataFrame:
    """Compute RFM metrics for every customer with a sale, even if their net spend is zero or negative."""
    return compute_metrics_from_totals(
        aggregate_customer_totals(sale_lines(ledger)), as_of
    )


def filter_paying_customers(metrics: DataFrame) -> DataFrame:
    """Keep customers with positive spend, the only ones eligible for scoring."""
    return metrics.filter(F.col("monetary") > 0)


def with_segments(metrics: DataFrame, strict: bool = True) -> DataFrame:
    """Add ``segment`` to materialized metrics, based on recency and frequency only."""
    scores = _build_score_columns(metrics, ["recency", "frequency"], strict)
    return metrics.withColumn(
        "segment", segment_name(scores["recency"], scores["frequency"])
    )


def validate_distinct_edges(metrics: DataFrame) -> None:
    """Raise :class:`CoincidingEdgesError` if materialized metrics can't be segmented in strict mode."""
    _build_score_columns(metrics, ["recency", "frequency"], strict=True)


def with_scores(
    metrics: DataFrame, strict: bool = True, rank_error: float = 0.0
) -> DataFrame:
    """Add all three scores, the score code and the segment to materialized metrics."""
    scores = _build_score_columns(
        metrics, ["recency", "monetary", "frequency"], strict, rank_error
    )
    rf_scores = F.col("recency_score"), F.col("frequency_score")
    scored = metrics.withColumns(
        {f"{name}_score": score for name, score in scores.items()}
    )
    return scored.withColumns(
        {"rfm_score": score_code(*rf_scores), "segment": segment_name(*rf_scores)}
    )


def with_segments_within(metrics: DataFrame, group_column: str) -> DataFrame:
    """Add ``segment`` to materialized metrics, scoring each group independently."""
    binned = with_bins_by_group(
        metrics, group_column, ["recency", "frequency"], SCORE_LEVELS, _TIE_BREAKERS
    )
    segment = segment_name(
        _invert_recency_bin(F.col("recency_bin")), F.col("frequency_bin")
    )
    return binned.select(*metrics.columns, segment.alias("segment"))


def with_frequency_rank(metrics: DataFrame) -> DataFrame:
    """Add the ordinal rank used for the frequency score to materialized metrics."""
    ranked = with_rank(metrics, ["frequency", _TIE_BREAKERS["frequency"]])
    return ranked.withColumnRenamed("rank", "frequency_rank")


def segment_customers(ledger: DataFrame, as_of: date, strict: bool = True) -> DataFrame:
    """Return the metrics and segment of each paying customer in a ledger."""
    return with_segments(
        materialize(filter_paying_customers(customer_metrics(ledger, as_of))), strict
    )


def score_customers(
    ledger: DataFrame, as_of: date, strict: bool = True, rank_error: float = 0.0
) -> DataFrame:
    """Return the metrics, scores, score code and segment of each paying customer in a ledger."""
    return with_scores(
        materialize(filter_paying_customers(customer_metrics(ledger, as_of))),
        strict,
        rank_error,
    )


def segment_by_country(ledger: DataFrame, as_of: date) -> DataFrame:
    """Segment customers within their home country, using metrics from all of their lines."""
    totals = aggregate_totals_with_country(sale_lines(ledger))
    metrics = materialize(
        filter_paying_customers(compute_metrics_from_totals(totals, as_of, "country"))
    )
    return with_segments_within(metrics, "country")


def filter_by_score_codes(metrics: DataFrame, codes: Sequence[str]) -> DataFrame:
    """Add ``rfm_score`` to materialized metrics and keep the rows that match one of ``codes``."""
    scores = _build_score_columns(metrics, ["recency", "frequency"], strict=True)
    scored = metrics.withColumn(
        "rfm_score", score_code(scores["recency"], scores["frequency"])
    )
    return scored.filter(F.col("rfm_score").isin(*codes))


def compute_score_ranges(scored: DataFrame) -> DataFrame:
    """Return the customer count and the minimum and maximum value for each metric and score."""
    scores = [
        {
            "metric": name,
            "score": F.col(f"{name}_score"),
            "value": F.col(name).cast("double"),
        }
        for name in METRICS
    ]
    return (
        scored.select(explode_records(scores))
        .groupBy("metric", "score")
        .agg(
            F.count("*").alias("customers"),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
        )
    )


def members(segments: DataFrame, *segment_names: str) -> DataFrame:
    """Return the customers in the given segments."""
    unknown = sorted(set(segment_names) - set(SEGMENTS))
    if unknown:
        raise ValueError(f"Unknown segments {unknown}; choose from {list(SEGMENTS)}.")
    return segments.filter(F.col("segment").isin(*segment_names))


def get_new_customer_ids(segments: DataFrame) -> DataFrame:
    """Return the customer IDs in the ``new_customers`` segment as a campaign list."""
    return members(segments, "new_customers").select(
        F.col("customer_id").alias("new_customer_id")
    )


def get_top_products_by_segment(
    ledger: DataFrame, segments: DataFrame, n: int
) -> DataFrame:
    """Return each segment's top ``n`` products by net units, with the number of customers who bought them.

    Lines are pre-aggregated by customer and product, so even the largest account contributes only
    one row per product to the join.
    """
    customer_products = (
        sale_lines(ledger)
        .groupBy("customer_id", "description")
        .agg(F.sum("quantity").alias("units"))
    )
    segment_products = (
        customer_products.join(segments.select("customer_id", "segment"), "customer_id")
        .groupBy("segment", "description")
        .agg(F.sum("units").alias("net_units"), F.count("*").alias("customers"))
    )
    top_products = get_top_n_per_group(
        segment_products, "segment", n, [F.desc("net_units"), "description"]
    )
    return top_products.select(
        "segment", "place", "description", "net_units", "customers"
    )


def _build_score_columns(
    metrics: DataFrame,
    metric_names: Sequence[str],
    strict: bool,
    rank_error: float = 0.0,
) -> dict[str, Column]:
    bins = quantile_bins(
        metrics, metric_names, SCORE_LEVELS, _TIE_BREAKERS, strict, rank_error
    )
    return {**bins, "recency": _invert_recency_bin(bins["recency"])}


def _invert_recency_bin(recency_bin: Column) -> Column:
    return SCORE_LEVELS + 1 - recency_bin
