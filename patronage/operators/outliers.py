"""Cap outliers in quantity and price so that a few lines can't dominate the models.

With ``d`` the distance from the 1st to the 99th percentile, the limits lie ``1.5 * d`` outside
those percentiles. Values beyond a limit are clipped to it; no line is dropped.
"""

import math
from collections.abc import Mapping
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.frames import create_small_dataframe
from patronage.operators.cleaning import paid_lines
from patronage.operators.quantiles import compute_series_quantiles, compute_value_counts

CAPPED_COLUMNS = ("quantity", "unit_price")
LIMITS_SCHEMA = (
    "column_name string, p01 double, p99 double, low_limit double, up_limit double"
)

_QUANTILE_PROBABILITIES = (Fraction(1, 100), Fraction(99, 100))
_RANGE_MULTIPLIER = 1.5


class OutlierLimits(NamedTuple):
    """A column's 1st and 99th percentiles and the outlier limits derived from them."""

    p01: float
    p99: float

    @property
    def low(self) -> float:
        return self.p01 - _RANGE_MULTIPLIER * (self.p99 - self.p01)

    @property
    def up(self) -> float:
        return self.p99 + _RANGE_MULTIPLIER * (self.p99 - self.p01)


def compute_series_limits(value_counts: DataFrame) -> dict[int, OutlierLimits]:
    """Compute outlier limits from value counts, keyed by series index."""
    quantiles_by_series = compute_series_quantiles(
        value_counts, _QUANTILE_PROBABILITIES
    )
    return {
        series: OutlierLimits(p01.value, p99.value)
        for series, (p01, p99) in quantiles_by_series.items()
    }


def compute_limits(lines: DataFrame) -> dict[str, OutlierLimits]:
    """Compute exact quantity and price limits in a single scan. Empty input yields no limits."""
    return _key_by_column_name(
        compute_series_limits(compute_value_counts(lines, CAPPED_COLUMNS))
    )


def cap_column(name: str, limits: Mapping[str, OutlierLimits]) -> Column:
    """Clip a column to its limits, if it has any. Nulls are preserved."""
    value = F.col(name)
    if name not in limits:
        return value
    lower, upper = limits[name].low, limits[name].up
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def capped_line_amount(limits: Mapping[str, OutlierLimits]) -> Column:
    """Return the line amount after capping quantity and unit price."""
    return cap_column("quantity", limits) * cap_column("unit_price", limits)


def cap_outliers(lines: DataFrame, limits: Mapping[str, OutlierLimits]) -> DataFrame:
    """Clip quantity and price to the given limits."""
    return lines.withColumns({name: cap_column(name, limits) for name in limits})


def get_capped_paid_lines(
    ledger: DataFrame, limits: Mapping[str, OutlierLimits] | None = None
) -> DataFrame:
    """Return the capped paid lines used as model input, computing ``limits`` from them if not given."""
    lines = paid_lines(ledger)
    return cap_outliers(lines, compute_limits(lines) if limits is None else limits)


def limits_to_table(
    spark: SparkSession, limits: Mapping[str, OutlierLimits]
) -> DataFrame:
    """Convert limits to a DataFrame with one row per capped column and nulls for missing limits."""
    rows = {
        name: (*column_limits, column_limits.low, column_limits.up)
        for name, column_limits in limits.items()
    }
    return create_small_dataframe(
        spark,
        [(name, *rows.get(name, [None] * 4)) for name in CAPPED_COLUMNS],
        LIMITS_SCHEMA,
    )


def limits_from_table(limits_df: DataFrame) -> dict[str, OutlierLimits]:
    """Collect limits from a DataFrame. This is the inverse of :func:`limits_to_table`."""
    rows = limits_df.dropna().take(len(CAPPED_COLUMNS))
    return {row.column_name: OutlierLimits(row.p01, row.p99) for row in rows}


def build_limits_report(lines: DataFrame) -> DataFrame:
    """Report the exact limits and the number of lines below and above them."""
    value_counts = compute_value_counts(lines, CAPPED_COLUMNS)
    limits_df = limits_to_table(
        lines.sparkSession, _key_by_column_name(compute_series_limits(value_counts))
    )
    value, weight = F.col("value"), F.col("weight")
    outlier_counts = (
        value_counts.withColumn(
            "column_name", F.lit(list(CAPPED_COLUMNS))[F.col("series")]
        )
        .join(F.broadcast(limits_df), "column_name")
        .groupBy("column_name")
        .agg(
            F.sum(F.when(value < F.col("low_limit"), weight)).alias("lines_below"),
            F.sum(F.when(value > F.col("up_limit"), weight)).alias("lines_above"),
        )
    )
    return limits_df.join(outlier_counts, "column_name", "left").fillna(
        0, ["lines_below", "lines_above"]
    )


def estimate_limits(lines: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Compute approximate limits and ``line_count`` in a single scan, using a mergeable sketch.

    Suits high-cardinality data, as no value counts are stored. Percentile ranks are within ``rank_error``.
    """
    probabilities = [float(p) for p in _QUANTILE_PROBABILITIES]
    accuracy = math.ceil(2 / rank_error)
    sketches = (
        F.percentile_approx(name, probabilities, accuracy) for name in CAPPED_COLUMNS
    )
    line_count, *estimates = lines.agg(F.count("*"), *sketches).first()
    limits = {
        name: OutlierLimits(*percentiles)
        for name, percentiles in zip(CAPPED_COLUMNS, estimates)
        if percentiles
    }
    limits_df = limits_to_table(lines.sparkSession, limits)
    name_column, *value_columns = limits_df.columns
    return limits_df.select(
        name_column, F.lit(line_count).cast("long").alias("line_count"), *value_columns
    )


def _key_by_column_name(
    limits_by_series: Mapping[int, OutlierLimits],
) -> dict[str, OutlierLimits]:
    return {
        CAPPED_COLUMNS[series]: column_limits
        for series, column_limits in limits_by_series.items()
    }
