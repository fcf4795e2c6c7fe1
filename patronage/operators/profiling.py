"""Data profiling for ledgers and customer tables: row counts, missing values, distributions and totals.

Ledger profiles read the raw lines, including cancellations and incomplete lines. Products are
identified by an exact match on their description.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.frames import create_small_dataframe
from patronage.functions.amounts import exact_sum, finite, line_total
from patronage.functions.dates import epoch_seconds
from patronage.operators.cleaning import is_cancellation, is_complete, with_line_total
from patronage.operators.quantiles import (
    evenly_spaced_probabilities,
    compute_series_quantiles,
    compute_value_counts,
)

_NUMERIC_COLUMNS = (
    "quantity",
    "unit_price",
    "customer_id",
    "invoice_ts",
    "total_price",
)
_QUANTILE_COLUMNS = ("min_value", "p25", "p50", "p75", "max_value")
_STATISTICS = {"count": F.count, "mean": F.avg, "sum": F.sum}


def overview(ledger: DataFrame) -> DataFrame:
    """Return one row with the ledger's row, column and distinct product counts and latest sale timestamp."""
    sale_time = F.when(is_complete() & ~is_cancellation(), F.col("invoice_ts"))
    return ledger.agg(
        F.count("*").alias("row_count"),
        F.lit(len(ledger.columns)).alias("column_count"),
        F.count_distinct("description").alias("distinct_products"),
        F.max(sale_time).alias("latest_invoice_ts"),
    )


def missing_values(table: DataFrame) -> DataFrame:
    """Count null and NaN values, returning one row per column."""

    def is_missing(name: str, dtype: str) -> Column:
        return (
            F.isnull(name) | F.isnan(name)
            if dtype in ("float", "double")
            else F.isnull(name)
        )

    counts = table.agg(
        F.count("*").alias("row_count"),
        *(
            F.count_if(is_missing(name, dtype)).alias(name)
            for name, dtype in table.dtypes
        ),
    )
    null_counts = counts.unpivot(
        "row_count", table.columns, "column_name", "null_count"
    )
    return null_counts.select("column_name", "null_count", "row_count")


def describe(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its count, mean, sample standard deviation, min, max and exact quartiles.

    Null and non-finite values are ignored per column. Timestamps are converted to epoch seconds. The
    table is scanned once.
    """
    timestamp_columns = [
        name for name, dtype in table.dtypes if dtype == "timestamp_ntz"
    ]
    numeric_df = table.withColumns(
        {name: epoch_seconds(F.col(name)) for name in timestamp_columns}
    )
    value_counts = compute_value_counts(numeric_df, columns)
    quantiles_by_series = compute_series_quantiles(
        value_counts, evenly_spaced_probabilities(4)
    )
    quantile_values = {
        series: [q.value for q in quantiles]
        for series, quantiles in quantiles_by_series.items()
    }
    quantiles_df = create_small_dataframe(
        table.sparkSession,
        [
            (i, name, *quantile_values.get(i, [None] * len(_QUANTILE_COLUMNS)))
            for i, name in enumerate(columns)
        ],
        "series int, column_name string, "
        + ", ".join(f"{name} double" for name in _QUANTILE_COLUMNS),
    )

    # Center on the median to keep the variance numerically stable for large values.
    weight = F.col("weight")
    deviation = F.col("value") - F.col("p50")
    count = F.sum(weight)
    deviation_sum = F.sum(weight * deviation)
    sum_of_squares = (
        F.sum(weight * deviation * deviation) - deviation_sum * deviation_sum / count
    )
    moments = (
        value_counts.join(F.broadcast(quantiles_df), "series")
        .groupBy("series")
        .agg(
            count.alias("value_count"),
            (F.first("p50") + deviation_sum / count).alias("mean_value"),
            F.sqrt(F.try_divide(sum_of_squares, count - 1)).alias("std_value"),
        )
    )
    summary = quantiles_df.join(moments, "series", "left").fillna(0, ["value_count"])
    return summary.select(
        "column_name", "value_count", "mean_value", "std_value", *_QUANTILE_COLUMNS
    )


def describe_cleaning_stages(ledger: DataFrame) -> DataFrame:
    """Run :func:`describe` per ``stage`` (each cleaning rule alone, then both), in a single scan."""
    rules = {"complete": is_complete(), "not_cancelled": ~is_cancellation()}
    rules["cleaned"] = rules["complete"] & rules["not_cancelled"]
    stage_values = with_line_total(ledger).select(
        *(
            F.when(rule, F.col(name)).alias(f"{stage}__{name}")
            for stage, rule in rules.items()
            for name in _NUMERIC_COLUMNS
        )
    )
    stage, name = (F.split("column_name", "__")[part] for part in range(2))
    return (
        describe(stage_values, stage_values.columns)
        .select(stage.alias("stage"), "*")
        .withColumn("column_name", name)
    )


def aggregate_product_totals(ledger: DataFrame) -> DataFrame:
    """Aggregate each product's line count and net units, including returns."""
    return (
        ledger.filter(F.col("description").isNotNull())
        .groupBy("description")
        .agg(
            F.count("*").alias("line_count"),
            F.coalesce(F.sum(finite("quantity")), F.lit(0.0)).alias("net_units"),
        )
    )


def aggregate_invoice_totals(lines: DataFrame, *measures: Column) -> DataFrame:
    """Aggregate each invoice's exact ``total_price`` from its finite line totals, plus any extra measures."""
    total = exact_sum(finite(line_total())).cast("double").alias("total_price")
    return (
        lines.filter(F.col("invoice_id").isNotNull())
        .groupBy("invoice_id")
        .agg(total, *measures)
    )


def profile_segments(
    customers: DataFrame,
    measures: Sequence[str],
    statistics: Sequence[str] = ("count", "mean", "sum"),
) -> DataFrame:
    """Return one row per segment or tier, with a ``<measure>_<statistic>`` column for each combination."""
    aggregations = [
        _STATISTICS[statistic](F.col(measure).cast("double")).alias(
            f"{measure}_{statistic}"
        )
        for measure in measures
        for statistic in statistics
    ]
    return (
        customers.groupBy("segment")
        .agg(*aggregations)
        .filter(F.col("segment").isNotNull())
    )
