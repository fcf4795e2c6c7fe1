"""Correlation between purchase frequency and order value."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.operators.ranking import with_rank
from patronage.operators.skew import with_group_aggregate


def compute_frequency_value_correlation(summary: DataFrame) -> DataFrame:
    """Return one row with the Pearson and Spearman correlations of frequency and monetary.

    ``summary`` must be materialized. The spend model assumes that both correlations are near 0. Ties
    get their average rank. Frequency is heavily skewed, so it is a grouping key but never a join key.
    """
    ordinal_ranks = with_rank(
        summary.select("customer_id", "frequency", "monetary"),
        ["monetary", "customer_id"],
    )
    mean_rank = (F.min("rank") + F.max("rank")) / 2
    ranked = with_group_aggregate(
        ordinal_ranks, "monetary", "value_rank", mean_rank, "customer_id"
    )

    # k distinct frequencies require at least k * (k + 1) / 2 invoices, so this aggregate stays small.
    stats = ranked.groupBy("frequency").agg(
        F.count("*").alias("size"),
        *(F.avg(name).alias(name) for name in ("monetary", "value_rank")),
        *(
            F.var_pop(name).alias(f"{name}_variance")
            for name in ("monetary", "value_rank")
        ),
        F.min("monetary").alias("lowest"),
        F.max("monetary").alias("highest"),
    )
    size = F.col("size")
    running_window = Window.orderBy("frequency")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    centred = stats.withColumn(
        "count_rank", F.sum(size).over(running_window) - (size - 1) / 2
    ).withColumns(
        {
            name: F.col(name)
            - F.sum(size * F.col(name)).over(full_window)
            / F.sum(size).over(full_window)
            for name in ("frequency", "monetary", "count_rank", "value_rank")
        }
    )
    return centred.agg(
        F.coalesce(F.sum(size), F.lit(0)).alias("customers"),
        _pearson("frequency", "monetary").alias("pearson"),
        _pearson("count_rank", "value_rank").alias("spearman"),
    )


def _pearson(frequency_col: str, value_col: str) -> Column:
    """Compute Pearson's r from per-frequency centred means and variances. Null if a column is constant."""
    size = F.col("size")
    x = F.col(frequency_col)
    y = F.col(value_col)
    sum_squares_product = F.sum(size * x * x) * F.sum(
        size * (y * y + F.col(f"{value_col}_variance"))
    )
    correlation = F.try_divide(F.sum(size * x * y), F.sqrt(sum_squares_product))
    both_vary = (F.count("*") > 1) & (F.min("lowest") < F.max("highest"))
    return F.when(both_vary, F.greatest(F.lit(-1.0), F.least(correlation, F.lit(1.0))))
