"""Ledger profiling with fixed-size sketches, which avoids shuffling product, customer or invoice keys."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.dates import month_start

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14
_DISTINCT_COLUMNS = {
    "products": "description",
    "customers": "customer_id",
    "invoices": "invoice_id",
}
# A frequent-items sketch that tracks k items has a count error below this factor * row count / k.
_COUNT_ERROR_FACTOR = 3.5
_NUM_MERGE_GROUPS = 512


def estimate_distinct_counts_by_month(ledger: DataFrame) -> DataFrame:
    """Count lines exactly and estimate distinct products, customers and invoices, per month and overall.

    The ``all`` row merges the monthly sketches and is the only one to include lines with a null timestamp.
    """

    def build_hll_sketch(column: str) -> Column:
        # Hash the values first, because the sketch ignores empty strings.
        hashed = F.when(F.col(column).isNotNull(), F.xxhash64(column))
        return F.hll_sketch_agg(hashed, _REGISTER_BITS)

    by_month = _with_merge_group(ledger).groupBy(
        "relay", month_start("invoice_ts").alias("month")
    )
    monthly_sketches = by_month.agg(
        F.count("*").alias("line_count"),
        *(
            build_hll_sketch(source).alias(name)
            for name, source in _DISTINCT_COLUMNS.items()
        ),
    )
    # A placeholder with a null month and a zero count ensures an empty ledger still gets the overall row.
    placeholder = ledger.sparkSession.range(1).select(F.col("id").alias("line_count"))
    periods = F.array_compact(
        F.array(F.col("month").cast("string").substr(1, 7), F.lit("all"))
    )
    return (
        monthly_sketches.unionByName(placeholder, allowMissingColumns=True)
        .withColumn("period_name", F.explode(periods))
        .groupBy("period_name")
        .agg(
            F.sum("line_count").alias("line_count"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(c)).alias(c)
                for c in _DISTINCT_COLUMNS
            ),
        )
    )


def find_frequent_values(
    df: DataFrame, column: str, share: float = 0.005, slack: float = 0.001
) -> DataFrame:
    """Return the values that occur in at least ``share`` of a column's non-null rows, with ``estimated_lines``.

    There are no false negatives. Values up to ``slack`` below the threshold may also be returned, so
    the result has at most ``1 / (share - slack)`` rows.
    """
    if not 0 < slack < share:
        raise ValueError("The slack must lie between 0 and the share.")
    top_k = math.ceil(1 / (share - slack))
    max_items_tracked = max(top_k, math.ceil(2 * _COUNT_ERROR_FACTOR / slack))
    partial_sketches = (
        _with_merge_group(df.filter(F.col(column).isNotNull()))
        .groupBy("relay")
        .agg(
            F.count("*").alias("lines"),
            F.expr(f"approx_top_k_accumulate(`{column}`, {max_items_tracked})").alias(
                "sketch"
            ),
        )
    )
    estimate = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k})"
    )
    # Unlike a global aggregate, grouping by a constant returns no rows for empty input.
    top_items = partial_sketches.groupBy(F.lit("all")).agg(
        F.sum("lines").alias("lines"), estimate.alias("leaders")
    )
    return (
        top_items.select("lines", F.inline("leaders"))
        .filter(F.col("count") >= F.col("lines") * (share - slack / 2))
        .select(F.col("item").alias(column), F.col("count").alias("estimated_lines"))
    )


def _with_merge_group(df: DataFrame) -> DataFrame:
    """Add the ``relay`` key for a two-stage merge, so no task receives a sketch from every input split."""
    return df.withColumn("relay", F.spark_partition_id() % _NUM_MERGE_GROUPS)
