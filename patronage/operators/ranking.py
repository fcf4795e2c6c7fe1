"""Ranks, running totals and top-N queries that avoid moving a whole table or group to one partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from patronage.session import materialize

SortOrder = Sequence[Column | str]


def get_top_n(df: DataFrame, n: int, order_by: SortOrder) -> DataFrame:
    """Return the top ``n`` rows with a 1-based ``place``. Each task keeps only its local top ``n``."""
    row_number = F.row_number().over(Window.orderBy(*order_by)).alias("place")
    return df.orderBy(*order_by).limit(n).select(row_number, "*")


def get_top_n_per_group(
    df: DataFrame, group_column: str, n: int, order_by: SortOrder
) -> DataFrame:
    """Return the top ``n`` rows of each group. Spark also applies the limit before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy(group_column).orderBy(*order_by)
    )
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def with_rank(
    df: DataFrame, order_by: SortOrder, running_share_of: str | None = None
) -> DataFrame:
    """Add a 1-based ``rank`` to a materialized DataFrame. ``order_by`` must not produce ties.

    With ``running_share_of``, also add ``running_share``: that column's cumulative sum through the
    current row, divided by its grand total. It ends at exactly 1.

    The rows are range-partitioned and sorted. Each partition computes local counts and sums, offset
    by the totals of the preceding partitions. Only those totals, one row per partition,
    pass through a single task and are broadcast.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    # Range boundaries are sampled, so materialize to give both consumers the same partitions.
    id_columns = {
        "slice": F.spark_partition_id(),
        "serial": F.monotonically_increasing_id(),
    }
    partitioned_df = materialize(sorted_df.withColumns(id_columns))

    amount = F.col(running_share_of) if running_share_of else F.lit(0)
    partition_totals = partitioned_df.groupBy("slice").agg(
        F.count("*").alias("size"),
        F.max("serial").alias("last"),
        F.sum(amount).alias("amount"),
    )
    partition_offsets = partition_totals.select(
        "slice",
        (
            F.sum("size").over(_cumulative_slice_window(Window.currentRow))
            - F.col("last")
        ).alias("shift"),
        F.coalesce(F.sum("amount").over(_cumulative_slice_window(-1)), F.lit(0)).alias(
            "sum_before"
        ),
        F.sum("amount")
        .over(_cumulative_slice_window(Window.unboundedFollowing))
        .alias("sum_overall"),
    )
    new_columns = [(F.col("serial") + F.col("shift")).alias("rank")]
    if running_share_of:
        local_running_sum = F.sum(amount).over(
            Window.partitionBy("slice").orderBy("serial")
        )
        new_columns.append(
            F.try_divide(F.col("sum_before") + local_running_sum, "sum_overall").alias(
                "running_share"
            )
        )
    return partitioned_df.join(F.broadcast(partition_offsets), "slice").select(
        *df.columns, *new_columns
    )


def _cumulative_slice_window(end: int) -> WindowSpec:
    return Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, end)
