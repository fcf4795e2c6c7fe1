"""Distributed prefix sums over rows ordered by a 64-bit hash, without shuffling a whole group to one task.

Hashes are uniformly distributed, so equal-width key ranges hold equal shares of a group and range
partitioning needs no sampling. A slice is one group's rows within one range. A row's prefix sum is its
slice's offset plus the sum of the preceding rows in that slice.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage.session import materialize

_RANGES_PER_PARTITION = 4


def build_slice_key(
    spark: SparkSession, hash_key: Column | str, group: Column
) -> Column:
    """Build a row's slice key as a struct of ``group`` and ``range``. It is a safe join key even for a null group."""
    range_bits = (
        _RANGES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    ).bit_length()
    return F.struct(
        group.alias("group"), F.shiftright(hash_key, 64 - range_bits).alias("range")
    )


def compute_slice_offsets(df: DataFrame, slice_col: str, amount_col: str) -> DataFrame:
    """Materialize one row per ``slice`` with its total ``amount`` and its starting ``offset`` within the group."""
    totals = df.groupBy(F.col(slice_col).alias("slice")).agg(
        F.sum(amount_col).alias("amount")
    )
    return materialize(
        totals.withColumn(
            "offset", sum_before("amount", ["slice.group"], ["slice.range"])
        )
    )


def sum_before(
    amount_col: str, partition_by: Sequence[str], order_by: Sequence[str]
) -> Column:
    """Return the running total of ``amount_col`` within each window partition, excluding the current row."""
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(amount_col).over(window) - F.col(amount_col)
