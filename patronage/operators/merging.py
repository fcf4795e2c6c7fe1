"""Merge ledger sheets whose periods overlap.

The merge is a multiset union: a line that occurs m times in one sheet and n times in the other is
kept max(m, n) times. Repeats within a sheet are valid, while copies across sheets are duplicates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.dates import between
from patronage.sources.ledger import LEDGER_COLUMNS, conform_to_ledger_schema

# Day keys wrap around every 179 years, which bounds the collected list for any date range.
_DAY_CYCLE = 2**16
_COPIES_PER_ROW = 10_000


def merge_sheets(left: DataFrame, right: DataFrame) -> DataFrame:
    """Union two sheets without double-counting lines that appear in both."""
    return (
        conform_to_ledger_schema(left)
        .select(*LEDGER_COLUMNS)
        .unionByName(find_missing_lines(left, right))
    )


def find_missing_lines(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the lines that merging ``incoming`` would add to ``existing``.

    Identical lines have the same date, so only days present in both DataFrames are shuffled and
    compared. All other incoming lines pass through without a shuffle.
    """
    existing, incoming = (
        conform_to_ledger_schema(df).select(*LEDGER_COLUMNS)
        for df in (existing, incoming)
    )
    is_overlapping = _is_overlapping_day(existing, incoming)
    missing_counts = (
        incoming.withColumn("copies", F.lit(1))
        .unionByName(existing.withColumn("copies", F.lit(-1)))
        .filter(is_overlapping)
        .groupBy(*LEDGER_COLUMNS)
        .agg(F.sum("copies").alias("copies"))
        .filter(F.col("copies") > 0)
    )
    return incoming.filter(~is_overlapping).unionByName(
        _replicate_lines(missing_counts)
    )


def _is_overlapping_day(left: DataFrame, right: DataFrame) -> Column:
    """Build a never-null predicate for days present in both DataFrames. Null timestamps count as one day."""
    day_sql = f"pmod(unix_date(date(invoice_ts)), {_DAY_CYCLE})"
    tagged_timestamps = left.select("invoice_ts", F.lit(1).alias("side")).union(
        right.select("invoice_ts", F.lit(2))
    )
    daily_stats = tagged_timestamps.groupBy(F.expr(day_sql).alias("day")).agg(
        (F.min("side") < F.max("side")).alias("both"),
        F.min("invoice_ts").alias("first"),
        F.max("invoice_ts").alias("last"),
    )
    bound_exprs = F.min("first").cast("date").cast("string"), F.max("last").cast(
        "string"
    )
    days, has_null_overlap, *bounds = (
        daily_stats.filter("both")
        .agg(F.collect_list("day"), F.some(F.isnull("day")), *bound_exprs)
        .first()
    )
    predicate = F.isnull("invoice_ts") if has_null_overlap else F.lit(False)
    if days:
        # The range filter enables file skipping; the IN list then selects the overlapping days.
        is_listed = F.expr(f"{day_sql} IN ({', '.join(map(str, sorted(days)))})")
        predicate |= (
            F.isnotnull("invoice_ts") & between("invoice_ts", *bounds) & is_listed
        )
    return predicate


def _replicate_lines(lines: DataFrame) -> DataFrame:
    """Repeat each line ``copies`` times, splitting large counts into batches across tasks to avoid skew."""
    batch_starts = F.sequence(F.lit(0), F.col("copies") - 1, F.lit(_COPIES_PER_ROW))
    # Set the partition count explicitly, because Spark would size partitions by their bytes before the explode.
    num_partitions = lines.sparkSession.sparkContext.defaultParallelism
    batches = lines.withColumn("start", F.explode(batch_starts)).repartition(
        num_partitions, *LEDGER_COLUMNS, "start"
    )
    batch_size = F.least(F.col("copies") - F.col("start"), F.lit(_COPIES_PER_ROW))
    return batches.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), batch_size))
    ).select(*LEDGER_COLUMNS)
