"""Match cancellations to the earlier sales they reverse, in last-in, first-out (LIFO) order.

A running balance per account (customer and product) replaces a stack of open sales: sales add units
and cancellations subtract them. A sale's open units are the excess of the minimum balance from that sale
onward over the balance before it. Cancelled units that take the balance to a new minimum below 0 are unmatched.
"""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.frames import create_small_dataframe
from patronage.functions.amounts import exact_sum
from patronage.operators.cleaning import complete_lines, is_cancellation
from patronage.session import materialize

_ACCOUNT_KEYS = ("customer_id", "product_id")
_ENTRY_KEYS = (*_ACCOUNT_KEYS, "invoice_id", "invoice_ts")
# Accounts and products are counted by hash bucket, which bounds the collected counts at any cardinality.
_NUM_BUCKETS = 2**16
# Small enough for a task to aggregate and sort without spilling.
_LINES_PER_TASK = 500_000
# An account bucket is skewed if it exceeds either this share of all lines or this line count.
_SKEW_SHARE_THRESHOLD = 0.005
_SKEW_LINE_THRESHOLD = _LINES_PER_TASK // 4


def match_cancellations(ledger: DataFrame) -> DataFrame:
    """Return the matched and open units for each customer, product, invoice and timestamp.

    ``kind`` is ``sale`` or ``cancellation``; lines whose sign contradicts their invoice code are
    dropped. Units and amounts are positive for both kinds. Sales sort first on timestamp ties.

    Most accounts are shuffled once, into a number of partitions that scales with the ledger's size.
    A product's accounts are colocated in as few partitions as possible, so aggregating by product shuffles little.
    Only skewed accounts, which would overload a task, need extra shuffles to partition them by day.
    """
    lines = _select_matchable_lines(ledger)
    account_bucket_sizes, product_bucket_sizes = _count_lines_per_bucket(lines)
    total_lines = sum(account_bucket_sizes.values())
    skewed_buckets = sorted(
        bucket
        for bucket, size in account_bucket_sizes.items()
        if size > min(total_lines * _SKEW_SHARE_THRESHOLD, _SKEW_LINE_THRESHOLD)
    )
    num_partitions = max(
        ledger.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_lines / _LINES_PER_TASK),
    )
    if not skewed_buckets:
        return _match_by_account(lines, product_bucket_sizes, num_partitions)
    is_skewed = _hash_bucket(*_ACCOUNT_KEYS).isin(skewed_buckets)
    return _match_by_account(
        lines.filter(~is_skewed), product_bucket_sizes, num_partitions
    ).unionByName(_match_by_day(lines.filter(is_skewed)))


def compute_product_return_rates(matched: DataFrame) -> DataFrame:
    """Compute each product's sold, returned and unmatched cancelled units, gross and net amounts, and return rate."""
    is_sale = F.col("kind") == "sale"

    def sum_if(value: Column, condition: Column = is_sale) -> Column:
        return exact_sum(F.when(condition, value)).cast("double")

    product_totals = matched.groupBy("product_id").agg(
        sum_if(F.col("units")).alias("sold_units"),
        sum_if(F.col("matched_units")).alias("returned_units"),
        sum_if(F.col("open_units"), ~is_sale).alias("unmatched_units"),
        sum_if(F.col("amount")).alias("gross_amount"),
        F.sum(F.when(is_sale, F.col("open_amount")).otherwise(0.0)).alias("net_amount"),
    )
    return product_totals.withColumn(
        "return_rate", F.try_divide("returned_units", "sold_units")
    )


def _hash_bucket(*keys: str) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(_NUM_BUCKETS))


def _count_lines_per_bucket(lines: DataFrame) -> tuple[dict[int, int], dict[int, int]]:
    """Count the lines per account bucket and per product bucket in a single pass."""
    buckets = lines.select(
        F.posexplode(
            F.array(_hash_bucket(*_ACCOUNT_KEYS), _hash_bucket("product_id"))
        ).alias("side", "bucket")
    )
    bucket_sizes = {}, {}
    for side, bucket, size in buckets.groupBy("side", "bucket").count().collect():
        bucket_sizes[side][bucket] = size
    return bucket_sizes


def _assign_tasks(
    lines: DataFrame, product_bucket_sizes: dict[int, int], num_partitions: int
) -> DataFrame:
    """Add each account's partition ID (``task``) by splitting cumulative product bucket sizes into equal ranges.

    An account's hash sets its offset within the bucket, so a popular product is spread over several partitions.
    """
    buckets = sorted(product_bucket_sizes)
    sizes = [product_bucket_sizes[bucket] for bucket in buckets]
    bucket_ranges = zip(buckets, accumulate(sizes, initial=0), sizes)
    ranges_df = create_small_dataframe(
        lines.sparkSession, bucket_ranges, "bucket bigint, start bigint, size bigint"
    )
    position = F.col("start") + F.pmod(F.xxhash64(*_ACCOUNT_KEYS), "size")
    partition_id = (position / (sum(sizes) // num_partitions + 1)).cast("int")
    joined = lines.join(
        F.broadcast(ranges_df), _hash_bucket("product_id") == F.col("bucket"), "left"
    )
    return joined.select(*lines.columns, partition_id.alias("task"))


def _match_by_account(
    lines: DataFrame, product_bucket_sizes: dict[int, int], num_partitions: int
) -> DataFrame:
    """Match each account within one partition. Keying on ``task`` lets the aggregation and windows share one shuffle."""
    partitioned_lines = _assign_tasks(
        lines, product_bucket_sizes, num_partitions
    ).repartitionById(num_partitions, "task")
    entries = _with_running_balances(
        _aggregate_entries(partitioned_lines, "task"), [*_ACCOUNT_KEYS, "task"]
    )
    return _compute_matched_units(
        entries, F.col("balance"), F.col("low_before"), F.col("low_since")
    )


def _match_by_day(lines: DataFrame) -> DataFrame:
    """Match using running balances within and then across days, to spread a skewed account over partitions."""
    entries_with_day = _aggregate_entries(lines).withColumn(
        "day", F.col("invoice_ts").cast("date")
    )
    entries = materialize(
        _with_running_balances(entries_with_day, [*_ACCOUNT_KEYS, "day"])
    )
    balance = F.col("opening") + F.col("balance")
    min_before = F.least("low_earlier_days", F.col("opening") + F.col("low_before"))
    min_onward = F.least("low_later_days", F.col("opening") + F.col("low_since"))
    return _compute_matched_units(
        entries.join(_compute_daily_balances(entries), [*_ACCOUNT_KEYS, "day"]),
        balance,
        min_before,
        min_onward,
    )


def _compute_matched_units(
    entries: DataFrame, balance: Column, min_before: Column, min_onward: Column
) -> DataFrame:
    """Compute matched and open units from the running balance and its minimums before each entry and from it onward."""
    shortfall = F.least(F.lit(0), min_before) - balance
    remaining_units = F.when(is_cancellation(), shortfall).otherwise(
        min_onward - balance + F.col("units")
    )
    open_units = F.greatest(remaining_units, F.lit(0))
    units, amount = (F.col(name).cast("double") for name in ("units", "amount"))
    return entries.select(
        *_ENTRY_KEYS,
        F.when(is_cancellation(), "cancellation").otherwise("sale").alias("kind"),
        units,
        amount,
        (F.col("units") - open_units).cast("double").alias("matched_units"),
        open_units.cast("double").alias("open_units"),
        (amount * (open_units.cast("double") / units)).alias("open_amount"),
    )


def _select_matchable_lines(ledger: DataFrame) -> DataFrame:
    quantity = F.col("quantity")
    rounded = F.when(quantity == F.rint(quantity), quantity).otherwise(
        F.round(quantity, 6)
    )
    lines = complete_lines(ledger).withColumn(
        "units", F.when(is_cancellation(), -rounded).otherwise(rounded)
    )
    return lines.filter(F.col("units") > 0).select(*_ENTRY_KEYS, "units", "unit_price")


def _aggregate_entries(lines: DataFrame, *extra_keys: str) -> DataFrame:
    units = F.col("units")
    totals = exact_sum(units).alias("units"), exact_sum(
        units * F.col("unit_price")
    ).alias("amount")
    return lines.groupBy(*_ENTRY_KEYS, *extra_keys).agg(*totals)


def _signed_units() -> Column:
    return F.when(is_cancellation(), -F.col("units")).otherwise(F.col("units"))


def _with_running_balances(entries: DataFrame, partition_keys) -> DataFrame:
    """Add the running ``balance`` per window partition, and its minimums before each entry and from it onward."""
    order_by = [F.col("invoice_ts"), F.col("cancels"), F.col("invoice_id")]
    forward, backward = _build_bidirectional_windows(partition_keys, order_by)
    flagged_entries = entries.withColumn("cancels", is_cancellation())
    return flagged_entries.withColumn(
        "balance", F.sum(_signed_units()).over(forward(0))
    ).withColumns(
        {
            "low_before": F.min("balance").over(forward(-1)),
            "low_since": F.min("balance").over(backward(0)),
        }
    )


def _compute_daily_balances(entries: DataFrame) -> DataFrame:
    """Compute each account's daily ``opening`` balance and its minimum balances on earlier and later days."""
    daily_totals = entries.groupBy(*_ACCOUNT_KEYS, "day").agg(
        F.sum(_signed_units()).alias("change"), F.min("balance").alias("low")
    )
    forward, backward = _build_bidirectional_windows(_ACCOUNT_KEYS, [F.col("day")])
    min_balance = F.min(F.col("opening") + F.col("low"))
    return daily_totals.withColumn(
        "opening", F.sum("change").over(forward(0)) - F.col("change")
    ).withColumns(
        {
            "low_earlier_days": min_balance.over(forward(-1)),
            "low_later_days": min_balance.over(backward(-1)),
        }
    )


def _build_bidirectional_windows(partition_keys, order_by: list[Column]):
    """Return forward and backward window factories taking an end offset. Spark runs only expanding frames in linear time."""

    def make_window_factory(sort_columns: list[Column]):
        return (
            lambda end: Window.partitionBy(*partition_keys)
            .orderBy(*sort_columns)
            .rowsBetween(Window.unboundedPreceding, end)
        )

    return make_window_factory(order_by), make_window_factory(
        [column.desc() for column in order_by]
    )
