"""Salted joins for skewed data, where one key may account for a large share of the rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.operators.sketches import find_frequent_values

_NUM_SALTS = 1024
_MIN_HOT_KEY_ROWS = 5_000


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return up to 250 keys that each hold about 0.5% of the rows or more and are large enough to salt."""
    frequent = find_frequent_values(df, key).filter(
        F.col("estimated_lines") >= _MIN_HOT_KEY_ROWS
    )
    return [row[key] for row in frequent.collect()]


def salted_join(
    df: DataFrame, key: str, lookup: DataFrame, lookup_key: str, hot_keys: list
) -> DataFrame:
    """Run a many-to-one inner join, salting ``hot_keys`` to distribute their rows across tasks.

    Spark's built-in skew detection uses compressed sizes, so it misses keys whose rows compress well.
    The salt comes from the input partition ID, which also spreads exact duplicates and is stable
    across task retries. Only the lookup rows for hot keys are replicated.
    """
    keys_match = F.col(key) == F.col(lookup_key)
    if not hot_keys:
        return df.join(lookup, keys_match)
    salt = F.when(
        F.col(key).isin(hot_keys), F.spark_partition_id() % _NUM_SALTS
    ).otherwise(0)
    max_salt = F.when(F.col(lookup_key).isin(hot_keys), _NUM_SALTS - 1).otherwise(0)
    replicated = lookup.withColumn("copy", F.explode(F.sequence(F.lit(0), max_salt)))
    joined = df.withColumn("salt", salt).join(
        replicated, keys_match & (F.col("salt") == F.col("copy"))
    )
    return joined.drop("salt", "copy")


def with_group_aggregate(
    df: DataFrame, group_column: str, alias: str, agg_expr: Column, id_column: str
) -> DataFrame:
    """Add a per-group aggregate to each row, like a window function but without a single task per group.

    ``df`` must be materialized. Rows are salted by their unique ``id_column``, and each group's result
    is replicated once per salt in that group, so the join for a large group runs across many tasks.
    """
    salted = df.withColumn("salt", F.pmod(F.xxhash64(id_column), F.lit(_NUM_SALTS)))
    aggregates = (
        salted.groupBy(group_column)
        .agg(agg_expr.alias(alias), F.collect_set("salt").alias("salts"))
        .select(group_column, alias, F.explode("salts").alias("salt"))
    )
    return salted.join(aggregates, [group_column, "salt"]).select(*df.columns, alias)
