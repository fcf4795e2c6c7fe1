"""Many-to-one joins that keep partitions balanced when join keys are skewed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.columns import resolve_name_collisions
from patronage.session import materialize

_NUM_SALT_BUCKETS = 1024
_MOST_BROADCAST_HASHES = 1_000_000
_HASHES_PER_ROW_OVERHEAD = 8


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str | list[str],
    spread_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join ``lookup_df``, which has one row per key, salting the join key with a hash of ``spread_by``.

    Each lookup row is replicated only for the salts that occur with its key, so rare keys aren't
    copied to every bucket. The columns referenced by ``key`` and ``spread_by`` are read twice.
    """
    join_keys = [key] if isinstance(key, str) else key
    (salt_col,) = resolve_name_collisions(df, "salt")
    salted_df = df.withColumn(
        salt_col, F.pmod(F.hash(spread_by), F.lit(_NUM_SALT_BUCKETS))
    )
    key_salts_df = salted_df.groupBy(*join_keys).agg(
        F.collect_set(salt_col).alias(salt_col)
    )
    replicated_df = key_salts_df.join(lookup_df, join_keys).withColumn(
        salt_col, F.explode(salt_col)
    )
    return salted_df.join(replicated_df, [*join_keys, salt_col], how).drop(salt_col)


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, spread_by: Column | str
) -> DataFrame:
    """Keep rows matching the materialized, distinct ``keys_df``. Broadcast it if small, otherwise use a salted join."""
    if keys_df.count() * _HASHES_PER_ROW_OVERHEAD <= _MOST_BROADCAST_HASHES:
        return df.join(F.broadcast(keys_df), keys_df.columns, "semi")
    return salted_join(df, keys_df, keys_df.columns, spread_by)


def with_host_hashes(
    df: DataFrame,
    name: str,
    recurring_df: DataFrame,
    *,
    host: Column,
    content: Column,
    hashes: Column,
    spread_by: Column | str,
    longest_broadcast: int,
) -> DataFrame:
    """Add a sorted array column ``name`` including all the row's ``hashes`` listed for its ``host`` in ``recurring_df``.

    If the per-host lists total at most about 8 MB and none is longer than ``longest_broadcast``, they are
    broadcast in full to avoid shuffling text. Otherwise, salted joins give each row only its own hashes,
    regardless of how many its host has. Rows with equal ``content`` must have equal ``hashes``.
    """
    host_key, content_key = resolve_name_collisions(df, "host", "content")
    recurring_df = materialize(
        recurring_df.select(F.col("host").alias(host_key), "hash")
    )
    counts_df = recurring_df.groupBy(host_key).count()
    total_size, max_count = counts_df.agg(
        F.sum(F.col("count") + _HASHES_PER_ROW_OVERHEAD), F.max("count")
    ).first()
    sorted_hashes = F.sort_array(F.collect_set("hash")).alias(name)
    keyed_df = df.withColumns({host_key: host, content_key: F.xxhash64(content)})
    if (
        not total_size
        or total_size <= _MOST_BROADCAST_HASHES
        and max_count <= longest_broadcast
    ):
        joined_df = keyed_df.join(
            F.broadcast(recurring_df.groupBy(host_key).agg(sorted_hashes)),
            host_key,
            "left",
        )
    else:
        exploded_df = materialize(
            keyed_df.select(host_key, content_key, hashes.alias("hash"))
        ).withColumn("hash", F.explode("hash"))
        matched_df = (
            salted_join(exploded_df, recurring_df, [host_key, "hash"], content_key)
            .groupBy(host_key, content_key)
            .agg(sorted_hashes)
        )
        joined_df = salted_join(
            keyed_df, matched_df, [host_key, content_key], spread_by, "left"
        )
    return joined_df.withColumn(
        name, F.coalesce(name, F.array().cast("array<long>"))
    ).drop(host_key, content_key)
