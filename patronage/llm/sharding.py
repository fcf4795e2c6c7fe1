"""Partition a corpus into contiguous shards, minimizing the size of the largest shard.

Groups of rows get consecutive byte ranges in hash order. Greedy packing checks whether a capacity
is feasible, and binary search finds the smallest feasible one. Packing only needs to look up the
group at each shard boundary, so the groups stay on the cluster, in pages, and the search collects
only the pages that contain its boundaries.
"""

from bisect import bisect_left, bisect_right
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from patronage.llm.columns import digest, resolve_name_collisions, select_output_columns
from patronage.llm.prefix_sums import build_slice_key, compute_slice_offsets, sum_before
from patronage.operators.ranking import with_rank
from patronage.session import materialize

_ROW_OVERHEAD_BYTES = 8
_PAGE_ROWS = 1024


def stored_size(text: Column | str) -> Column:
    """Return a text's stored size in bytes: its UTF-8 length (0 if null) plus a length field."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + _ROW_OVERHEAD_BYTES


def assign_shards(
    documents: DataFrame, shards: int, size: Column, group_key: Column
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` within that shard, both consecutive from 0.

    Rows with the same ``group_key`` stay together, ordered by ``doc_id``. A group too large to share
    a shard gets its own, and the other shards are still made as small as possible. Shards are empty
    only if there are fewer groups than shards.

    Null keys form one group. A size that is null or below 1 counts as 1. Rows with duplicate or null
    ids each get a slot. Empty input returns no rows.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    rows = documents.select(
        F.struct(F.col("*")).alias("row"),
        F.xxhash64(group_key).alias("key"),
        group_key.alias("group"),
        F.greatest(size.cast("long"), F.lit(1)).alias("bytes"),
    )
    ranked = with_rank(rows, ["key", "group", "row.doc_id"])
    first_ranks = np.array(
        _find_shard_boundaries(_build_group_pages(ranked), shards), np.int64
    )

    @F.arrow_udf("shard int, slot long")
    def get_shard_and_slot(ranks: pa.Array) -> pa.Array:
        shard = np.searchsorted(first_ranks, ranks.to_numpy(), side="right") - 1
        slot = ranks.to_numpy() - first_ranks[shard]
        return pa.StructArray.from_arrays(
            [shard.astype(np.int32), slot], ["shard", "slot"]
        )

    (assignment_col,) = resolve_name_collisions(documents, "place")
    assigned = ranked.select("row.*", get_shard_and_slot("rank").alias(assignment_col))
    return select_output_columns(
        assigned,
        documents,
        shard=F.col(assignment_col)["shard"],
        slot=F.col(assignment_col)["slot"],
    )


def write_shards(documents: DataFrame, shards: int, folder: str) -> None:
    """Write one Parquet file per shard to a new folder, in slot order, keeping identical texts together."""
    assigned = assign_shards(documents, shards, stored_size("text"), digest("text"))
    ordered = assigned.repartitionById(shards, "shard").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(folder)


def _build_group_pages(ranked: DataFrame) -> DataFrame:
    """Materialize one row per page of adjacent groups, with each group's ``start``, ``end`` and first ``rank``."""
    groups = materialize(
        ranked.groupBy("key", "group")
        .agg(F.sum("bytes").alias("bytes"), F.min("rank").alias("rank"))
        .select(
            "bytes",
            "rank",
            build_slice_key(ranked.sparkSession, "key", F.lit(0)).alias("slice"),
        )
    )
    group_ranges = (
        groups.join(compute_slice_offsets(groups, "slice", "bytes"), "slice")
        .withColumn("start", F.col("offset") + sum_before("bytes", ["slice"], ["rank"]))
        .withColumn("end", F.col("start") + F.col("bytes"))
    )
    pages = group_ranges.groupBy(F.floor(F.col("rank") / _PAGE_ROWS).alias("page")).agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.collect_list(F.struct("start", "end", "rank")).alias("groups"),
    )
    return materialize(pages)


def _find_shard_boundaries(pages: DataFrame, shards: int) -> list[int]:
    """Return the rank of each shard's first row.

    The search repeats until neither the chosen capacity nor the next smaller one relies on a guessed
    boundary. This guarantees that the former is feasible and the latter is not.
    """
    total_bytes = pages.agg(F.max("end")).first()[0]
    if total_bytes is None:
        return []
    known_groups: list[Row] = []
    while True:
        capacity = bisect_left(
            range(total_bytes),
            True,
            lo=1,
            key=lambda c: _pack_shards(known_groups, total_bytes, c, shards).fits,
        )
        packing = _pack_shards(known_groups, total_bytes, capacity, shards)
        guessed_offsets = (
            packing.guesses
            + _pack_shards(known_groups, total_bytes, capacity - 1, shards).guesses
        )
        if not guessed_offsets:
            return _fill_empty_shards(pages, packing.first_ranks, shards)
        known_groups = sorted(
            known_groups + _collect_groups_near(pages, guessed_offsets)
        )


@dataclass
class _PackingResult:
    fits: bool
    first_ranks: list[int]
    guesses: list[int]


def _pack_shards(
    known_groups: list[Row], total_bytes: int, capacity: int, shards: int
) -> _PackingResult:
    """Pack the shards greedily, assuming any offset outside ``known_groups`` is a group boundary."""
    offset, first_ranks, guessed_offsets = 0, [], []

    def find_group_at(target_offset: int) -> Row | None:
        index = bisect_right(known_groups, target_offset, key=itemgetter(0)) - 1
        if index >= 0 and target_offset < known_groups[index].end:
            return known_groups[index]
        guessed_offsets.append(target_offset)
        return None

    for _ in range(shards):
        first_group = find_group_at(offset)
        limit = offset + capacity
        overflow_group = find_group_at(limit) if limit < total_bytes else None
        offset = overflow_group.start if overflow_group else limit
        if first_group:
            first_ranks.append(first_group.rank)
            offset = max(offset, first_group.end)
        if offset >= total_bytes:
            break
    return _PackingResult(offset >= total_bytes, first_ranks, guessed_offsets)


def _collect_groups_near(pages: DataFrame, offsets: list[int]) -> list[Row]:
    target_offsets = F.lit(np.unique(offsets))
    contains_offset = F.exists(
        target_offsets,
        lambda offset: (F.col("start") <= offset) & (offset < F.col("end")),
    )
    return pages.filter(contains_offset).select(F.inline("groups")).collect()


def _fill_empty_shards(
    pages: DataFrame, first_ranks: list[int], shards: int
) -> list[int]:
    """Assign trailing groups to the shards left empty by greedy packing. No occupied shard grows."""
    if len(first_ranks) == shards:
        return first_ranks
    remaining_groups = pages.select(F.inline("groups")).filter(
        ~F.col("rank").isin(first_ranks)
    )
    trailing_groups = (
        remaining_groups.orderBy(F.desc("rank"))
        .limit(shards - len(first_ranks))
        .collect()
    )
    return sorted(first_ranks + [group.rank for group in trailing_groups])
