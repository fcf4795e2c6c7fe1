"""Tests for sharding: maximum shard size against a dynamic programming reference, and slot assignment."""

import random
import zlib
from collections import Counter
from itertools import accumulate, groupby
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from patronage.llm import sharding
from patronage.llm.columns import digest
from patronage.llm.queries import balanced_shards
from patronage.llm.sharding import assign_shards, stored_size, write_shards
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)


def compute_min_shard_capacity(sizes: list[int], num_shards: int) -> int:
    offsets = list(accumulate(sizes, initial=0))
    best = offsets
    for _ in range(num_shards - 1):
        best = [
            min(max(best[cut], offsets[n] - offsets[cut]) for cut in range(n + 1))
            for n in range(len(offsets))
        ]
    return best[-1]


def assert_optimal(rows: list[tuple], num_shards: int) -> Counter:
    """Assert that (shard, slot, group, size) rows are optimally sharded and return each shard's size."""
    rows, shard_sizes = sorted(rows, key=lambda row: row[:2]), Counter()
    for shard, shard_rows in groupby(rows, key=lambda row: row[0]):
        shard_rows = list(shard_rows)
        assert [row[1] for row in shard_rows] == list(range(len(shard_rows)))
        shard_sizes[shard] = sum(row[3] for row in shard_rows)
    group_sizes = [
        sum(row[3] for row in group)
        for _, group in groupby(rows, key=lambda row: (row[0], row[2]))
    ]
    assert len(group_sizes) == len({row[2] for row in rows})
    assert list(shard_sizes) == list(range(min(num_shards, len(group_sizes))))
    assert max(shard_sizes.values()) == compute_min_shard_capacity(
        group_sizes, num_shards
    )
    return shard_sizes


@pytest.mark.parametrize(
    ("count", "shards", "largest"),
    [(300, 7, 5000), (25, 24, 1), (3, 8, 50), (40, 1, 9)],
)
def test_minimizes_max_shard_size(spark, monkeypatch, count, shards, largest):
    monkeypatch.setattr(sharding, "_PAGE_ROWS", 4)
    rng = random.Random(count)
    rows = [(n, n % 250, rng.randint(1, largest)) for n in range(count)]
    df = documents(spark, rows, "doc_id long, kin long, size long")
    sharded_df = assign_shards(df, shards, F.col("size"), F.col("kin"))
    assert_optimal(sharded_df.select("shard", "slot", "kin", "size").collect(), shards)


def test_skewed_group_keeps_other_shards_small(spark):
    df = documents(
        spark,
        [(n, n * (n % 3 > 0), 10) for n in range(450)],
        "doc_id long, kin long, size long",
    )
    sharded_df = assign_shards(df, 12, F.col("size"), F.col("kin"))
    shard_sizes = sorted(
        assert_optimal(
            sharded_df.select("shard", "slot", "kin", "size").collect(), 12
        ).values()
    )
    assert shard_sizes[-1] == 1500 and shard_sizes[-2] <= 300


def test_shards_sample_corpus_optimally(spark, small_dir):
    texts = dict(
        spark.read.parquet(f"{small_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    rows = balanced_shards(spark, small_dir).collect()
    expected = {
        (key, len(text.encode()) + 8, zlib.crc32(text.encode()), "bytes")
        for key, text in texts.items()
    }
    assert {row[:4] for row in rows} == expected
    assert_optimal(
        [(row.shard, row.slot, texts[row.doc_id], row.size) for row in rows], 24
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    sharded_df = assign_shards(
        with_conflicting_columns(documents(spark, make_edge_case_rows())),
        4,
        stored_size("text"),
        digest("text"),
    )
    rows = sharded_df.select("shard", "slot", "text", stored_size("text")).collect()
    assert len(rows) == len(make_edge_case_rows())
    assert_optimal(rows, 4)
    assert_columns_preserved(sharded_df, "shard", "slot")


def test_writes_one_file_per_shard_in_slot_order(spark, folder):
    write_shards(documents(spark, make_edge_case_rows()), 3, folder)
    slots = [
        pq.read_table(path)["slot"].to_pylist()
        for path in Path(folder).glob("shard=*/*.parquet")
    ]
    assert len(slots) == 3 and sum(map(len, slots)) == len(make_edge_case_rows())
    assert all(shard_slots == list(range(len(shard_slots))) for shard_slots in slots)


def test_empty_input_returns_no_rows(spark):
    assert (
        assign_shards(
            documents(spark, []), 3, stored_size("text"), digest("text")
        ).collect()
        == []
    )
