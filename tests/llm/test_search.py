"""Test top-k search against brute-force pairwise scoring."""

import math
import random

import pytest
from pyspark.sql import functions as F

from patronage.llm.search import quantize_vector, find_top_k_matches
from patronage.session import default_settings
from tests.comparing import assert_same_rows
from tests.llm.corpora import documents, with_conflicting_columns

INTEGER_VECTOR_SCHEMA = "vec_id long, embedding array<long>"
FLOAT_VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_top_k(queries, candidates, k: int) -> list[tuple]:
    rows = []
    for query_id, query in queries:
        neg_scores = [
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        rows += [
            (query_id, rank, vec_id, 0 - neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(neg_scores)[:k], 1)
        ]
    return rows


@pytest.mark.parametrize("components", [120, 2**21])
def test_breaks_ties_across_tiles_and_merge_levels(spark, components):
    rng = random.Random(0)
    rows = [
        (vec_id, [rng.randint(-2, 2) if vec_id % 3 else 1 for _ in range(4)])
        for vec_id in range(-20, 180)
    ]
    matches_df = find_top_k_matches(
        documents(spark, rows[::3], INTEGER_VECTOR_SCHEMA),
        documents(spark, rows, INTEGER_VECTOR_SCHEMA),
        7,
        components,
        fan_in=2,
    )
    assert_same_rows(matches_df, brute_force_top_k(rows[::3], rows, 7))


def test_handles_multi_batch_shard_with_duplicate_vectors(spark):
    rng = random.Random(1)
    rows = [
        (vec_id, [rng.randint(-9, 9) if vec_id % 3 else 9 for _ in range(3)])
        for vec_id in range(300)
    ]
    with default_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        matches_df = find_top_k_matches(
            documents(spark, rows[::7], INTEGER_VECTOR_SCHEMA),
            documents(spark, rows, INTEGER_VECTOR_SCHEMA),
            6,
        )
    assert_same_rows(matches_df, brute_force_top_k(rows[::7], rows, 6))


def test_broadcast_size_is_bounded_when_all_queries_share_an_id(spark, monkeypatch):
    broadcast_sizes = []
    original_broadcast = spark.sparkContext.broadcast
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda block: broadcast_sizes.append(len(block)) or original_broadcast(block),
    )
    queries = [(0, [n] * 10) for n in range(-12, 13)]
    candidates = [(vec_id, [vec_id] * 10) for vec_id in range(5)]
    matches_df = find_top_k_matches(
        documents(spark, queries, INTEGER_VECTOR_SCHEMA),
        documents(spark, candidates, INTEGER_VECTOR_SCHEMA),
        2,
        block_components=100,
    )
    assert broadcast_sizes == [10, 10, 5]
    assert_same_rows(matches_df, brute_force_top_k(queries, candidates, 2))


def test_handles_edge_case_vectors_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (1, [1.5, 2.0]),
        (2, [0.5, -1.0, 9.0]),
        (3, []),
        (4, [2.0]),
        (4, [2.0]),
        (5, [0.25] * 5000),
    ]
    invalid_rows = [
        (6, None),
        (7, [1.0, None]),
        (8, [math.nan]),
        (9, [-math.inf]),
        (None, [1.0]),
    ]
    df = with_conflicting_columns(
        documents(spark, valid_rows + invalid_rows, FLOAT_VECTOR_SCHEMA)
    )
    assert_same_rows(
        find_top_k_matches(df, df, 20), brute_force_top_k(valid_rows, valid_rows, 20)
    )


def test_scores_are_exact_beyond_double_precision_and_saturate_on_overflow(spark):
    rows = [(vec_id, [2**30 + 1, vec_id]) for vec_id in range(1, 6)]
    df = documents(spark, rows, INTEGER_VECTOR_SCHEMA)
    assert_same_rows(find_top_k_matches(df, df, 3), brute_force_top_k(rows, rows, 3))
    overflow_df = documents(
        spark, [(1, [2**62]), (2, [-(2**62)])], INTEGER_VECTOR_SCHEMA
    )
    assert {
        row.score for row in find_top_k_matches(overflow_df, overflow_df, 1).collect()
    } == {1 - 2**63}


def test_quantization_rounds_down_and_returns_null_for_invalid_vectors(spark):
    df = documents(
        spark,
        [(1, [-0.001, 0.999]), (2, [math.nan]), (3, [None]), (4, None)],
        FLOAT_VECTOR_SCHEMA,
    )
    actual = dict(
        df.select("vec_id", quantize_vector(F.col("embedding"), 64)).collect()
    )
    assert actual == {1: [-1, 63], 2: None, 3: None, 4: None}


def test_handles_empty_inputs(spark):
    empty_df = documents(spark, [], INTEGER_VECTOR_SCHEMA)
    single_df = documents(spark, [(1, [1])], INTEGER_VECTOR_SCHEMA)
    assert all(
        find_top_k_matches(*pair, 3).collect() == []
        for pair in [
            (empty_df, single_df),
            (single_df, empty_df),
            (single_df, single_df),
        ]
    )
