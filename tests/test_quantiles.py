"""Test quantiles, bins and ranks against reference results from a full sort."""

import math
import random
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from patronage.errors import CoincidingEdgesError
from patronage.frames import create_small_dataframe
from patronage.operators import binning
from patronage.operators.quantiles import evenly_spaced_probabilities, compute_quantiles
from patronage.operators.ranking import get_top_n, with_rank

QUANTILE_LEVELS = [Fraction(1, 100), *evenly_spaced_probabilities(5)]
HYPOTHESIS_SETTINGS = settings(
    max_examples=12, deadline=None, derandomize=True, database=None
)


def make_indexed_df(spark, values):
    return create_small_dataframe(spark, enumerate(values), "id bigint, x double")


def collect_bins(spark, values, num_bins, **options):
    df = make_indexed_df(spark, values)
    bin_expr = binning.quantile_bins(df, ["x"], num_bins, **options)["x"]
    return [row[0] for row in df.orderBy("id").select(bin_expr).collect()]


def assert_order_statistics(quantiles, sorted_keys):
    for probability, quantile in zip(QUANTILE_LEVELS, quantiles, strict=True):
        position = (len(sorted_keys) - 1) * probability
        assert quantile.lower == sorted_keys[math.floor(position)]
        assert quantile.upper == sorted_keys[math.ceil(position)]


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.tuples(
            st.floats(allow_nan=False, allow_infinity=False)
            | st.sampled_from([0.0, 1.0, 1.0001]),
            st.integers(-(2**63), 2**63 - 1),
        ),
        min_size=1,
        max_size=60,
    )
)
def test_quantiles_are_exact_for_arbitrary_doubles_and_tie_breakers(spark, keys):
    df = create_small_dataframe(spark, keys, "x double, id bigint")
    assert_order_statistics(
        compute_quantiles(df, ["x"], QUANTILE_LEVELS, {"x": "id"})["x"], sorted(keys)
    )


def test_multi_pass_quantiles_are_exact_for_clustered_values(spark):
    ids = np.arange(300_000)
    df = spark.range(len(ids), numPartitions=5).select(
        (F.col("id") * F.col("id") - 10**9).alias("tie"),
        (1e9 + F.col("id") * 7919 % 100_003 / 1024).alias("crowded"),
        F.greatest(F.col("id") % 5, F.lit(3)).alias("hot"),
    )
    actual = compute_quantiles(df, ["crowded", "hot"], QUANTILE_LEVELS, {"hot": "tie"})
    clustered_values = np.sort(1e9 + ids * 7919 % 100_003 / 1024)
    assert_order_statistics(
        actual["crowded"], [(value, 0) for value in clustered_values]
    )
    assert_order_statistics(
        actual["hot"], sorted(zip(np.maximum(ids % 5, 3), ids * ids - 10**9))
    )


def test_quantiles_interpolate_and_skip_missing_values(spark):
    df = make_indexed_df(spark, [4.0, None, 1.0, math.nan, 3.0, math.inf, 2.0])
    actual = compute_quantiles(df, ["x"], evenly_spaced_probabilities(4))["x"]
    assert [quantile.value for quantile in actual] == [1.0, 1.75, 2.5, 3.25, 4.0]
    assert (
        compute_quantiles(make_indexed_df(spark, [None]), ["x"], QUANTILE_LEVELS) == {}
    )


def test_approximate_quantiles_stay_within_rank_error(spark):
    num_rows = 200_000
    df = spark.range(num_rows).select((F.col("id") + 10**9).alias("x"))
    for probability, quantile in zip(
        QUANTILE_LEVELS,
        compute_quantiles(df, ["x"], QUANTILE_LEVELS, rank_error=0.001)["x"],
    ):
        assert (
            abs(quantile.value - 10**9 - (num_rows - 1) * probability)
            <= 0.001 * num_rows
        )


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(-40, 40), min_size=2, max_size=80), st.sampled_from([2, 4]))
def test_bins_match_pandas_qcut(spark, values, bins):
    try:
        expected = (pd.qcut(values, bins, labels=False) + 1).tolist()
    except ValueError:
        with pytest.raises(CoincidingEdgesError):
            collect_bins(spark, values, bins)
    else:
        assert collect_bins(spark, values, bins) == expected


@pytest.mark.parametrize(
    ("values", "bins", "expected"),
    [
        ([1, 2, 3, 4, 5, 6, 7], 5, [1, 1, 2, 3, 4, 5, 5]),
        ([1, 2, 3, 4, 5], 4, [1, 1, 2, 3, 4]),
        ([1, None, 2, math.nan], 4, [1, None, 4, None]),
        ([], 4, []),
    ],
)
def test_binning_boundary_cases(spark, values, bins, expected):
    assert collect_bins(spark, values, bins) == expected


@pytest.mark.parametrize("values", [[1, 1, 1, 1, 2], [1, 2, 3, 4, 4], [7]])
def test_duplicate_bin_edges_raise_only_in_strict_mode(spark, values):
    with pytest.raises(CoincidingEdgesError, match="x into 4 bins"):
        collect_bins(spark, values, 4)
    edges = np.quantile(values, [0.25, 0.5, 0.75])
    assert collect_bins(spark, values, 4, strict=False) == [
        1 + sum(edges < v) for v in values
    ]


def test_tie_breaker_splits_equal_values(spark):
    assert collect_bins(spark, [1] * 7, 5, tie_breakers={"x": "id"}) == [
        1,
        1,
        2,
        3,
        4,
        5,
        5,
    ]


def test_grouped_binning_is_batched_across_jobs(spark, monkeypatch):
    monkeypatch.setattr(binning, "_GROUPS_PER_JOB", 2)
    rng = random.Random(1)
    rows = [
        (rng.choice("aaaabc") if i > 3 else None, rng.randint(0, 30))
        for i in range(200)
    ]
    rows.append(("alone", 5))
    binned_df = binning.with_bins_by_group(
        create_small_dataframe(spark, rows, "g string, x int"), "g", ["x"], 4
    )
    actual = binned_df.collect()
    assert len(actual) == len(rows)
    for group, value, bin_number in actual:
        edges = np.quantile([x for g, x in rows if g == group], [0.25, 0.5, 0.75])
        assert bin_number == 1 + sum(edges < value)


def test_ranks_and_running_shares_continue_across_partitions(spark):
    values = np.random.default_rng(2).integers(0, 40, 3000) / 7
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    try:
        ranked_df = with_rank(
            make_indexed_df(spark, values), [F.desc("x"), "id"], running_share_of="x"
        )
        actual = ranked_df.orderBy("rank").collect()
    finally:
        spark.conf.unset(config_key)
    expected_order = np.argsort(-values, kind="stable")
    shares = [row.running_share for row in actual]
    assert [(row["rank"], row.id) for row in actual] == list(
        enumerate(expected_order, 1)
    )
    assert shares == pytest.approx(np.cumsum(values[expected_order]) / values.sum())
    assert shares == sorted(shares) and shares[-1] == 1


def test_top_n_returns_all_rows_when_n_exceeds_row_count(spark):
    top_df = get_top_n(make_indexed_df(spark, [2, 5, 5]), 10, [F.desc("x"), "id"])
    assert [tuple(row) for row in top_df.collect()] == [(1, 1, 5), (2, 2, 5), (3, 0, 2)]
