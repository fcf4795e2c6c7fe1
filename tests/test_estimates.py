"""Tests for approximate queries, clustering and correlations against exact results on the same data."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from patronage.frames import create_small_dataframe
from patronage.operators.clustering import cluster_customers
from patronage.operators.correlation import compute_frequency_value_correlation
from patronage.operators.outliers import estimate_limits
from patronage.operators.sketches import find_frequent_values
from patronage.queries import forecasts, ledgers, segments, values
from patronage.queries import shared_sql as sql
from patronage.queries.segments_sql import FREQUENCY_RANK, RFM_SEGMENTATION
from patronage.queries.values_sql import HISTORICAL_CLTV
from tests.comparing import connect_duckdb

METRICS = ["customer_id", "recency", "frequency", "monetary"]
# Segment lookup indexed by recency score (rows) and frequency score (columns).
SEGMENT_GRID = [
    "hibernating hibernating at_risk at_risk cant_loose",
    "hibernating hibernating at_risk at_risk cant_loose",
    "about_to_sleep about_to_sleep need_attention loyal_customers loyal_customers",
    "promising potential_loyalist potential_loyalist loyal_customers loyal_customers",
    "new_customers potential_loyalist potential_loyalist champions champions",
]


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def sort_by_customer(df):
    return df.sort_values("customer_id", ignore_index=True)


def compute_quantile_bounds(samples, quantile, rank_error):
    """Return the lower and upper bounds of an approximate quantile with the given rank error."""
    sorted_samples = np.sort(samples)
    tolerance = rank_error * len(samples) + 1
    rank = (len(sorted_samples) - 1) * quantile
    return sorted_samples.take(
        [math.floor(rank - tolerance), math.ceil(rank + tolerance)], mode="clip"
    )


def assert_nearly_even_bins(samples, bins, num_bins):
    for edge in range(1, num_bins):
        lower_bound, upper_bound = compute_quantile_bounds(
            samples, edge / num_bins, 0.001
        )
        max_below = samples[bins <= edge].max()
        min_above = samples[bins > edge].min()
        assert (
            max_below < min_above
            and max_below <= upper_bound
            and min_above > lower_bound
        )


def test_approximate_rfm_scores_within_tolerance(spark, data_dir):
    actual = sort_by_customer(segments.approx_rfm_scores(spark, data_dir).toPandas())
    exact = sort_by_customer(connect_duckdb(data_dir).sql(FREQUENCY_RANK).df())
    assert actual[METRICS].equals(exact[METRICS])
    assert_nearly_even_bins(actual.recency, 6 - actual.recency_score, 5)
    assert_nearly_even_bins(actual.monetary, actual.monetary_score, 5)
    assert_nearly_even_bins(exact.frequency_rank, actual.frequency_score, 5)
    expected = [
        SEGMENT_GRID[row.recency_score - 1].split()[row.frequency_score - 1]
        for row in actual.itertuples()
    ]
    assert actual.segment.tolist() == expected


def test_approximate_cltv_tiers_within_tolerance(spark, data_dir):
    actual = sort_by_customer(values.approx_cltv_tiers(spark, data_dir).toPandas())
    exact = sort_by_customer(connect_duckdb(data_dir).sql(HISTORICAL_CLTV).df())
    assert actual.total_price.tolist() == pytest.approx(exact.total_price.tolist())
    assert actual.cltv.tolist() == pytest.approx(exact.cltv.tolist())
    assert_nearly_even_bins(actual.cltv, actual.segment.map("DCBA".index) + 1, 4)


def test_approximate_outlier_limits_within_tolerance(spark, data_dir):
    lines = connect_duckdb(data_dir).sql(f"FROM ledger_2011 WHERE {sql.IS_PAID}").df()
    actual = ledgers.approx_outlier_limits(spark, data_dir).collect()
    assert [row.column_name for row in actual] == ["quantity", "unit_price"]
    for name, line_count, p01, p99, lower, upper in actual:
        assert (line_count, lower, upper) == (
            len(lines),
            p01 - 1.5 * (p99 - p01),
            p99 + 1.5 * (p99 - p01),
        )
        for estimate, quantile in [(p01, 0.01), (p99, 0.99)]:
            lower_bound, upper_bound = compute_quantile_bounds(
                lines[name], quantile, 0.0005
            )
            assert lower_bound <= estimate <= upper_bound


def test_approximate_distinct_counts_within_tolerance(spark, data_dir):
    counts_sql = """count(*), count(DISTINCT description), count(DISTINCT customer_id),
        count(DISTINCT invoice_id) FROM ledger_2011"""
    exact = connect_duckdb(data_dir).sql(f"""
        SELECT strftime(invoice_ts, '%Y-%m'), {counts_sql} WHERE invoice_ts IS NOT NULL GROUP BY 1
        UNION ALL SELECT 'all', {counts_sql}""")
    actual = ledgers.approx_distinct_profile(spark, data_dir).collect()
    for estimate, expected in zip(
        sorted(actual), sorted(exact.fetchall()), strict=True
    ):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.03)


def test_frequent_product_counts_within_tolerance(spark, data_dir):
    counts_sql = "SELECT description, count(*) FROM ledger_2011 WHERE description IS NOT NULL GROUP BY 1"
    exact = dict(connect_duckdb(data_dir).sql(counts_sql).fetchall())
    line_count = sum(exact.values())
    actual = dict(ledgers.approx_frequent_products(spark, data_dir).collect())
    assert {
        name for name, count in exact.items() if count >= 0.005 * line_count
    } <= actual.keys()
    for name, estimate in actual.items():
        assert (
            exact[name] >= 0.004 * line_count
            and abs(estimate - exact[name]) <= 0.001 * line_count
        )


def test_finds_frequent_products_when_cardinality_exceeds_sketch_capacity(spark):
    lines_df = spark.range(400_000, numPartitions=6).selectExpr(
        """CASE WHEN id % 200 = 0 THEN 'spread' WHEN id > 397900 THEN 'late'
            WHEN id < 1590 THEN 'too rare' ELSE string(id) END AS description"""
    )
    actual = dict(find_frequent_values(lines_df, "description").collect())
    assert actual == pytest.approx({"spread": 2000, "late": 2089}, abs=400)


def test_clusters_converge_with_inertia_no_higher_than_segments(spark, data_dir):
    actual = sort_by_customer(
        segments.rfm_behaviour_clusters(spark, data_dir).toPandas()
    )
    exact = sort_by_customer(connect_duckdb(data_dir).sql(RFM_SEGMENTATION).df())
    assert (
        actual[METRICS].equals(exact[METRICS]) and actual.cluster_id.between(0, 9).all()
    )

    points = actual[["recency"]].join(np.log(actual[["frequency", "monetary"]]))
    points = (points - points.min()) / (points.max() - points.min())

    def compute_squared_distances(labels):
        return ((points - points.groupby(labels).transform("mean")) ** 2).sum(axis=1)

    assigned_distances = compute_squared_distances(actual.cluster_id)
    centroids = points.groupby(actual.cluster_id).mean().to_numpy()
    nearest_distances = (
        ((points.to_numpy()[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
    )
    assert (assigned_distances <= nearest_distances + 1e-12).mean() >= 0.98
    assert assigned_distances.sum() <= compute_squared_distances(exact.segment).sum()


def test_identical_customers_share_a_cluster_across_segments(spark):
    rows = [(n, 5, 1, 10.0, ["promising", "champions"][n % 2]) for n in range(6)]
    schema = "customer_id bigint, recency bigint, frequency bigint, monetary double, segment string"
    clusters_df = cluster_customers(create_small_dataframe(spark, rows, schema))
    assert len({row.cluster_id for row in clusters_df.collect()}) == 1


def test_correlations_match_pandas(spark, data_dir):
    summary = forecasts.lifetime_summary(spark, data_dir).toPandas()[
        ["frequency", "monetary"]
    ]
    expected = len(summary), summary.corr().iloc[0, 1], summary.rank().corr().iloc[0, 1]
    assert forecasts.frequency_monetary_correlation(
        spark, data_dir
    ).first() == pytest.approx(expected)


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        (
            [(2, 5.0), (2, 5.0), (3, 5.0), (4, 9.0)],
            (4, math.sqrt(25 / 33), math.sqrt(2 / 3)),
        ),
        ([(2, 0.1), (3, 0.1), (7, 0.1)], (3, None, None)),
        ([(2, 5.0)], (1, None, None)),
    ],
)
def test_correlations_with_ties_and_constants(spark, pairs, expected):
    rows = [(customer_id, *pair) for customer_id, pair in enumerate(pairs)]
    summary_df = create_small_dataframe(
        spark, rows, "customer_id bigint, frequency bigint, monetary double"
    )
    assert compute_frequency_value_correlation(summary_df).first() == pytest.approx(
        expected
    )


def test_estimates_limits_for_continuous_prices_in_single_scan(spark):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    lines_df = spark.range(200_000).select(
        F.rand(1).alias("quantity"), F.exp(F.randn(2)).alias("unit_price")
    )
    actual = {
        row.column_name: row
        for row in estimate_limits(
            lines_df.mapInArrow(count_rows, lines_df.schema)
        ).collect()
    }
    assert rows_scanned.value == actual["quantity"].line_count == 200_000
    assert (actual["quantity"].p01, actual["quantity"].p99) == pytest.approx(
        (0.01, 0.99), abs=0.0015
    )
