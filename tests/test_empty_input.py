"""Tests for empty ledgers: queries return no rows or zero counts, and model fitting raises an error."""

import pytest

from patronage import FitError
from patronage.queries import (
    fits,
    forecasts,
    ledgers,
    live,
    loads,
    segments,
    trends,
    values,
)
from tests.comparing import assert_same_rows
from tests.made_up import write_deliveries, write_ledger


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    write_ledger([], data_dir / "ledger_2010.parquet")
    write_ledger([], data_dir / "ledger_2011.parquet")
    write_deliveries([], data_dir / "ledger_feed.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    "query",
    [
        ledgers.approx_frequent_products,
        segments.rfm_scored_export,
        segments.rfm_by_country,
        segments.rfm_behaviour_clusters,
        values.cltv_ranking,
        values.segment_tier_crosstab,
        forecasts.clv_horizon_scenarios,
        forecasts.customer_value_overview,
        trends.segment_history_merge,
        loads.ledger_csv_export,
        loads.customer_totals_upsert,
        live.stream_clv_scoring,
        live.stream_winback_alerts,
    ],
    ids=lambda query: query.__name__,
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_summaries_return_zero_counts_for_empty_input(spark, empty_dir):
    capped_columns = ("quantity", "unit_price")
    expected = {
        values.repeat_churn_rate: [(0, 0, None, None)],
        ledgers.outlier_limits: [
            (name, None, None, None, None, 0, 0) for name in capped_columns
        ],
        ledgers.approx_outlier_limits: [
            (name, 0, None, None, None, None) for name in capped_columns
        ],
        ledgers.approx_distinct_profile: [("all", 0, 0, 0, 0)],
        forecasts.frequency_monetary_correlation: [(0, None, None)],
        segments.rfm_metrics_describe: [
            (name, 0, *[None] * 7) for name in ("recency", "frequency", "monetary")
        ],
    }
    for query, rows in expected.items():
        assert_same_rows(query(spark, empty_dir), rows)
    funnel_df = ledgers.cleaning_funnel(spark, empty_dir)
    assert_same_rows(
        funnel_df.select("lines_kept", "lines_dropped", "customers_kept"),
        [(0, 0, 0)] * 10,
    )


@pytest.mark.parametrize("query", [fits.bgnbd_fit, fits.gamma_gamma_fit])
def test_fit_rejects_empty_input(spark, empty_dir, query):
    with pytest.raises(FitError, match="no customers"):
        query(spark, empty_dir)
