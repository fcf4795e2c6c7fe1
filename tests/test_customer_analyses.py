"""Tests for RFM segmentation, historical CLTV and lifetime summaries against hand-computed results."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from patronage import CoincidingEdgesError, LedgerSchemaError
from patronage.operators import cleaning, historical, lifetime, outliers, rfm
from patronage.operators.comparisons import compute_tier_migration
from patronage.sources.ledger import LEDGER_HEADERS
from tests.comparing import assert_same_rows
from tests.made_up import EDGE_CASES, Line, make_ledger, sale

AS_OF = date(2011, 1, 1)


@pytest.fixture
def ledger(spark):
    return make_ledger(spark, EDGE_CASES)


def test_computes_rfm_scores_and_segments(ledger):
    assert_same_rows(
        rfm.score_customers(ledger, AS_OF),
        [
            (1, 1, 3, 100.0, 5, 5, 5, "55", "champions"),
            (2, 305, 1, 80.0, 1, 4, 1, "11", "hibernating"),
            (3, 46, 2, 15.0, 4, 1, 3, "43", "potential_loyalist"),
            (4, 12, 1, 50.0, 5, 3, 1, "51", "new_customers"),
            (5, 174, 2, 40.0, 1, 2, 4, "14", "at_risk"),
            (7, 121, 2, 120.0, 2, 5, 5, "25", "cant_loose"),
            (8, 91, 1, 30.0, 3, 1, 2, "32", "about_to_sleep"),
        ],
    )


def test_segments_ignore_row_order_and_partitioning(spark, ledger):
    shuffled_df = make_ledger(spark, EDGE_CASES[::-1]).repartition(3)
    assert_same_rows(
        rfm.segment_customers(shuffled_df, AS_OF), rfm.segment_customers(ledger, AS_OF)
    )


def test_accepts_spreadsheet_headers_and_float_customer_ids(ledger):
    float_ids_df = ledger.withColumn(
        "customer_id", F.coalesce("customer_id", F.lit(math.nan))
    )
    segments_df = rfm.segment_customers(float_ids_df.toDF(*LEDGER_HEADERS), AS_OF)
    assert_same_rows(segments_df, rfm.segment_customers(ledger, AS_OF))


def test_excludes_customers_with_zero_net_spend(spark):
    lines = [sale(9, "1", "2010-05-05", 1, price) for price in (0.1, 0.2, -0.3)]
    segments_df = rfm.segment_customers(make_ledger(spark, EDGE_CASES + lines), AS_OF)
    assert segments_df.filter("customer_id = 9").isEmpty()


def test_identical_spend_fails_scoring_but_not_segmentation(spark):
    ledger = make_ledger(
        spark, [sale(day, str(day), f"2010-05-{day}") for day in range(10, 20)]
    )
    assert rfm.segment_customers(ledger, AS_OF).count() == 10
    with pytest.raises(CoincidingEdgesError, match="monetary"):
        rfm.score_customers(ledger, AS_OF)


def test_sole_customer_in_country_is_segmented_as_new(spark):
    relocation_lines = [
        sale(9, "1", "2010-01-05"),
        sale(9, "2", "2010-02-05", country="FR"),
    ]
    tied_lines = [sale(9, "2", "2010-02-05", country="fr")]
    segments_df = rfm.segment_by_country(
        make_ledger(spark, EDGE_CASES + relocation_lines + tied_lines), AS_OF
    )
    assert_same_rows(
        segments_df.filter("country != 'UK'"),
        [(9, "FR", 330, 2, 15.0, "new_customers")],
    )


def test_rejects_unknown_segment_name(ledger):
    with pytest.raises(ValueError, match="cant_lose"):
        rfm.members(ledger, "cant_lose")


@pytest.mark.parametrize(
    "analyse",
    [
        lambda df: rfm.segment_customers(df, AS_OF),
        historical.historical_value,
        lambda df: lifetime.summarize_lifetimes(df, AS_OF),
    ],
)
def test_rejects_ledger_with_missing_columns(ledger, analyse):
    with pytest.raises(LedgerSchemaError, match="product_id, country"):
        analyse(ledger.drop("country", "product_id"))


def test_computes_historical_cltv_and_tiers(ledger):
    cltv_df = historical.historical_value(ledger)
    assert_same_rows(
        cltv_df.select(
            "customer_id", "total_transaction", "total_price", "cltv", "segment"
        ),
        [
            (1, 3, 100.0, 200.0, "A"),
            (2, 1, 80.0, 128.0, "B"),
            (3, 2, 15.0, 4.5, "D"),
            (4, 1, 50.0, 50.0, "C"),
            (5, 1, 60.0, 72.0, "B"),
            (6, 1, 0.0, 0.0, "D"),
            (7, 2, 120.0, 288.0, "A"),
            (8, 1, 30.0, 18.0, "C"),
        ],
    )


def test_cltv_matches_worked_example_and_scales_with_profit_rate(spark):
    lines = [sale(0, f"0-{price}", "2010-05-05", 1, price) for price in (300, 400, 500)]
    lines += [
        sale(customer_id, f"{customer_id}-1", "2010-05-05", 1, customer_id)
        for customer_id in range(1, 100)
    ]
    lines += [
        sale(customer_id, f"{customer_id}-2", "2010-06-05", 1, 200)
        for customer_id in range(1, 20)
    ]
    ledger = make_ledger(spark, lines)
    baseline_df = historical.historical_value(ledger).filter("customer_id = 0")
    assert_same_rows(
        baseline_df, [(0, 3, 3.0, 1200.0, 400.0, 0.03, 120.0, 12.0, 1800.0, "A")]
    )
    doubled_rate_df = historical.compute_customer_cltv(ledger, profit_rate=0.2).filter(
        "customer_id = 0"
    )
    assert doubled_rate_df.first().cltv == pytest.approx(3600)


def test_equal_absolute_spend_yields_equal_cltv(spark):
    lines = [sale(1, f"1-{n}", "2010-05-05", 1, 0.1) for n in range(7)]
    lines += [sale(2, "2", "2010-05-05", 1, 0.7), sale(3, "3", "2010-05-05", 1, -0.7)]
    assert (
        historical.compute_customer_cltv(make_ledger(spark, lines))
        .select("cltv")
        .distinct()
        .count()
        == 1
    )


def test_zero_churn_yields_null_cltv_tier_and_movement(spark, ledger):
    lines = [
        sale(customer, f"{customer}-{n}", "2010-05-05", customer)
        for customer in (1, 2, 99)
        for n in (1, 2)
    ]
    cltv_df = historical.historical_value(make_ledger(spark, lines))
    assert_same_rows(cltv_df.select("cltv", "segment"), [(None, None)] * 3)
    ranking_df = historical.rank_customers_by_value(cltv_df).select(
        "customer_id", "place", "cumulative_share"
    )
    assert_same_rows(ranking_df, [(99, 1, None), (2, 2, None), (1, 3, None)])
    migration_df = compute_tier_migration(historical.historical_value(ledger), cltv_df)
    movements = dict(migration_df.select("customer_id", "movement").collect())
    assert (movements[1], movements[3], movements[99]) == (None, "left", "entered")


@pytest.mark.parametrize("rate", [0, -0.1, math.nan])
def test_profit_rate_must_be_positive(ledger, rate):
    with pytest.raises(ValueError, match="profit rate"):
        historical.with_cltv_measures(ledger, rate)


def test_lifetime_summary_excludes_lines_at_or_after_as_of(spark):
    ledger = make_ledger(spark, [*EDGE_CASES, sale(2, "2001", "2011-01-01 00:00")])
    assert_same_rows(
        lifetime.summarize_lifetimes(ledger, AS_OF),
        [
            (1, 360 / 7, 361 / 7, 3, 100 / 3),
            (3, 0.0, 46 / 7, 2, 7.5),
            (7, 211 / 7, 333 / 7, 2, 60.0),
        ],
    )


def test_caps_outliers_at_both_limits_and_preserves_nulls(spark):
    lines_df = make_ledger(
        spark, [Line(quantity=float(q)) for q in [*range(1, 101), 10_000]]
    )
    limits = outliers.compute_limits(cleaning.paid_lines(lines_df))
    assert (*limits["quantity"], limits["quantity"].low, limits["quantity"].up) == (
        2,
        100,
        -145,
        247,
    )
    uncapped_df = make_ledger(
        spark, [Line(quantity=q) for q in (-500.0, 50.0, 10_000.0, None)]
    )
    assert [
        row.quantity for row in outliers.cap_outliers(uncapped_df, limits).collect()
    ] == [-145, 50, 247, None]
