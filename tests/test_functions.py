"""Tests for the amount, date and label functions."""

import math
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from patronage.frames import create_small_dataframe
from patronage.functions import amounts, dates, labels
from patronage.operators.cleaning import is_cancellation
from patronage.session import default_settings


def evaluate(spark, rows, schema, expression):
    return [
        row[0]
        for row in create_small_dataframe(spark, rows, schema)
        .select(expression)
        .collect()
    ]


@pytest.mark.parametrize(
    ("values", "total"),
    [
        ([0.1, 0.2, -0.3], "0"),
        ([1e15, 0.01, -1e15], "0.01"),
        ([1 / 3] * 3, "0.999999"),
        ([-2 / 3, 0.0000004], "-0.666667"),
        ([9e12, 9e12, 0.000001], "18000000000000.000001"),
        ([2.0**100, -(2.0**70), 0.25], f"{2**100 - 2**70}.25"),
        ([None], "0"),
        ([], "0"),
    ],
)
def test_exact_sum(spark, values, total):
    rows = [(value,) for value in values]
    assert evaluate(spark, rows, "x double", amounts.exact_sum(F.col("x"))) == [
        Decimal(total)
    ]


def test_exact_sum_rounds_decimal_ties_away_from_zero(spark):
    decimals = [
        Decimal(sign * (10 * n**3 + 5)).scaleb(-7)
        for n in range(0, 40_000, 7)
        for sign in (1, -1)
    ]
    df = create_small_dataframe(
        spark, [(float(value),) for value in decimals], "x double"
    )
    rounded = dict(df.groupBy("x").agg(amounts.exact_sum(F.col("x"))).collect())
    assert rounded == {
        float(value): value.quantize(Decimal("1e-6"), ROUND_HALF_UP)
        for value in decimals
    }


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("values", [[2e31], [9e30, 9e30], [-math.inf]])
def test_exact_sum_raises_descriptive_error_on_overflow(spark, ansi, values):
    with default_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        with pytest.raises(SparkRuntimeException, match="can't be summed exactly"):
            evaluate(spark, zip(values), "x double", amounts.exact_sum(F.col("x")))


def test_finite_replaces_nan_and_infinities_with_null(spark):
    rows = [(-1.5,), (math.nan,), (math.inf,), (-math.inf,), (None,)]
    assert evaluate(spark, rows, "x double", amounts.finite("x")) == [
        -1.5,
        None,
        None,
        None,
        None,
    ]


def test_elapsed_days_are_floored_and_ignore_daylight_saving(spark):
    intervals = [
        (datetime(2010, 12, 9, 20, 1), datetime(2010, 12, 11)),
        (datetime(2010, 12, 11), datetime(2010, 12, 9, 20, 1)),
        (datetime(2010, 12, 12), datetime(2010, 12, 11)),
        (datetime(2010, 12, 11, 0, 0, 0, 1), datetime(2010, 12, 11)),
        (datetime(2010, 3, 28, 1, 30), datetime(2010, 3, 29, 1, 30)),
        (datetime(2010, 3, 27, 12), datetime(2010, 3, 28, 12)),
    ]
    days_expr = dates.elapsed_days(F.col("a"), F.col("b"))
    actual = evaluate(spark, intervals, "a timestamp_ntz, b timestamp_ntz", days_expr)
    assert actual == [(end - start).days for start, end in intervals]


def test_epoch_seconds_preserves_fractional_seconds_and_ignores_time_zone(spark):
    rows = [(datetime(2011, 7, 1, 0, 0, 0, 250_000),)]
    assert evaluate(
        spark, rows, "t timestamp_ntz", dates.epoch_seconds(F.col("t"))
    ) == [1309478400.25]


def test_monthly_dates_clamp_day_to_month_end():
    assert dates.monthly_dates(date(2011, 12, 31), 4) == [
        date(2011, 12, 31),
        date(2012, 1, 31),
        date(2012, 2, 29),
        date(2012, 3, 31),
    ]
    assert dates.add_months(date(2012, 2, 29), -12) == date(2011, 2, 28)


def test_is_cancellation_matches_only_uppercase_c(spark):
    rows = [("C1",), ("1C",), ("c1",), ("1",), (None,)]
    actual = evaluate(spark, rows, "invoice_id string", is_cancellation())
    assert actual == [True, True, False, False, False]


def test_segment_name_maps_all_score_combinations(spark):
    expected_grid = """
        hibernating     hibernating         at_risk             at_risk          cant_loose
        hibernating     hibernating         at_risk             at_risk          cant_loose
        about_to_sleep  about_to_sleep      need_attention      loyal_customers  loyal_customers
        promising       potential_loyalist  potential_loyalist  loyal_customers  loyal_customers
        new_customers   potential_loyalist  potential_loyalist  champions        champions
    """
    scores = [
        (recency, frequency) for recency in range(1, 6) for frequency in range(1, 6)
    ]
    segment_expr = labels.segment_name(F.col("r"), F.col("f"))
    assert (
        evaluate(spark, scores, "r int, f int", segment_expr) == expected_grid.split()
    )
