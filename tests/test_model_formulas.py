"""Test likelihoods and forecasts against the published formulas."""

import math

import numpy as np
import pytest

from patronage import (
    Horizon,
    ModelParameterError,
    PurchaseModel,
    SpendModel,
    ValueModels,
)
from patronage.frames import create_small_dataframe
from patronage.models import candidates, scoring
from patronage.models.likelihood import (
    CustomerBlock,
    log_gamma_difference,
    purchase_likelihood,
    spend_likelihood,
)
from patronage.models.parameters import PUBLISHED_MODELS
from patronage.models.purchase_curve import purchases_if_active
from tests import brute_force
from tests.comparing import assert_same_rows
from tests.made_up import SUMMARY_SCHEMA

PURCHASES, SPEND = (model.values() for model in PUBLISHED_MODELS)
CUSTOMERS = [
    (1, 30.43, 38.86, 2, 22.35),
    (2, 0.0, 0.0, 2, 0.01),
    (3, 1.0, 50.0, 1, 900.0),
    (4, 38.86, 38.86, 2000, 15.0),
    (5, 10.0, 52.0, 300, 40.0),
    (6, 0.0, 12.0, 0, 5.0),
]


def make_block(customers):
    columns = dict(
        zip(
            ("id", "recency", "t_weeks", "frequency", "monetary"), np.array(customers).T
        )
    )
    return CustomerBlock(columns, np.ones(len(customers)))


@pytest.mark.parametrize(
    "parameters", [PURCHASES, (9.0, 280.0, 1e-3, 0.02), (0.01, 0.1, 30.0, 400.0)]
)
def test_purchase_likelihood_and_derivatives(parameters):
    expected = sum(
        brute_force.purchase_loglik(parameters, x, w, t) for _, w, t, x, _ in CUSTOMERS
    )
    check_likelihood(purchase_likelihood, make_block(CUSTOMERS), parameters, expected)


@pytest.mark.parametrize("parameters", [SPEND, (2.4, 0.11, 2.4), (0.05, 40.0, 5e4)])
def test_spend_likelihood_and_derivatives(parameters):
    expected = sum(
        brute_force.spend_loglik(parameters, x, m) for *_, x, m in CUSTOMERS[:-1]
    )
    check_likelihood(spend_likelihood, make_block(CUSTOMERS[:-1]), parameters, expected)


def check_likelihood(likelihood, block, parameters, expected):
    value, gradient, hessian = likelihood(parameters, block)
    assert value == pytest.approx(expected, rel=1e-11)
    for axis, step in enumerate(np.diag(parameters) * 1e-4):
        forward = likelihood(parameters + step, block)
        backward = likelihood(parameters - step, block)
        assert gradient[axis] == pytest.approx(
            (forward[0] - backward[0]) / (2 * step[axis]), rel=1e-5
        )
        assert hessian[axis] == pytest.approx(
            (forward[1] - backward[1]) / (2 * step[axis]), rel=1e-4
        )


def test_log_gamma_difference_preserves_precision_for_large_base():
    assert log_gamma_difference(1e15, 2.0)[:, 0] == pytest.approx(
        [math.log(1e30), 2e-15, -2e-30], 1e-12, 0
    )


@pytest.mark.parametrize(
    "parameters",
    [
        PURCHASES,
        pytest.param((1.2, 3.7, 1.0, 5.6), id="a is 1"),
        pytest.param((1.2, 3.7, 1 + 1e-12, 5.6), id="a is nearly 1"),
        pytest.param((1.2, 3.7, 0.25, 0.75), id="a plus b is 1"),
        pytest.param((8.5, 279.0, 1e-18, 1e-5), id="no dropout"),
        pytest.param((120.0, 3.0, 0.5, 2.0), id="alternating series"),
        pytest.param((0.5, 0.1, 3.0, 2.0), id="slow series"),
        pytest.param((2.0, 5.0, 900.0, 1e7), id="huge a and b"),
    ],
)
def test_expected_purchases_match_published_formula(parameters):
    weeks = [0, 1, 12, 52.14]
    frequency_age_pairs = [
        (0, 0.0),
        (0, 20.0),
        (1, 0.0),
        (2, 38.86),
        (40, 3.0),
        (2000, 38.86),
    ]
    actual = purchases_if_active(parameters, *np.array(frequency_age_pairs).T, weeks)
    expected = [
        [
            brute_force.expected_purchases_if_alive(parameters, *p, h)
            for p in frequency_age_pairs
        ]
        for h in weeks
    ]
    assert actual == pytest.approx(np.array(expected), rel=1e-9)


def test_forecast_is_independent_of_other_rows_in_batch():
    single_forecast = purchases_if_active(
        PURCHASES, np.array([3]), np.array([40.0]), [12]
    )
    batch_forecast = purchases_if_active(
        PURCHASES, np.arange(100), np.linspace(43, -56, 100).clip(0), [1, 12]
    )
    assert batch_forecast[1, 3] == single_forecast[0, 0]


def test_predictions_match_reference_values(spark):
    summary_df = create_small_dataframe(spark, CUSTOMERS, SUMMARY_SCHEMA)
    expected = [
        (
            *row,
            *(
                brute_force.expected_purchases(PURCHASES, row[3], *row[1:3], h)
                for h in (1, 4, 12)
            ),
            brute_force.expected_order_value(SPEND, *row[3:]),
            brute_force.lifetime_value(PURCHASES, SPEND, row, months=6),
        )
        for row in CUSTOMERS
    ]
    assert_same_rows(
        scoring.with_predictions(summary_df, PUBLISHED_MODELS, Horizon(6)), expected
    )
    first_row = scoring.with_predictions(summary_df, PUBLISHED_MODELS).first()
    assert (first_row.expected_average_profit, first_row.clv) == pytest.approx(
        (24.663713911, 11.085821849)
    )


def test_forecasts_are_finite_for_millions_of_invoices(spark):
    rows = [(1, 52.0, 52.0, 5_000_000, 20.0), (2, 51.0, 52.0, 5_000_000, 20.0)]
    active, churned = (
        scoring.with_predictions(
            create_small_dataframe(spark, rows, SUMMARY_SCHEMA), PUBLISHED_MODELS
        )
        .withColumn("p_alive", scoring.probability_alive(PUBLISHED_MODELS.purchases))
        .collect()
    )
    _, alpha, a, _ = PURCHASES
    asymptotic_purchases = (
        5_000_000 / (1 - a) * ((1 + 12 / (alpha + 52)) ** (1 - a) - 1)
    )
    assert active.expected_purc_3_month == pytest.approx(asymptotic_purchases, rel=1e-6)
    assert active.p_alive == pytest.approx(1, abs=1e-6)
    assert (churned.p_alive, churned.clv) == (0, 0)


def test_order_value_is_null_without_finite_mean(spark):
    models = ValueModels(PUBLISHED_MODELS.purchases, SpendModel(p=0.25, q=0.5, v=3.0))
    rows = [(x, 20.0, 30.0, x, 10.0) for x in range(1, 9)]
    scored_df = scoring.score_summary(
        create_small_dataframe(spark, rows, SUMMARY_SCHEMA), models
    )
    for row in scored_df.collect():
        null_flags = [
            value is None
            for value in (row.expected_average_profit, row.clv, row.segment)
        ]
        assert null_flags == [row.frequency <= 2] * 3


@pytest.mark.parametrize("value", [0, -1, None, math.nan, math.inf])
def test_rejects_invalid_parameters(value):
    with pytest.raises(ModelParameterError, match="alpha"):
        PurchaseModel(r=1, alpha=value, a=1, b=1)


def test_candidates_are_batched_across_jobs(spark, monkeypatch):
    monkeypatch.setattr(candidates, "_CANDIDATES_PER_JOB", 2)
    candidates_df = create_small_dataframe(
        spark,
        [
            (1, "whole", *PURCHASES, *SPEND),
            (2, None, *PURCHASES, 1.0, math.inf, 1.0),
            (3, "no purchases", math.nan, 1.0, 1.0, 1.0, *SPEND),
            (4, "nothing", *[None] * 7),
            (5, "no finite mean", *PURCHASES, 1e-4, 0.5, 1.0),
        ],
        f"model_id bigint, model_name string, {PurchaseModel.schema()}, {SpendModel.schema()}",
    )
    customer = CUSTOMERS[0]
    summary_df = create_small_dataframe(spark, [customer] * 2, SUMMARY_SCHEMA)
    total_purchases = 2 * brute_force.expected_purchases(PURCHASES, 2, 30.43, 38.86, 12)
    total_clv = 2 * brute_force.lifetime_value(PURCHASES, SPEND, customer)
    invalid_rows = [(model_id, False, None, None) for model_id in (2, 3, 4)]
    assert_same_rows(
        candidates.candidate_forecasts(summary_df, candidates_df),
        [
            (1, True, total_purchases, total_clv),
            *invalid_rows,
            (5, True, total_purchases, 0.0),
        ],
    )
    assert_same_rows(
        candidates.candidate_forecasts(summary_df.limit(0), candidates_df),
        [(1, True, 0.0, 0.0), *invalid_rows, (5, True, 0.0, 0.0)],
    )
    purchase_ll = brute_force.purchase_loglik(PURCHASES, 2, 30.43, 38.86)
    spend_ll = brute_force.spend_loglik(SPEND, 2, 22.35)
    assert_same_rows(
        candidates.candidate_likelihoods(summary_df, candidates_df.limit(4)).drop(
            "model_name"
        ),
        [
            (1, 2, purchase_ll, spend_ll),
            (2, 2, purchase_ll, None),
            (3, 2, None, spend_ll),
            (4, 2, None, None),
        ],
    )


def test_extreme_candidates_have_finite_likelihoods(spark):
    baseline = PURCHASES + SPEND
    param_sets = [
        (*baseline[:i], extreme, *baseline[i + 1 :])
        for extreme in (1e-200, 1e-310, 1e200)
        for i in range(7)
    ]
    schema = f"model_id bigint, model_name string, {PurchaseModel.schema()}, {SpendModel.schema()}"
    candidates_df = create_small_dataframe(
        spark,
        [(model_id, None, *params) for model_id, params in enumerate(param_sets)],
        schema,
    )
    actual = sorted(
        candidates.candidate_likelihoods(
            create_small_dataframe(spark, CUSTOMERS, SUMMARY_SCHEMA), candidates_df
        ).collect()
    )
    assert np.isfinite([row[3:] for row in actual]).all()
    logliks = [
        brute_force.purchase_loglik(param_sets[1][:4], x, w, t)
        for _, w, t, x, _ in CUSTOMERS
    ]
    assert actual[1].bgnbd_mean_loglik == pytest.approx(np.mean(logliks))
