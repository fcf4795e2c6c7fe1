"""Test model fitting against a derivative-free Python reference optimizer and known parameters."""

from datetime import date

import numpy as np
import pytest

from patronage import (
    FitError,
    Horizon,
    ModelParameterError,
    Penalties,
    PurchaseModel,
    SpendModel,
)
from patronage.frames import create_small_dataframe
from patronage.models import bootstrap, fitting, storage
from patronage.models.bootstrap import bootstrap_intervals
from patronage.models.fitting import fit_value_models, fit_model
from patronage.models.markets import fit_by_country
from patronage.models.parameters import PUBLISHED_MODELS
from patronage.models.passes import Sample
from patronage.plans import training, valuation
from patronage.queries import fits, forecasts, retailer
from patronage.queries import shared_sql as sql
from patronage.queries.forecasts_sql import LIFETIME_SUMMARY
from tests import brute_force
from tests.comparing import assert_same_rows, connect_duckdb
from tests.made_up import (
    SUMMARY_SCHEMA,
    simulate_customer_summary,
    write_realistic_dataset,
)

TOLERANCE = 1e-3


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("lifelike")
    write_realistic_dataset(folder)
    return str(folder)


@pytest.fixture(scope="module")
def customers(data_dir):
    return connect_duckdb(data_dir).sql(LIFETIME_SUMMARY).fetchall()


@pytest.fixture(scope="module")
def purchases(customers):
    return brute_force.fit_purchases(customers)


@pytest.fixture(scope="module")
def spend(customers):
    return brute_force.fit_spend(customers)


@pytest.fixture(scope="module")
def values(customers, purchases, spend):
    return {
        row[0]: brute_force.lifetime_value(purchases, spend, row) for row in customers
    }


def forecast(parameters, customer, weeks):
    return brute_force.expected_purchases(
        parameters, customer[3], *customer[1:3], weeks
    )


def assign_tiers(clv_by_customer):
    edges = np.quantile(list(clv_by_customer.values()), [0.25, 0.5, 0.75])
    return {
        customer_id: "DCBA"[sum(edges < clv)]
        for customer_id, clv in clv_by_customer.items()
    }


def get_holdout_sales(data_dir, end_date, lines_sql=sql.DEDUPLICATED_FEED):
    """Return each customer's invoice count and spend from the analysis date to ``end_date`` (exclusive)."""
    rows = connect_duckdb(data_dir).sql(f"""
        SELECT customer_id, count(DISTINCT invoice_id), sum(quantity * unit_price) FROM {lines_sql}
        WHERE {sql.IS_PAID} AND invoice_ts >= {sql.END_OF_2011} AND invoice_ts < TIMESTAMP '{end_date}'
        GROUP BY customer_id""")
    return {
        customer_id: (invoice_count, revenue)
        for customer_id, invoice_count, revenue in rows.fetchall()
    }


def test_purchase_model(spark, data_dir, customers, purchases):
    fit = fits.bgnbd_fit(spark, data_dir).first()
    objective = brute_force.purchase_objective(customers, 0.001)
    assert fit[:4] == pytest.approx(purchases, rel=TOLERANCE)
    assert fit.objective == pytest.approx(objective(fit[:4]), abs=1e-10)
    assert fit.objective <= objective(purchases) + 1e-9
    assert (fit.customers, fit.converged) == (len(customers), True)
    assert 0 < fit.iterations <= 10


def test_spend_model(spark, data_dir, customers, spend):
    fit = fits.gamma_gamma_fit(spark, data_dir).first()
    assert fit[:3] == pytest.approx(spend, rel=TOLERANCE)
    assert fit.objective == pytest.approx(
        brute_force.spend_objective(customers, 0.01)(spend), abs=1e-9
    )


def test_predicted_clv_and_tiers(spark, data_dir, customers, purchases, spend, values):
    tiers = assign_tiers(values)
    expected = [
        (
            *row,
            *(forecast(purchases, row, weeks) for weeks in (1, 4, 12)),
            brute_force.expected_order_value(spend, *row[3:]),
            values[row[0]],
            tiers[row[0]],
        )
        for row in customers
    ]
    assert_same_rows(fits.predicted_clv(spark, data_dir), expected, TOLERANCE)


def test_predicted_clv_on_sample_tables(spark, small_dir):
    rows = connect_duckdb(small_dir).sql(LIFETIME_SUMMARY).fetchall()
    models = brute_force.fit_purchases(rows), brute_force.fit_spend(rows)
    expected = [(row[0], brute_force.lifetime_value(*models, row)) for row in rows]
    assert_same_rows(
        fits.predicted_clv(spark, small_dir).select("customer_id", "clv"),
        expected,
        TOLERANCE,
    )


def test_top_predicted_clv(spark, data_dir, values):
    top_customers = sorted(values.items(), key=lambda item: -item[1])[:50]
    expected = [(rank, *item) for rank, item in enumerate(top_customers, 1)]
    assert_same_rows(fits.top_predicted_clv(spark, data_dir), expected, TOLERANCE)


def test_company_forecast(spark, data_dir, customers, purchases):
    expected = [
        (
            weeks,
            len(customers),
            sum(forecast(purchases, row, weeks) for row in customers),
        )
        for weeks in (1, 4, 12)
    ]
    assert_same_rows(
        fits.company_purchase_forecast(spark, data_dir), expected, TOLERANCE
    )


def test_frequency_calibration(spark, data_dir, customers, purchases):
    expected = [
        (
            x,
            sum(row[3] == x for row in customers),
            sum(
                brute_force.purchase_count_probability(purchases, x, row[2])
                for row in customers
            ),
        )
        for x in range(7)
    ]
    assert_same_rows(fits.frequency_calibration(spark, data_dir), expected, TOLERANCE)


def test_purchase_forecast_holdout(spark, data_dir, customers, purchases):
    holdout_sales = get_holdout_sales(data_dir, "2012-03-04")
    expected = []
    for bucket in {min(row[3], 10) for row in customers}:
        bucket_rows = [row for row in customers if min(row[3], 10) == bucket]
        actual = [holdout_sales.get(row[0], [0])[0] for row in bucket_rows]
        predicted = [forecast(purchases, row, 12) for row in bucket_rows]
        mae = float(np.abs(np.subtract(actual, predicted)).mean())
        expected.append((bucket, len(bucket_rows), sum(actual), sum(predicted), mae))
    assert_same_rows(
        fits.purchase_forecast_holdout(spark, data_dir), expected, TOLERANCE
    )


def test_order_value_holdout(spark, data_dir, customers, spend):
    holdout_sales = get_holdout_sales(
        data_dir, "2012-03-04", sql.capped_paid_lines(sql.DEDUPLICATED_FEED)
    )
    buckets = {}
    for customer_id, _, _, frequency, monetary in customers:
        if customer_id in holdout_sales:
            invoice_count, revenue = holdout_sales[customer_id]
            actual = revenue / invoice_count
            predicted = brute_force.expected_order_value(spend, frequency, monetary)
            metrics = actual, predicted, abs(predicted - actual), abs(monetary - actual)
            buckets.setdefault(min(frequency, 10), []).append(metrics)
    expected = [
        (bucket, len(rows), *np.mean(rows, axis=0)) for bucket, rows in buckets.items()
    ]
    assert_same_rows(fits.order_value_holdout(spark, data_dir), expected, TOLERANCE)


def test_value_at_risk(spark, data_dir, customers, purchases, values):
    segments_sql = f"SELECT customer_id, segment FROM {sql.segments('ledger_2011', sql.END_OF_2011)}"
    segment_by_customer = dict(connect_duckdb(data_dir).sql(segments_sql).fetchall())
    metrics_by_segment = {}
    for customer_id, recency, age, frequency, _ in customers:
        p_alive = brute_force.probability_alive(purchases, frequency, recency, age)
        metrics = p_alive, values[customer_id], values[customer_id] * (1 / p_alive - 1)
        metrics_by_segment.setdefault(
            segment_by_customer.get(customer_id, "none"), []
        ).append(metrics)
    expected = [
        (segment, len(rows), *np.sum(rows, axis=0))
        for segment, rows in metrics_by_segment.items()
    ]
    assert_same_rows(fits.segment_value_at_risk(spark, data_dir), expected, TOLERANCE)


def test_clv_tier_backtest(spark, data_dir, values):
    holdout_sales = get_holdout_sales(data_dir, "2012-03-11")
    tiers = assign_tiers(values)
    expected = {}
    for tier in "ABCD":
        customer_ids = [
            customer_id for customer_id in values if tiers[customer_id] == tier
        ]
        revenues = [
            holdout_sales[customer_id][1]
            for customer_id in customer_ids
            if customer_id in holdout_sales
        ]
        predicted = sum(values[customer_id] for customer_id in customer_ids)
        expected[tier] = (
            tier,
            len(customer_ids),
            predicted,
            len(revenues),
            float(sum(revenues)),
        )
    assert_same_rows(
        fits.clv_tier_backtest(spark, data_dir), list(expected.values()), TOLERANCE
    )
    assert expected["A"][-1] > 3 * expected["D"][-1]


def test_repeat_counts_include_one_time_buyers(spark, data_dir):
    all_customers = connect_duckdb(data_dir).sql(
        f"FROM {sql.lifetime_summary(sql.capped_paid_lines('ledger_2011'), sql.END_OF_2011, 1)}"
    )
    rows = [
        (customer_id, w, t, x - 1, m)
        for customer_id, w, t, x, m in all_customers.fetchall()
    ]
    purchase_params = brute_force.fit_purchases(rows)
    spend_params = brute_force.fit_spend([row for row in rows if row[3]], penalty=0)
    expected = [
        (
            *(row[i] for i in (0, 3, 1, 2, 4)),
            forecast(purchase_params, row, 12),
            brute_force.expected_order_value(spend_params, *row[3:]),
            brute_force.lifetime_value(purchase_params, spend_params, row),
        )
        for row in rows
    ]
    assert_same_rows(
        fits.predicted_clv_repeat_counts(spark, data_dir), expected, TOLERANCE
    )


def test_penalty_selection(spark, data_dir, customers):
    mean_logliks = {}
    for exponent in (-4, -3, -2):
        training_sets = [
            [row for row in customers if row[0] % 3 != fold] for fold in range(3)
        ]
        fold_params = [
            brute_force.fit_purchases(rows, 10.0**exponent) for rows in training_sets
        ]
        logliks = [
            brute_force.purchase_loglik(fold_params[c % 3], x, w, t)
            for c, w, t, x, _ in customers
        ]
        mean_logliks[exponent] = float(np.mean(logliks))
    expected = [
        (e, len(customers), mean, mean == max(mean_logliks.values()))
        for e, mean in mean_logliks.items()
    ]
    assert_same_rows(fits.bgnbd_penalty_selection(spark, data_dir), expected, 1e-5)


def test_fit_by_country_minimizes_each_objective(spark, data_dir):
    customers_with_country = connect_duckdb(data_dir).sql(f"""
        FROM ({LIFETIME_SUMMARY}) JOIN (
            SELECT customer_id, first(country ORDER BY invoice_ts DESC, country) FROM ledger_2011
            WHERE {sql.IS_PAID} AND invoice_ts < {sql.END_OF_2011} GROUP BY customer_id
        ) USING (customer_id)""")
    rows_by_country = {}
    for *customer, country in customers_with_country.fetchall():
        rows_by_country.setdefault(country, []).append(customer)
    actual = fits.bgnbd_fit_by_country(spark, data_dir).collect()
    expected_counts = {
        country: len(rows)
        for country, rows in rows_by_country.items()
        if len(rows) >= 30
    }
    assert {row.country: row.customers for row in actual} == expected_counts
    assert 2 <= len(expected_counts) < len(rows_by_country)
    for row in actual:
        objective = brute_force.purchase_objective(rows_by_country[row.country], 0.001)
        assert row.objective == pytest.approx(objective(row[2:6]), abs=1e-9)
        assert row.objective <= objective(brute_force.minimise(objective, 4)) + 1e-8


def test_monthly_refit_uses_only_data_posted_before_as_of_date(spark, data_dir):
    versions = sorted(fits.model_monthly_refit(spark, data_dir).collect())
    assert [str(row.as_of) for row in versions] == [
        "2011-12-11",
        "2012-01-11",
        "2012-02-11",
        "2012-03-11",
    ]
    for version in versions:
        as_of = f"TIMESTAMP '{version.as_of}'"
        snapshot_sql = f"(FROM ledger_2011 UNION ALL SELECT {sql.COLUMNS} FROM {sql.DEDUPLICATED_FEED} WHERE posted_at < {as_of})"
        rows = (
            connect_duckdb(data_dir)
            .sql(
                f"FROM {sql.lifetime_summary(sql.capped_paid_lines(snapshot_sql, snapshot_sql), as_of)}"
            )
            .fetchall()
        )
        objective = brute_force.purchase_objective(rows, 0.001)
        assert version.customers == len(rows)
        expected_params = brute_force.fit_purchases(rows)
        assert objective(version[2:6]) == pytest.approx(
            objective(expected_params), abs=1e-8
        )
        assert version[2:6] == pytest.approx(expected_params, rel=0.01)
        assert version[6:] == pytest.approx(brute_force.fit_spend(rows), rel=TOLERANCE)


def test_refits_resume_and_overwrite_only_rerun_partitions(spark, data_dir, tmp_path):
    tables = retailer.ledger_2011(spark, data_dir), retailer.feed(spark, data_dir)
    dates = [date(2011, 12, 11), date(2012, 1, 11)]

    def list_partition_files(as_of):
        return set(tmp_path.glob(f"as_of={as_of}/*.parquet"))

    training.refit_versions(*tables, dates[:1], str(tmp_path))
    first_files = list_partition_files(dates[0])
    latest_version = max(
        training.refit_versions(*tables, dates, str(tmp_path)).collect()
    )
    second_files = list_partition_files(dates[1])
    assert list_partition_files(dates[0]) == first_files
    training.refit_versions(*tables, dates[:1], str(tmp_path), rerun=True)
    assert (
        list_partition_files(dates[0]).isdisjoint(first_files)
        and list_partition_files(dates[1]) == second_files
    )
    assert (
        training.load_version(spark, str(tmp_path)).purchases.values()
        == latest_version[2:6]
    )
    with pytest.raises(ModelParameterError):
        training.load_version(spark, str(tmp_path), date(2000, 1, 1))


def test_known_parameters_are_recovered(spark):
    rows = simulate_customer_summary(50_000, PUBLISHED_MODELS, seed=1)
    fitted = fit_value_models(
        create_small_dataframe(spark, rows, SUMMARY_SCHEMA), Penalties(0, 0)
    )
    assert fitted.purchases.values()[:2] == pytest.approx((0.243, 4.414), rel=0.06)
    assert fitted.purchases.values()[2:] == pytest.approx((0.793, 2.426), rel=0.24)
    assert fitted.spend.values() == pytest.approx((6.25, 3.74, 15.44), rel=0.14)


def test_dropout_is_near_zero_without_churn(spark):
    rows = [(n, 40.0 + n % 9, 40.0 + n % 9, 2 + n % 7, 10.0) for n in range(60)]
    fit = fit_model(create_small_dataframe(spark, rows, SUMMARY_SCHEMA), PurchaseModel)
    objective = brute_force.purchase_objective(rows, 0.001)
    assert fit.model.a / fit.model.b < 1e-6
    assert fit.objective <= objective(brute_force.minimise(objective, 4)) + 1e-8


def test_fit_handles_customer_with_millions_of_invoices(spark, customers):
    rows = [*customers, (0, 53.0, 53.0, 3_000_000, 80.0)]
    summary_df = create_small_dataframe(spark, rows, SUMMARY_SCHEMA)
    for model_cls, objective in [
        (PurchaseModel, brute_force.purchase_objective(rows, 0.001)),
        (SpendModel, brute_force.spend_objective(rows, 0.01)),
    ]:
        min_objective = objective(
            brute_force.minimise(objective, len(model_cls.names()))
        )
        assert fit_model(summary_df, model_cls).objective == pytest.approx(
            min_objective, abs=1e-7
        )


def test_failed_fits_raise(spark, customers):
    with pytest.raises(FitError, match="didn't converge"):
        fit_model(
            create_small_dataframe(spark, customers, SUMMARY_SCHEMA),
            PurchaseModel,
            max_passes=4,
        )
    with pytest.raises(FitError, match="a day old"):
        fit_model(
            create_small_dataframe(spark, [(1, 0.0, 0.0, 2, 5.0)], SUMMARY_SCHEMA),
            PurchaseModel,
        )


@pytest.mark.parametrize(
    "row", [(0, 9.0, 5.0, 2, 5.0), (0, 1.0, 5.0, 2, 0.0), (0, None, 5.0, 2, 5.0)]
)
def test_fit_rejects_invalid_summary_rows(spark, customers, row):
    with pytest.raises(FitError, match="1 rows"):
        fit_value_models(
            create_small_dataframe(spark, [*customers, row], SUMMARY_SCHEMA)
        )


def test_saved_models_round_trip(spark, data_dir, folder):
    ledger_df = retailer.ledger_2011(spark, data_dir)
    with pytest.raises(ModelParameterError, match="no saved bgnbd"):
        storage.load_models(spark, folder)
    fit_results = training.train_models(ledger_df, retailer.END_OF_2011, folder)
    assert list(storage.load_models(spark, folder)) == [
        fit.model for fit in fit_results
    ]


def test_bootstrap_weights_are_uncorrelated_with_unit_mean_and_variance():
    columns = {"customer_id": np.arange(-50_000, 50_000), "frequency": np.ones(100_000)}
    first_weights, second_weights = (
        Sample(resample=resample_id).weights(columns) for resample_id in (0, 1)
    )
    assert (first_weights.mean(), first_weights.var()) == pytest.approx(
        (1, 1), abs=0.02
    )
    assert abs(np.corrcoef(first_weights, second_weights)[0, 1]) < 0.02


def test_intervals_match_classic_bootstrap(spark, data_dir, customers, spend, values):
    intervals = {
        row.statistic: row
        for row in fits.clv_uncertainty_intervals(spark, data_dir).collect()
    }
    assert set(intervals) == {*"r alpha a b p q v total_purchases total_clv".split()}
    for row in intervals.values():
        assert row.lower_bound < row.estimate < row.upper_bound and row.resamples >= 195
    assert intervals["total_clv"].estimate == pytest.approx(
        sum(values.values()), rel=TOLERANCE
    )

    resample_indices = np.random.default_rng(5).integers(
        len(customers), size=(40, len(customers))
    )
    refits = [
        brute_force.fit_spend([customers[i] for i in indices])
        for indices in resample_indices
    ]
    std_errors = [intervals[name].std_error for name in SpendModel.names()]
    assert std_errors == pytest.approx(np.std(refits, axis=0, ddof=1), rel=0.35)


def test_intervals_do_not_depend_on_partitioning(spark, customers):
    summary_df = create_small_dataframe(spark, customers, SUMMARY_SCHEMA)
    assert_same_rows(
        bootstrap_intervals(summary_df.coalesce(1), 5),
        bootstrap_intervals(summary_df, 5),
        1e-6,
    )


def test_bootstrap_raises_when_too_few_refits_converge(spark, customers, monkeypatch):
    monkeypatch.setattr(
        bootstrap,
        "fit_all",
        lambda summary, requests: fitting.fit_all(summary, requests, 1),
    )
    with pytest.raises(FitError, match="Only 0 of 4 refits"):
        bootstrap_intervals(
            create_small_dataframe(spark, customers, SUMMARY_SCHEMA).coalesce(1), 4
        )


def test_country_fit_with_same_day_buyers_finds_nondegenerate_minimum_or_raises(
    spark, monkeypatch
):
    rows = [
        (n, 0.0 if n < 6 else 10.0 + n, 20.0 + n, 2 + n % 3, 5.0) for n in range(30)
    ]
    summary_df = (
        create_small_dataframe(spark, rows, SUMMARY_SCHEMA)
        .selectExpr("*", "'Lilliput' AS country")
        .coalesce(1)
    )
    (fit,) = fit_by_country(summary_df).collect()
    objective = brute_force.purchase_objective(rows, 0.001)
    parameters = np.array(fit[2:6])
    assert fit.alpha > 0.01 and fit.objective == pytest.approx(
        objective(parameters), abs=1e-9
    )
    perturbations = np.exp(0.01 * np.vstack([np.eye(4), -np.eye(4)]))
    assert min(map(objective, parameters * perturbations)) > fit.objective - 1e-9

    monkeypatch.setattr(fitting, "_RESTARTS", ())
    with pytest.raises(FitError, match="Lilliput"):
        fit_by_country(summary_df)


@pytest.mark.parametrize("usual", [True, False])
def test_fitted_reports_respect_penalties_and_horizon(
    spark, data_dir, customers, folder, usual
):
    penalties, horizon = (
        (Penalties(), Horizon())
        if usual
        else (Penalties(0.01, 0.0001), Horizon(6, 0.05))
    )
    purchase_params = brute_force.fit_purchases(customers, penalties.purchases)
    spend_params = brute_force.fit_spend(customers, penalties.spend)
    metric_fns = {
        **{
            name: lambda row, i=i: row[i]
            for i, name in enumerate("recency t_weeks frequency monetary".split(), 1)
        },
        "expected_purc_1_week": lambda row: forecast(purchase_params, row, 1),
        "expected_purc_1_month": lambda row: forecast(purchase_params, row, 4),
        "expected_purc_3_month": lambda row: forecast(purchase_params, row, 12),
        "expected_average_profit": lambda row: brute_force.expected_order_value(
            spend_params, *row[3:]
        ),
        "clv": lambda row: brute_force.lifetime_value(
            purchase_params, spend_params, row, horizon.months, horizon.discount_rate
        ),
    }
    columns = {
        name: {row[0]: float(metric_fn(row)) for row in customers}
        for name, metric_fn in metric_fns.items()
    }
    tiers, expected = assign_tiers(columns["clv"]), []
    for name, column in columns.items():
        for rank, tier in enumerate("ABCD", 1):
            tier_values = [
                value
                for customer_id, value in column.items()
                if tiers[customer_id] == tier
            ]
            expected.append(
                (
                    "tier_profile",
                    rank,
                    name,
                    tier,
                    None,
                    len(tier_values),
                    sum(tier_values) / len(tier_values),
                    sum(tier_values),
                )
            )
    for report, name in [
        ("top_buyers", "expected_purc_1_week"),
        ("top_order_value", "expected_average_profit"),
    ]:
        top_customers = enumerate(
            sorted(columns[name].items(), key=lambda item: (-item[1], item[0]))[:10], 1
        )
        expected += [
            (report, rank, name, tiers[customer_id], customer_id, 1, value, value)
            for rank, (customer_id, value) in top_customers
        ]

    if usual:
        assert_same_rows(fits.fitted_clv_report(spark, data_dir), expected, TOLERANCE)
        return
    ledger_df = retailer.ledger_2011(spark, data_dir)
    reports_df = valuation.publish_fitted_reports(
        ledger_df, retailer.END_OF_2011, folder, penalties, horizon
    )
    assert_same_rows(reports_df, expected, TOLERANCE)
    assert spark.read.json(f"{folder}/models/settings").first().discount_rate == 0.05
    saved_models = storage.load_models(spark, f"{folder}/models")
    queries = {
        "top_buyers": forecasts.top_expected_buyers,
        "top_order_value": forecasts.top_expected_order_value,
    }
    for report, query in queries.items():
        expected_top_rows = [
            (row[1], row[4], row[6]) for row in expected if row[0] == report
        ]
        actual_df = query(spark, data_dir, saved_models)
        assert_same_rows(
            actual_df.select("place", "customer_id", actual_df.columns[-1]),
            expected_top_rows,
            TOLERANCE,
        )
