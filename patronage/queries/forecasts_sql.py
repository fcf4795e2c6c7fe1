"""The exact results of :mod:`patronage.queries.forecasts`, stated in DuckDB SQL."""

from patronage.queries import shared_sql as sql

_CAPPED_LINES = sql.capped_paid_lines("ledger_2011")
_SUMMARY = sql.lifetime_summary(_CAPPED_LINES, sql.END_OF_2011)
_MODELLED = sql.modelled(_SUMMARY)
_FORECAST_COLUMNS = f"""{sql.purchases(1)} AS expected_purc_1_week,
    {sql.purchases(4)} AS expected_purc_1_month, {sql.purchases(12)} AS expected_purc_3_month"""

LIFETIME_SUMMARY = f"SELECT * FROM {_SUMMARY}"

LIFETIME_DESCRIBE = sql.describe(
    sql.lifetimes(_CAPPED_LINES, sql.END_OF_2011),
    {column: column for column in ("recency_days", "t_days", "frequency", "monetary")},
)

EXPECTED_PURCHASES = f"SELECT customer_id, {_FORECAST_COLUMNS} FROM {_MODELLED}"

TOP_EXPECTED_BUYERS = sql.top_n(
    f"SELECT customer_id, {sql.purchases(1)} AS expected_purc_1_week FROM {_MODELLED}",
    10,
    "expected_purc_1_week DESC, customer_id",
)

EXPECTED_ORDER_VALUE = f"""
    SELECT customer_id, frequency, monetary, expected_average_profit FROM {_MODELLED}"""

TOP_EXPECTED_ORDER_VALUE = sql.top_n(
    EXPECTED_ORDER_VALUE, 10, "expected_average_profit DESC, customer_id"
)

PROBABILITY_ALIVE = (
    f"SELECT customer_id, recency, t_weeks, frequency, p_alive FROM {_MODELLED}"
)

CLV_SCORING = f"""
    SELECT *, {sql.quartile_tier("clv")} AS segment
    FROM (
        SELECT customer_id, recency, t_weeks, frequency, monetary, {_FORECAST_COLUMNS},
            expected_average_profit, {sql.discounted_value(3)} AS clv
        FROM {_MODELLED})"""

CLV_TIER_PROFILE = sql.tier_profile(
    f"({CLV_SCORING})",
    "recency, t_weeks, frequency, monetary, expected_purc_1_week, expected_purc_1_month, "
    "expected_purc_3_month, expected_average_profit, clv",
)

_SCENARIOS = " UNION ALL ".join(
    f"SELECT customer_id, {months} AS months, {sql.discounted_value(months)} AS clv FROM modelled"
    for months in (1, 3, 6, 12)
)
CLV_HORIZON_SCENARIOS = f"""
    WITH modelled AS {_MODELLED}
    SELECT *, {sql.quartile_tier("clv", "PARTITION BY months")} AS segment FROM ({_SCENARIOS})"""

CUSTOMER_VALUE_OVERVIEW = f"""
    SELECT customer_id, scored.recency, scored.frequency, scored.monetary,
        scored.segment AS rfm_segment, cltv, past.segment AS cltv_tier, clv,
        future.segment AS clv_tier
    FROM {sql.segments("ledger_2011", sql.END_OF_2011)} AS scored
    FULL JOIN {sql.historical_values("ledger_2011")} AS past USING (customer_id)
    FULL JOIN ({CLV_SCORING}) AS future USING (customer_id)"""


def _valid_candidates(*parameters: str) -> str:
    predicate = " AND ".join(f"{name} > 0 AND isfinite({name})" for name in parameters)
    return f"(FROM model_candidates WHERE {predicate})"


MODEL_CANDIDATE_LIKELIHOODS = f"""
    WITH summary AS (SELECT *, frequency AS x FROM {_SUMMARY}),
    purchases AS (
        SELECT model_id, (
            SELECT avg(lgamma(r + x) - lgamma(r) + r * ln(alpha) + lgamma(a + b) + lgamma(b + x)
                - lgamma(b) - lgamma(a + b + x) + greatest(active, gone)
                + ln(1 + exp(-abs(active - gone))))
            FROM (SELECT x, -(r + x) * ln(alpha + t_weeks) AS active,
                ln(a / (b + x - 1)) - (r + x) * ln(alpha + recency) AS gone FROM summary)
        ) AS bgnbd_mean_loglik
        FROM {_valid_candidates("r", "alpha", "a", "b")}),
    spend AS (
        SELECT model_id, (
            SELECT avg(lgamma(p * x + q) - lgamma(p * x) - lgamma(q) + q * ln(v)
                + (p * x - 1) * ln(monetary) + p * x * ln(x) - (p * x + q) * ln(v + x * monetary))
            FROM summary
        ) AS gamma_gamma_mean_loglik
        FROM {_valid_candidates("p", "q", "v")})
    SELECT model_id, model_name, (SELECT count(*) FROM summary) AS customers, bgnbd_mean_loglik,
        gamma_gamma_mean_loglik
    FROM model_candidates LEFT JOIN purchases USING (model_id) LEFT JOIN spend USING (model_id)"""

# Approximate the limit at a = 1 by averaging the values just below and just above it.
_PERTURBED_PARAMETERS = ", ".join(
    (
        "candidate.a + CASE WHEN candidate.a = 1 THEN nudge ELSE 0 END AS a"
        if name == "a"
        else f"candidate.{name} AS {name}"
    )
    for name in ("r", "alpha", "a", "b", "p", "q", "v")
)
MODEL_CANDIDATE_FORECASTS = f"""
    WITH twice AS (SELECT *, unnest([-1e-5, 1e-5]) AS nudge FROM {_SUMMARY}),
    forecasts AS (
        SELECT model_id, (
            SELECT [coalesce(sum({sql.purchases(12)}) / 2, 0),
                coalesce(sum({sql.discounted_value(3)}) / 2, 0)]
            FROM {sql.modelled("twice", _PERTURBED_PARAMETERS)}
        ) AS totals
        FROM {_valid_candidates("r", "alpha", "a", "b", "p", "q", "v")} AS candidate)
    SELECT model_id, totals IS NOT NULL AS usable, totals[1] AS total_purchases,
        totals[2] AS total_clv
    FROM model_candidates LEFT JOIN forecasts USING (model_id)"""
