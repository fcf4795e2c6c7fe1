"""The exact results of :mod:`patronage.queries.values`, stated in DuckDB SQL."""

from patronage.queries import shared_sql as sql

_VALUES = sql.historical_values("ledger_2010")
_CLTV_SUMMARY = (
    f"SELECT customer_id, total_transaction, total_price, cltv FROM {_VALUES}"
)
_VALUE_SORT_ORDER = "abs(total_price) DESC, customer_id"

HISTORICAL_CLTV = f"SELECT * FROM {_VALUES}"

REPEAT_CHURN_RATE = f"""
    SELECT count(*) AS customers, count(*) FILTER (total_transaction > 1) AS repeat_customers,
        repeat_customers / nullif(customers, 0) AS repeat_rate, 1 - repeat_rate AS churn_rate
    FROM {_VALUES}"""

TOP_CLTV_CUSTOMERS = sql.top_n(_CLTV_SUMMARY, 5, _VALUE_SORT_ORDER)

BOTTOM_CLTV_CUSTOMERS = sql.top_n(
    f"{_CLTV_SUMMARY} ORDER BY abs(total_price), customer_id DESC LIMIT 5",
    5,
    _VALUE_SORT_ORDER,
)

CLTV_RANKING = f"""
    SELECT customer_id, row_number() OVER (ORDER BY {_VALUE_SORT_ORDER}) AS place, total_price, cltv,
        sum(cltv) OVER (ORDER BY {_VALUE_SORT_ORDER}) / nullif(sum(cltv) OVER (), 0) AS cumulative_share
    FROM {_VALUES}"""

CLTV_TIER_PROFILE = sql.tier_profile(
    _VALUES,
    "total_transaction, total_unit, total_price, average_order_value, purchase_frequency, "
    "profit_margin, customer_value, cltv",
)

CLTV_TIER_MIGRATION = f"""
    SELECT customer_id, earlier.cltv AS old_cltv, earlier.segment AS old_segment,
        later.cltv AS new_cltv, later.segment AS new_segment,
        CASE WHEN earlier.total_price IS NULL THEN 'entered'
            WHEN later.total_price IS NULL THEN 'left'
            WHEN later.segment < earlier.segment THEN 'up'
            WHEN later.segment > earlier.segment THEN 'down'
            WHEN later.segment = earlier.segment THEN 'same' END AS movement
    FROM {_VALUES} AS earlier
    FULL JOIN {sql.historical_values("ledger_2011")} AS later USING (customer_id)"""

SEGMENT_TIER_CROSSTAB = f"""
    SELECT coalesce(segment, 'all') AS rfm_segment, coalesce(tier, 'all') AS value_tier,
        count(*) AS customers, sum(cltv) AS total_cltv
    FROM (
        SELECT coalesce(scored.segment, 'none') AS segment,
            coalesce(valued.segment, 'none') AS tier, coalesce(cltv, 0) AS cltv
        FROM {sql.segments("ledger_2010", sql.END_OF_2010)} AS scored
        FULL JOIN {_VALUES} AS valued USING (customer_id))
    GROUP BY CUBE (segment, tier) HAVING count(*) > 0"""

CANCELLATION_IMPACT = f"""
    SELECT customer_id, sale_invoices, cancelled_invoices, gross::DOUBLE AS gross_spend,
        undone::DOUBLE AS cancelled_amount, (gross - undone)::DOUBLE AS net_spend,
        CASE WHEN gross > 0 THEN cancelled_amount / gross_spend END AS cancelled_share
    FROM (
        SELECT customer_id,
            count(DISTINCT invoice_id) FILTER (NOT cancelled) AS sale_invoices,
            count(DISTINCT invoice_id) FILTER (cancelled) AS cancelled_invoices,
            coalesce(sum({sql.AMOUNT}) FILTER (NOT cancelled), 0) AS gross,
            -coalesce(sum({sql.AMOUNT}) FILTER (cancelled), 0) AS undone
        FROM (SELECT *, contains(invoice_id, 'C') AS cancelled FROM ledger_2010)
        WHERE {sql.IS_COMPLETE} GROUP BY customer_id)"""
