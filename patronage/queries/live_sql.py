"""The final results of :mod:`patronage.queries.live`, stated in DuckDB SQL over the whole feed."""

from patronage.queries import shared_sql as sql

STREAM_LEDGER_INGEST = f"""
    SELECT *,
        CASE WHEN {sql.IS_SALE} THEN 'sale' WHEN {sql.IS_COMPLETE} THEN 'cancelled'
            ELSE 'incomplete' END AS status,
        CASE WHEN {sql.IS_COMPLETE} THEN quantity * unit_price END AS total_price
    FROM {sql.DEDUPLICATED_FEED}"""

STREAM_INVOICE_TOTALS = f"""
    SELECT invoice_id, count(*) AS line_count, {sql.SPEND} AS total_price,
        max(posted_at) AS last_posted_at
    FROM {sql.DEDUPLICATED_FEED} WHERE invoice_id IS NOT NULL GROUP BY invoice_id"""

STREAM_DAILY_KPIS = f"""
    SELECT invoice_ts::DATE AS sale_date, country, count(DISTINCT customer_id) AS customers,
        count(DISTINCT invoice_id) AS invoices, {sql.SPEND} AS revenue,
        revenue / invoices AS average_order_value
    FROM {sql.DEDUPLICATED_FEED} WHERE {sql.IS_ORDER} GROUP BY sale_date, country"""

STREAM_RFM_METRICS = f"""
    SELECT customer_id, max(invoice_ts) AS last_invoice_ts,
        count(DISTINCT invoice_id) AS frequency, {sql.SPEND} AS monetary
    FROM {sql.DEDUPLICATED_FEED} WHERE {sql.IS_SALE} GROUP BY customer_id"""


def _analysis_time(predicate: str) -> str:
    return (
        f"(SELECT max(invoice_ts)::DATE + INTERVAL 2 DAY FROM known WHERE {predicate})"
    )


STREAM_SEGMENT_REFRESH = f"""
    WITH known AS {sql.LEDGER_AND_FEED}
    SELECT customer_id, {_analysis_time(sql.IS_SALE)}::DATE AS as_of, recency, frequency, monetary,
        segment
    FROM {sql.segments("known", _analysis_time(sql.IS_SALE))}"""

STREAM_OUTLIER_CAPPING = f"""
    SELECT line_id, held.customer_id, held.quantity, held.unit_price,
        held.quantity * held.unit_price AS total_price,
        held.quantity <> posted.quantity OR held.unit_price <> posted.unit_price AS was_capped
    FROM {sql.capped_paid_lines(sql.DEDUPLICATED_FEED)} AS held JOIN {sql.DEDUPLICATED_FEED} AS posted USING (line_id)"""

STREAM_WINBACK_ALERTS = f"""
    SELECT customer_id, segment, min(invoice_ts) AS returned_at, {sql.SPEND} AS spend_since
    FROM {sql.DEDUPLICATED_FEED} JOIN {sql.segments("ledger_2011", sql.END_OF_2011)} USING (customer_id)
    WHERE {sql.IS_ORDER} AND invoice_ts >= {sql.END_OF_2011}
        AND segment IN ('hibernating', 'at_risk', 'cant_loose')
    GROUP BY customer_id, segment"""

STREAM_CLV_SCORING = f"""
    WITH known AS {sql.LEDGER_AND_FEED}
    SELECT customer_id, recency, t_weeks, frequency, monetary,
        {sql.purchases(12)} AS expected_purc_3_month, {sql.discounted_value(3)} AS clv
    FROM {sql.modelled(sql.lifetime_summary(sql.capped_paid_lines("known"), _analysis_time(sql.IS_PAID)))}"""
