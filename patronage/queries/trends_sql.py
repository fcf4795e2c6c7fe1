"""The exact results of :mod:`patronage.queries.trends`, stated in DuckDB SQL."""

from patronage.queries import shared_sql as sql

_JOINED_SEGMENTS = f"""(
    SELECT customer_id, coalesce(earlier.segment, 'none') AS old_segment,
        coalesce(later.segment, 'none') AS new_segment, earlier.monetary AS old_monetary,
        later.monetary AS new_monetary
    FROM {sql.segments("ledger_2010", sql.END_OF_2010)} AS earlier
    FULL JOIN {sql.segments("ledger_2011", sql.END_OF_2011)} AS later USING (customer_id))"""

SEGMENT_CHANGE_REPORT = (
    f"SELECT * FROM {_JOINED_SEGMENTS} WHERE old_segment <> new_segment"
)

SEGMENT_TRANSITION_MATRIX = f"""
    SELECT old_segment, new_segment, count(*) AS customers,
        count(*) / sum(count(*)) OVER (PARTITION BY old_segment) AS share
    FROM {_JOINED_SEGMENTS} GROUP BY old_segment, new_segment"""

_LINES_PER_RUN = f"""(
    FROM {sql.MERGED_LEDGERS}
    JOIN generate_series({sql.END_OF_2010}, {sql.END_OF_2011}, INTERVAL 1 MONTH) AS runs(run)
    ON invoice_ts >= run - INTERVAL 1 YEAR AND invoice_ts < run)"""
RFM_MONTHLY_SNAPSHOTS = f"""
    SELECT run::DATE AS as_of, customer_id, recency, frequency, monetary, segment
    FROM {sql.rfm_scores(sql.rfm_metrics(_LINES_PER_RUN, "max(run)", "run,"), "PARTITION BY run")}"""

SEGMENT_HISTORY_MERGE = f"""
    SELECT customer_id, segment, min(as_of) AS valid_from,
        CASE WHEN max(as_of) < {sql.END_OF_2011} THEN (max(as_of) + INTERVAL 1 MONTH)::DATE END
            AS valid_to,
        valid_to IS NULL AS is_current
    FROM (
        SELECT *, year(as_of) * 12 + month(as_of)
            - row_number() OVER (PARTITION BY customer_id, segment ORDER BY as_of) AS stretch
        FROM ({RFM_MONTHLY_SNAPSHOTS}))
    GROUP BY customer_id, segment, stretch"""

SEGMENT_SALES_ATTRIBUTION = f"""
    WITH runs AS (FROM ({RFM_MONTHLY_SNAPSHOTS}) WHERE as_of < {sql.END_OF_2011}),
    sales AS (
        SELECT (date_trunc('month', invoice_ts - INTERVAL 10 DAY) + INTERVAL 10 DAY)::DATE AS as_of, *
        FROM {sql.MERGED_LEDGERS}
        WHERE {sql.IS_ORDER} AND invoice_ts >= {sql.END_OF_2010} AND invoice_ts < {sql.END_OF_2011})
    SELECT *, revenue / nullif(sum(revenue) OVER (PARTITION BY as_of), 0) AS revenue_share
    FROM (
        SELECT as_of, coalesce(runs.segment, 'none') AS segment, count(DISTINCT runs.customer_id) AS members,
            count(DISTINCT sales.customer_id) AS buyers, buyers / nullif(members, 0) AS response_rate,
            count(DISTINCT (sales.customer_id, invoice_id)) FILTER (invoice_id IS NOT NULL) AS invoices,
            {sql.SPEND} AS revenue
        FROM runs FULL JOIN sales USING (as_of, customer_id) GROUP BY as_of, runs.segment)"""

_ORDERS = f"""(
    SELECT *, date_trunc('month', invoice_ts)::DATE AS month_start,
        min(month_start) OVER (PARTITION BY customer_id) AS cohort_month,
        count(DISTINCT invoice_id) OVER (PARTITION BY customer_id, month_start) AS own_invoices
    FROM {sql.MERGED_LEDGERS} WHERE {sql.IS_ORDER})"""

MONTHLY_KPIS = f"""
    SELECT month_start, count(DISTINCT customer_id) AS customers,
        count(DISTINCT customer_id) FILTER (cohort_month = month_start) AS new_customers,
        count(DISTINCT (customer_id, invoice_id)) AS invoices, {sql.SPEND} AS revenue,
        revenue / invoices AS average_order_value,
        count(DISTINCT customer_id) FILTER (own_invoices > 1) / customers AS repeat_rate
    FROM {_ORDERS} GROUP BY month_start"""

COHORT_RETENTION = f"""
    WITH ordered AS {_ORDERS}
    SELECT cohort_month, month_offset, cohort_size, active_customers,
        active_customers / cohort_size AS retention, revenue,
        sum(revenue) OVER (PARTITION BY cohort_month ORDER BY month_offset) / cohort_size
            AS cumulative_value
    FROM (
        SELECT cohort_month, date_diff('month', cohort_month, month_start)::INTEGER AS month_offset,
            count(DISTINCT customer_id) AS active_customers, {sql.SPEND} AS revenue
        FROM ordered GROUP BY ALL)
    JOIN (
        SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM ordered GROUP BY ALL
    ) USING (cohort_month)"""
