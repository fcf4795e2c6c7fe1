"""The exact results of :mod:`patronage.queries.ledgers`, stated in DuckDB SQL."""

from patronage.queries import shared_sql as sql

LEDGER_OVERVIEW = sql.for_each_year(f"""
    SELECT count(*) AS row_count, 8 AS column_count,
        count(DISTINCT description) AS distinct_products,
        max(invoice_ts) FILTER ({sql.IS_SALE}) AS latest_invoice_ts
    FROM ledger""")

LEDGER_NULL_PROFILE = sql.for_each_year(
    " UNION ALL ".join(f"""SELECT '{column}' AS column_name,
            count(*) FILTER ({column} IS NULL
                OR typeof({column}) = 'DOUBLE' AND isnan(TRY_CAST({column} AS DOUBLE))) AS null_count,
            count(*) AS row_count
        FROM ledger""" for column in sql.COLUMNS.split(", "))
)

_NUMERIC_EXPRESSIONS = {
    "quantity": "quantity",
    "unit_price": "unit_price",
    "customer_id": "customer_id",
    "invoice_ts": "epoch(invoice_ts)",
}
LEDGER_DESCRIBE = sql.describe("ledger_2011", _NUMERIC_EXPRESSIONS)

_NUMERIC_EXPRESSIONS_WITH_AMOUNT = _NUMERIC_EXPRESSIONS | {
    "total_price": "quantity * unit_price"
}
_CLEANING_STAGE_QUERIES = {
    "complete": sql.describe(
        f"ledger_2010 WHERE {sql.IS_COMPLETE}", _NUMERIC_EXPRESSIONS_WITH_AMOUNT
    ),
    "not_cancelled": sql.describe(
        "ledger_2010 WHERE contains(invoice_id, 'C') IS NOT TRUE",
        _NUMERIC_EXPRESSIONS_WITH_AMOUNT,
    ),
    "cleaned": sql.describe(
        f"ledger_2010 WHERE {sql.IS_SALE}", _NUMERIC_EXPRESSIONS_WITH_AMOUNT
    ),
    "paying_customers": sql.describe(
        f"{sql.rfm_metrics('ledger_2010', sql.END_OF_2010)} WHERE monetary > 0",
        {metric: metric for metric in ("recency", "frequency", "monetary")},
    ),
}
CLEANED_LEDGER_DESCRIBE = " UNION ALL ".join(
    f"SELECT '{stage}' AS stage, * FROM ({query})"
    for stage, query in _CLEANING_STAGE_QUERIES.items()
)

PRODUCT_NET_UNITS = """
    SELECT description, coalesce(sum(quantity) FILTER (isfinite(quantity)), 0) AS net_units
    FROM ledger_2010 WHERE description IS NOT NULL GROUP BY description"""

TOP_PRODUCTS_BY_UNITS = sql.top_n(PRODUCT_NET_UNITS, 5, "net_units DESC, description")

TOP_PRODUCTS_BY_LINES = sql.top_n(
    """SELECT description, count(*) AS line_count
    FROM ledger_2010 WHERE description IS NOT NULL GROUP BY description""",
    5,
    "line_count DESC, description",
)

INVOICE_TOTALS = f"""
    SELECT invoice_id, {sql.SPEND} AS total_price
    FROM ledger_2010 WHERE invoice_id IS NOT NULL GROUP BY invoice_id"""

CANCELLED_LINES = f"""
    SELECT *, quantity * unit_price AS total_price
    FROM ledger_2010 WHERE {sql.IS_COMPLETE} AND contains(invoice_id, 'C')"""

CLEANED_SALE_LINES = f"""
    SELECT *, quantity * unit_price AS total_price FROM ledger_2010 WHERE {sql.IS_SALE}"""

_FUNNEL_STEP_FILTERS = {
    "raw": "true",
    "complete": sql.IS_COMPLETE,
    "not_cancelled": sql.IS_SALE,
    "positive_quantity": sql.IS_ORDER,
    "positive_price": sql.IS_PAID,
}
_STEP_COUNTS = " UNION ALL ".join(
    f"""SELECT {step_no} AS step_no, '{step_name}' AS step_name, count(*) AS lines_kept,
        count(DISTINCT customer_id) AS customers_kept FROM ledger WHERE {predicate}"""
    for step_no, (step_name, predicate) in enumerate(_FUNNEL_STEP_FILTERS.items())
)
CLEANING_FUNNEL = sql.for_each_year(f"""
    SELECT step_no, step_name, lines_kept,
        coalesce(lag(lines_kept) OVER (ORDER BY step_no) - lines_kept, 0) AS lines_dropped,
        customers_kept
    FROM ({_STEP_COUNTS})""")

OUTLIER_LIMITS = " UNION ALL ".join(f"""SELECT '{column}' AS column_name, *,
        (SELECT count(*) FROM ledger_2011 WHERE {sql.IS_PAID} AND {column} < low_limit) AS lines_below,
        (SELECT count(*) FROM ledger_2011 WHERE {sql.IS_PAID} AND {column} > up_limit) AS lines_above
    FROM {sql.outlier_limits(column)}""" for column in ("quantity", "unit_price"))

CAPPED_PURCHASE_LINES = f"""
    SELECT *, quantity * unit_price AS total_price FROM {sql.capped_paid_lines("ledger_2011")}"""
