"""The results of :mod:`patronage.queries.loads` that DuckDB SQL can state."""

from patronage.queries import shared_sql as sql

LEDGER_CSV_EXPORT = """
    SELECT nullif(invoice_id, '') AS invoice_id, nullif(product_id, '') AS product_id,
        nullif(description, '') AS description,
        CASE WHEN NOT isnan(quantity) THEN quantity END AS quantity, invoice_ts,
        CASE WHEN NOT isnan(unit_price) THEN unit_price END AS unit_price, customer_id,
        nullif(country, '') AS country
    FROM ledger_2011"""

LEDGER_SHEET_MERGE = f"SELECT * FROM {sql.MERGED_LEDGERS}"

CUSTOMER_TOTALS_UPSERT = f"""
    SELECT customer_id, min(invoice_ts) AS first_invoice_ts, max(invoice_ts) AS last_invoice_ts,
        count(DISTINCT invoice_id) AS total_transaction, sum(quantity) AS total_unit,
        {sql.SPEND} AS total_price
    FROM {sql.LEDGER_AND_FEED} WHERE {sql.IS_ORDER} GROUP BY customer_id"""

_RECORD_PATTERN = ",".join(['("(?:[^"]|"")*"|[^",]*)'] * 8)
_FIELD_EXPRESSIONS = ", ".join(
    f"regexp_extract(raw_line, '^{_RECORD_PATTERN}$', {i})" for i in range(1, 9)
)
_NUMBER_PATTERN = r"-?[0-9]+(\.[0-9]+)?"
CSV_LEDGER_INGEST = rf"""
    WITH split AS (
        SELECT *, list_transform([{_FIELD_EXPRESSIONS}], lambda field: nullif(
            CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')) AS f
        FROM ledger_csv_lines),
    typed AS (
        SELECT record_id, f[1] AS invoice_id, f[2] AS product_id, f[3] AS description,
            TRY_CAST(f[4] AS DOUBLE) AS quantity,
            try_strptime(f[5], '%Y-%m-%d %H:%M:%S') AS invoice_ts,
            TRY_CAST(f[6] AS DOUBLE) AS unit_price, TRY_CAST(f[7] AS BIGINT) AS customer_id,
            f[8] AS country,
            CASE WHEN raw_line = '' THEN 'blank'
                WHEN raw_line
                    = 'Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country'
                    THEN 'header'
                WHEN raw_line NOT SIMILAR TO '{_RECORD_PATTERN}' THEN 'bad_shape'
                WHEN f[4] NOT SIMILAR TO '{_NUMBER_PATTERN}' OR f[6] NOT SIMILAR TO '{_NUMBER_PATTERN}'
                    OR f[5] IS DISTINCT FROM strftime(invoice_ts, '%Y-%m-%d %H:%M:%S')
                    OR f[7] NOT SIMILAR TO '[0-9]+(\.0)?'
                    OR f[7] IS NOT NULL AND customer_id IS NULL THEN 'bad_value'
                ELSE 'ok' END AS status
        FROM split)
    SELECT record_id, status, {sql.COLUMNS} FROM typed WHERE status = 'ok'
    UNION ALL BY NAME
    SELECT record_id, status FROM typed WHERE status <> 'ok'"""
