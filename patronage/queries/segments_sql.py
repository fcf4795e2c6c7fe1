"""The exact results of :mod:`patronage.queries.segments`, stated in DuckDB SQL."""

from patronage.queries import shared_sql as sql

_METRICS = sql.rfm_metrics("ledger_2010", sql.END_OF_2010)
_SCORES = sql.rfm_scores(_METRICS)
_CUSTOMER_COLUMNS = "customer_id, recency, frequency, monetary"

RFM_SEGMENTATION = f"SELECT {_CUSTOMER_COLUMNS}, segment FROM {_SCORES}"

RFM_SCORED_EXPORT = f"SELECT * EXCLUDE (frequency_rank) FROM {_SCORES}"

NEW_CUSTOMER_CAMPAIGN_EXPORT = f"""
    SELECT customer_id AS new_customer_id FROM {_SCORES} WHERE segment = 'new_customers'"""

_WAREHOUSE_LEDGER = """(
    SELECT concat(CASE WHEN l_returnflag = 'R' THEN 'C' END, o_orderkey) AS invoice_id,
        l_partkey AS product_id, p_name AS description, l_quantity AS quantity,
        o_orderdate AS invoice_ts, p_retailprice AS unit_price, o_custkey AS customer_id,
        n_name AS country
    FROM lineitem
    JOIN orders ON l_orderkey = o_orderkey
    JOIN part ON l_partkey = p_partkey
    JOIN customer ON o_custkey = c_custkey
    JOIN nation ON c_nationkey = n_nationkey)"""
WAREHOUSE_RFM_SEGMENTATION = "SELECT * FROM " + sql.segments(
    _WAREHOUSE_LEDGER, "TIMESTAMP '2001-08-03'"
)

RFM_BEST_AND_WORST_CODES = f"""
    SELECT {_CUSTOMER_COLUMNS}, rfm_score FROM {_SCORES} WHERE rfm_score IN ('55', '11')"""

RFM_SCORE_RANGES = f"WITH scored AS {_SCORES} " + " UNION ALL ".join(
    f"""SELECT '{metric}' AS metric, {metric}_score AS score, count(*) AS customers,
        min({metric})::DOUBLE AS lowest, max({metric})::DOUBLE AS highest
    FROM scored GROUP BY score""" for metric in ("recency", "frequency", "monetary")
)

CANT_LOOSE_MEMBERS = f"{RFM_SEGMENTATION} WHERE segment = 'cant_loose'"

RFM_SEGMENT_PROFILE = f"""
    SELECT segment, avg(recency) AS recency_mean, count(*) AS recency_count,
        avg(frequency) AS frequency_mean, count(*) AS frequency_count,
        avg(monetary) AS monetary_mean, count(*) AS monetary_count
    FROM {_SCORES} GROUP BY segment"""

RFM_METRICS_DESCRIBE = sql.describe(
    _METRICS, {metric: metric for metric in ("recency", "frequency", "monetary")}
)

FIRST_CUSTOMERS_PREVIEW = f"SELECT * FROM {_METRICS} ORDER BY customer_id LIMIT 5"

FREQUENCY_RANK = f"SELECT {_CUSTOMER_COLUMNS}, frequency_rank FROM {_SCORES}"

SEGMENT_TOP_PRODUCTS = f"""
    SELECT segment,
        row_number() OVER (PARTITION BY segment ORDER BY net_units DESC, description)::INTEGER
            AS place,
        description, net_units, customers
    FROM (
        SELECT segment, description, sum(quantity) AS net_units,
            count(DISTINCT customer_id) AS customers
        FROM ledger_2010 JOIN {_SCORES} USING (customer_id)
        WHERE {sql.IS_SALE} GROUP BY ALL)
    QUALIFY place <= 5"""

_METRICS_WITH_COUNTRY = sql.rfm_metrics(
    "ledger_2010",
    sql.END_OF_2010,
    "first(country ORDER BY invoice_ts DESC, country) AS home,",
)
RFM_BY_COUNTRY = f"""
    SELECT customer_id, home AS country, recency, frequency, monetary, segment
    FROM {sql.rfm_scores(_METRICS_WITH_COUNTRY, "PARTITION BY home")}"""
