"""Pieces of DuckDB SQL that several checks share.

The SQL states each result as directly as it can, with whole-table windows and quantiles, and
imports nothing from the operators. Each function takes and returns a table name or a subquery.
"""

COLUMNS = "invoice_id, product_id, description, quantity, invoice_ts, unit_price, customer_id, country"
IS_COMPLETE = (
    " AND ".join(f"{name} IS NOT NULL" for name in COLUMNS.split(", "))
    + " AND isfinite(quantity) AND isfinite(unit_price)"
)
IS_SALE = f"{IS_COMPLETE} AND NOT contains(invoice_id, 'C')"
IS_ORDER = f"{IS_SALE} AND quantity > 0"
IS_PAID = f"{IS_ORDER} AND unit_price > 0"

AMOUNT = "CASE WHEN isfinite(quantity * unit_price) THEN (quantity * unit_price)::DECIMAL(38, 6) END"
SPEND = f"coalesce(sum({AMOUNT}), 0)::DOUBLE"

END_OF_2010 = "TIMESTAMP '2010-12-11'"
END_OF_2011 = "TIMESTAMP '2011-12-11'"

DEDUPLICATED_FEED = "(SELECT DISTINCT * FROM ledger_feed)"
LEDGER_AND_FEED = f"(SELECT {COLUMNS} FROM ledger_2011 UNION ALL SELECT {COLUMNS} FROM {DEDUPLICATED_FEED})"
MERGED_LEDGERS = (
    "(FROM ledger_2010 UNION ALL (FROM ledger_2011 EXCEPT ALL FROM ledger_2010))"
)

PUBLISHED_PARAMETERS = (
    "0.243::DOUBLE AS r, 4.414::DOUBLE AS alpha, 0.793::DOUBLE AS a, 2.426::DOUBLE AS b, "
    "6.25::DOUBLE AS p, 3.74::DOUBLE AS q, 15.44::DOUBLE AS v"
)


def days(start: str, end: str) -> str:
    return f"floor((epoch_us({end}) - epoch_us({start})) / 86400e6)::BIGINT"


def for_each_year(select: str) -> str:
    """A query over the table ``ledger``, run on each yearly ledger."""
    return " UNION ALL ".join(
        f"SELECT '{name}' AS ledger_name, * FROM (WITH ledger AS (FROM {name}) {select})"
        for name in ("ledger_2010", "ledger_2011")
    )


def top_n(rows: str, count: int, order: str) -> str:
    return f"""SELECT row_number() OVER (ORDER BY {order})::INTEGER AS place, *
        FROM ({rows}) QUALIFY place <= {count}"""


def quantile_bin(value: str, bins: int, window: str = "") -> str:
    """1 plus the inner quantile edges strictly below a value, give or take their last bits."""
    edges = (
        f"quantile_cont({value}::DOUBLE, {edge / bins}) OVER ({window})"
        for edge in range(1, bins)
    )
    return (
        "(1 + "
        + " + ".join(f"({value} > {edge} * (1 + 1e-14))::INTEGER" for edge in edges)
        + ")"
    )


def quartile_tier(value: str, window: str = "") -> str:
    return f"['D', 'C', 'B', 'A'][{quantile_bin(value, 4, window)}]"


def describe(table: str, values: dict[str, str]) -> str:
    rows = " UNION ALL ".join(
        f"""SELECT '{name}' AS column_name, count(x) AS value_count, avg(x) AS mean_value,
            stddev_samp(x) AS std_value, min(x) AS min_value, quantile_cont(x, 0.25) AS p25,
            quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max_value
        FROM (SELECT ({value})::DOUBLE AS x FROM described) WHERE isfinite(x)"""
        for name, value in values.items()
    )
    return f"WITH described AS (FROM {table}) {rows}"


def tier_profile(customers: str, measures: str) -> str:
    columns = ", ".join(
        f"count({m}) AS {m}_count, avg({m}) AS {m}_mean, sum({m})::DOUBLE AS {m}_sum"
        for m in measures.split(", ")
    )
    return f"SELECT segment, {columns} FROM {customers} WHERE segment IS NOT NULL GROUP BY segment"


def rfm_metrics(ledger: str, as_of: str, extra: str = "") -> str:
    return f"""(SELECT customer_id, {extra} {days("max(invoice_ts)", as_of)} AS recency,
        count(DISTINCT invoice_id) AS frequency, {SPEND} AS monetary
    FROM {ledger} WHERE {IS_SALE} GROUP BY ALL)"""


def rfm_scores(metrics: str, window: str = "") -> str:
    return f"""(SELECT *, concat(recency_score, frequency_score) AS rfm_score,
        CASE WHEN rfm_score SIMILAR TO '[12][12]' THEN 'hibernating'
            WHEN rfm_score SIMILAR TO '[12][34]' THEN 'at_risk'
            WHEN rfm_score SIMILAR TO '[12]5' THEN 'cant_loose'
            WHEN rfm_score SIMILAR TO '3[12]' THEN 'about_to_sleep'
            WHEN rfm_score = '33' THEN 'need_attention'
            WHEN rfm_score SIMILAR TO '[34][45]' THEN 'loyal_customers'
            WHEN rfm_score = '41' THEN 'promising'
            WHEN rfm_score = '51' THEN 'new_customers'
            WHEN rfm_score SIMILAR TO '[45][23]' THEN 'potential_loyalist'
            WHEN rfm_score SIMILAR TO '5[45]' THEN 'champions' END AS segment
    FROM (SELECT *, 6 - {quantile_bin("recency", 5, window)} AS recency_score,
            {quantile_bin("monetary", 5, window)} AS monetary_score,
            {quantile_bin("frequency_rank", 5, window)} AS frequency_score
        FROM (SELECT *,
                row_number() OVER ({window} ORDER BY frequency, customer_id) AS frequency_rank
            FROM {metrics} WHERE monetary > 0)))"""


def segments(ledger: str, as_of: str) -> str:
    return f"""(SELECT customer_id, recency, frequency, monetary, segment
        FROM {rfm_scores(rfm_metrics(ledger, as_of))})"""


def historical_values(ledger: str) -> str:
    return f"""(SELECT *, {quartile_tier("cltv")} AS segment FROM (
        SELECT customer_id, total_transaction, total_unit, total_price,
            total_price / total_transaction AS average_order_value,
            total_transaction / customers AS purchase_frequency,
            0.10 * total_price AS profit_margin,
            average_order_value * purchase_frequency AS customer_value,
            customer_value / nullif(churn, 0) * profit_margin AS cltv
        FROM (SELECT *, count(*) OVER () AS customers,
                avg((total_transaction = 1)::INTEGER) OVER () AS churn
            FROM (SELECT customer_id, count(DISTINCT invoice_id) AS total_transaction,
                    sum(quantity) AS total_unit, {SPEND} AS total_price
                FROM {ledger} WHERE {IS_ORDER} GROUP BY customer_id))))"""


def outlier_limits(column: str, ledger: str = "ledger_2011") -> str:
    return f"""(SELECT quantile_cont({column}, 0.01) AS p01, quantile_cont({column}, 0.99) AS p99,
        p01 - 1.5 * (p99 - p01) AS low_limit, p99 + 1.5 * (p99 - p01) AS up_limit
    FROM {ledger} WHERE {IS_PAID})"""


def capped_paid_lines(lines: str, limits_from: str = "ledger_2011") -> str:
    held = ", ".join(
        f"""least(greatest({name}, (SELECT low_limit FROM {outlier_limits(name, limits_from)})),
            (SELECT up_limit FROM {outlier_limits(name, limits_from)})) AS {name}"""
        for name in ("quantity", "unit_price")
    )
    return f"(SELECT * REPLACE ({held}) FROM (FROM {lines} WHERE {IS_PAID}))"


def lifetimes(lines: str, as_of: str) -> str:
    return f"""(SELECT customer_id, {days("min(invoice_ts)", "max(invoice_ts)")} AS recency_days,
        {days("min(invoice_ts)", as_of)} AS t_days, count(DISTINCT invoice_id) AS frequency,
        fsum(quantity * unit_price) / frequency AS monetary
    FROM {lines} WHERE invoice_ts < {as_of} GROUP BY customer_id)"""


def lifetime_summary(lines: str, as_of: str, fewest_invoices: int = 2) -> str:
    return f"""(SELECT customer_id, recency_days / 7 AS recency, t_days / 7 AS t_weeks, frequency,
        monetary FROM {lifetimes(lines, as_of)} WHERE frequency >= {fewest_invoices})"""


def purchases(weeks: float) -> str:
    """Expected purchases by 500 terms of the hypergeometric series in Euler's form."""
    z = f"({weeks} / (alpha + t_weeks + {weeks}))"
    c = "(a + b + frequency - 1)"
    series = f"""list_reduce(
        list_transform(range(499, -1, -1),
            lambda j: (a + b - 1 - r + j) * (a - 1 + j) * {z} / (({c} + j) * (j + 1))),
        lambda tail, ratio: 1 + ratio * tail, 1::DOUBLE)"""
    return f"({c} / (a - 1) * (1 - pow(1 - {z}, a - 1) * {series}) * p_alive)"


def discounted_value(months: int) -> str:
    steps = (
        f"({purchases(4.345 * month)} - {purchases(4.345 * (month - 1))}) / pow(1.01, {month})"
        for month in range(1, months + 1)
    )
    return f"(expected_average_profit * ({' + '.join(steps)}))"


def modelled(customers: str, parameters: str = PUBLISHED_PARAMETERS) -> str:
    """A summary with the columns that :func:`purchases` and :func:`discounted_value` read."""
    return f"""(SELECT *,
        1 / (1 + a / (b + frequency - 1)
            * exp(least((r + frequency) * ln((alpha + t_weeks) / (alpha + recency)), 700))
        ) AS p_alive,
        CASE WHEN p * frequency + q > 1
            THEN p * (v + frequency * monetary) / (p * frequency + q - 1)
        END AS expected_average_profit
    FROM (SELECT *, {parameters} FROM {customers}))"""
