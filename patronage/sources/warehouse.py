"""Build a ledger from warehouse order tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.operators.skew import find_hot_keys, salted_join
from patronage.session import run_concurrently
from patronage.sources.ledger import conform_to_ledger_schema


def build_warehouse_ledger(
    lineitem: DataFrame,
    orders: DataFrame,
    part: DataFrame,
    customer: DataFrame,
    nation: DataFrame,
) -> DataFrame:
    """Return one ledger line per line item with a matching order, part, customer and nation.

    Returned items become cancellations. The tables grow with the business, so no broadcast hints
    are used. Hot customer, order and part keys are salted to spread their rows across tasks.
    """
    hot_customers, hot_parts, hot_orders = run_concurrently(
        lineitem.sparkSession,
        lambda: find_hot_keys(orders, "o_custkey"),
        lambda: find_hot_keys(lineitem, "l_partkey"),
        lambda: find_hot_keys(lineitem, "l_orderkey"),
    )
    customers_with_nation = customer.join(
        nation, F.col("c_nationkey") == F.col("n_nationkey")
    )
    invoices = salted_join(
        orders, "o_custkey", customers_with_nation, "c_custkey", hot_customers
    )
    priced_lines = salted_join(lineitem, "l_partkey", part, "p_partkey", hot_parts)
    lines = salted_join(priced_lines, "l_orderkey", invoices, "o_orderkey", hot_orders)
    cancellation_prefix = F.when(F.col("l_returnflag") == "R", "C").otherwise("")
    return conform_to_ledger_schema(
        lines.select(
            F.concat(cancellation_prefix, F.col("l_orderkey").cast("string")).alias(
                "invoice_id"
            ),
            F.col("l_partkey").alias("product_id"),
            F.col("p_name").alias("description"),
            F.col("l_quantity").alias("quantity"),
            F.col("o_orderdate").alias("invoice_ts"),
            F.col("p_retailprice").alias("unit_price"),
            F.col("o_custkey").alias("customer_id"),
            F.col("n_name").alias("country"),
        )
    )
