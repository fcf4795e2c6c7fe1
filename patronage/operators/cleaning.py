"""Filters that select the ledger lines included in each analysis.

Each analysis adds one filter to those of the previous one:

=====================  ==========================================  =================
lines                  filter                                      used by
=====================  ==========================================  =================
:func:`sale_lines`     complete, and not a cancellation            segmentation
:func:`order_lines`    also a quantity above 0                     historical value
:func:`paid_lines`     also a price above 0                        predicted value
=====================  ==========================================  =================

Duplicate lines are always kept, and a cancellation is never netted against its sale.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.amounts import is_finite, line_total
from patronage.functions.rows import explode_records
from patronage.sources.ledger import LEDGER_COLUMNS, conform_to_ledger_schema

CANCELLATION_MARK = "C"


def is_complete() -> Column:
    """Check that all eight columns are non-null and the numbers are finite. Empty strings are allowed."""
    not_null_checks = [f"{name} IS NOT NULL" for name in LEDGER_COLUMNS]
    return (
        F.expr(" AND ".join(not_null_checks))
        & is_finite("quantity")
        & is_finite("unit_price")
    )


def is_cancellation() -> Column:
    """Check whether the invoice ID contains an upper-case C. False for a null ID."""
    return F.col("invoice_id").isNotNull() & F.col("invoice_id").contains(
        CANCELLATION_MARK
    )


def has_quantity() -> Column:
    return F.col("quantity") > 0


def has_price() -> Column:
    return F.col("unit_price") > 0


def complete_lines(ledger: DataFrame) -> DataFrame:
    """Return the lines with no missing values, including cancellations."""
    return conform_to_ledger_schema(ledger).filter(is_complete())


def cancellation_lines(ledger: DataFrame) -> DataFrame:
    """Return the complete cancellation lines, which every analysis excludes."""
    return complete_lines(ledger).filter(is_cancellation())


def sale_lines(ledger: DataFrame) -> DataFrame:
    """Return the complete lines that aren't cancellations, regardless of quantity or price sign."""
    return complete_lines(ledger).filter(~is_cancellation())


def order_lines(ledger: DataFrame) -> DataFrame:
    """Return the sale lines with a positive quantity."""
    return sale_lines(ledger).filter(has_quantity())


def paid_lines(ledger: DataFrame) -> DataFrame:
    """Return the sale lines with a positive quantity and unit price."""
    return order_lines(ledger).filter(has_price())


def with_line_total(lines: DataFrame) -> DataFrame:
    """Add ``total_price``, the line's amount."""
    return lines.withColumn("total_price", line_total())


def funnel(ledger: DataFrame) -> DataFrame:
    """Count the lines and customers remaining after each successive filter, in a single ledger scan."""
    rules = {
        "raw": F.lit(True),
        "complete": is_complete(),
        "not_cancelled": ~is_cancellation(),
        "positive_quantity": has_quantity(),
        "positive_price": has_price(),
    }
    first_failed = F.coalesce(
        *(F.when(~rule, index) for index, rule in enumerate(rules.values())),
        F.lit(len(rules)),
    )
    per_customer = (
        conform_to_ledger_schema(ledger)
        .select("customer_id", first_failed.alias("passed"))
        .groupBy("customer_id")
        .agg(
            *(
                F.count_if(F.col("passed") > index).alias(name)
                for index, name in enumerate(rules)
            )
        )
    )
    line_counts = [F.coalesce(F.sum(name), F.lit(0)) for name in rules]
    steps = [
        {
            "step_no": index,
            "step_name": name,
            "lines_kept": line_counts[index],
            "lines_dropped": line_counts[max(index - 1, 0)] - line_counts[index],
            "customers_kept": F.count(F.when(F.col(name) > 0, F.col("customer_id"))),
        }
        for index, name in enumerate(rules)
    ]
    return per_customer.agg(explode_records(steps))
