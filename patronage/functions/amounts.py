"""Invoice line amounts and exact monetary sums."""

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(38,6)"

_SPLIT_BASE = 2**40
_MAX_AMOUNT = 1e31
# At or above this magnitude, doubles lack the precision to represent a rounding tie at six decimals.
_MAX_ROUNDING_TIE = 2.0**32


def is_finite(value: Column | str) -> Column:
    """Return true for finite values, false for NaN or infinity, and null for null."""
    return F.abs(value) < math.inf


def finite(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    value = F.col(value) if isinstance(value, str) else value
    return F.when(is_finite(value), value)


def line_total() -> Column:
    """Return the signed amount of an invoice line."""
    return F.col("quantity") * F.col("unit_price")


def exact_sum(amount: Column) -> Column:
    """Aggregate the exact sum of the amounts, each rounded to six decimals. Return 0 if there are none.

    A floating-point sum depends on row order, and its last bit can move a customer across a score
    boundary. Each amount is split into multiples of ``_SPLIT_BASE``, whole units and millionths, which
    are summed as integers and combined into one decimal per group. This is much cheaper than casting
    every row to decimal. Only amounts near a rounding tie are cast, so that they match Spark's
    rounding: based on their shortest decimal representation, with ties away from zero.

    The job fails with a clear error if a group's absolute amounts sum to 1e31 or more.
    """
    quotient = (amount / _SPLIT_BASE).try_cast("long")
    remainder = amount - quotient * float(_SPLIT_BASE)
    units = remainder.cast("long")
    scaled = (remainder - units) * 1e6
    abs_amount = F.abs(amount)
    is_near_tie = (F.abs(scaled - F.rint(scaled)) > 0.5 - (abs_amount + 1) * 1e-9) & (
        abs_amount < _MAX_ROUNDING_TIE
    )
    decimal_micros = (amount.cast("decimal(16,6)") * 1_000_000).cast(
        "long"
    ) - units * 1_000_000
    micros = F.when(is_near_tie, decimal_micros).otherwise(F.rint(scaled).cast("long"))
    low_sum = F.sum(units) + F.sum(micros) * F.lit(Decimal("0.000001"))
    high_sum = (F.try_sum(quotient) * F.lit(Decimal(_SPLIT_BASE))).cast("decimal(31,0)")
    overflow_error = F.raise_error(
        f"Amounts that come to {_MAX_AMOUNT:g} or more can't be summed exactly."
    )
    total = F.when(F.sum(abs_amount) >= _MAX_AMOUNT, overflow_error).when(
        F.try_sum(quotient) != 0, high_sum + low_sum
    )
    return F.coalesce(total, low_sum, F.lit(0)).cast(MONEY_TYPE)
