"""Monetary arithmetic. Amounts use decimal types, so sums don't depend on partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)


def order_total() -> Column:
    """Return unit price times quantity, or null if either is null."""
    return F.col("unit_price") * F.col("quantity")


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is zero.

    Dividing high-precision decimals directly would round the quotient to six decimal places.
    """
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating the fractional part."""
    return F.call_function("div", dividend, F.lit(divisor))


def rounded_percent(amount: Column, total: Column) -> Column:
    """Return ``amount`` as a percentage of a positive ``total``, with exact HALF_UP rounding."""
    magnitude = integer_divide(F.abs(amount) * 200 + total, total * 2)
    return F.when(amount < 0, -magnitude).otherwise(magnitude)
