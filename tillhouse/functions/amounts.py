"""Exact arithmetic on money and quantities.

Amounts are decimals throughout, so a total never depends on how rows are partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, try_divide, when

MONEY = "decimal(12,2)"
MONEY_TOTAL_TYPE = "decimal(22,2)"
QUANTITY = "decimal(12,3)"
QUANTITY_TOTAL_TYPE = "decimal(22,3)"
# Holds price * quantity without loss of precision.
VALUE_TYPE = "decimal(26,5)"
VALUE_TOTAL_TYPE = "decimal(36,5)"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def zero_if_null(amount: Column | str) -> Column:
    """Replace null amounts with zero."""
    return coalesce(amount, lit(0))


def sum_or_zero(amount: Column | str, where: Column | None = None) -> Column:
    """Sum ``amount`` over rows matching ``where``, returning zero for empty or all-null input."""
    return zero_if_null(
        F.sum(amount if where is None else when(where, _to_column(amount)))
    )


def floor_at_zero(amount: Column) -> Column:
    """Clamp negative amounts to zero. Unlike ``greatest``, this preserves nulls."""
    return when(amount < 0, 0).otherwise(amount)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide in double precision, returning null if ``denominator`` is zero."""
    return try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def percent_change(before: Column, after: Column) -> Column:
    """Return the percent change to two decimal places, or null unless ``before`` is positive.

    Rounds half to even using the remainder, because decimal division would already lose precision.
    """
    scaled_diff = (after - before) * 10_000
    remainder = pmod(scaled_diff, before)
    basis_points = ((scaled_diff - remainder) / before).cast("decimal(30,0)")
    twice_remainder = remainder * 2
    should_round_up = (twice_remainder > before) | (
        (twice_remainder == before) & (basis_points % 2 != 0)
    )
    return when(
        before > 0, (basis_points + should_round_up.cast("int")).cast("double") / 100
    )
