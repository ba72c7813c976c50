"""Exact money arithmetic. Decimal sums do not depend on how the rows are partitioned."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide, when
from pyspark.sql.types import DecimalType

from recoup.functions.columns import as_column

MONEY = DecimalType(28, 8)
WIDE_INTEGER = DecimalType(38, 0)


def money(value: Column | str) -> Column:
    """Cast a number or numeric string to ``MONEY`` (half-up); null on NaN, infinity or overflow."""
    return as_column(value).try_cast(MONEY)


def money_or_zero(value: Column | str) -> Column:
    """Cast an amount to ``MONEY``, treating null as zero."""
    return money(coalesce(value, lit(0)))


def from_cents(cents: Column | str) -> Column:
    """Convert integer cents to a ``MONEY`` amount."""
    return money(as_column(cents) * lit(Decimal("0.01")))


def multiply_money(amount: Column | str, factor: Column) -> Column:
    """Multiply an amount by an integer.

    The integer and fractional parts are multiplied separately, because Spark would reduce the
    scale of a direct product to 6.
    """
    fraction = (as_column(amount) % 1).cast(DecimalType(8, 8))
    return money(
        money((as_column(amount) - fraction) * factor) + money(fraction * factor)
    )


def sum_money(amount: Column | str, where: Column | None = None) -> Column:
    """Sum amounts, optionally filtered by ``where``, returning zero if there are none.

    The sum is cast back to ``MONEY``, because Spark reduces the scale in further arithmetic on a
    maximum-precision decimal.
    """
    filtered_amount = (
        as_column(amount) if where is None else when(where, as_column(amount))
    )
    return money_or_zero(F.sum(filtered_amount))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if the denominator is zero."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )
