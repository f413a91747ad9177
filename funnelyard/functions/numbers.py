"""Column expressions for ratios, rounding and exact monetary arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    greatest,
    least,
    lit,
    rint,
    try_divide,
    when,
)

from funnelyard.functions import ColumnOrName, as_column


def zero_fill(value: ColumnOrName) -> Column:
    """Replace a null count or amount with 0."""
    return coalesce(value, lit(0))


def safe_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient as a double, or null if the denominator is 0 or either operand is null."""
    return try_divide(as_column(numerator).cast("double"), denominator)


def capped_size(size: ColumnOrName, cap: int) -> Column:
    """Limit `size` to at most `cap`, treating null as 0."""
    return least(zero_fill(size), lit(cap))


def clamp(value: ColumnOrName, lower: float, upper: float) -> Column:
    """Clamp a non-null value to the range [lower, upper]."""
    return least(greatest(value, lit(lower)), lit(upper))


def round_half_even(value: ColumnOrName, digits: int) -> Column:
    """Round like NumPy: scale in double precision, round half to even, then scale back.

    Spark's `round` and `bround` use the decimal representation instead and can differ by a cent.
    Adding 0.0 normalizes negative zero.
    """
    scale = 10.0**digits
    return rint(as_column(value) * scale) / scale + 0.0


def to_cents(amount: ColumnOrName) -> Column:
    """Convert an amount to integer cents. Integer sums are exact, so they do not depend on row order."""
    return rint(as_column(amount) * 100.0).cast("long")


def from_cents(cents: ColumnOrName) -> Column:
    """Convert integer cents to an amount."""
    return as_column(cents) / 100.0


def sum_cents(amount: ColumnOrName) -> Column:
    """Aggregate function: return the signed sum of amounts in cents, or 0 if there are none."""
    return zero_fill(F.sum(to_cents(amount)))


def sum_money(amount: ColumnOrName) -> Column:
    """Aggregate function: return the exact signed sum of amounts, or 0 if there are none."""
    return from_cents(sum_cents(amount))


def mean_money(amount: ColumnOrName) -> Column:
    """Aggregate function: return the exact sum divided by the count of non-null amounts, or 0 if there are none."""
    return zero_fill(safe_ratio(sum_money(amount), count(amount)))


def sum_where(condition: Column, value: ColumnOrName) -> Column:
    """Aggregate function: return the sum of `value` over rows matching `condition`, or 0 if there are none."""
    return zero_fill(F.sum(when(condition, as_column(value))))
