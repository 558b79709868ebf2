"""Exact sums, safe division and means rounded half to even.

Monetary values stay decimal until job output. Floating-point sums depend on the order of
addition, which would make ranks and the negative spend check nondeterministic.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, pmod, try_divide, when

from tillsight.functions import ColumnOrName, to_column


def total(col: ColumnOrName, where: Column | None = None) -> Column:
    """Sum ``col``, optionally filtered by ``where``, returning 0 instead of null."""
    summed = F.sum(col if where is None else when(where, to_column(col)))
    return coalesce(summed, lit(0))


def ratio(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide as doubles, returning null when the divisor is 0."""
    return try_divide(
        to_column(dividend).cast("double"), to_column(divisor).cast("double")
    )


def ratio_or_zero(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide as doubles, returning 0 when the divisor is 0 or either operand is null."""
    return coalesce(ratio(dividend, divisor), lit(0.0))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, avoiding the implicit cast to double made by ``/``."""
    return call_function("div", dividend, lit(divisor))


def rounded_mean(col: ColumnOrName, decimals: int) -> Column:
    """Compute the exact mean of integer or monetary values, rounded half to even.

    Decimal division rounds half up at its last digit, which can turn a near tie into a tie. The
    rounding direction is therefore determined from the remainder.
    """
    scale = 10**decimals
    count = F.count(col)
    scaled_sum = (F.sum(col).cast("decimal(32,3)") * scale).cast("decimal(34,3)")
    remainder = pmod(scaled_sum, count)
    quotient = (scaled_sum - remainder) / count
    round_up = (remainder * 2 > count) | (
        (remainder * 2 == count) & (quotient % 2 != 0)
    )
    return when(count > 0, (quotient + round_up.cast("int")).cast("double") / scale)
