"""Locale-independent formatting of values for display."""

from pyspark.sql import Column
from pyspark.sql.functions import bround, concat, format_number, lit, rint

from tillsight.functions import ColumnOrName, to_column
from tillsight.functions.times import day


def format_thousands(number: ColumnOrName) -> Column:
    """Format a number as an integer such as ``12,045``, rounding half to even."""
    return format_number(bround(number, 0), 0)


def format_pounds(amount: ColumnOrName) -> Column:
    """Format an amount as ``£1,204`` or ``£-15``."""
    return concat(lit("£"), format_thousands(amount))


def format_percent(fraction: ColumnOrName) -> Column:
    """Format a fraction as ``37%``, rounding half to even."""
    return concat(rint(to_column(fraction) * 100).cast("long").cast("string"), lit("%"))


def date_range(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Format a date range as ``2022-03-01 to 2024-03-12``; null if either bound is null."""
    return concat(day(start).cast("string"), lit(" to "), day(end).cast("string"))


def format_cell_label(customer_count: ColumnOrName, mean_clv: ColumnOrName) -> Column:
    """Format a matrix cell as ``1250 customers (avg CLV £3408.0)``; null if the mean is null."""
    return concat(
        to_column(customer_count).cast("string"),
        lit(" customers (avg CLV £"),
        to_column(mean_clv).cast("decimal(38,1)").cast("string"),
        lit(")"),
    )
