"""Date and ``TIMESTAMP_NTZ`` arithmetic that is independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    expr,
    extract,
    last_day,
    lit,
    make_dt_interval,
    month,
    sequence,
    to_date,
    transform,
    year,
)

from tillsight.functions import ColumnOrName, to_column
from tillsight.functions.literals import literal


def moment(value: datetime | None) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal; ``lit`` would apply the system time zone."""
    return expr(literal(value) if value else "CAST(NULL AS TIMESTAMP_NTZ)")


def days(num_days: int | Column) -> Column:
    """Build an interval of ``num_days`` 24-hour days."""
    return make_dt_interval(lit(num_days))


def full_days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count full 24-hour periods between two timestamps; ``datediff`` would overcount."""
    return extract(lit("DAY"), to_column(end) - to_column(start)).cast("long")


def day(time: ColumnOrName) -> Column:
    """Return the calendar date of a timestamp."""
    return to_date(time)


def month_end(time: ColumnOrName) -> Column:
    """Return the last day of a timestamp's calendar month."""
    return last_day(day(time))


def month_number(time: ColumnOrName) -> Column:
    """Return a sequential month index: the number of months since January 1970."""
    date = day(time)
    return (year(date) - 1970) * 12 + month(date) - 1


def numbered_month_end(number: ColumnOrName) -> Column:
    """Convert a ``month_number`` index to its month-end date."""
    return last_day(add_months(lit("1970-01-01").cast("date"), to_column(number)))


def month_ends(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return an array of month-end dates for the months from ``start`` to ``end``, inclusive."""
    return transform(
        sequence(month_number(start), month_number(end)), numbered_month_end
    )
