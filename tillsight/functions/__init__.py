"""Column expressions shared by the operators. All run natively in the JVM."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

ColumnOrName = Column | str


def to_column(col: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return F.col(col) if isinstance(col, str) else col


def quote_identifiers(names: Iterable[str]) -> list[str]:
    """Backtick-quote column names, since names taken from data may contain dots or spaces."""
    return [f"`{name.replace('`', '``')}`" for name in names]


def alias_expressions(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns, each aliased to its keyword name."""
    return [expr(f"{expression} AS {name}") for name, expression in expressions.items()]


def sums(*names: str) -> list[Column]:
    """Build a sum expression for each column, keeping the column name as its alias."""
    return alias_expressions(**{name: f"sum({name})" for name in names})
