"""Render Python values as SQL literals.

Each ``Column`` call makes several round trips to the JVM. Expressions with many constants are
therefore built as SQL strings, which need only one.
"""

from collections.abc import Iterable
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import expr

Constant = str | bytes | int | float | Decimal | date | datetime

# The dollar sign is escaped because Spark substitutes ``${name}`` even inside quotes.
_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "$": r"\u0024"})


def literal(value: Constant) -> str:
    """Render a value as an exact SQL literal. Datetimes become ``TIMESTAMP_NTZ``."""
    if isinstance(value, str):
        return f"'{value.translate(_ESCAPES)}'"
    if isinstance(value, bytes | bytearray):
        return f"X'{value.hex()}'"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat()}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    return f"{value!r}D" if isinstance(value, float) else format(Decimal(value), "f")


def build_in_predicate(col_name: str, values: Iterable[Constant]) -> str:
    """Build a SQL ``IN`` predicate, or ``false`` if ``values`` is empty."""
    in_list = ", ".join(map(literal, values))
    return f"{col_name} IN ({in_list})" if in_list else "false"


def array_literal(values: Iterable[Constant]) -> Column:
    """Build a constant array column."""
    return expr(f"array({', '.join(map(literal, values))})")
