"""Date and label spines, so reports include every month or category, even those with no data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, zeroifnull

from tillsight.functions.times import month_ends
from tillsight.sources.tables import create_constant_table


def build_month_spine(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Return a ``month_end`` row per month from the minimum ``start_col`` to maximum ``end_col``."""
    date_range = df.agg(F.min(start_col).alias("first"), F.max(end_col).alias("last"))
    return date_range.select(explode(month_ends("first", "last")).alias("month_end"))


def fill_spine(spine: DataFrame, report: DataFrame, zeros: Sequence[str]) -> DataFrame:
    """Left-join ``spine`` to ``report`` on shared columns and fill nulls in ``zeros`` with 0."""
    join_keys = [name for name in spine.columns if name in report.columns]
    joined = spine.join(report, join_keys, "left")
    return joined.withColumns({name: zeroifnull(name) for name in zeros})


def fill_labels(
    report: DataFrame, label_col: str, labels: Sequence[str], zeros: Sequence[str]
) -> DataFrame:
    """Return one row per label in the string column ``label_col``; see ``fill_spine``."""
    spine = create_constant_table(
        report.sparkSession, f"{label_col} string", **{label_col: labels}
    )
    return fill_spine(spine, report, zeros)
