"""Split a bulk input into consecutive batches for an incremental job."""

from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tillsight.functions.times import moment

DEFAULT_BATCHES = 2


def split_by_range(
    df: DataFrame, col_name: str, batches: int = DEFAULT_BATCHES
) -> list[DataFrame]:
    """Split ``df`` into ``batches`` equal-width ranges of a non-null timestamp or ID column.

    Boundaries depend only on the column's minimum and maximum, so reruns produce the same batches.
    """
    if batches < 1:
        raise ValueError(f"batches must be at least 1, not {batches}")
    if batches == 1:
        return [df]
    low, high = df.agg(F.min(col_name), F.max(col_name)).first()
    if low is None:
        return [df]
    to_literal = moment if isinstance(low, datetime) else lit
    upper_bounds = [
        to_literal(low + (high - low) * (n + 1) // batches) for n in range(batches)
    ]
    col = F.col(col_name)
    remaining = [
        df.filter((col > start) & (col <= end)) for start, end in pairwise(upper_bounds)
    ]
    return [df.filter(col <= upper_bounds[0]), *remaining]
