"""Deterministic partitioning and ordering of customer rows for iterative training."""

import math

from pyspark.sql import DataFrame

from tillsight.settings import Settings
from tillsight.sources.scratch import checkpoint

# The default partition count is sqrt(row count / this value): 9 for 150,000 customers, about 700
# for a billion. Every training pass merges one summary per partition.
_ROWS_PER_SQUARED_PARTITION = 2_000


def get_training_partition_count(row_count: int) -> int:
    """Return the default number of training partitions for ``row_count`` rows."""
    return max(2, math.ceil(math.sqrt(row_count / _ROWS_PER_SQUARED_PARTITION)))


def repartition_for_training(
    customers: DataFrame, row_count: int, settings: Settings
) -> DataFrame:
    """Repartition and sort deterministically by customer id, then checkpoint.

    MLlib seeds its sampling per partition, so a seeded fit is reproducible only on the same layout.
    The checkpoint preserves that layout and truncates the lineage ahead of hundreds of passes.
    """
    n_partitions = settings.fit_partitions or get_training_partition_count(row_count)
    sorted_df = customers.repartition(n_partitions, "customer_id").sortWithinPartitions(
        "customer_id"
    )
    return checkpoint(sorted_df)
