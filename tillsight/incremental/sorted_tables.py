"""Sorted tables that use data skipping to read only the keys affected by a batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, spark_partition_id

from tillsight.functions import alias_expressions
from tillsight.functions.literals import literal
from tillsight.operators.skew import is_small
from tillsight.sources.batch_tables import BatchTable
from tillsight.sources.outputs import OutputFolder

# Maximum number of range predicates used to cover a batch's keys. Each is evaluated for every
# scanned row, so using many more would outweigh the savings from data skipping.
_NUM_RANGES = 16


class SortedTable(BatchTable):
    """An append-only table whose batches are sorted so that scans can skip row groups and pages.

    The first column in ``order`` is the lookup key; the others spread skewed keys across files.
    """

    def __init__(
        self, folder: OutputFolder, name: str, schema: str, order: Sequence[str]
    ):
        super().__init__(folder, name, schema)
        self.order = order

    def append(self, batch_id: int, df: DataFrame) -> None:
        super().append(batch_id, df.orderBy(*self.order))

    def append_ranges(self, batch_id: int, df: DataFrame) -> None:
        """Append rows that are already range-partitioned by key, avoiding a shuffle."""
        super().append(batch_id, df.sortWithinPartitions(self.order[0]))

    def touched_by(self, df: DataFrame, before: int, exactly: bool = True) -> DataFrame:
        """Look up the keys of ``df`` in batches earlier than ``before``. Keys must not be null.

        With ``exactly=False``, rows with other keys are kept if removing them needs a shuffle.
        """
        batch_ids = [batch_id for batch_id in self.batches() if batch_id < before]
        if not batch_ids:
            return self.stored([])
        key = self.order[0]
        keys = df.select(key).distinct()
        ranges = keys.repartitionByRange(_NUM_RANGES, key).groupBy(spark_partition_id())
        ranges = ranges.agg(
            *alias_expressions(low=f"min({key})", high=f"max({key})", n="count(*)")
        ).collect()
        predicates = (
            f"{key} BETWEEN {literal(r.low)} AND {literal(r.high)}" for r in ranges
        )
        candidates = self.stored(batch_ids).filter(" OR ".join(predicates) or "false")
        if is_small(sum(r.n for r in ranges)):
            return candidates.join(broadcast(keys), key, "left_semi")
        return candidates.join(keys, key, "left_semi") if exactly else candidates
