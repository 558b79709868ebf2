"""A deduplicated invoice line table that handles redelivered and late-arriving data."""

from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    lit,
    pmod,
    rank,
    row_number,
    xxhash64,
)

from tillsight.functions import alias_expressions
from tillsight.functions.literals import literal
from tillsight.functions.times import month_end
from tillsight.operators.cleaning import clean_lines
from tillsight.operators.skew import is_small, get_partition_count
from tillsight.operators.totals import ACTIVITY_KEY
from tillsight.settings import DEFAULTS, Settings
from tillsight.sources.batch_tables import INITIAL_BATCH_ID, BatchTable
from tillsight.sources.outputs import OutputFolder
from tillsight.sources.schemas import CLEANED_LINES_SCHEMA, LINE_COLUMNS
from tillsight.sources.scratch import cached


def null_safe_anti_join(
    df: DataFrame, existing: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` with no null-safe match on ``key`` in ``existing``."""
    existing = existing.selectExpr(*[f"{name} AS _known_{name}" for name in key])
    join_condition = " AND ".join(f"{name} <=> _known_{name}" for name in key)
    return df.join(existing, expr(join_condition), "left_anti")


class LineTable(BatchTable):
    """Deduplicated lines partitioned by month of sale.

    Duplicates share a timestamp, so a batch is compared only with existing lines in the months
    and time ranges it covers. The table itself is the only deduplication state.
    """

    def __init__(
        self,
        folder: OutputFolder,
        name: str,
        schema: str = CLEANED_LINES_SCHEMA,
        ledger: DataFrame | None = None,
        key: Sequence[str] = LINE_COLUMNS,
    ):
        """Set up the table, treating ``ledger`` lines as existing without copying them.

        ``key`` is the deduplication key. Rows with equal keys must have the same ``invoice_ts``.
        """
        super().__init__(
            folder, name, f"{schema}, month_end date", partition_by=["month_end"]
        )
        self.ledger = ledger
        self.key = key
        self.columns = self.schema.names[:-1]

    def start(self, raw_lines: DataFrame, settings: Settings = DEFAULTS) -> None:
        """Clean raw lines and write them as the initial batch, if not already written."""
        if not self.has(INITIAL_BATCH_ID):
            self.append(
                INITIAL_BATCH_ID, clean_lines(raw_lines, settings, self._unseen)
            )

    def absorb(self, raw_lines: DataFrame, settings: Settings = DEFAULTS) -> None:
        """Clean raw lines and append the new ones as the next batch, shuffling them only once."""
        self.append(self.next_batch(), clean_lines(raw_lines, settings, self._unseen))

    def insert_absent(self, lines: DataFrame) -> None:
        """Append new lines as the next batch. ``lines`` must already be deduplicated."""
        with cached(lines):
            self.append(self.next_batch(), self._unseen(lines, rank))

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the stored lines, optionally limited to the given batches."""
        return self.stored(batch_ids).select(*self.columns)

    def contemporaries(self, lines: DataFrame) -> DataFrame:
        """Return stored and ledger lines in the time ranges of ``lines``, with their batch ID."""
        return self._known_during(_get_monthly_ranges(lines))

    def _known_during(self, ranges: Sequence[Row]) -> DataFrame:
        """Read stored and ledger lines, pruning partitions by month and row groups by time."""
        existing = self.stored_partitions([f"month_end={r.month_end}" for r in ranges])
        if self.ledger is not None:
            existing = existing.unionByName(
                self.ledger.select(*LINE_COLUMNS), allowMissingColumns=True
            )
        return existing.filter(_build_time_range_predicate(ranges))

    def _unseen(
        self, lines: DataFrame, rank_fn: Callable[[], Column] = row_number
    ) -> DataFrame:
        """Return the new lines with ``month_end``, partitioned and sorted for writing.

        A line is kept if ``rank_fn`` ranks it first among its duplicates; existing rows sort first.
        """
        ranges = _get_monthly_ranges(lines)
        if not ranges:
            return _with_month(lines)
        existing, row_counts = self._possible_copies(lines, ranges)
        dedup_key = list(dict.fromkeys(["invoice_ts", *self.key]))
        existing = existing.select(*dedup_key, lit(True).alias("_is_known"))
        combined = self._dealt(
            lines.unionByName(existing, allowMissingColumns=True), row_counts
        )
        window = Window.partitionBy("month_end", *dedup_key, "_task").orderBy(
            desc("_is_known")
        )
        df = combined.withColumn("_place", rank_fn().over(window))
        df = df.filter("_place = 1 AND _is_known IS NULL").drop(
            "_place", "_is_known", "_task"
        )
        return df.sortWithinPartitions("month_end", "invoice_ts")

    def _possible_copies(
        self, lines: DataFrame, ranges: list[Row]
    ) -> tuple[DataFrame, Counter]:
        """Return existing candidate duplicates and the number of rows to compare per month.

        A few late-arriving lines can span the entire history. For the months with the fewest
        incoming lines, up to the broadcast limit, existing lines are therefore prefiltered with a
        semi join on the key hash.
        """
        ranges = sorted(ranges, key=lambda r: r.n_lines)
        num_sparse = sum(map(is_small, accumulate(r.n_lines for r in ranges)))
        sparse = ranges[:num_sparse]
        dense = ranges[num_sparse:]
        key_hash = xxhash64(
            *[col(name).cast(self.schema[name].dataType) for name in self.key]
        )
        hashes = (
            lines.filter(_build_time_range_predicate(sparse))
            .select(key_hash.alias("_digest"))
            .distinct()
        )
        hash_matches = self._known_during(sparse).join(
            broadcast(hashes), key_hash == col("_digest"), "left_semi"
        )
        dense_lines = self._known_during(dense)
        return hash_matches.unionByName(dense_lines), _get_monthly_sizes(
            ranges + _get_monthly_ranges(dense_lines)
        )

    def _dealt(self, lines: DataFrame, row_counts: Mapping[date, int]) -> DataFrame:
        """Repartition each month by size into one or more ``_task`` partitions, one file each.

        Lines of the same invoice are colocated because this greatly improves compression.
        """

        def lookup_by_month(values: Iterable[int]) -> Column:
            entries = (
                f"{literal(month)}, {value}" for month, value in zip(row_counts, values)
            )
            return expr(f"map({', '.join(entries)})[month_end]")

        task_counts = [get_partition_count(count) for count in row_counts.values()]
        hash_cols = [name for name in ACTIVITY_KEY if name in self.key] or self.key
        task_id = lookup_by_month(accumulate(task_counts, initial=0)) + pmod(
            F.hash(*hash_cols), lookup_by_month(task_counts)
        )
        return (
            _with_month(lines)
            .withColumn("_task", task_id)
            .repartitionById(sum(task_counts), "_task")
        )


def _with_month(lines: DataFrame) -> DataFrame:
    return lines.withColumn("month_end", month_end("invoice_ts"))


def _get_monthly_ranges(lines: DataFrame) -> list[Row]:
    aggs = alias_expressions(
        first="min(invoice_ts)", last="max(invoice_ts)", n_lines="count(*)"
    )
    return _with_month(lines).groupBy("month_end").agg(*aggs).collect()


def _get_monthly_sizes(ranges: Iterable[Row]) -> Counter:
    row_counts = Counter()
    for time_range in ranges:
        row_counts[time_range.month_end] += time_range.n_lines
    return row_counts


def _build_time_range_predicate(ranges: Iterable[Row]) -> str:
    predicates = (
        f"invoice_ts BETWEEN {literal(r.first)} AND {literal(r.last)}" for r in ranges
    )
    return " OR ".join(predicates) or "false"
