"""Persisted retail and wholesale lines, reassigned when their customer changes cohort."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tillsight.incremental.totals import CustomerTotals
from tillsight.operators.cohorts import NO_COHORT, cohort, cohort_lines
from tillsight.operators.skew import join_customers
from tillsight.operators.totals import aggregate_line_totals
from tillsight.settings import DEFAULTS, Settings
from tillsight.sources.batch_tables import INITIAL_BATCH_ID, BatchTable
from tillsight.sources.outputs import OutputFolder
from tillsight.sources.schemas import CLEANED_LINES_SCHEMA

_COHORT_CHANGES_SCHEMA = "customer_id bigint, old_cohort string, new_cohort string, old_lines bigint, added_lines bigint"


class CohortTables:
    """Cleaned lines partitioned by cohort; excluded lines are retained so they can be restored.

    Each batch writes only its new lines and the full history of customers whose cohort changed.
    Stale copies are filtered out on read: a line is current only if it was written in or after
    the batch of its customer's latest cohort change.
    """

    def __init__(
        self, folder: OutputFolder, ledger: DataFrame, settings: Settings = DEFAULTS
    ):
        self.settings = settings
        self.totals = CustomerTotals(folder, ledger, settings)
        self.moves = BatchTable(folder, "cohort_moves", _COHORT_CHANGES_SCHEMA)
        self.placed = BatchTable(
            folder,
            "cohort_tables",
            f"{CLEANED_LINES_SCHEMA}, cohort string",
            partition_by=["cohort"],
        )

    def start(self) -> None:
        """Write the ledger's lines and totals as the initial batch, if not already written."""
        if not self.placed.has(INITIAL_BATCH_ID):
            self.placed.append(
                INITIAL_BATCH_ID, cohort_lines(self.totals.ledger, self.settings)
            )
        self.totals.start(aggregate_line_totals(self.placed.stored([INITIAL_BATCH_ID])))

    def absorb(self, raw_lines: DataFrame) -> None:
        """Ingest new lines into their cohorts and reassign customers whose cohort changes."""
        self.totals.absorb(raw_lines)
        for batch_id in self.placed.lagging_behind(self.totals.table):
            self._place(batch_id)

    def lines(self, cohort_name: str) -> DataFrame:
        """Return the lines currently assigned to a cohort."""
        return self._current().filter(col("cohort") == cohort_name).drop("cohort")

    def changes_since_start(self) -> DataFrame:
        """Return the customers whose current cohort differs from the initial load."""
        return self._changes(self.totals.at_start(), self.totals.table.read())

    def _place(self, batch_id: int) -> None:
        current = self.totals.table.stored([batch_id])
        previous = self.totals.table.read(
            before=batch_id, keys=current.select("customer_id")
        )
        self.moves.append(
            batch_id, self._changes(previous, current).filter(col("old_lines") > 0)
        )

        reassigned_ids = self.moves.stored([batch_id]).select("customer_id")
        history = join_customers(self._current(), reassigned_ids, "left_semi").drop(
            "cohort"
        )
        lines = self.totals.added.read([batch_id]).unionByName(history)
        cohorts = current.select("customer_id", cohort(self.settings).alias("cohort"))
        self.placed.append(batch_id, join_customers(lines, cohorts))

    def _current(self) -> DataFrame:
        batch_ids = self.placed.batches()
        changes = self.moves.stored([n for n in batch_ids if n != INITIAL_BATCH_ID])
        latest_changes = changes.groupBy("customer_id").agg(
            F.max("batch").alias("moved_in")
        )
        lines = join_customers(self.placed.stored(batch_ids), latest_changes, "left")
        current = lines.filter(
            col("batch") >= coalesce("moved_in", lit(INITIAL_BATCH_ID))
        )
        return current.select(*self.placed.schema.names)

    def _changes(self, previous: DataFrame, current: DataFrame) -> DataFrame:
        cohort_col = cohort(self.settings)
        old_cohorts = previous.select(
            "customer_id",
            cohort_col.alias("old_cohort"),
            col("n_lines").alias("old_lines"),
        )
        return (
            current.select("customer_id", cohort_col.alias("new_cohort"), "n_lines")
            .join(old_cohorts, "customer_id", "left")
            .fillna({"old_cohort": NO_COHORT, "old_lines": 0})
            .filter(col("old_cohort") != col("new_cohort"))
            .withColumn("added_lines", col("n_lines") - col("old_lines"))
            .select(*self.moves.schema.names)
        )
