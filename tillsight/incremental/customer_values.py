"""Track each customer's invoices and products to maintain exact distinct counts."""

from pyspark.sql import DataFrame

from tillsight.functions import alias_expressions
from tillsight.incremental.lines import null_safe_anti_join
from tillsight.incremental.sorted_tables import SortedTable
from tillsight.operators.skew import apply_per_customer
from tillsight.sources.batch_tables import INITIAL_BATCH_ID
from tillsight.sources.outputs import OutputFolder
from tillsight.sources.scratch import workspace

_KEY_COLUMNS = ("customer_id", "invoice", "stock_code")
_SCHEMA = (
    "customer_id bigint, invoice string, stock_code string, invoice_ts timestamp_ntz"
)


class CustomerDistinctValues(SortedTable):
    """One row per customer and distinct invoice or stock code, sorted by customer.

    ``invoice_ts`` is the value's earliest timestamp in the batch where it first appeared.
    """

    def __init__(self, folder: OutputFolder, with_products: bool):
        super().__init__(folder, "customer_values", _SCHEMA, order=_KEY_COLUMNS)
        self.with_products = with_products

    def start(self, lines: DataFrame) -> None:
        """Write the distinct values in ``lines`` as the initial batch, if not already written."""
        if self.has(INITIAL_BATCH_ID):
            return
        if self.with_products:
            # Product cardinality is close to the line count, so map-side aggregation saves little.
            values = apply_per_customer(lines, self._values, in_ranges=True)
            self.append_ranges(INITIAL_BATCH_ID, values)
        else:
            self.append(INITIAL_BATCH_ID, self._values(lines))

    def starting_products(self) -> DataFrame:
        """Return the earliest timestamp per customer and product in the initial batch."""
        values = self.folder.read_checked(self._batch_name(INITIAL_BATCH_ID), _SCHEMA)
        return values.filter("stock_code IS NOT NULL").drop("invoice")

    def insert_absent(self, batch_id: int, lines: DataFrame) -> DataFrame:
        """Write the values not found in earlier batches under ``batch_id`` and return them."""
        if not self.has(batch_id):
            existing = self.touched_by(lines, before=batch_id, exactly=False)
            new_values = null_safe_anti_join(
                self._values(lines), existing, _KEY_COLUMNS
            )
            with workspace(self.folder.spark) as checkpoint:
                # Sorting scans its input twice, so materialize it to run the join only once.
                self.append(batch_id, checkpoint(new_values))
        return self.stored([batch_id])

    def _values(self, lines: DataFrame) -> DataFrame:
        code_expr = "stock_code" if self.with_products else "string(NULL)"
        stack_expr = (
            f"stack(2, invoice, NULL, NULL, {code_expr}) AS (invoice, stock_code)"
        )
        values = lines.selectExpr("customer_id", stack_expr, "invoice_ts")
        values = values.filter("coalesce(invoice, stock_code) IS NOT NULL")
        return values.groupBy(*_KEY_COLUMNS).agg(
            *alias_expressions(invoice_ts="min(invoice_ts)")
        )
