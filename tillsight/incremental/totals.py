"""Per-customer totals, maintained incrementally by upserting only customers with new lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from tillsight.incremental.customer_values import CustomerDistinctValues
from tillsight.incremental.lines import LineTable
from tillsight.operators.cleaning import is_cancellation, filter_valid_lines
from tillsight.operators.customer_base import aggregate_ledger_totals
from tillsight.operators.totals import AMOUNT_COLUMNS, lines_to_activity
from tillsight.settings import DEFAULTS, Settings
from tillsight.sources.batch_tables import INITIAL_BATCH_ID, KeyedTable
from tillsight.sources.outputs import OutputFolder
from tillsight.sources.schemas import MONEY

_TOTALS_SCHEMA = (
    "customer_id bigint, first_ts timestamp_ntz, last_ts timestamp_ntz, n_invoices bigint, "
    f"n_cancelled bigint, n_lines bigint, net_quantity bigint, net_spend {MONEY}"
)
_DISTINCT_COUNT_COLUMNS = ("n_invoices", "n_cancelled", "n_unique_products")


class CustomerTotals:
    """Per-customer totals over a closed ledger and all lines ingested since.

    Sums, minima and maxima merge directly. For distinct counts, a batch's invoices and products
    are checked against those already seen for its customers, without rescanning earlier lines.

    Attributes:
        added: New lines ingested after deduplication.
        values: Invoices and products that have already been counted.
        table: Totals keyed by ``customer_id``.
    """

    def __init__(
        self,
        folder: OutputFolder,
        ledger: DataFrame | None = None,
        settings: Settings = DEFAULTS,
        count_products: bool = False,
    ):
        self.settings = settings
        self.ledger = ledger
        self.count_products = count_products
        valid_lines = None if ledger is None else filter_valid_lines(ledger, settings)
        self.added = LineTable(folder, "added_lines", ledger=valid_lines)
        self.values = CustomerDistinctValues(folder, count_products)
        schema = (
            f"{_TOTALS_SCHEMA}, n_unique_products bigint"
            if count_products
            else _TOTALS_SCHEMA
        )
        self.table = KeyedTable(folder, "customer_totals", schema, key=["customer_id"])

    def is_started(self) -> bool:
        """Return whether the initial ledger totals have been written."""
        return self.table.has(INITIAL_BATCH_ID)

    def start(self, totals: DataFrame | None = None) -> None:
        """Write the initial ledger totals if missing, using precomputed ``totals`` if given."""
        if not self.is_started():
            self.values.start(self.added.ledger)
            self.table.upsert(
                INITIAL_BATCH_ID, self._ledger_totals() if totals is None else totals
            )

    def ledger_products(self) -> DataFrame:
        """Return the first ledger timestamp per customer and product; needs ``count_products``."""
        self.values.start(self.added.ledger)
        return self.values.starting_products()

    def absorb(self, raw_lines: DataFrame) -> None:
        """Ingest a batch of raw lines and complete any previously interrupted batches."""
        self.added.absorb(raw_lines, self.settings)
        for batch_id in self.table.lagging_behind(self.added):
            lines = self.added.read([batch_id])
            deltas = self._amounts(lines).unionByName(self._new_values(lines, batch_id))
            customer_ids = lines.select("customer_id")
            self.table.accumulate(
                batch_id, deltas, customer_ids, first_ts="min", last_ts="max"
            )

    def at_start(self) -> DataFrame:
        """Return the initial totals, which cover only the ledger."""
        return self.table.read(before=INITIAL_BATCH_ID + 1)

    def _ledger_totals(self) -> DataFrame:
        totals = aggregate_ledger_totals(self.ledger, self.settings)
        if not self.count_products:
            return totals
        products = self.values.stored([INITIAL_BATCH_ID]).groupBy("customer_id")
        counts = products.agg(count("stock_code").alias("n_unique_products"))
        return totals.join(counts, "customer_id", "left").fillna(
            {"n_unique_products": 0}
        )

    def _amounts(self, lines: DataFrame) -> DataFrame:
        """Return each new line's contribution to its customer's timestamp bounds and sums."""
        zeros = [f"0 AS {name}" for name in _DISTINCT_COUNT_COLUMNS]
        return lines_to_activity(lines).selectExpr(
            "customer_id",
            "invoice_ts AS first_ts",
            "invoice_ts AS last_ts",
            *zeros,
            *AMOUNT_COLUMNS,
        )

    def _new_values(self, lines: DataFrame, batch_id: int) -> DataFrame:
        """Record each customer's new invoices and products and return the distinct count deltas."""
        inserted = self.values.insert_absent(batch_id, lines)
        return inserted.withColumn(
            "n_cancelled", is_cancellation().cast("int")
        ).selectExpr(
            "customer_id",
            "NULL AS first_ts",
            "NULL AS last_ts",
            "int(invoice IS NOT NULL) AS n_invoices",
            "n_cancelled",
            "int(stock_code IS NOT NULL) AS n_unique_products",
            *[f"0 AS {name}" for name in AMOUNT_COLUMNS],
        )
