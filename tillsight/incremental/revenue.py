"""Published revenue reports, restated incrementally for new and late-arriving lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, zeroifnull

from tillsight.functions import display, alias_expressions, sums
from tillsight.functions.numbers import total
from tillsight.functions.times import day, month_end
from tillsight.incremental.lines import LineTable
from tillsight.incremental.sorted_tables import SortedTable
from tillsight.operators.cleaning import filter_valid_lines
from tillsight.operators.cohorts import RETAIL, cohort
from tillsight.operators.customer_base import aggregate_ledger_activity
from tillsight.operators.revenue import compare_monthly_revenue
from tillsight.operators.skew import join_customers
from tillsight.operators.spines import fill_spine, build_month_spine
from tillsight.operators.totals import ACTIVITY_KEY, customer_totals, invoice_activity
from tillsight.settings import DEFAULTS, Settings
from tillsight.sources import reports
from tillsight.sources.batch_tables import INITIAL_BATCH_ID, BatchTable
from tillsight.sources.outputs import OutputFolder
from tillsight.sources.schemas import MONEY
from tillsight.sources.scratch import materialize, workspace

_ACTIVITY_SCHEMA = (
    "customer_id bigint, invoice string, invoice_ts timestamp_ntz, n_lines bigint, "
    f"net_quantity bigint, net_spend {MONEY}"
)
_INVOICES_SCHEMA = "invoice string, n_lines bigint"
_JOURNAL_SCHEMA = f"day date, n_lines bigint, revenue {MONEY}, n_customers bigint, n_transactions bigint"


class PublishedRevenue:
    """Monthly revenue and KPI summary reports, aggregated from a journal of deltas.

    One late-arriving line can change a customer's cohort, affecting every month they bought in.
    Each batch therefore records new retail activity and adds or reverses the history of customers
    who enter or leave the retail cohort. Only the affected customers and invoices are read.

    Attributes:
        added: New lines ingested after deduplication.
        activity: Invoice activity for customers in all cohorts.
        invoices: The change in retail line count per batch and invoice.
        journal: The change in retail line count and revenue per batch and day. Rows with a null
            day hold the changes in retail customer and invoice counts.
    """

    def __init__(
        self, folder: OutputFolder, ledger: DataFrame, settings: Settings = DEFAULTS
    ):
        self.folder = folder
        self.ledger = ledger
        self.settings = settings
        self.added = LineTable(
            folder, "added_lines", ledger=filter_valid_lines(ledger, settings)
        )
        self.activity = SortedTable(
            folder, "invoice_activity", _ACTIVITY_SCHEMA, order=ACTIVITY_KEY
        )
        self.invoices = SortedTable(
            folder, "retail_invoices", _INVOICES_SCHEMA, order=["invoice"]
        )
        self.journal = BatchTable(folder, "revenue_journal", _JOURNAL_SCHEMA)

    def start(self) -> None:
        """Load the ledger and publish its monthly revenue, skipping completed steps."""
        if not self.activity.has(INITIAL_BATCH_ID):
            with workspace(self.folder.spark) as checkpoint:
                # Sorting scans its input twice, so materialize it to clean the lines only once.
                activity = checkpoint(
                    aggregate_ledger_activity(self.ledger, self.settings)
                )
                self.activity.append(INITIAL_BATCH_ID, activity)
        if not self.journal.has(INITIAL_BATCH_ID):
            self._book(INITIAL_BATCH_ID)
        if not self.folder.has(reports.MONTHLY_REVENUE):
            reports.write_monthly_revenue(self.folder, self._series())

    def absorb(self, raw_lines: DataFrame) -> DataFrame:
        """Ingest raw lines, update both reports and compare each month with the initial load."""
        self.added.absorb(raw_lines, self.settings)
        for batch_id in self.journal.lagging_behind(self.added):
            self.activity.append(
                batch_id, invoice_activity(self.added.read([batch_id]))
            )
            self._book(batch_id)

        changes = materialize(
            compare_monthly_revenue(self._series([INITIAL_BATCH_ID]), self._series())
        )
        merged = changes.filter(col("status") != "deleted")
        merged = merged.select("month_end", col("new_revenue").alias("revenue"))
        reports.write_monthly_revenue(self.folder, merged)
        reports.write_kpi_summary(self.folder, self._summary())
        return changes

    def _book(self, batch_id: int) -> None:
        """Append the deltas for a stored activity batch to the journal."""
        new_activity = self.activity.stored([batch_id])
        with workspace(self.folder.spark) as checkpoint:
            previous = checkpoint(
                self.activity.touched_by(new_activity, before=batch_id)
            )
            activity = previous.unionByName(new_activity)
            customers = checkpoint(self._standing(previous, activity))
            sign = when(col("batch") == batch_id, col("is_retail")).otherwise(
                col("entered")
            )
            signed = (
                join_customers(activity, customers)
                .withColumn("sign", sign)
                .filter("sign != 0")
            )
            lines_agg = alias_expressions(n_lines="sum(sign * n_lines)")
            revenue_agg = alias_expressions(
                revenue="sum(if(sign > 0, net_spend, -net_spend))"
            )

            invoice_deltas = (
                signed.filter("invoice IS NOT NULL").groupBy("invoice").agg(*lines_agg)
            )
            self.invoices.append(batch_id, invoice_deltas)
            entries = signed.groupBy(day("invoice_ts").alias("day")).agg(
                *lines_agg, *revenue_agg
            )
            customer_delta = customers.agg(
                *alias_expressions(n_customers="sum(entered)")
            )
            for delta in (customer_delta, self._gained_invoices(batch_id)):
                entries = entries.unionByName(delta, allowMissingColumns=True)
            self.journal.append(batch_id, entries)

    def _standing(self, previous: DataFrame, current: DataFrame) -> DataFrame:
        """Return each customer's ``is_retail`` flag (1 or 0) and its change, ``entered``."""
        is_retail = (cohort(self.settings) == RETAIL).cast("int")
        old_status = customer_totals(previous).select(
            "customer_id", is_retail.alias("was_retail")
        )
        customers = customer_totals(current).join(old_status, "customer_id", "left")
        retail_delta = (is_retail - zeroifnull("was_retail")).alias("entered")
        return customers.select(
            "customer_id", is_retail.alias("is_retail"), retail_delta
        )

    def _gained_invoices(self, batch_id: int) -> DataFrame:
        """Compute the net change in the number of invoices with at least one retail customer."""
        deltas = self.invoices.stored([batch_id])
        entries = self.invoices.touched_by(deltas, before=batch_id).unionByName(deltas)
        line_counts = alias_expressions(
            now="sum(n_lines)", earlier=f"sum(if(batch < {batch_id}, n_lines, 0))"
        )
        net_change = alias_expressions(
            n_transactions="count_if(now > 0) - count_if(earlier > 0)"
        )
        return entries.groupBy("invoice").agg(*line_counts).agg(*net_change)

    def _balances(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        _, *metric_cols = self.journal.schema.names
        return self.journal.stored(batch_ids).groupBy("day").agg(*sums(*metric_cols))

    def _series(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        daily = self._balances(batch_ids).filter("n_lines > 0")
        monthly = daily.groupBy(month_end("day").alias("month_end")).agg(
            *sums("revenue")
        )
        return fill_spine(
            build_month_spine(daily, "day", "day"), monthly, zeros=["revenue"]
        )

    def _summary(self) -> DataFrame:
        trading_day = when(col("n_lines") > 0, col("day"))
        return self._balances().agg(
            total("n_customers").alias("n_customers"),
            total("n_transactions").alias("n_transactions"),
            total("revenue").alias("total_revenue"),
            display.date_range(F.min(trading_day), F.max(trading_day)).alias(
                "date_range"
            ),
        )
