"""Streaming jobs that maintain customer and revenue aggregates. Lines may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tillsight.functions.numbers import total
from tillsight.functions.times import days, moment, month_end, full_days_between
from tillsight.incremental.deliveries import DEFAULT_BATCHES
from tillsight.incremental.lines import LineTable
from tillsight.incremental.totals import CustomerTotals
from tillsight.job import job
from tillsight.operators.cleaning import filter_valid_lines
from tillsight.operators.cohorts import NO_COHORT, RETAIL, cohort
from tillsight.operators.customer_base import CustomerBase, aggregate_ledger_totals
from tillsight.operators.rfm import with_metrics
from tillsight.plans.inputs import open_incremental_output
from tillsight.settings import DEFAULTS, Settings
from tillsight.sources.batch_tables import KeyedTable
from tillsight.sources.ledger import read_ledger
from tillsight.sources.outputs import OutputFolder
from tillsight.sources.schemas import FEED_SCHEMA, LINES_SCHEMA, LINE_COLUMNS, MONEY
from tillsight.streaming.base import StreamJob
from tillsight.streaming.sources import create_feed_source, create_ledger_source

_ADDED_REVENUE_SCHEMA = (
    f"month_end date, cohort string, n_lines bigint, revenue {MONEY}"
)
_WINBACKS_SCHEMA = (
    "customer_id bigint, segment string, returned_ts timestamp_ntz, silent_days bigint, "
    f"revenue_since {MONEY}"
)


class LiveCustomerTotals(StreamJob):
    """Incrementally updates per-customer totals from a stream of raw invoice lines."""

    name = "live_customers"
    input_schema = LINES_SCHEMA

    def __init__(self, folder: OutputFolder, settings: Settings = DEFAULTS):
        super().__init__(folder)
        self.settings = settings
        self.totals = CustomerTotals(folder, settings=settings)

    def process(self, batch_df: DataFrame) -> None:
        self.totals.absorb(batch_df.select(*LINE_COLUMNS))

    def result(self) -> DataFrame:
        """Return each customer's cohort and RFM metrics.

        Recency is computed on read, not stored, because a new line can change it for all customers.
        """
        customers = self.totals.table.read().withColumn("cohort", cohort(self.settings))
        is_retail = col("cohort") == RETAIL
        latest_retail_ts = customers.filter(is_retail).agg(F.max("last_ts")).first()[0]
        return with_metrics(customers, moment(latest_retail_ts) + days(1)).select(
            "customer_id",
            "cohort",
            "last_ts",
            when(is_retail, col("recency")).alias("recency"),
            "frequency",
            "monetary",
        )


class AddedRevenue(StreamJob):
    """Aggregates new revenue from the feed by month and by the customer's cohort in the ledger."""

    name = "added_revenue"
    input_schema = FEED_SCHEMA

    def __init__(
        self, folder: OutputFolder, ledger: DataFrame, settings: Settings = DEFAULTS
    ):
        super().__init__(folder)
        self.settings = settings
        customers = CustomerBase(
            aggregate_ledger_totals(ledger, settings), settings
        ).everybody
        self.cohorts = customers.select("customer_id", "cohort")
        self.added = LineTable(
            folder, "added_lines", ledger=filter_valid_lines(ledger, settings)
        )
        self.months = KeyedTable(
            folder, "added_revenue", _ADDED_REVENUE_SCHEMA, ["month_end", "cohort"]
        )

    def process(self, batch_df: DataFrame) -> None:
        self.added.absorb(batch_df.select(*LINE_COLUMNS), self.settings)
        for batch_id in self.months.lagging_behind(self.added):
            deltas = (
                self.added.read([batch_id])
                .groupBy("customer_id", month_end("invoice_ts").alias("month_end"))
                .agg(count("*").alias("n_lines"), total("line_total").alias("revenue"))
                .join(self.cohorts, "customer_id", "left")
                .fillna({"cohort": NO_COHORT})
            )
            self.months.accumulate(batch_id, deltas)

    def result(self) -> DataFrame:
        return self.months.read()


class WinbackDetector(StreamJob):
    """Detects customers who are churned as of the ledger's close and become active after it."""

    name = "winbacks"
    input_schema = FEED_SCHEMA

    def __init__(
        self, folder: OutputFolder, ledger: DataFrame, settings: Settings = DEFAULTS
    ):
        super().__init__(folder)
        self.settings = settings
        customer_base = CustomerBase(
            aggregate_ledger_totals(ledger, settings), settings
        )
        self.closed_at = customer_base.latest
        inactive = customer_base.segmented.filter(
            col("recency") > settings.inactivity_days
        )
        self.churned = inactive.select("customer_id", "segment", "last_ts")
        self.lines = LineTable(folder, "lines_after_close")
        self.returned = KeyedTable(
            folder, "winbacks", _WINBACKS_SCHEMA, key=["customer_id"]
        )

    def process(self, batch_df: DataFrame) -> None:
        after_close = batch_df.filter(
            col("invoice_ts") > moment(self.closed_at)
        ).select(*LINE_COLUMNS)
        self.lines.absorb(after_close, self.settings)
        for batch_id in self.returned.lagging_behind(self.lines):
            lines = self.lines.read([batch_id])
            deltas = (
                lines.groupBy("customer_id")
                .agg(
                    F.min("invoice_ts").alias("returned_ts"),
                    total("line_total").alias("revenue_since"),
                )
                .join(self.churned, "customer_id")
                .withColumn("silent_days", full_days_between("last_ts", "returned_ts"))
            )
            min_aggs = dict.fromkeys(["segment", "returned_ts", "silent_days"], "min")
            self.returned.accumulate(
                batch_id, deltas, lines.select("customer_id"), **min_aggs
            )

    def result(self) -> DataFrame:
        return self.returned.read()


@job
def stream_customer_rfm(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Update each customer's recency, frequency, spend and cohort as lines stream in."""
    totals_job = LiveCustomerTotals(
        open_incremental_output(spark, output_dir, settings), settings
    )
    return totals_job.catch_up(create_ledger_source(spark, data_dir, batches))


@job
def stream_monthly_revenue(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Track the revenue that the feed adds to each month, by cohort as of the last full run."""
    output = open_incremental_output(spark, output_dir, settings, data_dir)
    revenue_job = AddedRevenue(output, read_ledger(spark, data_dir), settings)
    return revenue_job.catch_up(create_feed_source(spark, data_dir, batches))


@job
def stream_winbacks(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Detect churned customers as soon as they reactivate, so that retention offers can stop."""
    output = open_incremental_output(spark, output_dir, settings, data_dir)
    detector = WinbackDetector(output, read_ledger(spark, data_dir), settings)
    return detector.catch_up(create_feed_source(spark, data_dir, batches))
