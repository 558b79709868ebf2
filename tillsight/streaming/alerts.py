"""Streaming job that emits an alert when a customer reaches the inactivity threshold."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lead, lit

from tillsight.functions.times import day, days, moment
from tillsight.incremental.deliveries import DEFAULT_BATCHES
from tillsight.job import job
from tillsight.operators.cleaning import filter_valid_lines
from tillsight.plans.inputs import open_incremental_output
from tillsight.settings import DEFAULTS, Settings
from tillsight.sources.batch_tables import KeyedTable
from tillsight.sources.outputs import OutputFolder
from tillsight.sources.schemas import LINES_SCHEMA
from tillsight.sources.scratch import cached
from tillsight.streaming.base import StreamJob
from tillsight.streaming.sources import create_ledger_source

_ALERTS_SCHEMA = (
    "customer_id bigint, last_seen_ts timestamp_ntz, alert_ts timestamp_ntz, "
    "returned_ts timestamp_ntz"
)
_SESSIONS_SCHEMA = f"{_ALERTS_SCHEMA}, first_seen_ts timestamp_ntz, is_due boolean, clock timestamp_ntz"
_KEY_COLUMNS = ("customer_id", "last_seen_ts")
_SPAN_COLUMNS = ("customer_id", "first_seen_ts", "last_seen_ts")


class InactivityAlerts(StreamJob):
    """Sessionizes each customer's activity and emits an alert when a session times out.

    The watermark (``clock``) is the latest event time across all customers, so an alert can fire
    without new data from its customer. State is a few rows per customer, regardless of line count.
    A late-arriving line shortens or retracts the alert whose inactivity gap it falls into.
    """

    name = "inactivity_alerts"
    input_schema = LINES_SCHEMA

    def __init__(self, folder: OutputFolder, settings: Settings = DEFAULTS):
        super().__init__(folder)
        self.settings = settings
        self.spells = KeyedTable(
            folder, "active_spells", _SESSIONS_SCHEMA, _KEY_COLUMNS
        )
        self.alerts = KeyedTable(
            folder, "inactivity_alerts", _ALERTS_SCHEMA, _KEY_COLUMNS
        )

    def process(self, batch_df: DataFrame) -> None:
        daily_activity = filter_valid_lines(batch_df, self.settings).groupBy(
            "customer_id", day("invoice_ts")
        )
        daily_activity = daily_activity.agg(
            F.min("invoice_ts").alias("first_seen_ts"),
            F.max("invoice_ts").alias("last_seen_ts"),
        )
        with cached(daily_activity.select(*_SPAN_COLUMNS)) as spans:
            if max_event_ts := spans.agg(F.max("last_seen_ts")).first()[0]:
                self.spells.upsert(
                    self.spells.next_batch(), self._changed_spells(spans, max_event_ts)
                )
        for batch_id in self.alerts.lagging_behind(self.spells):
            self.alerts.upsert(
                batch_id, self.spells.stored([batch_id]).filter("is_due")
            )

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _changed_spells(self, spans: DataFrame, max_event_ts: datetime) -> DataFrame:
        """Return session upserts and tombstones for customers with new activity or new alerts.

        Each batch stores its watermark, so newly due alerts can be found with a range scan. If a
        superseded session matches that range, its customer's rows are just rewritten unchanged.
        """
        prev_watermark = (
            self.spells.stored(self.spells.batches()[-1:])
            .agg(F.max("clock"))
            .first()[0]
        )
        watermark = moment(max(max_event_ts, prev_watermark or max_event_ts))
        is_newly_due = (col("alert_ts") > moment(prev_watermark)) & (
            col("alert_ts") <= watermark
        )
        expired_sessions = self.spells.stored().filter(is_newly_due)
        affected_customers = spans.select("customer_id").union(
            expired_sessions.select("customer_id")
        )
        existing_sessions = self.spells.read(keys=affected_customers)

        sessions = self._join_spans(
            spans.union(existing_sessions.select(*_SPAN_COLUMNS)), watermark
        )
        superseded_sessions = existing_sessions.join(
            sessions, list(_KEY_COLUMNS), "left_anti"
        )
        return sessions.withColumn("is_deleted", lit(False)).unionByName(
            superseded_sessions.withColumn("is_deleted", lit(True))
        )

    def _join_spans(self, spans: DataFrame, watermark: Column) -> DataFrame:
        """Merge time spans into sessions, splitting on gaps above the inactivity threshold."""
        session_gap = days(self.settings.inactivity_days)
        customer_window = Window.partitionBy("customer_id").orderBy("first_seen_ts")
        prev_max_ts = F.max("last_seen_ts").over(
            customer_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        sessions = (
            spans.withColumn("opens", col("first_seen_ts") > prev_max_ts + session_gap)
            .withColumn("spell", count_if("opens").over(customer_window))
            .groupBy("customer_id", "spell")
            .agg(
                F.min("first_seen_ts").alias("first_seen_ts"),
                F.max("last_seen_ts").alias("last_seen_ts"),
            )
        )
        alert_ts = col("last_seen_ts") + session_gap
        return sessions.select(
            *_SPAN_COLUMNS,
            alert_ts.alias("alert_ts"),
            lead("first_seen_ts").over(customer_window).alias("returned_ts"),
            (alert_ts <= watermark).alias("is_due"),
            watermark.alias("clock"),
        )


@job
def stream_inactivity_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Emit an alert whenever a customer reaches the inactivity threshold, and record any return."""
    alerts_job = InactivityAlerts(
        open_incremental_output(spark, output_dir, settings), settings
    )
    return alerts_job.catch_up(create_ledger_source(spark, data_dir, batches))
