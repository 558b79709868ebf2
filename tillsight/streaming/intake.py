"""Streaming jobs that ingest, clean and audit invoice lines as they arrive.

Lines are deduplicated against the stored table, not in Spark's state store. A watermark would
drop lines that arrive months late, and without one the state would grow unbounded.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from tillsight.functions import alias_expressions
from tillsight.functions.numbers import total
from tillsight.functions.times import day, days
from tillsight.incremental.deliveries import DEFAULT_BATCHES
from tillsight.incremental.lines import LineTable
from tillsight.job import job
from tillsight.operators.audits import (
    BAD_PRICE_OUTCOMES,
    CleaningOutcome,
    classify_first_occurrence,
    has_cleaning_outcome,
)
from tillsight.operators.cleaning import is_anonymous
from tillsight.operators.skew import join_by_key
from tillsight.plans.inputs import open_incremental_output
from tillsight.settings import DEFAULTS, Settings
from tillsight.sources import exports, schemas
from tillsight.sources.batch_tables import BatchTable, KeyedTable
from tillsight.sources.outputs import OutputFolder
from tillsight.sources.scratch import cached
from tillsight.sources.tables import EXPORT_ARCHIVE
from tillsight.streaming.base import StreamJob
from tillsight.streaming.sources import (
    create_feed_source,
    create_csv_folder_source,
    create_table_source,
)

_REJECTS_SCHEMA = "file_id bigint, file_name string, record string, reason string"
_DAILY_COUNTS_SCHEMA = (
    "arrival_date date, received bigint, anonymous bigint, duplicates bigint, bad_price bigint, "
    "non_product bigint, kept bigint, late bigint"
)


def is_late(settings: Settings = DEFAULTS) -> Column:
    """Return whether a feed row arrived more than ``late_after_days`` after its invoice time."""
    return col("arrived_at") > col("invoice_ts") + days(settings.late_after_days)


class ExportIngest(StreamJob):
    """Ingests and cleans exports from a stream of archive rows or ``create_csv_folder_source``."""

    name = "export_ingest"
    input_schema = schemas.EXPORT_ARCHIVE_SCHEMA

    def __init__(self, folder: OutputFolder, settings: Settings = DEFAULTS):
        super().__init__(folder)
        self.settings = settings
        self.lines = LineTable(folder, "export_lines")
        self.rejects = BatchTable(folder, "export_quarantine", _REJECTS_SCHEMA)

    def process(self, batch_df: DataFrame) -> None:
        records = (
            exports.extract_archive_records(batch_df)
            if "content" in batch_df.columns
            else batch_df
        )
        with cached(exports.check_records(records)) as checked:
            quarantined_file_ids = self.rejects.stored().select("file_id").distinct()
            rejects = exports.get_rejected_records(checked)
            rejects = join_by_key(rejects, quarantined_file_ids, "file_id", "left_anti")
            self.rejects.append(self.rejects.next_batch(), rejects)
            accepted = exports.accepted_lines(checked).drop("file_id")
            self.lines.absorb(accepted, self.settings)

    def result(self) -> DataFrame:
        return self.lines.read()


class FeedCleaner(StreamJob):
    """Cleans the feed and routes late rows to a side table.

    Excluding late rows means deduplication only has to scan recent stored lines.
    """

    name = "feed_cleaner"
    input_schema = schemas.FEED_SCHEMA

    def __init__(self, folder: OutputFolder, settings: Settings = DEFAULTS):
        super().__init__(folder)
        self.settings = settings
        self.lines = LineTable(folder, "feed_lines")
        self.late = LineTable(folder, "late_rows", schemas.FEED_SCHEMA, key=["feed_id"])

    def process(self, batch_df: DataFrame) -> None:
        arrived_late = is_late(self.settings)
        self.late.insert_absent(batch_df.filter(arrived_late))
        on_time = batch_df.filter(~arrived_late).select(*schemas.LINE_COLUMNS)
        self.lines.absorb(on_time, self.settings)

    def result(self) -> DataFrame:
        return self.lines.read()


class FeedAudit(StreamJob):
    """Counts the rows removed by each cleaning rule, per arrival date."""

    name = "feed_audit"
    input_schema = schemas.FEED_SCHEMA

    def __init__(self, folder: OutputFolder, settings: Settings = DEFAULTS):
        super().__init__(folder)
        self.settings = settings
        self.seen = LineTable(
            folder, "audited_lines", schemas.FEED_SCHEMA, key=["feed_id"]
        )
        self.counts = KeyedTable(
            folder, "feed_audit", _DAILY_COUNTS_SCHEMA, key=["arrival_date"]
        )

    def process(self, batch_df: DataFrame) -> None:
        self.seen.insert_absent(batch_df)
        for batch_id in self.counts.lagging_behind(self.seen):
            new_rows = self.seen.read([batch_id])
            deltas = self._as_repeats(new_rows).unionByName(
                self._first_copies(new_rows, batch_id), True
            )
            self.counts.accumulate(batch_id, deltas.fillna(0))

    def result(self) -> DataFrame:
        return self.counts.read()

    def _as_repeats(self, new_rows: DataFrame) -> DataFrame:
        """Return provisional daily counts, treating every non-anonymous row as a duplicate."""
        return new_rows.groupBy(day("arrived_at").alias("arrival_date")).agg(
            count("*").alias("received"),
            count_if(is_anonymous()).alias("anonymous"),
            count_if(~is_anonymous()).alias("duplicates"),
            count_if(is_late(self.settings)).alias("late"),
        )

    def _first_copies(self, new_rows: DataFrame, batch_id: int) -> DataFrame:
        """Return daily corrections that count new first occurrences and retract superseded ones."""
        occurrences = self.seen.contemporaries(new_rows).filter(
            ~is_anonymous() & (col("batch") <= batch_id)
        )
        first_arrival_aggs = alias_expressions(
            now="min(arrived_at)",
            before=f"min(if(batch < {batch_id}, arrived_at, NULL))",
        )
        changed_lines = (
            occurrences.groupBy(*schemas.LINE_COLUMNS)
            .agg(*first_arrival_aggs)
            .filter("NOT now <=> before")
        )
        corrections = changed_lines.select(
            classify_first_occurrence(self.settings).alias("fate"),
            expr("stack(2, now, 1, before, -1) AS (arrived_at, step)"),
        ).filter("arrived_at IS NOT NULL")
        return corrections.groupBy(day("arrived_at").alias("arrival_date")).agg(
            (-F.sum("step")).alias("duplicates"),
            total("step", has_cleaning_outcome(*BAD_PRICE_OUTCOMES)).alias("bad_price"),
            total("step", has_cleaning_outcome(CleaningOutcome.NON_PRODUCT)).alias(
                "non_product"
            ),
            total("step", has_cleaning_outcome(CleaningOutcome.KEPT)).alias("kept"),
        )


@job
def stream_export_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Ingest and clean CSV exports as they arrive, without duplicating lines from resent files."""
    if exports.has_archive(spark, data_dir):
        schema = schemas.EXPORT_ARCHIVE_SCHEMA
        source = create_table_source(
            spark, data_dir, EXPORT_ARCHIVE, schema, "file_id", batches
        )
    else:
        source = create_csv_folder_source(spark, data_dir, batches)
    return ExportIngest(
        open_incremental_output(spark, output_dir, settings), settings
    ).catch_up(source)


@job
def stream_clean_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Clean and deduplicate the live feed, routing late rows to a side table."""
    cleaner = FeedCleaner(
        open_incremental_output(spark, output_dir, settings), settings
    )
    return cleaner.catch_up(create_feed_source(spark, data_dir, batches))


@job
def stream_feed_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Monitor feed data quality by counting the rows each rule removes per arrival date."""
    audit = FeedAudit(open_incremental_output(spark, output_dir, settings), settings)
    return audit.catch_up(create_feed_source(spark, data_dir, batches))
