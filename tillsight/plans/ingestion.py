"""Jobs that ingest point-of-sale CSV exports from files or an archive table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, isnull, when

from tillsight.functions.numbers import total
from tillsight.job import job
from tillsight.operators.cleaning import line_total
from tillsight.operators.cohorts import EXCLUDED
from tillsight.operators.spines import fill_spine
from tillsight.plans.preparation import write_cohort_lines, write_return_rates
from tillsight.settings import DEFAULTS, Settings
from tillsight.sources import exports
from tillsight.sources.outputs import OutputFolder

EXPORT_RECORDS = "export_records"
QUARANTINE = "quarantine"
EXPORT_HEADERS = "export_headers"
RECORDS_BY_HEADER = "records_by_header"


def write_export_records(output: OutputFolder, data_dir: str) -> DataFrame:
    """Parse the exports once and write them; the ``status=rejected`` partition is the quarantine."""
    checked_records = exports.check_records(
        exports.read_records(output.spark, data_dir)
    )
    return exports.require_valid_records(
        output.write(EXPORT_RECORDS, checked_records, partition_by=["status"])
    )


@job
def ingest_invoice_exports(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load the Latin-1 CSV exports into typed invoice lines and quarantine malformed records.

    Valid lines are written to ``export_records/status=accepted``. Rejected records are written to
    ``export_records/status=rejected`` with their source file, raw text and rejection reason.
    """
    return exports.accepted_lines(
        write_export_records(OutputFolder(spark, output_dir), data_dir)
    )


@job
def load_exports_by_header(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load CSV exports, mapping columns by header name, and return a load summary per file.

    Accepted and rejected records are written to ``records_by_header``, partitioned by status.
    Unrecognized columns are kept in the ``further`` map. ``export_headers`` contains each file's
    header and any header validation error.
    """
    output = OutputFolder(spark, output_dir)
    files, records = exports.read_by_header(spark, data_dir)
    status = when(isnull("header"), "empty").when(isnull("fault"), "loaded")
    files = output.write(
        EXPORT_HEADERS, files.withColumn("status", status.otherwise("bad_header"))
    )
    checked_records = exports.check_records(records)
    checked_records = output.write(
        RECORDS_BY_HEADER, checked_records, partition_by=["status"]
    )

    file_metrics = checked_records.groupBy("file_id").agg(
        *(
            count_if(col("status") == name).alias(name)
            for name in ("accepted", "rejected")
        ),
        count_distinct("customer_id").alias("n_customers"),
        count_distinct("country").alias("n_countries"),
        F.sum(line_total()).alias("revenue"),
    )
    return fill_spine(
        files.select("file_id", "file_name", "status"),
        file_metrics,
        file_metrics.columns[1:],
    )


@job
def export_rejects(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """List rejected records with their rejection reasons so they can be fixed at the source."""
    checked_records = exports.check_records(exports.read_records(spark, data_dir))
    rejected_records = OutputFolder(spark, output_dir).write(
        QUARANTINE, exports.get_rejected_records(checked_records)
    )
    return rejected_records.drop("file_name")


@job
def cohorts_from_exports(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Transform CSV exports into CSV files of retail lines, wholesale lines and return rates.

    Returns a per-customer summary of the written data.
    """
    output = OutputFolder(spark, output_dir)
    raw_lines = exports.accepted_lines(write_export_records(output, data_dir)).drop(
        "file_id"
    )
    lines = write_cohort_lines(output, raw_lines, settings, "csv")
    return_rates = write_return_rates(output, raw_lines, settings, "csv")

    stored_totals = lines.groupBy("customer_id", "cohort").agg(
        count("*").alias("stored_lines"), total("line_total").alias("stored_revenue")
    )
    return (
        return_rates.join(stored_totals, "customer_id", "left")
        .fillna({"cohort": EXCLUDED, "stored_lines": 0, "stored_revenue": 0})
        .select(*stored_totals.columns, "return_rate")
    )
