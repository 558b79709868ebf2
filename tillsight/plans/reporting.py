"""Jobs that report retail revenue."""

from pyspark.sql import DataFrame, SparkSession

from tillsight.job import job
from tillsight.operators import revenue, sketches
from tillsight.plans.inputs import load_history
from tillsight.settings import DEFAULTS, Settings
from tillsight.sources import reports
from tillsight.sources.outputs import OutputFolder


@job
def kpi_summary(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the headline KPIs: customers, invoices, net revenue and reporting period."""
    return revenue.compute_kpi_summary(load_history(spark, data_dir, settings))


@job
def build_report_artifacts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the monthly revenue series and the KPI summary for the dashboard."""
    output = OutputFolder(spark, output_dir)
    history = load_history(spark, data_dir, settings)
    reports.write_kpi_summary(output, revenue.compute_kpi_summary(history))
    return reports.write_monthly_revenue(output, revenue.monthly_revenue(history))


@job
def monthly_revenue_by_segment(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Break down monthly revenue by current customer segment."""
    return revenue.compute_segment_revenue(load_history(spark, data_dir, settings))


@job
def approx_monthly_kpis(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Estimate distinct customers and invoices per month, year and overall.

    Writes one bounded-size sketch summary per month and rolls those up into all periods.
    """
    summaries = sketches.monthly_summaries(
        load_history(spark, data_dir, settings).retail_activity
    )
    stored_summaries = OutputFolder(spark, output_dir).write(
        "monthly_summaries", summaries
    )
    return sketches.roll_up_summaries(stored_summaries)


@job
def acquisition_retention(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute monthly retention and revenue for retail customers by acquisition month."""
    return revenue.compute_cohort_retention(load_history(spark, data_dir, settings))
