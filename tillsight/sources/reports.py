"""Read and write the dashboard overview's monthly revenue CSV and KPI summary JSON."""

from pyspark.sql import DataFrame

from tillsight.sources import schemas
from tillsight.sources.outputs import OutputFolder

MONTHLY_REVENUE = "monthly_revenue"
KPI_SUMMARY = "kpi_summary"


def write_monthly_revenue(output: OutputFolder, revenue_df: DataFrame) -> DataFrame:
    """Write monthly revenue to a single CSV file, sorted by month, and read it back."""
    output.write(
        MONTHLY_REVENUE,
        revenue_df.repartition(1).sortWithinPartitions("month_end"),
        "csv",
    )
    return read_monthly_revenue(output)


def write_kpi_summary(output: OutputFolder, summary_df: DataFrame) -> DataFrame:
    """Write the KPI summary row as a single JSON object and read it back."""
    output.write(KPI_SUMMARY, summary_df, "json")
    return read_kpi_summary(output)


def read_monthly_revenue(output: OutputFolder) -> DataFrame:
    """Read the monthly revenue report."""
    return output.read(MONTHLY_REVENUE, schemas.MONTHLY_REVENUE_SCHEMA, "csv")


def read_kpi_summary(output: OutputFolder) -> DataFrame:
    """Read the KPI summary record."""
    return output.read(KPI_SUMMARY, schemas.KPI_SUMMARY_SCHEMA, "json")
