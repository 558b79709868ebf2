"""Jobs that clean the ledger and split its customers into cohorts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillsight.job import job
from tillsight.operators import cohorts
from tillsight.operators.cleaning import clean_lines, filter_valid_lines
from tillsight.operators.skew import repartition_by_row_count
from tillsight.operators.totals import ACTIVITY_KEY, compute_return_rates
from tillsight.plans.inputs import COHORT_LINES, load_totals
from tillsight.settings import DEFAULTS, Settings
from tillsight.sources.ledger import read_ledger
from tillsight.sources.outputs import OutputFolder
from tillsight.sources.scratch import materialize

RETURN_RATES = "customer_return_rate"


def write_cohort_lines(
    output: OutputFolder,
    raw_df: DataFrame,
    settings: Settings,
    file_format: str = "parquet",
) -> DataFrame:
    """Write retail and wholesale lines in one pass, partitioned by cohort for separate reads."""
    lines = cohorts.cohort_lines(raw_df, settings).filter(
        col("cohort") != cohorts.EXCLUDED
    )
    return output.write(COHORT_LINES, lines, file_format, partition_by=["cohort"])


def write_return_rates(
    output: OutputFolder,
    raw_df: DataFrame,
    settings: Settings,
    file_format: str = "parquet",
) -> DataFrame:
    """Write customer return rates for all cohorts."""
    return output.write(
        RETURN_RATES,
        compute_return_rates(filter_valid_lines(raw_df, settings)),
        file_format,
    )


@job
def clean_transactions(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Filter to priced product lines with a customer ID, deduplicate, and flag cancellations."""
    # Duplicates are rare, so deduplicating before the shuffle would hold whole files in memory.
    return clean_lines(
        repartition_by_row_count(read_ledger(spark, data_dir), *ACTIVITY_KEY), settings
    )


@job
def split_cohorts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write cleaned retail and wholesale lines to separate partitions, plus all return rates.

    The tables are ``cohort_lines/cohort=retail``, ``cohort_lines/cohort=wholesale`` and
    ``customer_return_rate``. Returns the lines read back from storage.
    """
    output = OutputFolder(spark, output_dir)
    raw_df = read_ledger(spark, data_dir)
    write_return_rates(output, raw_df, settings)
    return write_cohort_lines(output, raw_df, settings)


@job
def customer_cohort_flags(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the metrics and flags that determine each customer's retail cohort membership."""
    return cohorts.compute_cohort_flags(
        load_totals(spark, data_dir, settings), settings
    )


@job
def excluded_customers(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """List accounts excluded from the retail analyses, with reasons, for manual review."""
    totals = load_totals(spark, data_dir, settings)
    return cohorts.find_non_retail_customers(totals, settings)


@job
def cohort_summary(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize customers, lines and revenue for the retail, wholesale and excluded cohorts."""
    return cohorts.compute_cohort_sizes(
        materialize(load_totals(spark, data_dir, settings)), settings
    )


@job
def customer_return_rate(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each customer's share of cancelled invoices, a churn signal."""
    return compute_return_rates(
        filter_valid_lines(read_ledger(spark, data_dir), settings)
    )


@job
def wholesale_threshold_profile(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Profile order sizes against the wholesale threshold to help tune it for new data."""
    return cohorts.profile_order_sizes(
        materialize(load_totals(spark, data_dir, settings)), settings
    )
