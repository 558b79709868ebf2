"""Data quality jobs that report the impact of the cleaning rules for manual review."""

from pyspark.sql import DataFrame, SparkSession

from tillsight.job import job
from tillsight.operators import audits
from tillsight.operators.cancellations import match_cancellations
from tillsight.settings import DEFAULTS, Settings
from tillsight.sources.ledger import read_ledger


@job
def anonymous_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the share of raw lines and revenue with no customer ID."""
    return audits.summarize_anonymous_lines(read_ledger(spark, data_dir))


@job
def cleaning_audit(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the rows removed by each cleaning rule and the rows remaining after it."""
    return audits.summarize_cleaning_steps(
        audits.build_audit_activity(read_ledger(spark, data_dir), settings)
    )


@job
def exclusion_impact(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the share of customers and revenue affected by each exclusion."""
    audit_activity = audits.build_audit_activity(read_ledger(spark, data_dir), settings)
    return audits.compute_exclusion_shares(audit_activity, settings)


@job
def monthly_revenue_bridge(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile the raw ledger with the reported retail revenue, month by month."""
    audit_activity = audits.build_audit_activity(read_ledger(spark, data_dir), settings)
    return audits.build_revenue_bridge(audit_activity, settings)


@job
def stock_code_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    usual: str = audits.STANDARD_STOCK_CODE_PATTERN,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """List nonstandard stock codes and their descriptions to distinguish fees from products."""
    return audits.find_nonstandard_stock_codes(
        read_ledger(spark, data_dir), settings, usual
    )


@job
def cancellation_matching(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Match each cancelled product to its likely purchase and report unmatched cancellations."""
    return match_cancellations(read_ledger(spark, data_dir), settings)
