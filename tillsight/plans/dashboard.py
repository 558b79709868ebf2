"""Dashboard queries served from stored tables.

``stored_dir`` is the output folder of a previous run. If it is omitted, the tables that a query
needs are first built from the data folder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count_if

from tillsight.job import job
from tillsight.operators import actions, revenue, rfm
from tillsight.operators.ranking import with_rank
from tillsight.plans.inputs import load_customers
from tillsight.plans.reporting import build_report_artifacts
from tillsight.plans.retention import (
    ACTION_TABLE,
    logged_score_actions,
    segment_risk_value,
)
from tillsight.plans.segmentation import SEGMENTS
from tillsight.settings import DEFAULTS, Settings
from tillsight.sources import reports, schemas
from tillsight.sources.outputs import OutputFolder


@job
def dashboard_overview(
    spark: SparkSession,
    data_dir: str,
    *,
    stored_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the KPIs and monthly revenue formatted for display."""
    output = OutputFolder(spark, stored_dir)
    if stored_dir is None:
        build_report_artifacts(
            spark, data_dir, output_dir=output.root, settings=settings
        )
    return revenue.format_overview(
        reports.read_kpi_summary(output), reports.read_monthly_revenue(output)
    )


@job
def segment_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    stored_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each segment's size and average customer metrics, largest segment first.

    ``stored_dir`` may contain the output of either ``rfm_segments`` or ``segment_risk_value``.
    """
    if stored_dir is None:
        return rfm.profile_segments(load_customers(spark, data_dir, settings).segmented)
    output = OutputFolder(spark, stored_dir)
    table_name = SEGMENTS if output.has(SEGMENTS) else ACTION_TABLE
    return rfm.profile_segments(
        output.read_checked(table_name, schemas.SEGMENT_TABLE_SCHEMA)
    )


@job
def segment_explorer(
    spark: SparkSession,
    data_dir: str,
    *,
    stored_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each segment's profile, churn risk and urgent customer count from the action table."""
    output = OutputFolder(spark, stored_dir)
    if stored_dir is None:
        segment_risk_value(spark, data_dir, output_dir=output.root, settings=settings)
    is_high_value, is_high_risk = (
        col(tier) == actions.TIERS[-1] for tier in ("value_tier", "risk_tier")
    )
    return rfm.profile_segments(
        output.read_checked(ACTION_TABLE, schemas.SEGMENT_RISKS_SCHEMA),
        high_value_customers=count_if(is_high_value),
        high_risk_customers=count_if(is_high_risk),
        urgent_customers=count_if(is_high_value & is_high_risk),
        avg_churn_probability=avg("churn_probability"),
    )


@job
def risk_value_matrix(
    spark: SparkSession,
    data_dir: str,
    *,
    stored_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the customer count and mean value for each combination of risk and value tier."""
    return actions.build_tier_matrix(
        _load_action_table(spark, data_dir, stored_dir, settings)
    )


@job
def action_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    stored_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the customer count and average customer value for each action."""
    return actions.summarize_action_cells(
        _load_action_table(spark, data_dir, stored_dir, settings)
    )


@job
def customer_directory(
    spark: SparkSession,
    data_dir: str,
    *,
    stored_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Number the action table's customers by ascending ID for pagination in a customer picker."""
    actions_df = _load_action_table(spark, data_dir, stored_dir, settings)
    ranked_df = with_rank(actions_df.select("customer_id", "segment"), ["customer_id"])
    return ranked_df.selectExpr("customer_id", "rank AS position", "segment")


@job
def customer_lookup(
    spark: SparkSession,
    data_dir: str,
    *,
    stored_dir: str | None = None,
    customer_id: int | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Look up a customer's segment, value, risk and action. Defaults to the lowest customer ID."""
    return actions.build_customer_card(
        _load_action_table(spark, data_dir, stored_dir, settings), customer_id
    )


@job
def action_preview(
    spark: SparkSession,
    data_dir: str,
    *,
    stored_dir: str | None = None,
    count: int = 10,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Preview the first ``count`` customers in the action table before a campaign."""
    return actions.get_first_customers(
        _load_action_table(spark, data_dir, stored_dir, settings), count
    )


@job
def retention_call_list(
    spark: SparkSession,
    data_dir: str,
    *,
    stored_dir: str | None = None,
    per_segment: int = 50,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Select each segment's most valuable high-risk customers for personal outreach."""
    return actions.build_call_list(
        _load_action_table(spark, data_dir, stored_dir, settings), per_segment
    )


def _load_action_table(
    spark: SparkSession, data_dir: str, stored_dir: str | None, settings: Settings
) -> DataFrame:
    output = OutputFolder(spark, stored_dir)
    if stored_dir is None:
        logged_score_actions(spark, data_dir, output_dir=output.root, settings=settings)
    return output.read_checked(ACTION_TABLE, schemas.ACTION_TABLE_SCHEMA)
