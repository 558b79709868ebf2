"""Risk and value tiers, the recommended action per tier pair, and views of the action table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, element_at, lower, row_number, when

from tillsight.errors import IncompleteGridError
from tillsight.functions import display
from tillsight.functions.literals import array_literal
from tillsight.functions.numbers import rounded_mean
from tillsight.operators.ranking import (
    bucket_by_boundaries,
    compute_quantile_boundaries,
    with_rank,
)
from tillsight.operators.spines import fill_spine
from tillsight.settings import DEFAULTS, Settings
from tillsight.sources.tables import create_constant_table

TIERS = ("Low", "Medium", "High")
ACTION_COLUMNS = ("churn_probability", "risk_tier", "value_tier", "recommended_action")

_WINDOW_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def tier_name(bucket: Column) -> Column:
    """Map bucket 1, 2 or 3 to its tier name."""
    return element_at(array_literal(TIERS), bucket)


def validate_action_grid(grid: Mapping[str, Sequence[str]]) -> None:
    """Raise ``IncompleteGridError`` unless each of the nine tier pairs has one action."""
    for risk_tier in TIERS:
        row = grid.get(risk_tier, ())
        if len(row) != len(TIERS) or not all(row):
            raise IncompleteGridError(
                f"The action grid needs one action per value at {risk_tier} risk"
            )


def with_actions(scored_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add tiers by ``churn_probability`` and ``historical_clv``, and the recommended action.

    Tiers are terciles: a third of the customers are high risk regardless of their probabilities.
    Each partition is sorted by customer id to enable data skipping on lookups in the stored table.
    """
    validate_action_grid(settings.action_grid)
    measures = ("churn_probability", "historical_clv")
    boundaries = compute_quantile_boundaries(scored_df, measures, len(TIERS))
    risk_bucket, value_bucket = (
        bucket_by_boundaries(name, boundaries[name]) for name in measures
    )
    actions = array_literal(
        action for tier in TIERS for action in settings.action_grid[tier]
    )
    return scored_df.sortWithinPartitions("customer_id").withColumns(
        {
            "risk_tier": tier_name(risk_bucket),
            "value_tier": tier_name(value_bucket),
            "recommended_action": element_at(
                actions, (risk_bucket - 1) * len(TIERS) + value_bucket
            ),
        }
    )


def action_changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Full outer join two action tables and add each customer's change ``status``."""
    old_df = old_df.selectExpr(
        "customer_id",
        "segment AS old_segment",
        "churn_probability AS old_probability",
        "value_tier AS old_value_tier",
        "recommended_action AS old_action",
    )
    old_action = col("old_action")
    new_action = col("recommended_action")
    status = (
        when(old_action.isNull(), "entered")
        .when(new_action.isNull(), "left")
        .when(old_action != new_action, "changed")
        .otherwise("unchanged")
    )
    new_df = new_df.select("customer_id", "segment", "historical_clv", *ACTION_COLUMNS)
    return new_df.join(old_df, "customer_id", "full").withColumn("status", status)


def summarize_action_cells(actions: DataFrame) -> DataFrame:
    """Return the customer count, mean lifetime value and action for each non-empty tier pair."""
    cells = actions.groupBy("risk_tier", "value_tier", "recommended_action").agg(
        count("*").alias("customers"),
        rounded_mean("historical_clv", 0).alias("avg_clv"),
    )
    return cells.select(
        "risk_tier", "value_tier", "customers", "avg_clv", "recommended_action"
    )


def build_tier_matrix(actions: DataFrame) -> DataFrame:
    """Pivot to one row per risk tier, with a customer count, mean CLV and label per value tier."""
    prefixes = [tier.lower() for tier in TIERS]
    pivoted_df = (
        summarize_action_cells(actions)
        .withColumn("value_tier", lower("value_tier"))
        .groupBy("risk_tier")
        .pivot("value_tier", prefixes)
        .agg(F.max("customers").alias("customers"), F.max("avg_clv").alias("avg_clv"))
    )
    spine = create_constant_table(
        actions.sparkSession,
        "risk_tier string, tier_order int",
        risk_tier=TIERS,
        tier_order=range(1, len(TIERS) + 1),
    )
    count_cols = [f"{prefix}_customers" for prefix in prefixes]
    mean_cols = [f"{prefix}_avg_clv" for prefix in prefixes]
    labels = [
        display.format_cell_label(count_col, mean_col).alias(f"{prefix}_label")
        for prefix, count_col, mean_col in zip(prefixes, count_cols, mean_cols)
    ]
    return fill_spine(spine, pivoted_df, zeros=count_cols).select(
        *spine.columns, *count_cols, *mean_cols, *labels
    )


def build_customer_card(
    actions: DataFrame, customer_id: int | None = None
) -> DataFrame:
    """Format one customer's metrics for display, defaulting to the lowest customer id."""
    if customer_id is None:
        customer_id = actions.agg(F.min("customer_id")).first()[0]
    return actions.filter(col("customer_id") == customer_id).select(
        "customer_id",
        "segment",
        display.format_pounds("historical_clv").alias("clv_display"),
        display.format_percent("churn_probability").alias("probability_display"),
        "risk_tier",
        "value_tier",
        "recency",
        "recommended_action",
    )


def get_first_customers(actions: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` customers with the lowest ids, with row numbers."""
    row_no = row_number().over(Window.orderBy("customer_id")).alias("row_no")
    first_customers = actions.orderBy("customer_id").limit(limit)
    return first_customers.select(
        "customer_id", row_no, "segment", "historical_clv", *ACTION_COLUMNS
    )


def build_call_list(actions: DataFrame, limit_per_segment: int) -> DataFrame:
    """Return the highest-value high-risk customers in each segment.

    For a small limit, Spark applies it within each task before the window shuffle. For a large
    limit, ranking is distributed so that no single task has to sort a whole segment.
    """
    high_risk_df = actions.filter(col("risk_tier") == TIERS[-1])
    high_risk_df = high_risk_df.withColumn("shortfall", -col("historical_clv"))
    sort_keys = ["shortfall", "customer_id"]
    if limit_per_segment <= int(
        actions.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_SETTING)
    ):
        segment_window = Window.partitionBy("segment").orderBy(*sort_keys)
        ranked_df = high_risk_df.withColumn("rank", row_number().over(segment_window))
    else:
        ranked_df = with_rank(high_risk_df, sort_keys, within=["segment"])
    return ranked_df.filter(col("rank") <= limit_per_segment).selectExpr(
        "segment",
        "int(rank) AS call_rank",
        "customer_id",
        "historical_clv",
        "churn_probability",
        "historical_clv * churn_probability AS value_at_risk",
        "recommended_action",
    )
