"""Jobs that assign each customer a retention action based on churn risk and value."""

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tillsight.job import job
from tillsight.models.classifiers import fit_boosted_trees, with_probability
from tillsight.models.reasons import compute_feature_contributions
from tillsight.operators import actions
from tillsight.operators.churn import with_features
from tillsight.operators.customer_base import TradingHistory
from tillsight.operators.lifetime_value import CLV_COLUMNS
from tillsight.operators.score_log import get_latest_scores
from tillsight.plans.inputs import load_customers, load_history
from tillsight.settings import DEFAULTS, Settings
from tillsight.sources.outputs import OutputFolder
from tillsight.sources.scratch import materialize
from tillsight.sources.tables import read_score_log

ACTION_TABLE = "segment_risk_value"


def learned_actions(history: TradingHistory, training_df: DataFrame) -> DataFrame:
    """Fit boosted trees on all training rows, score current features, and assign actions."""
    model = fit_boosted_trees(training_df, history.settings)
    clv_df = history.with_products(history.valued)
    return build_action_table(clv_df, history.as_of, model, history.settings)


def build_action_table(
    clv_df: DataFrame, as_of: Column, model: PipelineModel, settings: Settings
) -> DataFrame:
    """Build the action table from customers with lifetime value and product count columns."""
    scored_df = with_probability(with_features(clv_df, as_of), model)
    scored_df = materialize(scored_df.select(*CLV_COLUMNS, "churn_probability"))
    return actions.with_actions(scored_df, settings)


def write_actions(output: OutputFolder, actions_df: DataFrame) -> DataFrame:
    """Write the action table and its risk/value matrix, and return the stored action table."""
    actions_df = output.write(ACTION_TABLE, actions_df)
    output.write("risk_value_matrix", actions.build_tier_matrix(actions_df))
    return actions_df


@job
def segment_risk_value(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Assign each retail customer an action based on predicted churn risk and lifetime value.

    Customers first seen after the cutoff are scored too. Customer counts by risk and value tier
    are written to ``risk_value_matrix``.
    """
    actions.validate_action_grid(settings.action_grid)
    output = OutputFolder(spark, output_dir)
    history = load_history(spark, data_dir, settings)
    return write_actions(
        output, learned_actions(history, materialize(history.training_rows))
    )


@job
def churn_score_reasons(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Explain each churn score with per-feature contributions to help target outreach.

    The contributions are written alongside the action table; both use the same fitted model.
    """
    actions.validate_action_grid(settings.action_grid)
    output = OutputFolder(spark, output_dir)
    history = load_history(spark, data_dir, settings)
    training_df = materialize(history.training_rows)
    model = fit_boosted_trees(training_df, settings)
    clv_df = history.with_products(history.valued)
    write_actions(output, build_action_table(clv_df, history.as_of, model, settings))
    return output.write(
        "churn_score_reasons",
        compute_feature_contributions(history.scoring_rows, training_df, model),
    )


@job
def logged_score_actions(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    model: str = "live",
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Refresh the action table from a model's latest logged scores, without training."""
    scores = get_latest_scores(
        read_score_log(spark, data_dir).filter(col("model") == model)
    )
    scores = scores.select("customer_id", col("score").alias("churn_probability"))
    customers = load_customers(spark, data_dir, settings).valued
    customers = customers.select("customer_id", "segment", "recency", "historical_clv")
    actions_df = actions.with_actions(
        materialize(customers.join(scores, "customer_id")), settings
    )
    return OutputFolder(spark, output_dir).write(ACTION_TABLE, actions_df)
