"""Jobs that update stored tables incrementally.

Reruns on the same ``output_dir`` resume from the stored state: a job completes an interrupted
run, ingests new feed rows, and is otherwise a no-op. Jobs that treat the ledger as immutable
reject a directory that was initialized from a different ledger or with different settings.
"""

from collections.abc import Callable
from functools import cache

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tillsight.functions.times import moment
from tillsight.incremental.cohorts import CohortTables
from tillsight.incremental.deliveries import DEFAULT_BATCHES, split_by_range
from tillsight.incremental.lines import LineTable
from tillsight.incremental.revenue import PublishedRevenue
from tillsight.incremental.segment_history import SegmentHistory
from tillsight.incremental.totals import CustomerTotals
from tillsight.job import job
from tillsight.models.classifiers import (
    fit_boosted_trees,
    load_model,
    save_model,
    with_probability,
)
from tillsight.operators import actions
from tillsight.operators.churn import FEATURES, with_features
from tillsight.operators.cleaning import clean_lines, deduplicate_feed
from tillsight.operators.customer_base import CustomerBase, TradingHistory
from tillsight.plans.inputs import open_incremental_output, load_history
from tillsight.plans.retention import build_action_table, write_actions
from tillsight.settings import DEFAULTS, Settings
from tillsight.sources.files import SUCCESS_MARKER, join_path, write_text
from tillsight.sources.ledger import read_ledger
from tillsight.sources.outputs import OutputFolder
from tillsight.sources.schemas import CLEANED_LINES_SCHEMA, LINE_COLUMNS
from tillsight.sources.scratch import materialize
from tillsight.sources.stages import StageCache
from tillsight.sources.tables import read_feed


@job
def merge_feed_into_cleaned(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Merge the feed into the stored cleaned lines, inserting only lines not already present."""
    schema = f"{CLEANED_LINES_SCHEMA}, first_arrived_at timestamp_ntz"
    output = open_incremental_output(spark, output_dir, settings, data_dir)
    table = LineTable(output, "cleaned_lines", schema)
    ledger = read_ledger(spark, data_dir).select(*LINE_COLUMNS)
    table.start(ledger.withColumn("first_arrived_at", moment(None)), settings)
    for batch_df in split_by_range(read_feed(spark, data_dir), "arrived_at", batches):
        table.insert_absent(clean_lines(deduplicate_feed(batch_df), settings))
    return table.read()


@job
def upsert_customer_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert the stored customer totals, rewriting only customers with new lines."""
    output = open_incremental_output(spark, output_dir, settings, data_dir)
    totals = CustomerTotals(
        output, read_ledger(spark, data_dir), settings, count_products=True
    )
    totals.start()
    for batch_df in split_by_range(read_feed(spark, data_dir), "arrived_at", batches):
        totals.absorb(batch_df.select(*LINE_COLUMNS))

    baseline_counts = totals.at_start().select(
        "customer_id", col("n_lines").alias("starting_lines")
    )
    status = (
        when(col("starting_lines").isNull(), "inserted")
        .when(col("n_lines") > col("starting_lines"), "updated")
        .otherwise("unchanged")
    )
    current_totals = totals.table.read().join(baseline_counts, "customer_id", "left")
    return current_totals.select(
        "customer_id",
        "first_ts",
        "last_ts",
        "n_invoices",
        "n_cancelled",
        "n_unique_products",
        "net_quantity",
        "net_spend",
        status.alias("status"),
    )


@job
def cohort_changes_after_feed(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Merge the feed into the cohort tables, reassigning customers whose cohort changes."""
    output = open_incremental_output(spark, output_dir, settings, data_dir)
    tables = CohortTables(output, read_ledger(spark, data_dir), settings)
    tables.start()
    tables.absorb(read_feed(spark, data_dir).select(*LINE_COLUMNS))
    return tables.changes_since_start()


@job
def restate_monthly_revenue(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Restate published revenue for new and late-arriving lines, and report changed months."""
    output = open_incremental_output(spark, output_dir, settings, data_dir)
    published_revenue = PublishedRevenue(output, read_ledger(spark, data_dir), settings)
    published_revenue.start()
    return published_revenue.absorb(read_feed(spark, data_dir).select(*LINE_COLUMNS))


@job
def merge_segment_history(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain an SCD Type 2 segment history, adding a version only when a segment changes.

    The first run writes all months but the last, then merges the last. Later runs merge every
    month from the earliest with changed retail lines, so the result matches a full rebuild.
    """
    segment_history = SegmentHistory(OutputFolder(spark, output_dir))
    segment_history.follow(
        load_history(spark, data_dir, settings).retail_activity, settings
    )
    return segment_history.read()


@job
def rescore_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    model_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rescore customers after ingesting the feed, using a saved model instead of retraining.

    Without ``model_dir`` the model is first fitted on the ledger and saved as ``churn_model``.
    """
    baseline = _ScoringBaseline(spark, data_dir, output_dir, settings)
    model = load_model(model_dir) if model_dir else baseline.model()
    features = baseline.table("starting_features", lambda history: history.scoring_rows)
    previous_scores = with_probability(features, model, "previous_probability")

    customers = baseline.after_feed()
    features = with_features(customers.members, customers.as_of).select(
        "customer_id", *FEATURES
    )
    scores = with_probability(features, model).join(
        previous_scores.drop(*FEATURES), "customer_id", "left"
    )
    return baseline.output.write("churn_scores", scores)


@job
def refresh_actions_after_feed(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Refresh the action table with the saved model and report whose action changed.

    Customers added, removed or changed since the ledger baseline are written to ``action_changes``.
    """
    actions.validate_action_grid(settings.action_grid)
    baseline = _ScoringBaseline(spark, data_dir, output_dir, settings)
    model = baseline.model()

    def build_baseline_actions(history: TradingHistory) -> DataFrame:
        return build_action_table(
            history.with_products(history.valued), history.as_of, model, settings
        )

    old_actions = baseline.table("starting_actions", build_baseline_actions)
    customers = baseline.after_feed()
    new_actions = write_actions(
        baseline.output,
        build_action_table(customers.valued, customers.as_of, model, settings),
    )
    diff_df = actions.action_changes(old_actions, new_actions)
    baseline.output.write("action_changes", diff_df.filter("status != 'unchanged'"))
    return diff_df


class _ScoringBaseline:
    """Scoring state built from the immutable ledger and persisted so reruns skip cleaning it."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None,
        settings: Settings,
    ):
        self.output = open_incremental_output(spark, output_dir, settings, data_dir)
        self._history = cache(
            lambda: load_history(
                spark, data_dir, settings, self._totals.ledger_products()
            )
        )
        self._feed = read_feed(spark, data_dir).select(*LINE_COLUMNS)
        ledger = read_ledger(spark, data_dir)
        self._totals = CustomerTotals(
            self.output, ledger, settings, count_products=True
        )

    def model(self) -> PipelineModel:
        """Load the boosted-tree model, fitting and saving it first if no complete save exists."""
        path = self.output.path("churn_model")
        if not self.output.has("churn_model"):
            history = self._history()
            training_df = materialize(history.training_rows)
            save_model(fit_boosted_trees(training_df, history.settings), path)
            write_text(self.output.spark, join_path(path, SUCCESS_MARKER), "")
        return load_model(path)

    def table(
        self, name: str, build: Callable[[TradingHistory], DataFrame]
    ) -> DataFrame:
        """Return a cached table, building it from the ledger on first use."""
        return StageCache(self.output, "closed ledger").table(
            name, lambda: build(self._history())
        )

    def after_feed(self) -> CustomerBase:
        """Ingest the feed and return the updated retail customers with their product counts."""
        if not self._totals.is_started():
            self._totals.start(self._history().with_products(self._history().everybody))
        self._totals.absorb(self._feed)
        return CustomerBase(self._totals.table.read(), self._totals.settings)
