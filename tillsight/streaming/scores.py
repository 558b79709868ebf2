"""Streaming jobs that maintain churn scores. Rows may arrive out of order."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillsight.functions.times import days
from tillsight.incremental.deliveries import DEFAULT_BATCHES
from tillsight.incremental.totals import CustomerTotals
from tillsight.job import job
from tillsight.models.classifiers import (
    fit_logistic,
    load_model,
    save_model,
    with_probability,
)
from tillsight.operators.churn import with_features
from tillsight.operators.cohorts import RETAIL, cohort
from tillsight.operators.customer_base import build_ledger_history
from tillsight.operators.score_log import is_valid_score, get_latest_scores
from tillsight.plans.inputs import open_incremental_output
from tillsight.settings import DEFAULTS, Settings
from tillsight.sources.batch_tables import BatchTable, KeyedTable
from tillsight.sources.ledger import read_ledger
from tillsight.sources.outputs import OutputFolder
from tillsight.sources.schemas import FEED_SCHEMA, LINE_COLUMNS, MONEY, SCORE_LOG_SCHEMA
from tillsight.sources.scratch import materialize
from tillsight.streaming.base import StreamJob
from tillsight.streaming.sources import create_feed_source, create_table_source

_LATEST_SCORES_SCHEMA = "model string, customer_id bigint, score_id bigint, scored_at timestamp_ntz, score double"
_ORDER_SCORES_SCHEMA = (
    f"customer_id bigint, as_of_ts timestamp_ntz, frequency bigint, monetary {MONEY}, "
    "tenure_days bigint, n_unique_products bigint, avg_order_value double, return_rate double, "
    "churn_probability double"
)


class LatestScores(StreamJob):
    """Maintains each customer's latest valid score per model, and quarantines invalid scores.

    Each batch is merged with the stored scores for its keys; there is no other state.
    """

    name = "latest_scores"
    input_schema = SCORE_LOG_SCHEMA

    def __init__(self, folder: OutputFolder):
        super().__init__(folder)
        self.scores = KeyedTable(
            folder, "latest_scores", _LATEST_SCORES_SCHEMA, key=["model", "customer_id"]
        )
        self.invalid = BatchTable(folder, "invalid_scores", SCORE_LOG_SCHEMA)

    def process(self, batch_df: DataFrame) -> None:
        invalid_scores = batch_df.filter(~is_valid_score()).join(
            self.invalid.stored(), "score_id", "left_anti"
        )
        self.invalid.append(self.invalid.next_batch(), invalid_scores)
        stored_scores = self.scores.read(keys=batch_df.select(*self.scores.key))
        self.scores.upsert(
            self.scores.next_batch(),
            get_latest_scores(batch_df.unionByName(stored_scores)),
        )

    def result(self) -> DataFrame:
        return self.scores.read()


class OrderScores(StreamJob):
    """Rescores retail customers with new lines, as of one day after each customer's latest line."""

    name = "order_scores"
    input_schema = FEED_SCHEMA

    def __init__(
        self, folder: OutputFolder, totals: CustomerTotals, model: PipelineModel
    ):
        """``totals`` must be created with ``count_products=True`` and seeded with ``start``."""
        super().__init__(folder)
        self.totals = totals
        self.model = model
        self.scores = KeyedTable(
            folder, "order_scores", _ORDER_SCORES_SCHEMA, key=["customer_id"]
        )

    def process(self, batch_df: DataFrame) -> None:
        self.totals.absorb(batch_df.select(*LINE_COLUMNS))
        for batch_id in self.scores.lagging_behind(self.totals.table):
            active_ids = (
                self.totals.added.read([batch_id]).select("customer_id").distinct()
            )
            totals = self.totals.table.stored([batch_id]).join(
                active_ids, "customer_id", "left_semi"
            )
            totals = totals.withColumns(
                {
                    "as_of_ts": col("last_ts") + days(1),
                    "is_deleted": cohort(self.totals.settings) != RETAIL,
                }
            )
            features = with_features(totals, col("as_of_ts"))
            self.scores.upsert(batch_id, with_probability(features, self.model))

    def result(self) -> DataFrame:
        return self.scores.read()


@job
def stream_latest_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Maintain a lookup table of each customer's latest valid score per model."""
    source = create_table_source(
        spark, data_dir, "score_log", SCORE_LOG_SCHEMA, "score_id", batches
    )
    return LatestScores(OutputFolder(spark, output_dir)).catch_up(source)


@job
def stream_churn_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score a customer's churn risk immediately after each new order.

    The first run fits the logistic baseline on the ledger and saves it as ``baseline_model``.
    """
    output = open_incremental_output(spark, output_dir, settings, data_dir)
    ledger = read_ledger(spark, data_dir)
    model_dir = output.path("baseline_model")
    totals = CustomerTotals(output, ledger, settings, count_products=True)
    if not totals.is_started():
        history = build_ledger_history(ledger, settings, totals.ledger_products())
        save_model(
            fit_logistic(materialize(history.training_rows), settings), model_dir
        )
        totals.start(history.with_products(history.everybody))
    scoring_job = OrderScores(output, totals, load_model(model_dir))
    return scoring_job.catch_up(create_feed_source(spark, data_dir, batches))
