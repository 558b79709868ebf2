"""Churn scores logged by external systems, and the observed outcomes of the scored customers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_list,
    exists,
    flatten,
    floor,
    lit,
    max_by,
    struct,
    unix_date,
)

from tillsight.functions.times import day, days, moment
from tillsight.operators.churn import LABEL
from tillsight.operators.customer_base import TradingHistory
from tillsight.operators.evaluation import predicted_class

RUN_KEY = ("model", "scored_at")


def is_valid_score() -> Column:
    """Check that the score is in [0, 1]. Never null; NaN fails because Spark sorts it highest."""
    return coalesce(col("score").between(0, 1), lit(False))


def get_latest_scores(score_log: DataFrame) -> DataFrame:
    """Return the latest valid score for each model and customer."""
    latest_entry = F.max(struct("scored_at", "score_id", "score")).alias("entry")
    return (
        score_log.filter(is_valid_score())
        .groupBy("model", "customer_id")
        .agg(latest_entry)
        .select(
            "model", "customer_id", "entry.score_id", "entry.scored_at", "entry.score"
        )
    )


def with_outcomes(score_log: DataFrame, history: TradingHistory) -> DataFrame:
    """Return each run's last valid score per known retail customer, with the actual churn label.

    Runs whose holdout period has not ended yet are excluded.
    """
    horizon_days = history.settings.holdout_days
    start = col("scored_at")
    end = col("scored_at") + days(horizon_days)
    scores = (
        score_log.filter(
            is_valid_score() & (start <= moment(history.latest) - days(horizon_days))
        )
        .groupBy(*RUN_KEY, "customer_id")
        .agg(max_by("score", "score_id").alias("score"))
    )
    is_retained = exists("landmarks", lambda ts: (ts > start) & (ts <= end))
    return (
        scores.join(
            _compute_block_bounds(history.retail_activity, horizon_days), "customer_id"
        )
        .filter(array_min("landmarks") <= start)
        .select(
            *RUN_KEY,
            "customer_id",
            "score",
            predicted_class("score").alias("predicted"),
            (~is_retained).cast("int").alias(LABEL),
        )
    )


def _compute_block_bounds(activity: DataFrame, horizon_days: int) -> DataFrame:
    """Return each customer's first and last timestamp in every fixed block of ``horizon_days``.

    A period of that length covers the end of one block and the start of the next, so it contains
    activity if and only if it contains one of these timestamps (``landmarks``). This replaces a
    range join against all activity with a short array whose length is bounded by the date range.
    """
    block_index = floor(unix_date(day("invoice_ts")) / horizon_days)
    bounds = array(F.min("invoice_ts"), F.max("invoice_ts")).alias("ends")
    blocks = activity.groupBy("customer_id", block_index).agg(bounds)
    return blocks.groupBy("customer_id").agg(
        flatten(collect_list("ends")).alias("landmarks")
    )
