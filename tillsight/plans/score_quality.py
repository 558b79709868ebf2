"""Jobs that evaluate logged churn scores against observed outcomes."""

from pyspark.sql import DataFrame, SparkSession

from tillsight.job import job
from tillsight.operators import evaluation
from tillsight.operators.score_log import RUN_KEY, with_outcomes
from tillsight.plans.inputs import load_history
from tillsight.settings import DEFAULTS, Settings
from tillsight.sources.tables import read_score_log


@job
def score_outcomes(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join each logged score to its churn outcome once the holdout period has ended."""
    return with_outcomes(
        read_score_log(spark, data_dir), load_history(spark, data_dir, settings)
    )


@job
def confusion_matrix(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the confusion matrix of actual versus predicted churn for each scoring run."""
    return evaluation.build_confusion_matrix(
        score_outcomes(spark, data_dir, settings=settings), RUN_KEY
    )


@job
def classification_report(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report precision, recall and F1 per class, with their averages, for each scoring run."""
    return evaluation.build_classification_report(
        score_outcomes(spark, data_dir, settings=settings), RUN_KEY
    )


@job
def roc_auc(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the exact ROC AUC for each scoring run."""
    return evaluation.compute_roc_auc(
        score_outcomes(spark, data_dir, settings=settings), RUN_KEY
    )


@job
def recall_threshold_curve(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute churn recall and precision at each score threshold."""
    return evaluation.compute_precision_recall_curve(
        score_outcomes(spark, data_dir, settings=settings), RUN_KEY
    )


@job
def risk_tier_backtest(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare predicted and actual churn for each relative risk tier in past runs."""
    return evaluation.summarize_tier_outcomes(
        score_outcomes(spark, data_dir, settings=settings), RUN_KEY
    )


@job
def score_calibration(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure calibration per run and score bin to check if scores can serve as probabilities."""
    return evaluation.compute_calibration(
        score_outcomes(spark, data_dir, settings=settings), RUN_KEY
    )
