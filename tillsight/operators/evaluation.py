"""Evaluation metrics for churn scores, for any number of models or runs at once.

The input has a row per scored customer with ``score``, ``predicted`` and ``is_churned``, and the
``run_keys`` columns that identify each run. Metrics are exact, without binning or sampling.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    floor,
    inline,
    least,
    lit,
    stack,
    struct,
)

from tillsight.functions.numbers import ratio, ratio_or_zero
from tillsight.operators.actions import TIERS, tier_name
from tillsight.operators.churn import LABEL
from tillsight.operators.ranking import rank_bucket, with_rank, with_running_sums

CLASS_NAMES = ("Not Churned", "Churned")

# (actual class, predicted class) -> confusion count column.
_OUTCOMES = {(0, 0): "tn", (0, 1): "fp", (1, 0): "fn", (1, 1): "tp"}


def predicted_class(score_column: str) -> Column:
    """Return 1 for a probability strictly above 0.5, else 0."""
    return (col(score_column) > 0.5).cast("int")


def compute_confusion_counts(scored: DataFrame, run_keys: Sequence[str]) -> DataFrame:
    """Count true and false positives and negatives per run, with churn as the positive class."""
    return scored.groupBy(*run_keys).agg(
        *[
            count_if((col(LABEL) == actual) & (col("predicted") == predicted)).alias(
                name
            )
            for (actual, predicted), name in _OUTCOMES.items()
        ]
    )


def accuracy() -> Column:
    """Return the share of correct predictions, given confusion counts."""
    return ratio_or_zero(col("tp") + col("tn"), _support(0) + _support(1))


def class_metrics(label: int) -> tuple[Column, Column, Column]:
    """Return a class's precision, recall and F1, given confusion counts; 0 on a zero denominator."""
    correct = col(_OUTCOMES[label, label])
    predictions = correct + col(_OUTCOMES[1 - label, label])
    return (
        ratio_or_zero(correct, predictions),
        ratio_or_zero(correct, _support(label)),
        ratio_or_zero(2 * correct, predictions + _support(label)),
    )


def build_confusion_matrix(scored: DataFrame, run_keys: Sequence[str]) -> DataFrame:
    """Return four rows per run: the customer count for each actual and predicted class."""
    cells = [
        struct(
            lit(actual).alias("actual"),
            lit(predicted).alias("predicted"),
            col(_OUTCOMES[actual, predicted]).alias("customers"),
        )
        for actual, predicted in product((0, 1), repeat=2)
    ]
    return compute_confusion_counts(scored, run_keys).select(
        *run_keys, inline(array(*cells))
    )


def build_classification_report(
    scored: DataFrame, run_keys: Sequence[str]
) -> DataFrame:
    """Return four rows per run: both classes, the macro average and the support-weighted average."""
    total_support = _support(0) + _support(1)
    metric_pairs = list(zip(class_metrics(0), class_metrics(1)))
    report_rows = {
        name: (*class_metrics(i), _support(i)) for i, name in enumerate(CLASS_NAMES)
    }
    report_rows["macro avg"] = (
        *[(retained + churned) / 2 for retained, churned in metric_pairs],
        total_support,
    )
    report_rows["weighted avg"] = (
        *[
            (retained * _support(0) + churned * _support(1)) / total_support
            for retained, churned in metric_pairs
        ],
        total_support,
    )
    cells = [
        cell for name, metrics in report_rows.items() for cell in (lit(name), *metrics)
    ]
    report = stack(lit(len(report_rows)), *cells)
    return compute_confusion_counts(scored, run_keys).select(
        *run_keys,
        report.alias("label", "precision_value", "recall_value", "f1_value", "support"),
        accuracy().alias("accuracy"),
    )


def compute_roc_auc(scored: DataFrame, run_keys: Sequence[str]) -> DataFrame:
    """Compute ROC AUC per run: the share of concordant churned-retained pairs, ties counting half.

    Pairs are counted without a cross join: each retained customer adds one per higher-scored churner.
    """
    retained = col("customers") - col("churned")
    churners_ranked_above = col("running_churned") - col("churned") / 2
    total_pairs = F.sum("churned").cast("double") * F.sum(retained)
    runs = _compute_cumulative_counts(scored, run_keys).groupBy(*run_keys)
    return runs.agg(
        F.sum("churned").alias("churned"),
        F.sum(retained).alias("retained"),
        ratio(F.sum(retained * churners_ranked_above), total_pairs).alias("auc"),
    )


def compute_precision_recall_curve(
    scored: DataFrame, run_keys: Sequence[str]
) -> DataFrame:
    """Compute churn precision and recall per run, using each distinct score as the threshold."""
    return _compute_cumulative_counts(scored, run_keys).select(
        *run_keys,
        col("score").alias("threshold"),
        col("running_customers").alias("flagged"),
        col("running_churned").alias("caught"),
        ratio("running_churned", "running_customers").alias("churn_precision"),
        ratio_or_zero("running_churned", "total_churned").alias("churn_recall"),
    )


def summarize_tier_outcomes(scored: DataFrame, run_keys: Sequence[str]) -> DataFrame:
    """Summarize scores and actual churn per run and risk tier (score tercile)."""
    ranked = with_rank(scored, ["score", "customer_id"], within=run_keys)
    return ranked.groupBy(
        *run_keys, tier_name(rank_bucket(len(TIERS))).alias("risk_tier")
    ).agg(
        count("*").alias("customers"),
        F.min("score").alias("min_score"),
        avg("score").alias("avg_score"),
        F.max("score").alias("max_score"),
        F.sum(LABEL).alias("churned"),
        avg(LABEL).alias("churn_rate"),
    )


def compute_calibration(
    scored: DataFrame, run_keys: Sequence[str], n_bins: int = 10
) -> DataFrame:
    """Compute mean score, actual churn rate and Brier score in equal-width score bins."""
    bin_start = least(floor(col("score") * n_bins), lit(n_bins - 1)) / n_bins
    return scored.groupBy(*run_keys, bin_start.alias("score_from")).agg(
        count("*").alias("customers"),
        avg("score").alias("avg_score"),
        avg(LABEL).alias("churn_rate"),
        avg((col("score") - col(LABEL)) ** 2).alias("brier_score"),
    )


def _support(label: int) -> Column:
    return col(_OUTCOMES[label, 0]) + col(_OUTCOMES[label, 1])


def _compute_cumulative_counts(scored: DataFrame, run_keys: Sequence[str]) -> DataFrame:
    """Count customers and churners at each distinct score, and cumulatively at or above it."""
    score_counts = scored.groupBy(*run_keys, "score").agg(
        count("*").alias("customers"), F.sum(LABEL).alias("churned")
    )
    score_counts = score_counts.withColumn("descending", -col("score"))
    return with_running_sums(
        score_counts, ["descending"], ["customers", "churned"], within=run_keys
    )
