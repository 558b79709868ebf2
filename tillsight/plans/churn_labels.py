"""Jobs that label churn, build training datasets and evaluate the churn threshold."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillsight.job import job
from tillsight.operators import churn, gaps
from tillsight.operators.churn import FEATURES, LABEL
from tillsight.operators.spines import fill_labels
from tillsight.operators.statistics import describe, compute_distribution_shifts
from tillsight.plans.inputs import load_customers, load_history
from tillsight.settings import DEFAULTS, Settings
from tillsight.sources.outputs import OutputFolder

INACTIVITY_LABELS = "inactivity_churn_labels"
TRAINING_TABLE = "churn_training_dataset"


@job
def inactivity_churn_labels(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Label retail customers as churned based on the inactivity threshold."""
    labels = churn.label_by_inactivity(
        load_customers(spark, data_dir, settings).metrics, settings
    )
    return OutputFolder(spark, output_dir).write(INACTIVITY_LABELS, labels)


@job
def churn_training_dataset(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the training table: features as of the cutoff and labels from the holdout period."""
    train_df = load_history(spark, data_dir, settings).training_rows
    return OutputFolder(spark, output_dir).write(TRAINING_TABLE, train_df)


@job
def rolling_training_datasets(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build features and labels at rolling cutoffs for training and validation across seasons."""
    return load_history(spark, data_dir, settings).rolling_rows


@job
def current_features(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the current churn features of every retail customer for scoring."""
    return load_history(spark, data_dir, settings).scoring_rows


@job
def holdout_population(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Split customers and lines at the cutoff into returning, churned and new."""
    history = load_history(spark, data_dir, settings)
    return churn.summarize_population_at_cutoff(
        history.activity, history.members, history.cutoff
    )


@job
def returning_customers(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the modelled customers who returned after the cutoff, with return time and spend."""
    history = load_history(spark, data_dir, settings)
    return churn.find_returning_customers(history.retail_activity, history.cutoff)


@job
def feature_summary(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute summary statistics for each training feature and the label."""
    train_df = load_history(spark, data_dir, settings).training_rows
    summary = describe(train_df, [*FEATURES, LABEL], percents=(25, 50, 75))
    return summary.withColumnRenamed("measure", "feature")


@job
def feature_drift(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure feature drift between the training and scoring datasets."""
    history = load_history(spark, data_dir, settings)
    drift_df = compute_distribution_shifts(
        history.training_rows, history.scoring_rows, FEATURES
    )
    return drift_df.withColumnRenamed("measure", "feature")


@job
def churn_rates(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the class balance of the inactivity and holdout labels."""
    customer_base = load_customers(spark, data_dir, settings)
    labels_by_method = {
        "inactivity": churn.label_by_inactivity(customer_base.metrics, settings),
        "holdout": churn.with_holdout_label(
            customer_base.members, customer_base.cutoff
        ),
    }
    inactivity_labels, holdout_labels = (
        labels.select(lit(method).alias("labelling"), col(LABEL).cast("int"))
        for method, labels in labels_by_method.items()
    )
    class_balance = churn.compute_class_balance(
        inactivity_labels.union(holdout_labels), "labelling"
    )
    return fill_labels(
        class_balance,
        "labelling",
        list(labels_by_method),
        ["customers", "churned", "retained"],
    )


@job
def repurchase_gap_histogram(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a histogram of the gaps between retail customers' consecutive orders."""
    activity = load_history(spark, data_dir, settings).retail_activity
    return gaps.build_gap_histogram(gaps.compute_repurchase_gaps(activity))


@job
def repurchase_gap_summary(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize the distribution of repurchase gaps, overall and per segment."""
    history = load_history(spark, data_dir, settings)
    return gaps.summarize_gaps_by_segment(
        gaps.compute_repurchase_gaps(history.activity), history.segmented
    )


@job
def approx_gap_percentiles(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute monthly repurchase gap percentiles to monitor the churn threshold.

    A histogram with one-day bins is as compact as a quantile sketch, so the results are exact.
    """
    activity = load_history(spark, data_dir, settings).retail_activity
    return gaps.summarize_gaps_by_month(gaps.compute_repurchase_gaps(activity))


@job
def churn_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    thresholds: Sequence[int] = gaps.CANDIDATE_THRESHOLDS,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare thresholds by the customers labelled as churned and how often such customers return."""
    history = load_history(spark, data_dir, settings)
    repurchase_gaps = gaps.compute_repurchase_gaps(history.retail_activity)
    return gaps.compare_thresholds(history.metrics, repurchase_gaps, thresholds)
