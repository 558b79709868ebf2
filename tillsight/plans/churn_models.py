"""Jobs that train, explain and evaluate the churn classifiers."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillsight.functions.times import days
from tillsight.job import job
from tillsight.models import classifiers
from tillsight.models.classifiers import BOOSTED_TREES, LOGISTIC, with_probability
from tillsight.models.split import TEST, TRAIN, filter_split, with_train_test_split
from tillsight.operators import churn, evaluation
from tillsight.operators.churn import LABEL
from tillsight.plans.churn_labels import TRAINING_TABLE
from tillsight.plans.inputs import load_customers, load_history
from tillsight.settings import DEFAULTS, Settings
from tillsight.sources import schemas
from tillsight.sources.outputs import OutputFolder
from tillsight.sources.scratch import materialize

SPLIT_SUMMARY = "split_summary"


@job
def stratified_split(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Split the modelled customers into train and test sets, stratified by churn label.

    The size and churn rate of each set are written to ``split_summary``.
    """
    customer_base = load_customers(spark, data_dir, settings)
    labels = churn.with_holdout_label(
        customer_base.members, customer_base.cutoff
    ).select("customer_id", LABEL)
    split_df = with_train_test_split(labels, settings)
    OutputFolder(spark, output_dir).write(
        SPLIT_SUMMARY, churn.compute_class_balance(split_df, "side")
    )
    return split_df


@job
def logistic_holdout_scores(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit the logistic baseline on the training set and score every modelled customer."""
    split_df = _load_split(spark, data_dir, settings)
    return _score_holdout(
        split_df, classifiers.fit_logistic(filter_split(split_df, TRAIN), settings)
    )


@job
def boosted_holdout_scores(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit boosted trees on the training set and score every modelled customer."""
    split_df = _load_split(spark, data_dir, settings)
    return _score_holdout(
        split_df, classifiers.fit_boosted_trees(filter_split(split_df, TRAIN), settings)
    )


@job
def logistic_odds_ratios(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the churn odds ratio for a one-standard-deviation increase in each feature."""
    train_df = materialize(load_history(spark, data_dir, settings).training_rows)
    return classifiers.compute_odds_ratios(
        classifiers.fit_logistic(train_df, settings), train_df
    )


@job
def feature_importance(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank the features by their importance in the boosted trees model."""
    train_df = filter_split(_load_split(spark, data_dir, settings), TRAIN)
    return classifiers.get_feature_importances(
        spark, classifiers.fit_boosted_trees(train_df, settings)
    )


@job
def compare_churn_models(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train both classifiers on the same split and compare them on the test set.

    Also writes the training table, ``split_summary``, ``holdout_class_report`` with per-class
    metrics, and the boosted trees' ``feature_importance``.
    """
    output = OutputFolder(spark, output_dir)
    output.write(TRAINING_TABLE, load_history(spark, data_dir, settings).training_rows)
    split_df = with_train_test_split(
        output.read(TRAINING_TABLE, schemas.TRAINING_TABLE_SCHEMA), settings
    )
    train_df = filter_split(split_df, TRAIN)
    logistic_model = classifiers.fit_logistic(train_df, settings)
    boosted_model = classifiers.fit_boosted_trees(train_df, settings)
    scores = _unpivot_model_scores(
        _score_both_models(filter_split(split_df, TEST), logistic_model, boosted_model)
    )

    output.write(SPLIT_SUMMARY, churn.compute_class_balance(split_df, "side"))
    output.write(
        "holdout_class_report",
        evaluation.build_classification_report(scores, ["model"]),
    )
    output.write(
        "feature_importance", classifiers.get_feature_importances(spark, boosted_model)
    )

    precision, recall, f1 = evaluation.class_metrics(1)
    confusion_counts = evaluation.compute_confusion_counts(scores, ["model"])
    return confusion_counts.join(
        evaluation.compute_roc_auc(scores, ["model"]), "model"
    ).select(
        "model",
        lit(train_df.count()).cast("long").alias("n_train"),
        (col("churned") + col("retained")).alias("n_test"),
        "tp",
        "fp",
        "fn",
        "tn",
        evaluation.accuracy().alias("accuracy"),
        precision.alias("churn_precision"),
        recall.alias("churn_recall"),
        f1.alias("churn_f1"),
        col("auc").alias("roc_auc"),
    )


@job
def churn_model_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train both classifiers at the previous cutoff and score at the latest, as in production.

    Each model's ROC AUC is written to ``backtest_auc``.
    """
    history = load_history(spark, data_dir, settings)
    cutoff = col("cutoff_ts")
    train_cutoff = history.cutoff - days(settings.holdout_days)
    backtest_df = materialize(history.rolling_rows.filter(cutoff >= train_cutoff))
    train_df = backtest_df.filter(cutoff == train_cutoff)
    scores = _score_both_models(
        backtest_df.filter(cutoff == history.cutoff),
        classifiers.fit_logistic(train_df, settings),
        classifiers.fit_boosted_trees(train_df, settings),
    )
    auc_df = evaluation.compute_roc_auc(_unpivot_model_scores(scores), ["model"])
    OutputFolder(spark, output_dir).write("backtest_auc", auc_df)
    return scores


def _load_split(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    return with_train_test_split(
        materialize(load_history(spark, data_dir, settings).training_rows), settings
    )


def _score_holdout(split_df: DataFrame, model: PipelineModel) -> DataFrame:
    predicted = evaluation.predicted_class("churn_probability").alias("predicted")
    scores = with_probability(split_df, model)
    return scores.select("customer_id", LABEL, "side", "churn_probability", predicted)


def _score_both_models(
    df: DataFrame, logistic_model: PipelineModel, boosted_model: PipelineModel
) -> DataFrame:
    df = with_probability(df, logistic_model, "logistic_probability")
    df = with_probability(df, boosted_model, "boosted_probability")
    return materialize(
        df.select("customer_id", LABEL, "logistic_probability", "boosted_probability")
    )


def _unpivot_model_scores(scores: DataFrame) -> DataFrame:
    """Unpivot both models' scores into the long format used for evaluation."""
    model_by_column = {
        "logistic_probability": LOGISTIC,
        "boosted_probability": BOOSTED_TREES,
    }
    long_df = scores.withColumnsRenamed(model_by_column).unpivot(
        LABEL, list(model_by_column.values()), "model", "score"
    )
    return long_df.withColumn("predicted", evaluation.predicted_class("score"))
