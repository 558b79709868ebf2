"""The two churn classifiers: an interpretable logistic baseline and gradient-boosted trees.

Both pipelines start with a VectorAssembler, so the feature order is saved with the model.
"""

import logging

import numpy as np
from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from tillsight.errors import UntrainableError
from tillsight.functions.literals import literal
from tillsight.models.layout import repartition_for_training
from tillsight.models.lookalikes import compress_training_rows
from tillsight.operators.churn import FEATURES, LABEL
from tillsight.operators.statistics import compute_scales, standardize
from tillsight.settings import DEFAULTS, Settings
from tillsight.sources.tables import create_constant_table

log = logging.getLogger(__name__)

LOGISTIC = "logistic"
BOOSTED_TREES = "boosted_trees"

# Below this size, task startup dominates each boosting pass, so merging rows does not pay off.
MERGE_FROM_CUSTOMERS = 200_000

_LOGISTIC_MAX_ITERATIONS = 1000
_LOGISTIC_TOLERANCE = 1e-12


def fit_logistic(train_df: DataFrame, settings: Settings = DEFAULTS) -> PipelineModel:
    """Fit an L2-regularised logistic regression on standardised features.

    The objective is the summed log loss plus half the squared weights. MLlib standardises
    internally and returns weights on the original scale. It uses the mean loss and the sample
    standard deviation; a penalty of ``(n - 1) / n**2`` makes that equivalent to using the summed
    loss and the population standard deviation.
    """
    size = _validate_and_count_rows(train_df)
    regression = LogisticRegression(
        labelCol=LABEL,
        regParam=(size - 1) / size**2,
        maxIter=_LOGISTIC_MAX_ITERATIONS,
        tol=_LOGISTIC_TOLERANCE,
    )
    return _fit(regression, train_df, size, settings)


def fit_boosted_trees(
    train_df: DataFrame, settings: Settings = DEFAULTS
) -> PipelineModel:
    """Fit gradient-boosted trees with log loss on the unscaled features."""
    classifier = GBTClassifier(
        labelCol=LABEL,
        maxIter=settings.trees,
        maxDepth=settings.tree_depth,
        stepSize=settings.learning_rate,
        minInstancesPerNode=settings.min_leaf_customers,
        seed=settings.seed,
    )
    size = _validate_and_count_rows(train_df)
    if size < MERGE_FROM_CUSTOMERS:
        model = _fit(classifier, train_df, size, settings)
    else:
        classifier, vectors = compress_training_rows(
            classifier, train_df, size, settings
        )
        model = PipelineModel([_build_assembler(), classifier.fit(vectors)])
    if model.stages[-1].totalNumNodes == settings.trees:
        log.warning(
            "No tree could split, so all risks are equal; try a lower min_leaf_customers"
        )
    return model


def with_probability(
    customers: DataFrame, model: PipelineModel, output_col: str = "churn_probability"
) -> DataFrame:
    """Add the predicted churn probability. ``customers`` must contain the feature columns."""
    probability = vector_to_array(col("probability"))[1]
    return model.transform(customers).select(
        *customers.columns, probability.alias(output_col)
    )


def save_model(model: PipelineModel, path: str) -> None:
    """Save a model with its feature order, overwriting any existing model at ``path``."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    """Load a saved model for use with ``with_probability``."""
    return PipelineModel.load(path)


def compute_odds_ratios(logistic: PipelineModel, train_df: DataFrame) -> DataFrame:
    """Return each feature's churn odds ratio for an increase of one standard deviation.

    The ``intercept`` row holds the odds of the average customer.
    """
    regression = logistic.stages[-1]
    weights = regression.coefficients.toArray()
    scales = compute_scales(train_df, FEATURES)
    means, stds = zip(*scales.values())
    log_odds = np.append(weights * stds, regression.intercept + weights @ means)
    log_odds = _newton_step(standardize(train_df, scales), log_odds)
    return create_constant_table(
        train_df.sparkSession,
        "term string, mean_value double, std_value double, odds_ratio double",
        term=[*FEATURES, "intercept"],
        mean_value=[*means, None],
        std_value=[*stds, None],
        odds_ratio=np.exp(log_odds),
    )


def get_feature_importances(spark: SparkSession, boosted: PipelineModel) -> DataFrame:
    """Return the features ranked by their share of the total split gain."""
    gains = dict(
        zip(FEATURES, boosted.stages[-1].featureImportances.toArray().tolist())
    )
    ranked_features = sorted(gains, key=lambda feature: (-gains[feature], feature))
    return create_constant_table(
        spark,
        "feature string, importance double, importance_rank int",
        feature=ranked_features,
        importance=[gains[feature] for feature in ranked_features],
        importance_rank=range(1, len(ranked_features) + 1),
    )


def _newton_step(scaled_df: DataFrame, weights: np.ndarray) -> np.ndarray:
    """Refine near-optimal logistic weights (intercept last) to full precision in one Newton step.

    MLlib converges to about six digits. That is enough for scoring, but the last digits of
    published weights should not depend on the machines that computed them.
    """
    terms = [*FEATURES, "1"]
    margin = " + ".join(
        f"{term} * {literal(w)}" for term, w in zip(terms, weights.tolist())
    )
    predictions = scaled_df.selectExpr(
        *FEATURES, LABEL, f"1 / (1 + exp(-({margin}))) AS p"
    )
    factors = [f"(p - {LABEL})", *[f"p * (1 - p) * {term}" for term in terms]]
    sums = predictions.selectExpr(
        *[f"sum({f} * {term})" for f in factors for term in terms]
    ).first()
    gradient, *hessian = np.reshape(sums, (len(factors), len(terms)))
    penalty = np.diag([1.0] * len(FEATURES) + [0.0])
    return weights - np.linalg.solve(hessian + penalty, gradient + penalty @ weights)


def _validate_and_count_rows(train_df: DataFrame) -> int:
    size, n_churned = train_df.agg(count("*"), count_if(col(LABEL) == 1)).first()
    if size == 0:
        raise UntrainableError(
            "There are no training rows; the history may be too short"
        )
    if n_churned in (0, size):
        raise UntrainableError(f"All {size} training customers are of one class")
    return size


def _build_assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features")


def _fit(
    classifier: Estimator, train_df: DataFrame, size: int, settings: Settings
) -> PipelineModel:
    assembler = _build_assembler()
    vectors = assembler.transform(train_df).select("customer_id", "features", LABEL)
    return PipelineModel(
        [assembler, classifier.fit(repartition_for_training(vectors, size, settings))]
    )
