"""Test that feature contributions computed from tree leaves match brute-force Shapley values."""

from math import comb

import numpy as np
import pandas as pd

from tillsight.models.classifiers import fit_boosted_trees, with_probability
from tillsight.models.reasons import compute_feature_contributions
from tillsight.operators.churn import FEATURES
from tillsight.settings import Settings


def test_contributions_match_exact_shapley_values_without_shuffle(spark, capsys):
    rng, size = np.random.default_rng(7), 150
    features = rng.integers(0, 6, (size, 7)).astype(float)
    labels = (features.sum(axis=1) + rng.normal(0, 3, size) > 17).astype(int)
    customers = pd.DataFrame(features, columns=FEATURES).assign(
        customer_id=range(size), is_churned=labels
    )
    df = spark.createDataFrame(customers)
    model = fit_boosted_trees(df, Settings(trees=4, tree_depth=6, min_leaf_customers=2))
    contributions_df = compute_feature_contributions(df, df, model)
    contributions_df.explain()
    assert "Exchange" not in capsys.readouterr().out

    subset_masks = np.arange(128)[:, None] >> np.arange(7) & 1
    masked_features = np.where(
        subset_masks, features[:, None], np.median(features, axis=0)
    ).reshape(-1, 7)
    scores = with_probability(
        spark.createDataFrame(masked_features.tolist(), FEATURES), model
    ).toPandas()
    scores = scores.churn_probability.to_numpy().reshape(size, 128)
    shapley_weights = np.array(
        [1 / (7 * comb(6, subset_size)) for subset_size in range(7)]
    )
    signed_weights = (2 * subset_masks - 1) * shapley_weights[
        subset_masks.sum(axis=1, keepdims=True) - subset_masks
    ]
    actual = contributions_df.toPandas().pivot(
        index="customer_id", columns="feature", values="contribution"
    )
    expected = np.log(scores / (1 - scores)) @ signed_weights
    np.testing.assert_allclose(actual[list(FEATURES)], expected, rtol=0, atol=1e-12)
