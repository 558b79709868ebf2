"""Test that merging equivalent training rows does not change the GBT model. All data is synthetic."""

import math
import re
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import GBTClassifier

from tillsight.models import classifiers
from tillsight.operators.churn import FEATURES
from tillsight.settings import Settings

SMALL_MODEL_SETTINGS = Settings(trees=3, learning_rate=0.3, min_leaf_customers=150)


def generate_customers(size: int) -> pd.DataFrame:
    """Generate labelled features covering ties, zeros, negatives, a long tail, a rare value and constants."""
    rng = np.random.default_rng(5)
    customers = pd.DataFrame(
        {
            "recency": rng.integers(0, 600, size),
            "frequency": rng.geometric(0.8, size),
            "monetary": rng.lognormal(4, 2, size).round(3) - 20,
            "tenure_days": 700,
            "n_unique_products": rng.binomial(1, 0.0005, size),
            "avg_order_value": rng.choice([-1.5, 1.5], size, p=[0.1, 0.9]),
            "return_rate": 0.0,
        }
    )
    risk = (
        customers.recency / 200
        - customers.frequency
        - np.arcsinh(customers.monetary) / 4
    )
    is_churned = risk + customers.avg_order_value / 2 > rng.logistic(size=size)
    return customers.assign(is_churned=is_churned.astype(int))


def make_customers(monetary: list[float], labels: list[int]) -> pd.DataFrame:
    columns = {"monetary": monetary * 200, "is_churned": labels * 200}
    return pd.DataFrame(dict.fromkeys(FEATURES, 1) | columns)


@pytest.fixture
def boosted_rows(spark, monkeypatch):
    """Provide a helper that asserts merged and unmerged fits match and returns the merged row count."""
    training_row_counts = []
    original_fit = GBTClassifier.fit
    monkeypatch.setattr(
        GBTClassifier,
        "fit",
        lambda self, df: training_row_counts.append(df.count())
        or original_fit(self, df),
    )

    def fit_and_score(df, settings, merge_threshold):
        monkeypatch.setattr(
            classifiers, "MERGE_FROM_CUSTOMERS", merge_threshold, raising=False
        )
        model = classifiers.fit_boosted_trees(df, settings)
        scores = (
            classifiers.with_probability(df, model)
            .toPandas()
            .sort_values("customer_id")
        )
        gbt_model = model.stages[-1]
        splits = re.findall(r" +If \(.*\)", gbt_model.toDebugString)
        return splits, [
            *scores.churn_probability,
            *gbt_model.featureImportances.toArray(),
        ]

    def compare_models(
        customers: pd.DataFrame, settings: Settings = SMALL_MODEL_SETTINGS
    ) -> int:
        df = spark.createDataFrame(customers.reset_index(names="customer_id"))
        expected_splits, expected_outputs = fit_and_score(df, settings, math.inf)
        actual_splits, actual_outputs = fit_and_score(df, settings, 0)
        assert actual_splits == expected_splits
        np.testing.assert_allclose(actual_outputs, expected_outputs, rtol=0, atol=1e-10)
        return training_row_counts[-1]

    return compare_models


def test_merging_equivalent_rows_shrinks_training_set_and_preserves_trees(boosted_rows):
    assert boosted_rows(generate_customers(30_000)) < 10_000


@pytest.mark.parametrize(("leaf", "rows"), [(200, 4), (201, 4), (301, 600)])
def test_min_leaf_size_counts_customers_not_merged_rows(boosted_rows, leaf, rows):
    customers = make_customers([1.0, 3.0, 3.0], [1, 0, 0])
    assert (
        boosted_rows(
            customers, replace(SMALL_MODEL_SETTINGS, trees=1, min_leaf_customers=leaf)
        )
        == rows
    )


def test_values_one_ulp_apart_are_not_merged(boosted_rows):
    customers = make_customers(
        [9.99 + i * math.ulp(9.99) for i in range(4)], [0, 1, 0, 1]
    )
    assert boosted_rows(customers, replace(SMALL_MODEL_SETTINGS, trees=1)) == len(
        customers
    )


def test_identical_features_merge_into_one_row_per_label(boosted_rows):
    assert boosted_rows(make_customers([2.0] * 3, [0, 1, 1])) == 2
