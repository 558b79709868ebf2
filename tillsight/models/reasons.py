"""Explain churn scores with exact Shapley values relative to a baseline customer.

The log-odds are a sum over the trees' leaves, and so are their Shapley values. A leaf's
contribution depends only on which of its few conditions a customer meets. Contributions are
precomputed into lookup tables and applied row by row, without a shuffle.
"""

import re
from collections import Counter
from collections.abc import Sequence
from math import comb, inf

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from tillsight.functions.literals import literal
from tillsight.models.classifiers import with_probability
from tillsight.operators.churn import FEATURES
from tillsight.operators.statistics import describe

# The decision path to a leaf: (feature index, low, high) tuples, meaning low < value <= high.
Conditions = tuple[tuple[int, float, float], ...]

_TREE_PATTERN = re.compile(r" +Tree \d+ \(weight (\S+)\):\n")
_NODE_PATTERN = re.compile(
    r"( +)(?:(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)|Predict: (\S+))"
)


def compute_feature_contributions(
    customers: DataFrame, train_df: DataFrame, model: PipelineModel
) -> DataFrame:
    """Return one row per customer and feature, with its ``contribution`` to the churn log-odds.

    A feature's baseline (``typical_value``) is its median in ``train_df``.
    """
    medians = dict(
        describe(train_df, FEATURES, percents=[50]).select("measure", "p50").collect()
    )
    baseline = [float(medians[name]) for name in FEATURES]
    leaves = _parse_leaf_values(model)
    base_log_odds = sum(
        value
        for conditions, value in leaves.items()
        if all(_evaluate_conditions(conditions, baseline))
    )
    scored_df = with_probability(customers.select("customer_id", *FEATURES), model)
    scored_df = scored_df.withColumn(
        "parts", _build_contributions_column(leaves, baseline)
    )
    reason_exprs = (
        f"struct(-parts[{i}] AS descending, '{name}' AS feature, double({name}) AS feature_value, "
        f"{literal(baseline[i])} AS typical_value, parts[{i}] AS contribution)"
        for i, name in enumerate(FEATURES)
    )
    ranked_expr = (
        f"posexplode(sort_array(array({', '.join(reason_exprs)}))) AS (place, reason)"
    )
    return scored_df.selectExpr(
        "customer_id", "churn_probability", ranked_expr
    ).selectExpr(
        "customer_id",
        "reason.feature",
        "reason.feature_value",
        "reason.typical_value",
        "reason.contribution",
        "place + 1 AS reason_rank",
        f"{literal(base_log_odds)} AS base_log_odds",
        "churn_probability",
    )


def _parse_leaf_values(model: PipelineModel) -> Counter[Conditions]:
    """Parse the boosted trees into the total log-odds contribution of each decision path."""
    sections = _TREE_PATTERN.split(model.stages[-1].toDebugString)
    leaves = Counter()
    for weight, tree in zip(sections[1::2], sections[2::2]):
        bounds_by_depth = {}
        for node in tree.splitlines():
            indent, feature, operator, threshold, prediction = _NODE_PATTERN.fullmatch(
                node
            ).groups()
            bounds = bounds_by_depth.get(len(indent), {})
            if prediction:
                conditions = tuple((i, *bounds[i]) for i in sorted(bounds))
                # MLlib's margin is half the log-odds.
                leaves[conditions] += 2 * float(weight) * float(prediction)
            else:
                i, split_value = int(feature), float(threshold)
                low, high = bounds.get(i, (-inf, inf))
                child_bounds = (
                    (low, min(high, split_value))
                    if operator == "<="
                    else (max(low, split_value), high)
                )
                bounds_by_depth[len(indent) + 1] = bounds | {i: child_bounds}
    return leaves


def _evaluate_conditions(conditions: Conditions, values: Sequence[float]) -> list[bool]:
    return [low < values[i] <= high for i, low, high in conditions]


def _compute_shapley_weights(baseline_matches: Sequence[bool]) -> np.ndarray:
    """Return each condition's share of a leaf's value, indexed by the bitmask of conditions met.

    As features switch from baseline to customer values, the leaf becomes active once all that
    match only for the customer have switched. It becomes inactive as soon as one that matches only
    for the baseline switches.
    """
    weights = np.zeros((len(baseline_matches), 2 ** len(baseline_matches)))
    customer_only = [bit for bit, matches in enumerate(baseline_matches) if not matches]
    for bitmask in range(weights.shape[1]):
        if all(bitmask >> bit & 1 for bit in customer_only):
            baseline_only = [
                bit for bit in range(len(baseline_matches)) if not bitmask >> bit & 1
            ]
            reach_probability = 1 / comb(
                len(customer_only) + len(baseline_only), len(baseline_only)
            )
            for bit in customer_only:
                weights[bit, bitmask] = reach_probability / len(customer_only)
            for bit in baseline_only:
                weights[bit, bitmask] = -reach_probability / len(baseline_only)
    return weights


def _build_contributions_column(
    leaves: Counter[Conditions], baseline: Sequence[float]
) -> Column:
    """Build an array of contributions in feature order. Equal inputs give bit-identical sums."""
    lookup_tables = [
        (path, value * _compute_shapley_weights(_evaluate_conditions(path, baseline)))
        for path, value in leaves.items()
    ]

    @arrow_udf("array<double>")
    def look_up_contributions(*features: pa.Array) -> pa.Array:
        feature_values = np.array(
            [feature.to_numpy(zero_copy_only=False) for feature in features]
        )
        sums = np.zeros(feature_values.shape)
        for conditions, table in lookup_tables:
            bitmask = np.zeros(feature_values.shape[1], np.uint8)
            for i, low, high in reversed(conditions):
                bitmask += bitmask + (
                    (feature_values[i] > low) & (feature_values[i] <= high)
                )
            for (i, _, _), contributions in zip(
                conditions, table.take(bitmask, axis=1)
            ):
                sums[i] += contributions
        offsets = np.arange(0, sums.size + 1, len(features), dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, sums.T.ravel())

    return look_up_contributions(*[col(name).cast("double") for name in FEATURES])
