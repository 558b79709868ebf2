"""Merge customers with identical feature bins and labels into weighted rows before boosting.

MLlib picks a few dozen split thresholds per feature once, and then uses only each value's bin.
Customers with the same bins and label get the same residual from every tree. Merging them yields
the same trees, up to floating-point rounding, and speeds up each of the hundreds of passes. The
compression ratio improves as the number of customers grows.
"""

import math
import re
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import cycle, islice, pairwise

from pyspark import inheritable_thread_target
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asinh, col, count, lit, size

from tillsight.models.layout import (
    repartition_for_training,
    get_training_partition_count,
)
from tillsight.operators.churn import FEATURES, LABEL
from tillsight.operators.skew import get_partition_count
from tillsight.settings import Settings
from tillsight.sources.scratch import cached, checkpoint, workspace
from tillsight.sources.tables import create_constant_table

# Candidate split thresholds for each feature, in ascending order.
Thresholds = Mapping[str, Sequence[float]]

_WEIGHT_COLUMN = "customers"
_MAX_TREE_DEPTH = 30


def compress_training_rows(
    trees: GBTClassifier, train_df: DataFrame, row_count: int, settings: Settings
) -> tuple[GBTClassifier, DataFrame]:
    """Return a classifier and compressed rows equivalent to fitting ``trees`` on ``train_df``.

    Rows stay unmerged when weights or quantized values cannot reproduce that fit: if the minimum
    leaf size exceeds half the customers, or if thresholds differ only in their last digit.
    """
    features = [col(name).cast("double") for name in FEATURES]
    rows = repartition_for_training(
        train_df.select("customer_id", *features, LABEL), row_count, settings
    )
    thresholds = _find_split_thresholds(trees, rows)
    min_leaf_fraction = (trees.getMinInstancesPerNode() - 0.5) / row_count
    if min_leaf_fraction >= 0.5 or not _are_thresholds_separated(thresholds):
        return trees, rows.select(_assemble_features(*FEATURES), LABEL)

    spark = rows.sparkSession
    quantized_features = [
        _quantize_feature(name, thresholds[name]).alias(name) for name in FEATURES
    ]
    merged_df = rows.groupBy(*quantized_features, LABEL).agg(
        count("*").alias(_WEIGHT_COLUMN)
    )
    with workspace(spark) as materialize_temp:
        merged_df = materialize_temp(
            merged_df.unionByName(
                _build_boundary_rows(spark, thresholds), allowMissingColumns=True
            )
        )
        merged_count = merged_df.count()
        partitioned_df = merged_df.repartition(
            settings.fit_partitions or _get_partition_count(spark, merged_count),
            *FEATURES,
        )
        sorted_df = partitioned_df.sortWithinPartitions(*merged_df.columns)
        vectors = checkpoint(
            sorted_df.select(_assemble_features(*FEATURES), LABEL, _WEIGHT_COLUMN)
        )

    # MLlib samples maxBins**2 rows to find thresholds; it must see all quantized and boundary rows.
    max_bins = max(math.isqrt(merged_count), 2 * trees.getMaxBins()) + 1
    weighted_classifier = trees.copy().setParams(
        weightCol=_WEIGHT_COLUMN,
        minInstancesPerNode=1,
        minWeightFractionPerNode=min_leaf_fraction,
        maxBins=max_bins,
    )
    return weighted_classifier, vectors


def _find_split_thresholds(trees: GBTClassifier, rows: DataFrame) -> Thresholds:
    find_thresholds = inheritable_thread_target(rows.sparkSession)(
        partial(_find_feature_thresholds, trees, rows)
    )
    with ThreadPoolExecutor(len(FEATURES)) as pool:
        return dict(zip(FEATURES, pool.map(find_thresholds, FEATURES)))


def _find_feature_thresholds(
    trees: GBTClassifier, rows: DataFrame, name: str
) -> list[float]:
    """Return the candidate split thresholds that ``trees`` would pick for one feature.

    A tree trained to predict a feature from itself uses every threshold. In its label, ``asinh``
    keeps the tree shallow and the hash separates nearly equal values.
    """
    label = (asinh(name) + F.hash(name) / 2**38).alias("label")
    tree = DecisionTreeRegressor(
        maxDepth=_MAX_TREE_DEPTH, maxBins=trees.getMaxBins(), seed=trees.getSeed()
    )
    with cached(rows.select(_assemble_features(name), label)) as feature_df:
        debug_string = tree.fit(feature_df).toDebugString
    return sorted(map(float, re.findall(r"If \(feature 0 <= (\S+)\)", debug_string)))


def _quantize_feature(name: str, thresholds: Sequence[float]) -> Column:
    """Map each bin to one value: just below its upper threshold, or just above the last one."""
    if not thresholds:
        return lit(0.0)
    bin_values = [*map(_float_below, thresholds), _float_above(thresholds[-1])]
    return lit(bin_values)[
        size(F.filter(lit(thresholds), lambda threshold: threshold < col(name)))
    ]


def _build_boundary_rows(spark: SparkSession, thresholds: Thresholds) -> DataFrame:
    """Build zero-weight rows just above each threshold, since MLlib splits midway between values.

    Each value appears at least twice, because MLlib caps the number of bins at the row count.
    """
    row_count = 2 * max(map(len, thresholds.values()))
    columns = {
        name: islice(cycle([*map(_float_above, values)] or [0.0]), row_count)
        for name, values in thresholds.items()
    }
    boundary_df = create_constant_table(
        spark, ", ".join(f"{name} double" for name in columns), **columns
    )
    return boundary_df.withColumns({LABEL: lit(0), _WEIGHT_COLUMN: lit(0)})


def _get_partition_count(spark: SparkSession, row_count: int) -> int:
    """Round the partition count up to a multiple of the cores, capped at the training default.

    The thresholds are fixed, so the count can depend on the cores. Each partition adds overhead
    per tree.
    """
    cores = spark.sparkContext.defaultParallelism
    return min(
        get_training_partition_count(row_count),
        math.ceil(get_partition_count(row_count) / cores) * cores,
    )


def _are_thresholds_separated(thresholds: Thresholds) -> bool:
    pairs = (pair for values in thresholds.values() for pair in pairwise(values))
    return all(_float_above(lower) <= _float_below(upper) for lower, upper in pairs)


def _float_below(threshold: float) -> float:
    return threshold - math.ulp(threshold)


def _float_above(threshold: float) -> float:
    return threshold + math.ulp(threshold)


def _assemble_features(*names: str) -> Column:
    return array_to_vector(array(*names)).alias("features")
