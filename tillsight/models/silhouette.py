"""Approximate Euclidean silhouette scores in time linear in the number of customers.

MLlib's evaluator uses squared distances, which gives much higher scores. The exact silhouette
requires all pairwise distances. Instead, each group is aggregated into grid cells with a count,
mean and variance, and every customer is compared with those cells. No customers are sampled out
on either side, and the grid bounds the number of cells per group.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    floor,
    greatest,
    inline,
    least,
    lit,
    pandas_udf,
    stddev_pop,
    struct,
    var_pop,
    zeroifnull,
)

from tillsight.functions.numbers import ratio
from tillsight.models.clustering import CLUSTER_FEATURES, find_best_centroids, nearest
from tillsight.operators.rfm import ALL_SEGMENTS
from tillsight.settings import DEFAULTS, Settings
from tillsight.sources.scratch import materialize

# Grid steps on each side of the group's mean, per axis, giving at most 512 cells.
_GRID_STEPS_PER_SIDE = 4
_GRID_STEPS_PER_STDDEV = 1.5

# Customers compared with a group's cells per block, so the distance matrix fits in the CPU cache.
_BLOCK_ROWS = 256


def with_silhouette(points: DataFrame) -> DataFrame:
    """Add each point's estimated ``silhouette``.

    ``points`` must have the ``CLUSTER_FEATURES``, a ``group``, and a ``grouping`` that identifies
    each clustering of the same customers. The silhouette is null in a grouping with a single group.
    """
    points = materialize(points)
    silhouette_udf = _build_silhouette_udf(_aggregate_grid_cells(points))
    return points.withColumn(
        "silhouette", silhouette_udf(struct("grouping", "group", *CLUSTER_FEATURES))
    )


def compute_segment_silhouettes(points: DataFrame) -> DataFrame:
    """Return the mean silhouette for each ``segment`` and for ``ALL`` customers."""
    segment_points = points.select(
        lit(0).alias("grouping"), col("segment").alias("group"), *CLUSTER_FEATURES
    )
    segments = with_silhouette(segment_points).groupBy(col("group").alias("segment"))
    segments = materialize(
        segments.agg(
            count("*").alias("customers"), avg("silhouette").alias("silhouette")
        )
    )
    weighted_sum = F.sum(col("customers") * col("silhouette"))
    overall_df = segments.agg(
        lit(ALL_SEGMENTS).alias("segment"),
        zeroifnull(F.sum("customers")).alias("customers"),
        ratio(weighted_sum, F.sum("customers")).alias("silhouette"),
    )
    return overall_df.unionByName(segments)


def compare_cluster_counts(
    points: DataFrame, k_values: Sequence[int], settings: Settings = DEFAULTS
) -> DataFrame:
    """Return cluster sizes and centroids per ``k``, with that clustering's inertia and silhouette.

    Any ``k`` greater than or equal to the number of distinct points is skipped.
    """
    points = materialize(points.select("customer_id", *CLUSTER_FEATURES))
    n_distinct = points.select(*CLUSTER_FEATURES).distinct().count()
    clusterings = find_best_centroids(
        points, [k for k in k_values if k < n_distinct], settings
    )
    memberships = array(
        *[struct(lit(k), nearest(centroids)) for k, centroids in clusterings.items()]
    )
    memberships = memberships.cast("array<struct<grouping: int, group: int>>")
    members = with_silhouette(points.select(*CLUSTER_FEATURES, inline(memberships)))

    clusters = members.groupBy(
        col("grouping").alias("k"), col("group").alias("cluster")
    ).agg(
        count("*").alias("customers"),
        *[avg(feature).alias(feature) for feature in CLUSTER_FEATURES],
        (count("*") * _total_variance()).alias("inertia"),
        F.sum("silhouette").alias("silhouette"),
    )
    k_window = Window.partitionBy("k")
    return clusters.withColumns(
        {
            "inertia": F.sum("inertia").over(k_window),
            "silhouette": ratio(
                F.sum("silhouette").over(k_window), F.sum("customers").over(k_window)
            ),
        }
    )


def _total_variance() -> Column:
    """Return an aggregate for the mean squared distance of points from their centroid."""
    return sum(var_pop(feature) for feature in CLUSTER_FEATURES)


def _aggregate_grid_cells(points: DataFrame) -> pd.DataFrame:
    """Collect the count, mean and total variance of each non-empty cell in each group's grid."""
    keys = ["grouping", "group"]
    group_stats = points.groupBy(*keys).agg(
        *[avg(feature).alias(f"mean_{feature}") for feature in CLUSTER_FEATURES],
        *[stddev_pop(feature).alias(f"std_{feature}") for feature in CLUSTER_FEATURES],
    )
    cell_indices = []
    for feature in CLUSTER_FEATURES:
        z_score = zeroifnull(
            ratio(col(feature) - col(f"mean_{feature}"), f"std_{feature}")
        )
        step = floor(z_score * _GRID_STEPS_PER_STDDEV)
        cell_indices.append(
            least(
                greatest(step, lit(-_GRID_STEPS_PER_SIDE)),
                lit(_GRID_STEPS_PER_SIDE - 1),
            )
        )
    cells = (
        points.join(broadcast(group_stats), keys)
        .groupBy(*keys, *cell_indices)
        .agg(
            count("*").alias("members"),
            _total_variance().alias("spread"),
            *[avg(feature).alias(feature) for feature in CLUSTER_FEATURES],
        )
    )
    return (
        cells.select(*keys, "members", "spread", *CLUSTER_FEATURES)
        .toArrow()
        .to_pandas()
    )


def _build_silhouette_udf(cells: pd.DataFrame) -> Callable[[Column], Column]:
    """Build a pandas UDF that estimates a point's silhouette from its features and group.

    The functions are nested so they are pickled by value and workers need not import the package.
    """
    feature_cols = list(CLUSTER_FEATURES)
    block_rows = _BLOCK_ROWS

    def sum_distances(points: np.ndarray, group_cells: pd.DataFrame) -> np.ndarray:
        # At distance d from a cell's mean, its members are about sqrt(d**2 + 2/3 * variance) away:
        # the radial component of the variance averages out, but the perpendicular ones do not.
        means = group_cells[feature_cols].to_numpy()
        counts = group_cells["members"].to_numpy(float)
        adjusted_sq_norms = (means**2).sum(axis=1) + group_cells[
            "spread"
        ].to_numpy() * 2 / 3
        sums = []
        for start in range(0, len(points), block_rows):
            block = points[start : start + block_rows]
            sq_distances = (
                adjusted_sq_norms
                + (block**2).sum(axis=1, keepdims=True)
                - 2 * block @ means.T
            )
            sums.append(
                np.sqrt(np.where(sq_distances > 1e-12, sq_distances, 0.0)) @ counts
            )
        return np.concatenate(sums)

    def compute_silhouettes(
        rows: pd.DataFrame, grouping_cells: pd.DataFrame
    ) -> np.ndarray:
        points = rows[feature_cols].to_numpy()
        intra_distance = np.zeros(len(rows))
        inter_distance = np.full(len(rows), np.inf)
        is_singleton = np.zeros(len(rows), dtype=bool)
        for group_id, group_cells in grouping_cells.groupby("group"):
            in_group = (rows["group"] == group_id).to_numpy()
            group_size = group_cells["members"].sum()
            distances = sum_distances(points, group_cells)
            is_singleton[in_group] = group_size == 1
            intra_distance[in_group] = distances[in_group] / max(group_size - 1, 1)
            inter_distance[~in_group] = np.minimum(
                inter_distance[~in_group], distances[~in_group] / group_size
            )
        denominator = np.maximum(intra_distance, inter_distance)
        is_defined = ~is_singleton & (denominator > 0)
        return np.divide(
            inter_distance - intra_distance,
            denominator,
            out=np.zeros(len(rows)),
            where=is_defined,
        )

    @pandas_udf("double")
    def estimate_silhouette(batch: pd.DataFrame) -> pd.Series:
        result = pd.Series(np.nan, index=batch.index)
        for grouping, rows in batch.groupby("grouping"):
            grouping_cells = cells[cells["grouping"] == grouping]
            if grouping_cells["group"].nunique() > 1:
                result[rows.index] = compute_silhouettes(rows, grouping_cells)
        return result

    return estimate_silhouette
