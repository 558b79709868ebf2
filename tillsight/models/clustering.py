"""K-means on recency, frequency and spend, used to validate the rule-based segments."""

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import product
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    lit,
    log1p,
    sqrt,
    when,
)

from tillsight.functions.literals import array_literal, literal
from tillsight.models.layout import repartition_for_training
from tillsight.operators.ranking import (
    bucket_by_boundaries,
    compute_quantile_boundaries,
)
from tillsight.operators.spines import fill_spine
from tillsight.operators.statistics import compute_scales, standardize
from tillsight.settings import DEFAULTS, Settings
from tillsight.sources.scratch import cached, materialize

CLUSTER_FEATURES = ("z_recency", "z_frequency", "z_monetary")

# Maps each cluster id to its centroid coordinates.
Centroids = Mapping[int, Sequence[float]]

_MAX_ITERATIONS = 300

# A fit has converged when no centroid moves more than this many standard deviations.
_TOLERANCE = 0.001

# Initialisations run concurrently so that their short Spark jobs keep the executors busy.
_CONCURRENT_FITS = 10


class _KMeansResult(NamedTuple):
    k: int
    inertia: float
    seed: int
    centres: Centroids


def with_cluster_features(metrics: DataFrame) -> DataFrame:
    """Add the standardised recency, frequency and spend features.

    Frequency and spend are long-tailed, so they are log-transformed to keep a few outliers from
    dominating the distances.
    """
    feature_exprs = (
        col("recency").cast("double"),
        log1p("frequency"),
        log1p(greatest(col("monetary").cast("double"), lit(0.0))),
    )
    unscaled_df = metrics.withColumns(dict(zip(CLUSTER_FEATURES, feature_exprs)))
    return standardize(unscaled_df, compute_scales(unscaled_df, CLUSTER_FEATURES))


def find_best_centroids(
    points: DataFrame, k_values: Sequence[int], settings: Settings = DEFAULTS
) -> dict[int, Centroids]:
    """Return, for each ``k``, the centroids from the initialisation with the lowest inertia.

    Cluster ids are assigned by ascending spend, so their meaning is stable across refreshes.
    """
    row_count = points.count()
    if not row_count:
        return {k: {} for k in k_values}
    spark = points.sparkSession
    vectors = points.select(
        "customer_id", array_to_vector(array(*CLUSTER_FEATURES)).alias("features")
    )
    train_df = repartition_for_training(vectors, row_count, settings)

    seeds = range(settings.seed, settings.seed + settings.cluster_starts)
    with ThreadPoolExecutor(_CONCURRENT_FITS) as pool:
        futures = [
            pool.submit(
                inheritable_thread_target(spark)(_fit_kmeans), train_df, k, seed
            )
            for k, seed in product(k_values, seeds)
        ]
    results = [future.result() for future in futures]
    return {
        k: min(result for result in results if result.k == k).centres for k in k_values
    }


def with_cluster(metrics: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add the customer's k-means ``cluster``."""
    points = with_cluster_features(metrics)
    centroids = find_best_centroids(points, [settings.clusters], settings)[
        settings.clusters
    ]
    return points.withColumn("cluster", nearest(centroids)).drop(*CLUSTER_FEATURES)


def nearest(centroids: Centroids) -> Column:
    """Return the cluster id of each row's nearest centroid, breaking ties by lowest id."""
    if not centroids:
        return lit(None).cast("int")
    candidates = [
        f"struct({_squared_distance(c)}, {n} AS number)" for n, c in centroids.items()
    ]
    return expr(f"least({', '.join(candidates)}, NULL).number")


def fit_kmeans_from_spend_buckets(
    metrics: DataFrame, k: int, max_iterations: int = 20
) -> DataFrame:
    """Run k-means initialised from spend quantiles; return clusters and distances to centroids.

    MLlib does not accept an initial assignment, so each iteration runs here as one aggregation.
    Unchanged centroids imply that the assignments have converged.
    """
    boundaries = compute_quantile_boundaries(metrics, ["monetary"], k)["monetary"]
    spend_bucket = bucket_by_boundaries("monetary", boundaries) - 1
    points = with_cluster_features(metrics).select(
        "customer_id", *CLUSTER_FEATURES, spend_bucket.alias("cluster")
    )

    with cached(points):
        assignments, centroids = points, _compute_centroids(points)
        for _ in range(max_iterations):
            assignments = points.withColumn("cluster", nearest(centroids))
            previous_centroids, centroids = centroids, _compute_centroids(assignments)
            if centroids == previous_centroids:
                break

    squared_distance = lit(None)
    for cluster_id, centroid in centroids.items():
        in_cluster = col("cluster") == cluster_id
        squared_distance = when(
            in_cluster, expr(_squared_distance(centroid))
        ).otherwise(squared_distance)
    return assignments.select(
        "customer_id", "cluster", sqrt(squared_distance).alias("distance")
    )


def segment_crosstab(clustered_df: DataFrame) -> DataFrame:
    """Count customers for every pair of observed cluster and segment, filling gaps with zero."""
    counts = clustered_df.groupBy("cluster", "segment").agg(
        count("*").alias("customers")
    )
    counts = materialize(counts)
    clusters = counts.agg(collect_set("cluster")).first()[0]
    segment_sizes = counts.groupBy("segment").agg(
        F.sum("customers").alias("segment_customers")
    )
    spine = segment_sizes.withColumn(
        "cluster", explode(array_literal(clusters).cast("array<int>"))
    )
    cells = fill_spine(spine, counts, zeros=["customers"])
    return cells.select("cluster", "segment", "customers", "segment_customers")


def _fit_kmeans(vectors: DataFrame, k: int, seed: int) -> _KMeansResult:
    # The block solver, which MLlib may select automatically, fails on fewer than k distinct points.
    kmeans = KMeans(
        k=k, seed=seed, maxIter=_MAX_ITERATIONS, tol=_TOLERANCE, solver="row"
    )
    model = kmeans.fit(vectors)
    centroids_by_spend = sorted(
        (centroid.tolist() for centroid in model.clusterCenters()),
        key=lambda c: c[::-1],
    )
    return _KMeansResult(
        k, model.summary.trainingCost, seed, dict(enumerate(centroids_by_spend))
    )


def _compute_centroids(assignments: DataFrame) -> Centroids:
    return {
        cluster_id: mean
        for cluster_id, *mean in assignments.groupBy("cluster")
        .avg(*CLUSTER_FEATURES)
        .collect()
    }


def _squared_distance(centroid: Sequence[float]) -> str:
    return " + ".join(
        f"pow({feature} - {literal(value)}, 2)"
        for feature, value in zip(CLUSTER_FEATURES, centroid)
    )
