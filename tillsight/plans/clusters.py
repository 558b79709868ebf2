"""Jobs that cluster customers and compare the clusters with the rule-based segments."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillsight.job import job
from tillsight.models import clustering, silhouette
from tillsight.operators.rfm import RFM_COLUMNS, profile_groups
from tillsight.plans.inputs import load_customers
from tillsight.settings import DEFAULTS, Settings
from tillsight.sources.outputs import OutputFolder

CLUSTERS = "kmeans_clusters"


@job
def cluster_features(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Standardize recency, frequency and spend so they contribute comparably to distances."""
    features_df = clustering.with_cluster_features(
        load_customers(spark, data_dir, settings).metrics
    )
    return features_df.select("customer_id", *clustering.CLUSTER_FEATURES)


@job
def kmeans_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Assign retail customers to k-means clusters, numbered by ascending spend."""
    segmented_df = load_customers(spark, data_dir, settings).segmented.select(
        *RFM_COLUMNS
    )
    clustered_df = clustering.with_cluster(segmented_df, settings)
    return OutputFolder(spark, output_dir).write(CLUSTERS, clustered_df)


@job
def cluster_profile(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each cluster's size and average recency, frequency and spend."""
    metrics = load_customers(spark, data_dir, settings).metrics
    return profile_groups(clustering.with_cluster(metrics, settings), "cluster")


@job
def cluster_segment_crosstab(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count customers by cluster and segment to show which segments span multiple clusters."""
    segmented_df = load_customers(spark, data_dir, settings).segmented
    return clustering.segment_crosstab(clustering.with_cluster(segmented_df, settings))


@job
def kmeans_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    ks: Sequence[int] = range(2, 9),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report inertia and silhouette score for each candidate number of clusters."""
    features_df = clustering.with_cluster_features(
        load_customers(spark, data_dir, settings).metrics
    )
    return silhouette.compare_cluster_counts(features_df, ks, settings)


@job
def repeatable_kmeans(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster customers with deterministic k-means, initialized from spend buckets."""
    metrics = load_customers(spark, data_dir, settings).metrics
    return clustering.fit_kmeans_from_spend_buckets(metrics, settings.clusters)


@job
def approx_segment_silhouette(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate silhouette scores for the rule-based segments in the clustering feature space."""
    features_df = clustering.with_cluster_features(
        load_customers(spark, data_dir, settings).segmented
    )
    return silhouette.compute_segment_silhouettes(features_df)
