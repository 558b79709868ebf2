"""Compare clustering and silhouette results with brute-force reference implementations."""

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.building import make_line, write_input_tables
from tests.comparing import run_reference_sql, to_sorted_tuples
from tillsight.models.clustering import CLUSTER_FEATURES
from tillsight.models.silhouette import compute_segment_silhouettes
from tillsight.plans import clusters
from tillsight.settings import Settings


def get_reference_column(
    query_name: str, column: str | list[str], data_dir: str
) -> np.ndarray:
    return (
        run_reference_sql(query_name, data_dir)
        .to_pandas()
        .sort_values("customer_id")[column]
        .to_numpy()
    )


def get_cluster_features(data_dir: str) -> np.ndarray:
    return get_reference_column("cluster_features", list(CLUSTER_FEATURES), data_dir)


@pytest.fixture(scope="module")
def clustered(spark, medium_dir):
    return clusters.kmeans_clusters(spark, medium_dir)


def test_reports_match_cluster_assignments(spark, spread_spark, clustered, medium_dir):
    assignments = clustered.toPandas()
    profile = (
        clusters.cluster_profile(spread_spark, medium_dir)
        .toPandas()
        .sort_values("cluster")
    )
    assert list(profile.customers) == list(assignments.groupby("cluster").size())
    means = assignments.groupby("cluster").monetary.mean()
    np.testing.assert_allclose(profile.avg_monetary, means, atol=0.05)

    crosstab = pd.crosstab(assignments.cluster, assignments.segment)
    assert to_sorted_tuples(clusters.cluster_segment_crosstab(spark, medium_dir)) == [
        (cluster, segment, count, crosstab[segment].sum())
        for (cluster, segment), count in crosstab.stack().items()
    ]


def test_sweep_inertia_and_silhouette_match_brute_force(spark, medium_dir):
    points = get_cluster_features(medium_dir)
    sweep = clusters.kmeans_sweep(spark, medium_dir, ks=[2, 3, 6]).toPandas()
    assert sorted(zip(sweep.k, sweep.cluster)) == [
        (k, n) for k in (2, 3, 6) for n in range(k)
    ]
    assert (sweep.groupby("k").inertia.max().diff().dropna() < 0).all()
    for k, group in sweep.groupby("k"):
        centroids = group[list(CLUSTER_FEATURES)].to_numpy()
        labels = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
        assert group.customers.sum() == len(points)
        np.testing.assert_allclose(
            group.inertia, brute_force.inertia(points, labels), rtol=1e-3
        )
        assert group.inertia.max() <= 1.03 * brute_force.best_inertia(points, k)
        expected_silhouette = brute_force.silhouettes(points, labels).mean()
        np.testing.assert_allclose(group.silhouette, expected_silhouette, atol=0.005)


@pytest.mark.parametrize(
    ("distinct", "copies", "ks"), [(0, 0, []), (1, 1, []), (3, 3, [2])]
)
def test_cluster_count_is_limited_by_distinct_points(
    spark, tmp_path, distinct, copies, ks
):
    lines = [
        make_line(i, price=str(1 + i % distinct)) for i in range(copies * distinct)
    ]
    data_dir = write_input_tables(tmp_path, invoice_lines=lines)
    settings = Settings(cluster_starts=2)
    sweep_df = clusters.kmeans_sweep(spark, data_dir, settings=settings)
    assert sorted({row.k for row in sweep_df.collect()}) == ks
    profile_df = clusters.cluster_profile(spark, data_dir, settings=settings)
    assert to_sorted_tuples(profile_df, "customers") == [(copies,)] * distinct


@pytest.mark.parametrize("data", ["medium_dir", "awkward_dir"])
def test_repeatable_kmeans_matches_lloyds_algorithm(spread_spark, request, data):
    data_dir = request.getfixturevalue(data)
    points = get_cluster_features(data_dir)
    ranks = get_reference_column("customer_ranks", "monetary_rank", data_dir)
    initial_labels = np.array(
        [brute_force.bucket(rank, len(ranks), 4) - 1 for rank in ranks]
    )
    expected = brute_force.run_lloyd(points, initial_labels, passes=20)

    actual = (
        clusters.repeatable_kmeans(spread_spark, data_dir)
        .toPandas()
        .sort_values("customer_id")
    )
    assert list(actual.cluster) == list(expected)
    distances = brute_force.distances_to_centroids(points, expected)
    np.testing.assert_allclose(
        actual.distance, [distances[label][i] for i, label in enumerate(expected)]
    )


@pytest.mark.parametrize(
    ("positions", "expected"),
    [
        ([], [("ALL", 0, None)]),
        ([("a", 0.0), ("a", 1.0)], [("ALL", 2, None), ("a", 2, None)]),
        (
            [("a", 0.3), ("a", 0.3), ("b", 0.3)],
            [("ALL", 3, 0), ("a", 2, 0), ("b", 1, 0)],
        ),
        (
            [("a", 0.3), ("a", 0.3), ("b", 2.0)],
            [("ALL", 3, 2 / 3), ("a", 2, 1), ("b", 1, 0)],
        ),
    ],
)
def test_silhouettes_of_degenerate_groups(spark, positions, expected):
    rows = [(i, segment, x, x, 1.7) for i, (segment, x) in enumerate(positions)]
    schema = "customer_id long, segment string, " + ", ".join(
        f"{feature} double" for feature in CLUSTER_FEATURES
    )
    assert (
        to_sorted_tuples(
            compute_segment_silhouettes(spark.createDataFrame(rows, schema))
        )
        == expected
    )
