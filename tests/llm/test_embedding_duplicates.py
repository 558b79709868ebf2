"""Tests that graph search has high recall against brute force, with no false positives."""

from collections import Counter

import numpy as np
import pyarrow as pa

from tests.llm.corpus import brute_force_components, make_df_with_conflicts
from tillsight.llm import jobs
from tillsight.llm.embedding_duplicates import (
    GraphSearchConfig,
    tune_beam_width,
    find_embedding_groups,
)
from tillsight.llm.small_world import SmallWorld


def groups(spark, rows: list[tuple], **options) -> list:
    ids, vectors = zip(*rows) if rows else ((), ())
    vectors = pa.array(vectors, pa.list_(pa.float64()))
    embeddings_df = make_df_with_conflicts(
        spark, vec_id=pa.array(ids, pa.int64()), embedding=vectors
    )
    return find_embedding_groups(embeddings_df, **options).collect()


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_links_pairs_dense_cluster_and_duplicates_across_shards(big_spark):
    rng = np.random.default_rng(11)
    base_vectors = rng.standard_normal((1500, 32))
    near_duplicates = base_vectors[:400] + 0.3 * rng.standard_normal((400, 32))
    dense_cluster = base_vectors[-1] + 0.2 * rng.standard_normal((500, 32))
    vectors = np.vstack(
        [
            base_vectors,
            near_duplicates,
            dense_cluster,
            base_vectors[[0] * 50],
            3 * base_vectors[:20],
        ]
    )
    edges = np.argwhere(
        np.triu(l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95, 1)
    )
    degrees = np.bincount(edges.ravel(), minlength=len(vectors))
    components = brute_force_components(range(len(vectors)), edges.tolist())

    actual = sorted(
        groups(
            big_spark,
            list(enumerate(vectors)),
            search=GraphSearchConfig(shard_size=900),
        )
    )
    n_links = np.array([row.n_links for row in actual])
    assert (n_links <= degrees).all() and n_links.sum() % 2 == 0
    assert n_links.sum() >= 0.99 * degrees.sum()
    assert n_links[20:400].sum() >= 0.97 * degrees[20:400].sum()
    assert (
        np.mean([row.component_id == components[row.vec_id] for row in actual]) > 0.995
    )
    assert all(row.kept == (row.vec_id == row.component_id) for row in actual)


def test_invalid_vectors_have_no_edges(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, np.nan],
        [1.0, np.inf],
    ] * 2
    similar_rows = [
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (21, [1e300, 1e300]),
        (None, [1e-300, 1e-300]),
    ]
    rows = [
        *enumerate(invalid_vectors),
        *similar_rows,
        (22, [1.0, 1.0, 0.0]),
        (23, [-1.0, -1.0]),
        (24, [2.0]),
    ]
    expected_singletons = [
        (vec_id, 0, vec_id, True)
        for vec_id in (*range(len(invalid_vectors)), 22, 23, 24)
    ]
    expected_group = [(20, 2, 20, True), (21, 2, 20, False), (None, 2, 20, False)]
    assert Counter(map(tuple, groups(spark, rows))) == Counter(
        expected_singletons + expected_group
    )


def test_tuning_widens_beam_and_returns_none_past_max_beam():
    vectors = l2_normalize(np.random.default_rng(12).standard_normal((3000, 64)))
    sparse_graph = SmallWorld.build(vectors, degree=6, beam=16)
    assert (
        tune_beam_width(sparse_graph, vectors, 0.95, GraphSearchConfig(first_beam=2))
        > 8
    )
    assert (
        tune_beam_width(
            sparse_graph, vectors, 0.95, GraphSearchConfig(first_beam=2, max_beam=4)
        )
        is None
    )


def test_falls_back_to_brute_force_without_usable_beam_width(spark):
    rows = [(1, [3.0, 4.0]), (2, [4.0, 3.0]), (3, [1.0, 0.0])]
    actual = groups(spark, rows, search=GraphSearchConfig(shard_size=2, max_beam=0))
    assert sorted(map(tuple, actual)) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
    ]


def test_empty_input_returns_no_groups(spark):
    assert groups(spark, []) == []


def test_job_returns_one_row_per_vector(spark, small_dir):
    components_df = jobs.embedding_components(spark, small_dir)
    assert (
        components_df.count()
        == spark.read.parquet(f"{small_dir}/embeddings.parquet").count()
    )
