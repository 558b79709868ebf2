"""Tests that the metric join finds exactly the same edges as an all-pairs comparison."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    assert_conflicting_columns_unchanged,
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    brute_force_components,
)
from tillsight.llm import jobs
from tillsight.llm.components import find_connected_components
from tillsight.llm.metric_join import (
    CONNECTED_CORES,
    LINKED_CORES,
    RegionConfig,
    split_regions,
    assign_voronoi_cells,
)
from tillsight.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from tillsight.llm.shingles import SimilarityConfig, compute_shingle_sets
from tillsight.sources.scratch import materialize

SMALL_REGION_CONFIG = RegionConfig(pivots=4, sets_per_task=30, sets_to_compare=4)


def shingles(text: str | None, width: int) -> frozenset:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force_edges(rows: list[tuple], width: int, threshold_pct: int) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    return [
        (a, b)
        for (a, left), (b, right) in combinations(shingle_sets.items(), 2)
        if (n_shared := len(left & right))
        and 100 * n_shared >= threshold_pct * len(left | right)
    ]


def expected_groups(rows: list[tuple], width: int, threshold_pct: int) -> list[tuple]:
    edges = brute_force_edges(rows, width, threshold_pct)
    components = brute_force_components(dict(rows), edges)
    degrees = Counter(sum(edges, ()))
    return sorted(
        (doc_id, len(shingles(text, width)), components[doc_id], degrees[doc_id])
        for doc_id, text in set(rows)
    )


@pytest.fixture(scope="module")
def drifting():
    """Return a long revision chain, a dense cluster with exact duplicates, and unrelated texts."""
    rng = Random(5)
    words = generate_text(rng, 400).split()
    base_words = generate_text(rng, 80).split()
    chain = [" ".join(words[start : start + 50]) for start in range(0, 350, 3)]
    dense_cluster = [
        " ".join(w for w in base_words if rng.random() > 0.015) for _ in range(90)
    ]
    dense_cluster += [" ".join([*base_words, str(i)]) for i in range(50)]
    texts = [
        *chain,
        *dense_cluster,
        *(generate_text(rng, 30) for _ in range(20)),
        "A b",
        "a\tB",
        "É",
        "é",
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_groups_are_exact_when_regions_are_split_and_tiled(big_spark, drifting):
    rows = (
        drifting
        + drifting[:30]
        + [row for row in make_edge_case_rows() if row[0] is not None]
    )
    groups_df = find_near_duplicate_groups(
        documents(big_spark, rows), SimilarityConfig(4, 0.85), SMALL_REGION_CONFIG
    )
    assert sorted(map(tuple, groups_df.collect())) == expected_groups(rows, 4, 85)


def test_keeps_first_document_per_group_when_regions_are_split(spark, drifting):
    deduplicated = drop_near_duplicates(
        documents(spark, drifting), regions=SMALL_REGION_CONFIG
    ).collect()
    expected_ids = {
        component for _, _, component, _ in expected_groups(drifting, 5, 80)
    }
    assert sorted(row.doc_id for row in deduplicated) == sorted(expected_ids)


@pytest.mark.parametrize(("own", "reach"), [(1, LINKED_CORES), (9, CONNECTED_CORES)])
def test_dense_cluster_skips_pairwise_comparison(spark, own, reach):
    shingles_expr = f"concat(sequence(-99L, -1L), sequence(10 * id + 1, 10 * id + {own})) AS shingles"
    members_df = spark.range(3000).selectExpr(
        "'all' AS region", "id", "1L AS copies", shingles_expr
    )
    tasks_df, (core_df,) = split_regions(
        members_df, SimilarityConfig(), RegionConfig(), materialize, reach
    )
    assert (tasks_df.count(), core_df.count()) == (0, 3000)


def test_emits_each_edge_between_distinct_sets_once(spark, drifting):
    representatives = {
        shingles(text, 5): (doc_id, text) for doc_id, text in reversed(drifting)
    }
    pairs = find_similar_pairs(documents(spark, drifting)).collect()
    expected = brute_force_edges(sorted(representatives.values()), 5, 80)
    assert sorted(tuple(sorted(pair[:2])) for pair in pairs) == expected


def test_keeps_one_row_per_group_with_inclusive_threshold(spark):
    words = generate_text(Random(6), 24).split()
    at_threshold = " ".join(words[:20])
    below_threshold = " ".join(words[5:])
    rows = [
        (2, " ".join(words)),
        (3, at_threshold),
        (4, below_threshold),
        (None, at_threshold),
    ]
    deduplicated = drop_near_duplicates(
        documents(spark, rows + make_edge_case_rows())
    ).collect()
    expected = Counter({rows[0], rows[2], *make_edge_case_rows()})
    assert Counter((row.doc_id, row.text) for row in deduplicated) == expected
    assert_conflicting_columns_unchanged(deduplicated)


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_job_matches_brute_force_on_sample_data(spark, small_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_sample_rows(small_dir, "documents")
    ]
    actual = jobs.jaccard_components(spark, small_dir).collect()
    assert sorted(map(tuple, actual)) == expected_groups(rows, 4, 85)


def test_connects_long_path_and_star_graphs_across_small_batches(spark):
    ids = Random(7).sample(range(1000), 300)
    edges = [
        *zip(ids[:199], ids[1:200]),
        *((max(ids[200:]), node_id) for node_id in ids[200:]),
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "40")
    edges_df = session.createDataFrame(sorted(edges), "a long, b long")
    components_df = find_connected_components(edges_df, materialize)
    assert dict(components_df.collect()) == {
        a: b for a, b in brute_force_components(ids, edges).items() if a != b
    }


@given(
    st.lists(st.text("aAbÉé \t\n\x0b\x1c\xa0", max_size=30), min_size=1),
    st.integers(1, 4),
)
@settings(deadline=None)
def test_hashing_preserves_shingle_set_sizes_and_overlaps(texts, width):
    hashes, sizes = compute_shingle_sets(pa.array(texts), width)
    hashed_sets = [set(part) for part in np.split(hashes, np.cumsum(sizes)[:-1])]
    raw_sets = [shingles(text, width) for text in texts]
    assert sizes.tolist() == list(map(len, raw_sets))
    assert [len(s & hashed_sets[0]) for s in hashed_sets] == [
        len(s & raw_sets[0]) for s in raw_sets
    ]


@given(
    st.lists(st.frozensets(st.integers(0, 7), min_size=1), min_size=2, max_size=25),
    st.sampled_from([0.0, 0.2, 0.25, 0.5, 0.75]),
)
@settings(deadline=None)
def test_pairs_within_radius_are_compared_in_exactly_one_cell(sets, radius):
    shingle_lists = pa.array([sorted(s) for s in sets], pa.list_(pa.int64()))
    assignments = [{} for _ in sets]
    for index, cell, is_replica, _ in zip(
        *assign_voronoi_cells(shingle_lists, shingle_lists[::2], radius)
    ):
        assignments[index][cell] = is_replica
    for (left, left_cells), (right, right_cells) in combinations(
        zip(sets, assignments), 2
    ):
        n_comparisons = sum(
            not (left_cells[cell] and right_cells[cell])
            for cell in left_cells.keys() & right_cells.keys()
        )
        assert (
            n_comparisons == 1
            if len(left ^ right) <= radius * len(left | right)
            else n_comparisons <= 1
        )
