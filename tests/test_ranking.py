"""Compare distributed ranks, buckets and percentiles with in-memory reference results."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.brute_force import bucket
from tests.comparing import to_sorted_tuples
from tillsight.operators import ranking
from tillsight.operators.statistics import compute_correlation_matrix, describe
from tillsight.sources.tables import create_constant_table

tied_values = st.lists(st.integers(-2, 5), min_size=1, max_size=40)
few_examples = settings(max_examples=5, deadline=None, database=None, derandomize=True)


def customers(spark, values):
    schema = "customer_id long, value long, parity long"
    ids = range(len(values))
    return create_constant_table(
        spark, schema, customer_id=ids, value=values, parity=[i % 2 for i in ids]
    )


@few_examples
@given(values=tied_values)
@example(values=[3] * 7)
@example(values=[2, 1])
def test_rank_and_boundary_buckets_match_full_sort(spread_spark, values):
    df = customers(spread_spark, values)
    boundaries = ranking.compute_quantile_boundaries(df, ["value"], 5)["value"]
    actual_df = ranking.with_rank(df, ["value", "customer_id"]).select(
        "customer_id",
        "rank",
        ranking.rank_bucket(5),
        ranking.bucket_by_boundaries("value", boundaries),
        ranking.bucket_by_boundaries("value", boundaries, split_ties=False),
    )
    ranks, min_ranks = (
        pd.Series(values).rank(method=method).astype(int) for method in ("first", "min")
    )
    size = len(values)
    assert to_sorted_tuples(actual_df) == [
        (
            i,
            rank,
            bucket(rank, size, 5),
            bucket(rank, size, 5),
            bucket(min_ranks[i], size, 5),
        )
        for i, rank in enumerate(ranks)
    ]


@pytest.mark.parametrize("size", [2, 3, 7, 11, 133, 1405])
def test_boundary_ranks_match_interpolated_quintiles(size):
    quintiles = pd.qcut(np.arange(1, size + 1), 5, labels=False)
    assert ranking.get_boundary_ranks(size, 5) == [
        (quintiles <= q).sum() for q in range(4)
    ]


@few_examples
@given(values=tied_values)
def test_running_sums_continue_across_partitions(spread_spark, values):
    df = customers(spread_spark, values)
    actual_df = ranking.with_running_sums(
        df, ["customer_id"], ["value"], within=["parity"]
    )
    assert to_sorted_tuples(
        actual_df, "customer_id", "running_value", "total_value"
    ) == [
        (i, sum(values[i % 2 : i + 1 : 2]), sum(values[i % 2 :: 2]))
        for i in range(len(values))
    ]


@few_examples
@given(values=tied_values)
def test_summary_statistics_are_exact_and_ignore_nulls(spread_spark, values):
    percentiles = [0, 25, 50, 99, 100]
    stats = describe(
        customers(spread_spark, [*values, None]), ["value"], percentiles
    ).first()
    assert [stats[f"p{p}"] for p in percentiles] == pytest.approx(
        np.percentile(values, percentiles)
    )
    assert (stats.n, stats.mean_value) == (len(values), pytest.approx(np.mean(values)))
    assert stats.std_value == (
        pytest.approx(np.std(values, ddof=1)) if values[1:] else None
    )


def test_constant_column_has_null_correlations(spark):
    matrix_df = compute_correlation_matrix(
        customers(spark, [4, 4, 4]), ["customer_id", "value"]
    )
    assert to_sorted_tuples(matrix_df) == [
        ("customer_id", 1.0, None),
        ("value", None, None),
    ]
