"""Test that approximate jobs stay within their error bounds."""

import math

import numpy as np
import pytest

from tests.comparing import run_reference_sql
from tillsight.operators.ranking import get_boundary_ranks, bucket_by_boundaries
from tillsight.operators.sketches import estimate_quantile_boundaries
from tillsight.plans.reporting import approx_monthly_kpis
from tillsight.plans.segmentation import approx_rfm_scores
from tillsight.plans.value import approx_clv_percentiles


def test_approx_quantile_boundaries_handle_many_ties_and_large_ids(spark):
    num_rows = 300_000
    customers_df = spark.range(num_rows, numPartitions=5).selectExpr(
        f"id + {2**62} AS customer_id",
        "if(pmod(hash(id), 10) < 7, 1, pmod(hash(id, 1), 50)) AS orders",
        "CAST(pmod(hash(id, 2), 1000000) / 1000 AS decimal(38,3)) AS spend",
    )
    for column, boundaries in estimate_quantile_boundaries(
        customers_df, ["orders", "spend"], 5
    ).items():
        bucket_counts = (
            customers_df.groupBy(bucket_by_boundaries(column, boundaries))
            .count()
            .collect()
        )
        boundary_ranks = np.cumsum([count for _, count in sorted(bucket_counts)])[:-1]
        assert (
            np.abs(boundary_ranks - get_boundary_ranks(num_rows, 5)).max()
            <= 0.001 * num_rows
        )


def test_approx_clv_percentiles_are_within_rank_tolerance(spark, medium_dir):
    customers = run_reference_sql("customer_clv", medium_dir).to_pandas()
    groups = {"ALL": customers, **dict(list(customers.groupby("segment")))}
    values_by_group = {
        (segment, measure): np.sort(group[measure].dropna())
        for segment, group in groups.items()
        for measure in ("historical_clv", "projected_annual_value")
        if group[measure].notna().any()
    }
    estimates = approx_clv_percentiles(spark, medium_dir).collect()
    assert len(estimates) == 5 * len(values_by_group)
    for row in estimates:
        sorted_values = values_by_group[row.segment, row.measure]
        target_rank = row.pct * len(sorted_values) / 100
        low = max(math.floor(target_rank) - 1, 1)
        high = min(math.ceil(target_rank) + 1, len(sorted_values))
        assert (
            row.n == len(sorted_values)
            and sorted_values[low - 1] <= row.estimate <= sorted_values[high - 1]
        )
